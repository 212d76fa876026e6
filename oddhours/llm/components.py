"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The iteration count is logarithmic in component diameter, the edge count never increases, and no step collects all
of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddhours.llm.hot_keys import aggregate_for_skew_join
from oddhours.sources.scratch import drop_materialized, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each non-root ``node`` with the smallest id in its component as ``root``."""
    edges = pairs.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(_large_star(_small_star(edges)))
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_large_star(_small_star(edges)))
        drop_materialized(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("is_larger") * F.count("*")).alias("edges"))
        .filter("edges > 1")
        .count()
        == 0
    )
