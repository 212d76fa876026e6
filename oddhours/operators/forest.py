"""Isolation Forest training and scoring on Spark.

Training scans the input once and shuffles only a sample whose size is independent of the input size.
Scoring maps over Arrow batches using a broadcast forest, whose size is limited by ``MAX_NODES``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.errors import NoUsableRowsError
from oddhours.functions.cells import named
from oddhours.functions.draws import DEFAULT_SEED, Draws
from oddhours.operators import trees
from oddhours.schema import MEASURES

# About 100 MB. A forest of the default size has at most 250 * 511 nodes.
MAX_NODES = 2_000_000
_TREES_PER_GROUP = 10
_NODE_SCHEMA = "tree_id bigint, node_id bigint, feature bigint, cut double, n_rows bigint, null_right boolean"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: number of trees, sample size per tree and random seed."""

    trees: int = 250
    sample_size: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            min(self.trees, self.sample_size) < 1
            or self.trees * (2 << (self.sample_size - 1).bit_length()) > MAX_NODES
        ):
            raise ValueError(
                f"A forest needs at least one tree and one row, and may have at most {MAX_NODES} nodes."
            )


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted forest, stored as an array of :data:`oddhours.operators.trees.NODE` records."""

    spark: SparkSession
    nodes: np.ndarray

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        vector: Column,
        key_columns: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        row_count: int | None = None,
    ) -> "Forest":
        """Fit a forest on the ``vector`` column. ``key_columns`` must uniquely identify each training row.

        Rows are hashed by key into groups of at most a few thousand, and all but the first few groups
        are filtered out at the scan. Each remaining group trains a subset of the trees, and each tree
        samples from its own group. Samples are therefore uniform and independent of row order.
        Pass ``row_count`` to avoid counting the input.
        """
        row_count = row_count or training_df.count()
        if not row_count:
            raise NoUsableRowsError("There are no rows to train on.")
        tree_count = settings.trees
        seed = settings.seed
        sample_size = min(settings.sample_size, row_count)
        total_groups, training_groups = _compute_group_counts(
            row_count, sample_size, tree_count
        )

        def fit_group(group_key: tuple, group_table: pa.Table) -> pa.Table:
            group_id = group_key[0].as_py()
            vectors = group_table.sort_by("draw")["vector"].combine_chunks()
            matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            rng = np.random.default_rng([seed, group_id])
            nodes = trees.grow_trees(
                matrix,
                range(group_id, tree_count, training_groups),
                min(sample_size, len(matrix)),
                rng,
            )
            return pa.table({name: nodes[name] for name in trees.NODE.names})

        key_hash = Draws(key_columns, seed).bits("forest sample")
        group = F.pmod(key_hash, F.lit(total_groups))
        sample_df = training_df.filter(group < training_groups).select(
            group.alias("group"), key_hash.alias("draw"), vector.alias("vector")
        )
        forest = cls._collect(
            sample_df.groupBy("group").applyInArrow(fit_group, _NODE_SCHEMA)
        )
        if (
            forest.nodes["n_rows"][forest.nodes["node_id"] == 1].sum()
            != tree_count * sample_size
        ):
            raise ValueError(
                f"The key {list(key_columns)} does not tell the rows apart."
            )
        return forest

    @classmethod
    def from_node_table(cls, nodes_df: DataFrame) -> "Forest":
        """Load a forest from the output of :meth:`node_table`."""
        feature = F.coalesce("feature_index", F.lit(trees.LEAF))
        return cls._load(
            nodes_df.withColumns({"feature": feature, "null_right": F.lit(False)})
        )

    @classmethod
    def from_tree_table(
        cls, trees_df: DataFrame, features: Sequence[str] = MEASURES
    ) -> "Forest":
        """Load an externally trained forest, given as one row per ``tree_id`` with an array of ``nodes``.

        Each split references one of ``features`` and has an ``if_null`` value that is substituted for nulls.
        """
        nodes_df = trees_df.select("tree_id", F.inline("nodes")).withColumnRenamed(
            "node_no", "node_id"
        )
        feature_name = F.col("feature")
        unknown_feature_error = F.raise_error(
            F.concat(F.lit("The forest splits on an unknown feature: "), feature_name)
        )
        feature_index = F.when(
            feature_name.isin(list(features)),
            F.array_position(F.lit(list(features)), feature_name) - 1,
        )
        return cls._load(
            nodes_df.withColumns(
                {
                    "feature": feature_index.when(
                        feature_name.isNull(), trees.LEAF
                    ).otherwise(unknown_feature_error),
                    "null_right": F.coalesce(
                        F.col("if_null") > F.col("cut"), F.lit(False)
                    ),
                }
            )
        )

    @classmethod
    def _load(cls, nodes_df: DataFrame) -> "Forest":
        node_count, root_count, max_node_id = nodes_df.agg(
            F.count("*"), F.count_if(F.col("node_id") == 1), F.max("node_id")
        ).first()
        if not root_count or max(node_count, root_count * max_node_id) > MAX_NODES:
            raise ValueError(
                f"A stored forest needs a tree, and may have room for at most {MAX_NODES} nodes."
            )
        return cls._collect(nodes_df)

    @classmethod
    def _collect(cls, nodes_df: DataFrame) -> "Forest":
        arrow_table = nodes_df.select(*trees.NODE.names).toArrow()
        nodes = np.empty(len(arrow_table), trees.NODE)
        for name in trees.NODE.names:
            nodes[name] = arrow_table[name].to_numpy()
        return cls(
            nodes_df.sparkSession,
            nodes[np.lexsort((nodes["node_id"], nodes["tree_id"]))],
        )

    @property
    def tree_count(self) -> int:
        return int(np.count_nonzero(self.nodes["node_id"] == 1))

    @property
    def sample_size(self) -> int:
        return int(self.nodes["n_rows"][0])

    @cached_property
    def _shared_nodes(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.nodes)

    def node_table(self) -> DataFrame:
        """Return one row per node. Splits have a ``feature_index`` and a ``cut``; leaves have a ``path_length``."""
        nodes = self.nodes
        is_leaf = self.nodes["feature"] == trees.LEAF
        columns = {
            "tree_id": pa.array(nodes["tree_id"], pa.int32()),
            "node_id": pa.array(nodes["node_id"], pa.int32()),
            "feature_index": pa.array(nodes["feature"], pa.int32(), mask=is_leaf),
            "cut": pa.array(nodes["cut"], mask=is_leaf),
            "n_rows": pa.array(nodes["n_rows"], pa.int32()),
            "path_length": pa.array(trees.compute_path_lengths(nodes), mask=~is_leaf),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def mean_path_lengths(self, vector: Column, tree_counts: Sequence[int]) -> Column:
        """Return an array of the vector's mean path length over the first n trees, for each n in ``tree_counts``."""
        broadcast_nodes = self._shared_nodes
        counts = list(tree_counts)

        @F.arrow_udf("array<double>")
        def walk_trees(vectors: pa.Array) -> pa.Array:
            matrix = (
                vectors.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(vectors), -1)
            )
            means = trees.mean_path_lengths(broadcast_nodes.value, matrix, counts)
            return pa.ListArray.from_arrays(
                np.arange(0, means.size + 1, len(counts), dtype=np.int32), means.ravel()
            )

        return walk_trees(vector)

    def mean_path_length(self, vector: Column) -> Column:
        """Return the vector's mean path length over all trees. Nulls follow each split's default direction."""
        return F.get(self.mean_path_lengths(vector, [self.tree_count]), 0)

    def score_of(self, mean_path_length: Column) -> Column:
        """Return the isolation score in (0, 1]; shorter paths score higher. A sample size of 1 always gives 0.5."""
        expected_length = float(trees.average_path_length(self.sample_size))
        return (
            F.pow(2.0, -mean_path_length / expected_length)
            if expected_length
            else F.lit(0.5)
        )

    def isolation_score(self, vector: Column) -> Column:
        """Return the vector's isolation score using all trees."""
        return self.score_of(self.mean_path_length(vector))


def assemble_measure_vector(features: Sequence[str] = MEASURES) -> Column:
    """Assemble the unscaled feature vector expected by a forest loaded with :meth:`Forest.from_tree_table`."""
    return F.array(*[named(name).cast("double") for name in features])


def _compute_group_counts(
    row_count: int, sample_size: int, tree_count: int
) -> tuple[int, int]:
    """Return the total number of hash groups and the number used to train trees."""
    target_groups = math.ceil(tree_count / _TREES_PER_GROUP)
    # At this mean group size, the probability that a group is smaller than sample_size is below 1e-30.
    min_group_size = max(2 * sample_size, sample_size + 256)
    # A group needs no more rows than its trees sample in total.
    target_group_size = min_group_size * _TREES_PER_GROUP // 2
    total_groups = max(
        min(target_groups, row_count // min_group_size),
        row_count // target_group_size,
        1,
    )
    return total_groups, min(target_groups, total_groups)
