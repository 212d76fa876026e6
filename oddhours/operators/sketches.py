"""Aggregate sketches over any number of partitions without merging them all in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PARTIAL_SKETCHES = 8192
_PARTITIONS_PER_MERGE_TASK = 256


def aggregate_sketches(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate ``df`` by ``group_cols``. ``aggregates`` maps each output name to a SQL aggregate and its merge function.

    Sessions with many shuffle partitions use a two-stage aggregation, which preserves scan parallelism. Smaller
    sessions avoid the extra shuffle by coalescing the input instead.
    """
    agg_exprs = [
        F.expr(agg_sql).alias(name) for name, (agg_sql, _) in aggregates.items()
    ]
    num_merge_tasks = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_MERGE_TASK
    )
    if num_merge_tasks < 2:
        return df.coalesce(MAX_PARTIAL_SKETCHES).groupBy(*group_cols).agg(*agg_exprs)
    partials_df = (
        df.withColumn("_merger", F.spark_partition_id() % num_merge_tasks)
        .groupBy(*group_cols, "_merger")
        .agg(*agg_exprs)
    )
    merge_exprs = [
        F.expr(f"{merge_func}({name})").alias(name)
        for name, (_, merge_func) in aggregates.items()
    ]
    return partials_df.groupBy(*group_cols).agg(*merge_exprs)
