"""Aggregations for skewed tables, in which one key may hold a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return one row per key, partially aggregated before the shuffle and ready to be joined back on that key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. Also
    grouping by the key's hash stops Spark from reusing this aggregate's partitioning, which would prevent the split.
    """
    return (
        df.groupBy(key, F.xxhash64(key).alias("key_hash"))
        .agg(*aggregates)
        .drop("key_hash")
        .hint("merge")
    )
