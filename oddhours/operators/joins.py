"""Lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.cells import named
from oddhours.sources.tables import MAX_BROADCAST_BYTES, measure_size_bytes

HOT_KEY_ROW_THRESHOLD = 20_000
MAX_HOT_KEYS = 1000
NUM_SALT_BUCKETS = 1024


def find_hot_keys(
    df: DataFrame, key: str, min_rows: int = HOT_KEY_ROW_THRESHOLD
) -> dict:
    """Return the row counts of the most frequent non-null keys with more than ``min_rows`` rows.

    Any omitted key has at most ``min_rows`` rows or accounts for less than 0.1% of the input.
    """
    counts_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > min_rows)
    )
    return dict(counts_df.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS).collect())


def salt_expr(df: DataFrame) -> Column:
    """Hash each row's content to a salt below ``NUM_SALT_BUCKETS``, so salts are stable across task retries."""
    hashable_columns = [
        named(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return F.pmod(F.xxhash64(*hashable_columns), F.lit(NUM_SALT_BUCKETS)).cast("int")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Left, semi or anti join ``df`` to a materialized or cheap-to-compute lookup table with one row per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise a salted sort-merge join
    spreads rows with hot or null keys across partitions and replicates their lookup rows for every salt.
    """
    output_columns = df.columns + (
        [name for name in lookup_df.columns if name != join_key]
        if how == "left"
        else []
    )
    if measure_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), join_key, how).select(
            *map(named, output_columns)
        )

    is_hot = F.col(join_key).isNull() | F.col(join_key).isin(
        list(find_hot_keys(df, join_key, hot_key_rows))
    )
    salted_df = df.withColumn("_salt", F.when(is_hot, salt_expr(df)).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
        ),
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how).select(
        *map(named, output_columns)
    )
