"""Global row numbering, ranking and sampling."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddhours.functions.cells import named
from oddhours.functions.draws import Draws
from oddhours.functions.literals import array_literal
from oddhours.sources.scratch import drop_materialized, materialize

# Number of low bits in which monotonically_increasing_id() stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 0
) -> DataFrame:
    """Add a bigint ``output_column`` of consecutive row numbers in the given order, beginning at ``start``.

    The input is range-partitioned and each partition numbers its own rows; only partition sizes are
    collected. ``order_by`` should be unique, which also prevents skew from long runs of ties.
    The rows are materialized first so that their numbers are stable across task retries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    row_offset = F.col(output_column).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(
        output_column,
        F.get(array_literal(partition_offsets, "array<bigint>"), partition_id)
        + row_offset,
    )


def with_content_key(df: DataFrame, key_column: str) -> DataFrame:
    """Add a unique surrogate key that is independent of the input row order.

    Duplicate rows get consecutive keys. They are identical, so their relative order does not affect the result.
    """
    materialized_df = materialize(
        df.withColumn("_copy", F.monotonically_increasing_id())
    )
    content_hash = F.xxhash64(F.to_json(F.struct(*map(named, df.columns))))
    numbered_df = add_row_numbers(
        materialized_df.withColumn("_content", content_hash),
        ["_content", "_copy"],
        key_column,
    )
    drop_materialized(materialized_df)
    return numbered_df.drop("_content", "_copy")


def select_top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
    rank_type: str,
) -> DataFrame:
    """Return the first ``limit`` rows in the given order, ranked from 1. Only those rows move to a single partition."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by)).cast(rank_type)
    )


def sample_rows(
    df: DataFrame, sample_size: int, rng: Draws, row_count: int | None = None
) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the smallest random values. Rows more than twelve standard deviations above the
    expected cutoff are filtered out at the scan, so tasks do not each emit ``sample_size`` rows.
    Pass ``row_count`` to avoid counting the input.
    """
    random_value = rng.uniform("sample")
    candidate_count = sample_size + 12 * math.sqrt(sample_size) + 144
    fraction = candidate_count / max(row_count or df.count(), 1)
    return (
        df.filter(random_value < fraction)
        .orderBy(random_value, *map(named, rng.key))
        .limit(sample_size)
    )
