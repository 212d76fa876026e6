"""Range bucketing of an ordered column, so that large running totals can be computed in parallel."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_range_bucket(value: Column, edges: Column, max_edges: int) -> Column:
    """Return the bucket index of ``value`` by binary search over distinct, sorted ``edges``.

    Bucket ``2i + 1`` contains only the value ``edges[i]``; even buckets cover the ranges between edges.
    With quantiles as edges, a heavily skewed value gets its own bucket, which needs no sorting, and
    all other buckets stay small.
    """
    strides = F.lit(
        [1 << power for power in reversed(range(max(max_edges, 1).bit_length()))]
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda index, stride: F.when(
            F.get(edges, index + stride - 1) < value, index + stride
        ).otherwise(index),
        lambda index: 2 * index + F.get(edges, index).eqNullSafe(value).cast("int"),
    )


def is_single_value_bucket(bucket_index: Column) -> Column:
    """Return whether the bucket corresponds to a single edge value, so that all its rows are tied."""
    return bucket_index % 2 != 0
