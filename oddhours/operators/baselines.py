"""Compute per-user activity baselines and each record's deviation from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddhours.functions.literals import array_literal
from oddhours.functions.ranges import is_single_value_bucket, find_range_bucket
from oddhours.functions.sums import (
    alias_columns,
    mean_from_partials,
    partial_means,
    stable_mean,
)
from oddhours.operators.formulas import with_expressions
from oddhours.operators.joins import HOT_KEY_ROW_THRESHOLD, join_lookup, salt_expr
from oddhours.schema import BASELINE_FEATURES, MIDDAY
from oddhours.sources.scratch import drop_materialized, materialize

# Maps each baseline column to the measure it averages.
AVERAGES = {
    "user_avg_file_access": "file_access_count",
    "user_avg_email_sent": "email_sent_count",
    "user_avg_login_hour": "login_hour",
}
DELTA_FORMULAS = {
    "file_access_user_delta": "coalesce(file_access_count, 0D) - coalesce(user_avg_file_access, 0D)",
    "email_sent_user_delta": "coalesce(email_sent_count, 0D) - coalesce(user_avg_email_sent, 0D)",
    "login_hour_user_delta": f"abs(coalesce(login_hour, {MIDDAY}D) - coalesce(user_avg_login_hour, {MIDDAY}D))",
}

# 2**14 HyperLogLog registers give a relative standard error under 1%. Small sketches stay sparse and nearly exact.
_DISTINCT_SKETCH_BITS = 14
_BUCKETS_PER_HOT_USER = 1024
# A user below this fraction of the records fits in one task, even if the table has 100,000 partitions.
_HOT_USER_FRACTION = 1e-5


def user_baselines(records: DataFrame) -> DataFrame:
    """Per user, over all their records: mean files, emails and hour, and the number of distinct times.

    Daily records share their time of day. So the times of a user are gathered as one bit per day, in a
    row for every 64 days and time of day, which leaves far less to shuffle than a row for every time.
    """
    date = F.col("activity_date").cast("date")
    time_of_day = F.col("activity_date").cast("timestamp_ntz") - date.cast(
        "timestamp_ntz"
    )
    agg_exprs = baseline_sums() | {
        "user_activity_days": F.expr("bit_count(zeroifnull(bit_or(1L << (day & 63))))")
    }
    partials = (
        records.filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            *AVERAGES.values(),
            F.unix_date(date).alias("day"),
            time_of_day.alias("time_of_day"),
        )
        .groupBy("user_id", F.shiftright("day", 6), "time_of_day")
        .agg(*alias_columns(agg_exprs))
    )
    user_totals = partials.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in agg_exprs]
    )
    return means_from_sums(user_totals).select("user_id", *BASELINE_FEATURES)


def approx_user_baselines(records: DataFrame) -> DataFrame:
    """Like :func:`user_baselines`, in one shuffle instead of two, by estimating the number of distinct times."""
    timestamp_hash = F.when(
        F.col("activity_date").isNotNull(), F.xxhash64("activity_date")
    )
    distinct_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(timestamp_hash, _DISTINCT_SKETCH_BITS)
    )
    means = [
        stable_mean(measure).alias(avg_column)
        for avg_column, measure in AVERAGES.items()
    ]
    by_user = records.filter(F.col("user_id").isNotNull()).groupBy("user_id")
    return by_user.agg(*means, distinct_count.alias("user_activity_days"))


def attach_baselines(
    records: DataFrame, baselines: DataFrame | None = None
) -> DataFrame:
    """Join baselines to each record, computing them from ``records`` if omitted. Unknown or null users get nulls."""
    return join_lookup(
        records,
        materialize(user_baselines(records)) if baselines is None else baselines,
        "user_id",
    )


def add_deltas(records: DataFrame) -> DataFrame:
    """Add deltas from the attached baselines: signed for counts, absolute for the login hour."""
    return with_expressions(records, DELTA_FORMULAS)


def baseline_sums() -> dict[str, Column]:
    """Return the additive partial aggregates used to compute the baseline means."""
    return partial_means(*AVERAGES.values())


def means_from_sums(df: DataFrame) -> DataFrame:
    """Replace the :func:`baseline_sums` columns with the final means."""
    means = {
        avg_column: mean_from_partials(measure)
        for avg_column, measure in AVERAGES.items()
    }
    return df.withColumns(means).drop(*baseline_sums())


def attach_past_baselines(
    records: DataFrame, busy_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Add point-in-time baselines from each user's strictly earlier records to prevent data leakage.

    Uses a running total per user. A hot user has more than ``busy_rows`` records and more than 1/100,000 of
    all records. To mitigate skew, each hot user's history is split into time buckets that are processed in
    parallel, each offset by the totals of the preceding buckets.
    """
    has_user_and_time = (
        F.col("user_id").isNotNull() & F.col("activity_date").isNotNull()
    )
    timestamped = records.withColumn(
        "_time", F.when(has_user_and_time, _to_microseconds("activity_date"))
    )
    edges = _compute_bucket_edges(timestamped, busy_rows)
    bucketed = _assign_history_buckets(timestamped, edges)

    # Records with the same timestamp have no relative order, so they can be salted across any number of tasks.
    salt = F.when(
        is_single_value_bucket(F.col("_slice")), salt_expr(records)
    ).otherwise(0)
    time_window = Window.partitionBy("user_id", "_slice", salt).orderBy(
        F.coalesce("_time", F.lit(0))
    )
    preceding_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
    running_totals = {
        name: total.over(preceding_window) for name, total in baseline_sums().items()
    }
    running_totals["user_activity_days"] = (
        F.dense_rank().over(time_window).cast("bigint") - 1
    )
    result = bucketed.withColumns(running_totals)

    if edges is not None:
        result = join_lookup(
            result, materialize(_sum_preceding_buckets(bucketed)), "_part"
        )
        result = result.withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_before_{name}")
                for name in running_totals
            }
        )
    return means_from_sums(result).drop(
        "_time", "_slice", "_part", *[f"_before_{name}" for name in running_totals]
    )


def _to_microseconds(timestamp_column: str) -> Column:
    elapsed = F.col(timestamp_column).cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def _compute_bucket_edges(timestamped: DataFrame, busy_rows: int) -> DataFrame | None:
    """Return the ``_edges`` of roughly equal-sized time buckets per hot user, or None if there are no hot users."""
    user_times = timestamped.filter(F.col("_time").isNotNull()).select(
        "user_id", "_time"
    )
    counts = user_times.groupBy("user_id").count()
    total_rows, max_user_rows = counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    busy_rows = max(busy_rows, total_rows * _HOT_USER_FRACTION)
    if max_user_rows <= busy_rows:
        return None
    hot_users = materialize(counts.filter(F.col("count") > busy_rows).select("user_id"))
    probabilities = array_literal(
        [step / _BUCKETS_PER_HOT_USER for step in range(_BUCKETS_PER_HOT_USER)],
        "array<double>",
    )
    agg_exprs = {
        "grid": F.percentile_approx("_time", probabilities, 2 * _BUCKETS_PER_HOT_USER),
        "stride": F.ceil(_BUCKETS_PER_HOT_USER * max(busy_rows / 4, 1) / F.count("*")),
    }
    quantiles = (
        join_lookup(user_times, hot_users, "user_id", "semi")
        .groupBy("user_id")
        .agg(*alias_columns(agg_exprs))
    )
    downsampled = F.filter("grid", lambda _, index: index % F.col("stride") == 0)
    edges = materialize(
        quantiles.select("user_id", F.array_distinct(downsampled).alias("_edges"))
    )
    drop_materialized(hot_users)
    return edges


def _assign_history_buckets(
    timestamped: DataFrame, edges: DataFrame | None
) -> DataFrame:
    """Assign each record a time bucket (``_slice``) and, for hot users, a per-bucket join key (``_part``).

    Other users have a single bucket. Records missing a user or timestamp go in a separate single-value bucket.
    """
    null_bucket = F.when(F.col("_time").isNull(), -1)
    if edges is None:
        return timestamped.withColumn("_slice", null_bucket.otherwise(0))
    is_bucketed = F.col("_edges").isNotNull() & F.col("_time").isNotNull()
    bucket_id = null_bucket.when(
        is_bucketed,
        find_range_bucket(F.col("_time"), F.col("_edges"), _BUCKETS_PER_HOT_USER),
    ).otherwise(0)
    bucketed = join_lookup(timestamped, edges, "user_id").withColumn(
        "_slice", bucket_id
    )
    return bucketed.withColumn(
        "_part", F.when(is_bucketed, F.concat_ws(":", "_slice", "user_id"))
    ).drop("_edges")


def _sum_preceding_buckets(bucketed: DataFrame) -> DataFrame:
    """For each hot user's bucket (``_part``), sum the preceding buckets into columns prefixed with ``_before_``."""
    agg_exprs = baseline_sums() | {"user_activity_days": F.count_distinct("_time")}
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = (
        bucketed.filter(F.col("_part").isNotNull())
        .groupBy("user_id", "_slice", "_part")
        .agg(*alias_columns(agg_exprs))
    )
    return bucket_totals.select(
        "_part",
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in agg_exprs
        ],
    )
