"""Aggregate events into one activity record per user and day.

A median hour and a most frequent device cannot be merged from partial results, but counts can. So
events are first reduced to partial aggregates, each with a count for every hour of an hour bucket.
The daytime bucket has one row per user-day and device. The buckets before and after it have one row
each per user-day, as does any fractional or out-of-range hour, such as 8.5 or 99; their ``login_hour``
is the start of the bucket. Partial aggregates are combined map-side, and the shuffle key includes day
and device, so an account with a third of all events does not cause a skewed task. They can also be
stored and updated incrementally with later events.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.sums import (
    alias_columns,
    mean_from_partials,
    partial_means,
    partial_sums,
    stable_mean,
    stable_sum,
    sum_from_partials,
)
from oddhours.schema import CANONICAL_COLUMNS, UNKNOWN_DEVICE, USER_DAY_KEY

SUM_COLUMNS = ("file_access_count", "email_sent_count", "failed_login_attempts")
_MEAN_COLUMN = "session_duration_minutes"
# Each hour adds a column to every partial aggregate. Including night hours would offset the memory saved by fewer rows.
_DAYTIME_HOURS = range(6, 22)
_HOUR_COUNT_COLUMNS = [f"hour_count_{offset}" for offset in range(len(_DAYTIME_HOURS))]


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest weight. Ties go to the smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(weight_col), value_col))
    )[value_col]


def get_most_frequent_device(
    events: DataFrame, group_cols: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return each group's most frequent device, its event count and the group's total event count."""
    device = F.coalesce("device_used", F.lit(UNKNOWN_DEVICE)).alias("device_used")
    counts = events.dropna(subset=list(group_cols)).groupBy(*group_cols, device).count()
    return counts.groupBy(*group_cols).agg(
        weighted_mode("device_used", "count").alias("device_used"),
        F.max("count").alias("device_events"),
        F.sum("count").alias("total_events"),
    )


def user_days(events: DataFrame) -> DataFrame:
    """Return one record per user and day: median hour, summed counts, most frequent device, mean session, max label.

    Events with a null user or timestamp are dropped.
    """
    return round_hours(aggregate_partial_user_days(events))


def aggregate_partial_user_days(
    events: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate clean events by ``group_cols`` and user-day, as input for :func:`merge_user_days`."""
    return finalize_partial_aggregates(
        build_partial_aggregates(events, group_cols), group_cols
    ).drop("event_count")


def aggregate_partial_user_days_per_file(events: DataFrame) -> DataFrame:
    """Like :func:`aggregate_partial_user_days`, per ``upload_id``. Groups are bounded by one file, so need no pre-aggregation."""
    return _aggregate_small_groups(events, ["upload_id"]).drop("event_count")


def merge_user_days(*dfs: DataFrame, count_as: str) -> DataFrame:
    """Merge separately aggregated user-days with equal weight, storing the number of merged rows in ``count_as``.

    A group has at most one row per feed or delivery, regardless of event volume, so it needs no pre-aggregation.
    """
    unioned = reduce(
        DataFrame.unionByName, [df.select(*CANONICAL_COLUMNS) for df in dfs]
    )
    return round_hours(_aggregate_small_groups(unioned)).withColumnRenamed(
        "event_count", count_as
    )


def round_hours(user_days: DataFrame) -> DataFrame:
    """Round the median hour to an integer using half-even rounding."""
    return user_days.withColumn("login_hour", F.rint("login_hour").try_cast("int"))


def build_partial_aggregates(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    summed: Sequence[str] = SUM_COLUMNS,
) -> DataFrame:
    """Reduce clean events to partial aggregates. Per-hour rows hold only counts; per-device rows also hold measures."""
    hour = F.col("login_hour")
    by_hour = F.col("_by_hour")
    bucket_start = hour - F.col("_place")
    is_daytime = bucket_start == _DAYTIME_HOURS.start
    by_hour_flags = F.when(is_daytime, F.lit([False])).otherwise(F.lit([True, False]))
    device_exprs = {
        name: F.when(~by_hour, F.col(name))
        for name in ("device_used", "anomaly_label", *summed, _MEAN_COLUMN)
    }
    hour_exprs = {
        "login_hour": F.when(by_hour, bucket_start),
        "_place": F.when(by_hour | is_daytime, F.col("_place")),
    }
    hour_counts = {
        name: F.count_if(F.col("_place") == offset)
        for offset, name in enumerate(_HOUR_COUNT_COLUMNS)
    }
    return (
        events.withColumns(
            {
                "activity_date": F.col("activity_date").cast("date"),
                "_place": _hour_offset_in_bucket(hour),
            }
        )
        .withColumn("_by_hour", F.explode(F.when(_has_user_day_key(), by_hour_flags)))
        .withColumns(hour_exprs | device_exprs)
        .groupBy(*group_cols, *USER_DAY_KEY, "login_hour", "device_used")
        .agg(
            F.count("*").alias("event_count"),
            *alias_columns(_partial_measure_aggs(summed) | hour_counts),
        )
    )


def merge_partial_aggregates(
    partials: DataFrame, summed: Sequence[str] = SUM_COLUMNS
) -> DataFrame:
    """Merge partial aggregates built from separate parts of a log."""
    grouped = partials.groupBy(*USER_DAY_KEY, "login_hour", "device_used")
    hour_counts = {name: F.sum(count) for name, count in _hour_counts(partials).items()}
    return grouped.agg(
        F.sum("event_count").alias("event_count"),
        *_merge_measure_aggs(summed),
        *alias_columns(hour_counts),
    )


def finalize_partial_aggregates(
    partials: DataFrame,
    group_cols: Sequence[str] = (),
    summed: Sequence[str] = SUM_COLUMNS,
) -> DataFrame:
    """Convert partial aggregates to user-days with an ``event_count``. The median hour is not rounded yet."""
    hours = _explode_hours(partials, summed)
    user_days = hours.groupBy(*group_cols, *USER_DAY_KEY).agg(
        F.percentile("login_hour", 0.5, F.col("_hour_count")).alias("login_hour"),
        weighted_mode("device_used", "event_count").alias("device_used"),
        F.sum(F.when(F.col("device_used").isNotNull(), F.col("event_count"))).alias(
            "event_count"
        ),
        *_merge_measure_aggs(summed),
    )
    totals = {name: sum_from_partials(name) for name in summed} | {
        _MEAN_COLUMN: mean_from_partials(_MEAN_COLUMN)
    }
    extra_cols = [name for name in summed if name not in CANONICAL_COLUMNS]
    return user_days.withColumns(totals).select(
        *group_cols, *CANONICAL_COLUMNS, "event_count", *extra_cols
    )


def _has_user_day_key() -> Column:
    """Check that user and date are non-null. As a filter, Spark would push this down and parse each timestamp twice."""
    return F.col("user_id").isNotNull() & F.col("activity_date").isNotNull()


def _hour_offset_in_bucket(hour: Column) -> Column:
    """Return an hour's offset within its bucket. A fractional or out-of-range hour starts its own bucket."""
    is_valid_hour = hour.between(0, 23) & (hour % 1 == 0)
    return F.when(
        is_valid_hour,
        F.pmod(hour.cast("int") - _DAYTIME_HOURS.start, len(_DAYTIME_HOURS)),
    ).when(hour.isNotNull(), 0)


def _hour_counts(partials: DataFrame) -> dict[str, Column]:
    """Return the count for each hour in a bucket. Legacy stores lack these columns; their per-hour rows cover one hour."""
    legacy_counts = dict.fromkeys(_HOUR_COUNT_COLUMNS, F.lit(0)) | {
        _HOUR_COUNT_COLUMNS[0]: F.nvl2("login_hour", "event_count", F.lit(0))
    }
    return {
        name: F.coalesce(name, count) if name in partials.columns else count
        for name, count in legacy_counts.items()
    }


def _explode_hours(partials: DataFrame, summed: Sequence[str]) -> DataFrame:
    """Explode each partial aggregate to one row per hour with its ``_hour_count``. Only the peak hour keeps device and measures."""
    counts = F.array(*_hour_counts(partials).values())
    peak_offset = F.array_position(counts, F.array_max(counts)) - 1
    hours = partials.withColumn("_busiest", peak_offset).select(
        "*", F.posexplode(counts).alias("_place", "_hour_count")
    )
    hour = F.coalesce("login_hour", F.lit(_DAYTIME_HOURS.start)) + F.col("_place")
    is_peak_hour = F.col("_place") == F.col("_busiest")
    device_exprs = {
        name: F.when(is_peak_hour, F.col(name))
        for name in ("device_used", *_partial_measure_aggs(summed))
    }
    return hours.filter(is_peak_hour | (F.col("_hour_count") > 0)).withColumns(
        {"login_hour": hour} | device_exprs
    )


def _partial_measure_aggs(summed: Sequence[str]) -> dict[str, Column]:
    return (
        {"anomaly_label": F.max("anomaly_label")}
        | partial_sums(*summed)
        | partial_means(_MEAN_COLUMN)
    )


def _merge_measure_aggs(summed: Sequence[str]) -> list[Column]:
    return [
        (F.max if name == "anomaly_label" else F.sum)(name).alias(name)
        for name in _partial_measure_aggs(summed)
    ]


def _aggregate_small_groups(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    agg_exprs = {name: stable_sum(name) for name in SUM_COLUMNS} | {
        "login_hour": F.median("login_hour"),
        "device_used": F.mode("device_used", deterministic=True),
        _MEAN_COLUMN: stable_mean(_MEAN_COLUMN),
        "anomaly_label": F.max("anomaly_label"),
        "event_count": F.count_if(_has_user_day_key()),
    }
    dated = df.withColumn("activity_date", F.col("activity_date").cast("date"))
    user_days = (
        dated.groupBy(*group_cols, *USER_DAY_KEY)
        .agg(*alias_columns(agg_exprs))
        .filter(F.col("event_count") > 0)
    )
    return user_days.select(*group_cols, *CANONICAL_COLUMNS, "event_count")
