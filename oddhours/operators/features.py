"""Behavioural feature engineering for canonical records: 17 numeric features and a categorical device."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.literals import array_literal
from oddhours.operators.baselines import (
    DELTA_FORMULAS,
    attach_baselines,
    user_baselines,
)
from oddhours.operators.formulas import with_expressions
from oddhours.operators.ordering import select_top_rows
from oddhours.operators.sketches import aggregate_sketches
from oddhours.schema import BASELINE_FEATURES, OTHER_DEVICE, UNKNOWN_DEVICE
from oddhours.session import run_concurrently
from oddhours.sources.scratch import materialize

MAX_DEVICES = 25
# Fits in a sketch with 2**15 slots, whose error is at most 3.5 / 2**15 of the row count.
_MAX_TRACKED_DEVICES = 20_000

# Monday is weekday 0. Working hours are 8 through 18 inclusive; the typical start and end hours are 9 and 17.
_TIME_FORMULAS = {
    "is_weekend": "IF(weekday(activity_date) >= 5, 1, 0)",
    "off_hours_activity": "IF(login_hour < 8 OR login_hour > 18, 1, 0)",
    "login_hour_deviation": "least(abs(login_hour - 9D), abs(login_hour - 17D))",
}
_VOLUME_FORMULAS = {
    "daily_activity_volume": "coalesce(file_access_count, 0D) + coalesce(email_sent_count, 0D)",
    "files_per_email_ratio": "try_divide(coalesce(file_access_count, 0D), coalesce(email_sent_count, 0D) + 1)",
}


def add_time_features(df: DataFrame) -> DataFrame:
    """Add weekend and off-hours flags, and the login hour's distance from the nearer of 9:00 and 17:00."""
    return with_expressions(df, _TIME_FORMULAS)


def add_volume_features(df: DataFrame) -> DataFrame:
    """Add the total activity volume and the files-per-email ratio, treating null counts as 0."""
    return with_expressions(df, _VOLUME_FORMULAS)


def add_derived_features(df: DataFrame) -> DataFrame:
    """Append all twelve derived features as the last columns. Baselines must already be attached."""
    baseline_exprs = {name: name for name in BASELINE_FEATURES}
    return with_expressions(
        df, _TIME_FORMULAS | _VOLUME_FORMULAS | baseline_exprs | DELTA_FORMULAS
    )


def device_or_unknown() -> Column:
    """Return ``device_used`` with nulls replaced by ``UNKNOWN_DEVICE``."""
    return F.coalesce("device_used", F.lit(UNKNOWN_DEVICE))


def get_most_frequent_values(
    df: DataFrame, column: Column, limit: int
) -> tuple[str, ...]:
    """Return the ``limit`` most frequent non-null values, ordered by descending count and then by value."""
    counts_df = (
        df.groupBy(column.alias("value")).count().filter(F.col("value").isNotNull())
    )
    return tuple(
        row["value"]
        for row in counts_df.orderBy(F.desc("count"), "value").limit(limit).collect()
    )


def get_top_devices(df: DataFrame, limit: int = MAX_DEVICES) -> tuple[str, ...]:
    """Return the most frequent devices, which are retained when capping cardinality."""
    return get_most_frequent_values(df, device_or_unknown(), limit)


def estimate_top_devices(df: DataFrame, limit: int = MAX_DEVICES) -> DataFrame:
    """Return the most frequent devices with approximate counts from a fixed-size sketch.

    The error is at most 0.011% of the total row count. Falls back to exact counts if the sketch
    finds fewer than ``limit`` devices above that error bound.
    """
    devices_df = df.select(device_or_unknown().alias("device_used"))
    aggregates = {
        "top": (
            f"approx_top_k_accumulate(device_used, {_MAX_TRACKED_DEVICES})",
            "approx_top_k_combine",
        )
    }
    sketch_df = aggregate_sketches(devices_df, [], aggregates)
    estimates_df = sketch_df.selectExpr(
        f"inline(approx_top_k_estimate(top, {_MAX_TRACKED_DEVICES}))"
    )

    def rank_devices(counts_df: DataFrame) -> DataFrame:
        order_by = [F.desc("estimated_events"), "device_used"]
        return select_top_rows(
            counts_df.toDF("device_used", "estimated_events"),
            order_by,
            limit,
            "device_rank",
            "int",
        )

    ranked_df = materialize(rank_devices(estimates_df))
    return (
        ranked_df
        if ranked_df.count() == limit
        else rank_devices(devices_df.groupBy("device_used").count())
    )


def capped_device_expr(top_devices: Sequence[str]) -> Column:
    """Return the device if it is in ``top_devices``, otherwise ``OTHER_DEVICE``."""
    device = device_or_unknown()
    return F.when(
        F.array_contains(array_literal(top_devices, "array<string>"), device), device
    ).otherwise(OTHER_DEVICE)


def cap_device_cardinality(df: DataFrame, top_devices: Sequence[str]) -> DataFrame:
    """Replace devices that are not in ``top_devices`` with ``OTHER_DEVICE``."""
    return df.withColumn("device_used", capped_device_expr(top_devices))


@dataclass(frozen=True)
class Habits:
    """Fitted state for feature engineering: the most frequent devices and materialized user baselines."""

    devices: tuple[str, ...]
    baselines: DataFrame

    @classmethod
    def learn(cls, df: DataFrame) -> "Habits":
        """Compute the top devices and user baselines from all records, regardless of label."""
        devices, baselines = run_concurrently(
            df.sparkSession,
            lambda: get_top_devices(df),
            lambda: materialize(user_baselines(df)),
        )
        return cls(devices, baselines)

    def features(self, df: DataFrame) -> DataFrame:
        """Cap device cardinality and add the twelve derived features. Records are transformed independently."""
        return cap_device_cardinality(
            add_derived_features(attach_baselines(df, self.baselines)), self.devices
        )


def engineer_features(df: DataFrame) -> DataFrame:
    """Compute features for canonical records, using baselines and top devices fitted on the same records."""
    return Habits.learn(df).features(df)
