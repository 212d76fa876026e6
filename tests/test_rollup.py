"""Check that partial aggregates are compact, avoid skew, and match a direct user-day rollup. Events are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from oddhours import LogFormat
from oddhours.operators.events import clean_events, standardize_log
from oddhours.operators.rollup import (
    SUM_COLUMNS,
    merge_partial_aggregates,
    aggregate_partial_user_days,
    finalize_partial_aggregates,
    build_partial_aggregates,
)
from oddhours.plans.incremental import UserDayStore
from oddhours.plans.ingest import MAIL_LOG_FORMAT, merge_feeds
from oddhours.schema import CANONICAL_COLUMNS, USER_DAY_KEY
from oddhours.sources.tables import create_small_dataframe
from tests.helpers import assert_same_table, collect_sorted_rows, get_shuffle_row_counts

DAY = "2025-01-06"
EDGE_CASE_HOURS = [
    None,
    -10.0,
    -1.0,
    -0.0,
    0.0,
    0.1,
    5.0,
    5.5,
    6.0,
    8.5,
    9.0,
    21.0,
    21.5,
    22.0,
    23.0,
    24.0,
    99.0,
    1e300,
]


def make_workday_log(spark, start=9):
    """Build a log of 100 users, each with one device and eight hourly events beginning at hour ``start``."""
    column_exprs = (
        "string(id DIV 8) AS user",
        f"'{DAY}' AS date",
        f"({start} + id % 8) % 24 AS hour",
        "'laptop' AS pc",
    )
    return spark.range(800, numPartitions=2).selectExpr(*column_exprs)


def make_edge_case_events(spark):
    """Build a few events per user-day, with nulls in every column, out-of-range hours, and duplicate rows."""
    values_by_column = {
        "user_id": [None, "", *map(str, range(300))],
        "activity_date": [None, date(1969, 12, 31), date(2025, 1, 6)],
        "login_hour": EDGE_CASE_HOURS,
        "device_used": [None, "", "VPN", "vpn"],
        "session_duration_minutes": [None, 0.1, 45.7],
        "anomaly_label": [None, 0, 1],
    } | dict.fromkeys(SUM_COLUMNS, [None, -1.0, 0.3, 7.0])
    column_exprs = [
        F.get(
            F.lit(values), F.pmod(F.hash("id", F.lit(name)), F.lit(len(values)))
        ).alias(name)
        for name, values in values_by_column.items()
    ]
    return (
        spark.range(3000, numPartitions=3)
        .union(spark.range(500, numPartitions=1))
        .select(*column_exprs)
    )


def reference_user_day_rollup(events_df):
    grouped = events_df.dropna(subset=list(USER_DAY_KEY)).groupBy(*USER_DAY_KEY)
    return grouped.agg(
        F.median("login_hour").alias("login_hour"),
        F.mode("device_used", deterministic=True).alias("device_used"),
        F.avg("session_duration_minutes").alias("session_duration_minutes"),
        F.max("anomaly_label").alias("anomaly_label"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in SUM_COLUMNS],
    ).select(*CANONICAL_COLUMNS)


def test_single_device_user_day_emits_one_row_per_shuffle(spark):
    assert get_shuffle_row_counts(
        aggregate_partial_user_days(
            clean_events(standardize_log(make_workday_log(spark)))
        )
    ) == [100, 100]


def test_night_hours_are_pre_aggregated_per_feed_before_shuffle(spark):
    merged_df = merge_feeds(
        [
            (make_workday_log(spark, start=22), LogFormat()),
            (make_workday_log(spark, start=0), MAIL_LOG_FORMAT),
        ]
    )
    assert max(get_shuffle_row_counts(merged_df)) <= 300
    assert (
        collect_sorted_rows(merged_df, "login_hour", "email_sent_count", "feeds")
        == [(4, 8, 2)] * 100
    )


@pytest.mark.parametrize(
    "kept", ["true", "false", "login_hour IS NULL", "device_used IS NULL"]
)
def test_partial_aggregates_match_reference_rollup(spark, kept):
    events_df = make_edge_case_events(spark).filter(kept)
    assert_same_table(
        aggregate_partial_user_days(events_df), reference_user_day_rollup(events_df)
    )


def test_merged_partial_aggregates_match_rollup_of_union(spark):
    events_df = make_edge_case_events(spark)
    duplicates_df = events_df.filter("anomaly_label = 1")
    user_days_df = finalize_partial_aggregates(
        merge_partial_aggregates(
            build_partial_aggregates(events_df).union(
                build_partial_aggregates(duplicates_df)
            )
        )
    )
    assert_same_table(
        user_days_df.drop("event_count"),
        reference_user_day_rollup(events_df.union(duplicates_df)),
    )


def test_partial_aggregates_for_hot_key_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    column_exprs = (
        "'shared' AS user",
        f"'{DAY}' AS date",
        "id % 24 AS hour",
        "concat('host', id % 1001) AS pc",
    )
    partials_df = build_partial_aggregates(
        clean_events(
            standardize_log(
                session.range(50_000, numPartitions=4).selectExpr(*column_exprs)
            )
        )
    )
    partition_sizes = [
        row["count"]
        for row in partials_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) <= 1001 + 24 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("compacted", [False, True])
@pytest.mark.parametrize(("later_hour", "median"), [(7, 9), (23, 22)])
def test_store_with_per_hour_partial_aggregates_accepts_incremental_loads(
    spark, tmp_path, compacted, later_hour, median
):
    store = UserDayStore(spark, str(tmp_path))
    schema = "user string, date string, hour int, pc string, file_count int"
    counts = [(9.0, None, 1), (22.0, None, 2), (None, "vpn", 3)]
    partials_df = create_small_dataframe(
        spark, counts, "login_hour double, device_used string, event_count bigint"
    )
    sum_exprs = [
        f"IF(device_used IS NULL, NULL, {value}D) AS {name}_{part}"
        for name in (*SUM_COLUMNS, "attachments", "session_duration_minutes")
        for part, value in (("coarse", 6), ("fine", 0))
    ]
    key_exprs = (
        "'ann' AS user_id",
        f"DATE '{DAY}' AS activity_date",
        "20250106 AS day_no",
        "202501 AS month_no",
    )
    other_exprs = (
        "0 AS anomaly_label",
        "IF(device_used IS NULL, 0L, 3L) AS session_duration_minutes_values",
    )
    store.tallies.write(
        partials_df.selectExpr("*", *key_exprs, *sum_exprs, *other_exprs), "earlier"
    )
    if compacted:
        store.tallies.compact()
    store.add_log(
        create_small_dataframe(spark, [("ann", DAY, later_hour, "usb", 1)] * 2, schema),
        "later",
    )
    columns = (
        "login_hour",
        "device_used",
        "file_access_count",
        "session_duration_minutes",
        "event_count",
    )
    assert collect_sorted_rows(store.read(), *columns) == [(median, "vpn", 8, 2, 5)]
