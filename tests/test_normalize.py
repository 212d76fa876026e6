"""Test schema normalization and user-day aggregation on inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from oddhours import LogFormat, NoUsableRowsError, normalize
from oddhours.operators.events import clean_events, standardize_log
from oddhours.operators.normalize import prune_columns, resolve_source_columns
from oddhours.operators.rollup import merge_user_days, aggregate_partial_user_days
from oddhours.plans.ingest import MAIL_LOG_FORMAT, roll_up_log
from oddhours.sources.tables import create_small_dataframe
from tests.helpers import collect_sorted_rows

DAY = "2025-01-06"


def create_string_table(spark, header, *rows):
    return create_small_dataframe(
        spark, rows, ", ".join(f"`{name}` string" for name in header.split(","))
    )


@pytest.mark.parametrize(
    ("names", "source"),
    [
        (["actor", "User"], "User"),
        (["username", "USER_ID"], "USER_ID"),
        (["user_id", "USER_ID"], "user_id"),
        (["user", "USER"], "USER"),
        (["owner"], None),
    ],
)
def test_resolves_user_id_source_column(names, source):
    assert resolve_source_columns(names).get("user_id") == source


def test_unused_aliases_and_extra_columns_pass_through(spark):
    records = normalize(
        create_string_table(
            spark, "actor,User,Day,size.kb", ["mailer", "ann", DAY, "12"]
        )
    )
    assert collect_sorted_rows(records, "user_id", "actor", "`size.kb`") == [
        ("ann", "mailer", "12")
    ]
    assert "anomaly_label" not in records.columns


def test_defaults_apply_only_to_missing_columns(spark):
    records = normalize(
        create_string_table(
            spark,
            "user,date,pc",
            ["ann", "junk", None],
            ["bo", f"{DAY} 07:30:00", "vpn"],
        )
    )
    columns = (
        "user_id",
        "login_hour",
        "file_access_count",
        "device_used",
        "failed_login_attempts",
    )
    assert collect_sorted_rows(records, *columns) == [
        ("ann", 12, 0, None, None),
        ("bo", 7, 0, "vpn", None),
    ]


def test_synthetic_keys_are_sequential_across_partitions(spark):
    records = normalize(spark.range(10_002, numPartitions=3).toDF("file_count"))
    assert collect_sorted_rows(
        records.filter("file_access_count IN (0, 2, 10001)"), "user_id", "activity_date"
    ) == [
        ("U0000", datetime(2025, 1, 1)),
        ("U0002", datetime(2025, 1, 1, 2)),
        ("U10001", datetime(2026, 2, 21, 17)),
    ]


@pytest.mark.parametrize(
    ("unit", "factor"), [("s", 1), ("ms", 10**3), ("us", 10**6), ("ns", 10**9)]
)
def test_numeric_dates_parse_as_epoch_timestamps(spark, unit, factor):
    df = create_small_dataframe(
        spark,
        [("ann", 1_741_487_400 * factor), ("bo", None)],
        "user string, timestamp bigint",
    )
    timestamps = collect_sorted_rows(
        normalize(df, LogFormat(epoch_unit=unit)), "activity_date"
    )
    assert timestamps == [(None,), (datetime(2025, 3, 9, 2, 30),)]


def test_numeric_strings_parse_as_timestamps_only_with_epoch_unit(spark):
    log = create_string_table(
        spark,
        "user,date",
        ["ann", "1741487400.5"],
        ["bo", DAY],
        ["cy", "9" * 40],
        ["di", "junk"],
    )
    timestamps = collect_sorted_rows(
        normalize(log, LogFormat(epoch_unit="s")).dropna(subset="activity_date"),
        "activity_date",
    )
    assert timestamps == [
        (datetime(2025, 1, 6),),
        (datetime(2025, 3, 9, 2, 30, 0, 500_000),),
    ]
    assert collect_sorted_rows(
        normalize(log).dropna(subset="activity_date"), "user_id"
    ) == [("bo",)]


def test_id_matching_null_marker_is_preserved(spark):
    events = standardize_log(
        create_string_table(spark, "id,user,date,pc", ["NA", "NA", DAY, "null"])
    )
    assert collect_sorted_rows(events, "id", "user_id", "device_used") == [
        ("NA", None, None)
    ]


def test_pruning_falls_back_to_first_twelve_columns(spark):
    unknown_columns = [f"c{index}" for index in range(15)]
    assert (
        prune_columns(create_string_table(spark, ",".join(unknown_columns))).columns
        == unknown_columns[:12]
    )
    assert prune_columns(
        create_string_table(spark, "id,Date,content,login_hour")
    ).columns == ["Date", "login_hour"]


def test_unparseable_counts_default_to_one_email_and_zero_files(spark):
    rows = [["ann", DAY, "9.9", value, value] for value in ("3", "x", None)]
    events = clean_events(
        standardize_log(
            create_string_table(spark, "user,date,hour,email_count,file_count", *rows)
        )
    )
    assert collect_sorted_rows(
        events, "login_hour", "email_sent_count", "file_access_count"
    ) == [(9, 1, 0), (9, 1, 0), (9, 3, 3)]


def test_attachment_fallback_applies_to_empty_but_not_missing_count_column(spark):
    log = create_string_table(
        spark,
        "user,date,attachments,file_count",
        ["ann", DAY, "2", ""],
        ["ann", DAY, None, "NA"],
    )
    count_columns = ("file_access_count", "email_sent_count")
    assert collect_sorted_rows(roll_up_log(log), *count_columns) == [(2, 0)]
    assert collect_sorted_rows(roll_up_log(log.drop("file_count")), *count_columns) == [
        (0, 0)
    ]
    assert collect_sorted_rows(
        roll_up_log(log.drop("file_count"), MAIL_LOG_FORMAT), *count_columns
    ) == [(2, 2)]


def test_median_hour_rounds_half_to_even_and_device_ties_break_alphabetically(spark):
    rows = [
        ["ann", DAY, "8", "vpn"],
        ["ann", DAY, "9", "laptop"],
        ["bo", DAY, "9", None],
        ["bo", DAY, "10", "vpn"],
    ]
    user_days = roll_up_log(create_string_table(spark, "user,date,hour,pc", *rows))
    assert collect_sorted_rows(
        user_days, "user_id", "activity_date", "login_hour", "device_used"
    ) == [
        ("ann", date(2025, 1, 6), 8, "laptop"),
        ("bo", date(2025, 1, 6), 10, "unknown"),
    ]


def test_merge_weights_partial_aggregates_equally(spark):
    early = create_string_table(
        spark, "user,date,hour", *[["ann", DAY, hour] for hour in "123"]
    )
    late = create_string_table(spark, "user,date,hour", ["ann", DAY, "20"])
    partials = [
        aggregate_partial_user_days(clean_events(standardize_log(log)))
        for log in (early, late)
    ]
    assert collect_sorted_rows(
        merge_user_days(*partials, count_as="parts"), "login_hour", "parts"
    ) == [(11, 2)]
    assert collect_sorted_rows(roll_up_log(early.union(late)), "login_hour") == [(2,)]


def test_rollup_handles_user_day_with_high_device_cardinality(spark):
    log = spark.range(60_000, numPartitions=6).selectExpr(
        "'shared' AS user",
        f"'{DAY}' AS date",
        "id % 24 AS hour",
        "concat('host', least(id, 59997)) AS pc",
    )
    assert collect_sorted_rows(roll_up_log(log), "login_hour", "device_used") == [
        (12, "host59997")
    ]


def test_log_without_usable_rows_raises(spark):
    with pytest.raises(NoUsableRowsError):
        roll_up_log(
            create_string_table(spark, "user,date", ["ann", "junk"], ["NA", DAY])
        )


def test_fails_fast_when_row_count_exceeds_synthetic_timestamp_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("oddhours.operators.normalize.MAX_INVENTED_TIMES", 10)
    with pytest.raises(ValueError, match="Add a date column"):
        normalize(spark.range(11))
