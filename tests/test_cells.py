"""Tests for parsing individual cell values. The malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oddhours.functions.cells import (
    to_binary_label,
    parse_number,
    parse_time,
    unless_missing,
)
from oddhours.operators.events import is_failed_login
from oddhours.sources.tables import create_small_dataframe


@pytest.fixture
def assert_reads(spark):
    def check(parse, expected):
        cells_df = create_small_dataframe(
            spark, [[text] for text in expected], "text string"
        )
        actual = (
            cells_df.withColumn("value", parse(F.col("text"))).toArrow().to_pydict()
        )
        assert dict(zip(actual["text"], actual["value"])) == expected

    return check


def test_null_markers_require_exact_match(assert_reads):
    assert_reads(
        unless_missing,
        {"": None, "NA": None, "#N/A N/A": None, " NA": " NA", "na": "na", " ": " "},
    )


def test_parse_number_accepts_only_finite_decimals(assert_reads):
    valid = {
        "08": 8,
        "+4": 4,
        " 2.5 ": 2.5,
        "1e1": 10,
        "-.5": -0.5,
        "5.": 5,
        "1E-2": 0.01,
    }
    invalid = [
        "1,200",
        "7:30",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
    ]
    invalid += ["\t3", "3\n", ".", "+", "", None]
    assert_reads(parse_number, valid | dict.fromkeys(invalid))


def test_parse_time_accepts_mixed_formats(assert_reads):
    valid = {
        "2025-01-04": datetime(2025, 1, 4),
        " 2025-01-04 07:00:00 ": datetime(2025, 1, 4, 7),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "01/02/2010 07:11:45": datetime(2010, 1, 2, 7, 11, 45),
        "3/4/2025": datetime(2025, 3, 4),
        "2/29/2024 9:05:00": datetime(2024, 2, 29, 9, 5),
    }
    invalid = [
        "2/29/2025",
        "2025-02-30",
        "2025-01-04 24:00:00",
        "2025-01-04 07:00",
        "2025-1-4",
    ]
    invalid += ["2025", "junk", "", None]
    assert_reads(parse_time, valid | dict.fromkeys(invalid))


def test_parse_time_falls_back_to_extra_formats(assert_reads):
    expected = {
        "31.01.2025": datetime(2025, 1, 31),
        "2025-02-01": datetime(2025, 2, 1),
        "32.01.2025": None,
    }
    assert_reads(lambda text: parse_time(text, ["dd.MM.yyyy"]), expected)


def test_parse_time_preserves_time_in_session_dst_gap(assert_reads):
    assert_reads(
        lambda text: parse_time(text, ["dd.MM.yyyy HH:mm"]),
        {"09.03.2025 02:30": datetime(2025, 3, 9, 2, 30)},
    )


def test_binary_label_accepts_only_zero_or_one(assert_reads):
    labels = {
        "0": 0,
        "-0": 0,
        "1": 1,
        "1.0": 1,
        "2": None,
        "0.5": None,
        "yes": None,
        None: None,
    }
    assert_reads(lambda text: to_binary_label(parse_number(text)), labels)


def test_failed_login_requires_exact_case_insensitive_match(assert_reads):
    assert_reads(
        is_failed_login,
        {
            "FAILED": 1,
            "failed": 1,
            "Failed ": 0,
            "failed\n": 0,
            "failed login": 0,
            None: 0,
        },
    )
