"""Normalize logs with inconsistent column names and types to the canonical activity schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from oddhours.functions.cells import (
    to_binary_label,
    finite_or_null,
    named,
    parse_number,
    parse_time,
)
from oddhours.operators.ordering import add_row_numbers
from oddhours.schema import (
    ALIASES,
    MEASURES,
    MIDDAY,
    AUXILIARY_COLUMNS,
    UNKNOWN_DEVICE,
    FALLBACK_COLUMN_COUNT,
    RECOGNIZED_COLUMNS,
    USER_DAY_KEY,
)
from oddhours.sources.scratch import materialize

# Timestamp assigned to the first row of a log that has no date column.
SYNTHETIC_START_TIME = "2025-01-01 00:00:00"
# Approximate number of hourly synthetic timestamps that fit in the timestamp range.
MAX_INVENTED_TIMES = 2_500_000_000
# Supported Unix epoch units, mapped to the number of units per second.
EPOCH_UNITS = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}


@dataclass(frozen=True)
class LogFormat:
    """Parsing options that cannot be inferred from a log's column names.

    Attributes:
        time_formats: Spark datetime patterns to try after the ISO and month-first ones.
        epoch_unit: The unit of epoch timestamps: ``s``, ``ms``, ``us`` or ``ns``.
            If unset, numeric columns are read as nanoseconds and numeric strings are not parsed as epochs.
        line_order: The columns used to order the rows of a log that has no user or date column.
            By default, rows are numbered in read order.
        count_fallbacks: Default missing count columns to null rather than 0, so that each event counts
            as one email and its attachments as files. Required for email logs.
    """

    time_formats: Sequence[str] = ()
    epoch_unit: str | None = None
    line_order: Sequence[str] = ()
    count_fallbacks: bool = False


def prune_columns(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Prune the scan to recognized columns and those in ``also``, or to the first few columns if none match."""
    selected_columns = [
        name
        for name in df.columns
        if name.lower() in RECOGNIZED_COLUMNS or name in also
    ]
    return df.select(
        *map(named, selected_columns or df.columns[:FALLBACK_COLUMN_COUNT])
    )


def resolve_source_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map each canonical or auxiliary column to its source in ``columns``, if it has one.

    Prefers an exact match, then a case-insensitive match, then the first case-insensitive alias match.
    """
    by_lower_name = {name.lower(): name for name in columns}
    sources = {}
    for target in (*ALIASES, *AUXILIARY_COLUMNS):
        matches = [
            by_lower_name[candidate]
            for candidate in (target, *ALIASES.get(target, ()))
            if candidate in by_lower_name
        ]
        if matches:
            sources[target] = target if target in columns else matches[0]
    return sources


def resolve_aliases(df: DataFrame) -> DataFrame:
    """Rename columns to their canonical names. Lower-priority aliases are left unchanged."""
    renames = {
        source: target for target, source in resolve_source_columns(df.columns).items()
    }
    return df.toDF(*[renames.get(name, name) for name in df.columns])


def parse_activity_time(
    df: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Convert ``activity_date``, if present, to ``timestamp_ntz``. Invalid values become null."""
    if "activity_date" not in df.columns:
        return df
    timestamp = F.col("activity_date")
    data_type = df.schema["activity_date"].dataType
    if isinstance(data_type, StringType):
        epoch_fallback = (
            [_from_epoch(timestamp, log_format.epoch_unit)]
            if log_format.epoch_unit
            else []
        )
        timestamp = F.coalesce(
            parse_time(timestamp, log_format.time_formats), *epoch_fallback
        )
    elif isinstance(data_type, NumericType):
        timestamp = _from_epoch(timestamp, log_format.epoch_unit or "ns")
    return df.withColumn("activity_date", timestamp.cast("timestamp_ntz"))


def synthetic_key_exprs(row_number: Column) -> dict[str, Column]:
    """Build synthetic keys from a row number: a unique user ID and a timestamp one hour after the previous row's."""
    return {
        "user_id": F.format_string("U%04d", row_number),
        "activity_date": F.timestamp_add(
            "HOUR", row_number, F.lit(SYNTHETIC_START_TIME).cast("timestamp_ntz")
        ),
    }


def fill_missing_keys(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Generate any missing user or date column from row numbers."""
    missing_keys = [name for name in USER_DAY_KEY if name not in df.columns]
    if not missing_keys:
        return df
    if (
        "activity_date" in missing_keys
        and (row_count := df.count()) > MAX_INVENTED_TIMES
    ):
        raise ValueError(
            f"Times can be invented for {MAX_INVENTED_TIMES} lines, not for {row_count}. Add a date column."
        )
    if not order_by:
        df, order_by = materialize(
            df.withColumn("_read", F.monotonically_increasing_id())
        ), ["_read"]
    numbered_df = add_row_numbers(df, [named(name) for name in order_by], "_line")
    key_exprs = synthetic_key_exprs(F.col("_line"))
    return numbered_df.withColumns(
        {name: key_exprs[name] for name in missing_keys}
    ).drop("_read", "_line")


def column_defaults(count_fallbacks: bool = False) -> dict[str, Column]:
    """Return default expressions for missing columns. The input must have an ``activity_date`` column."""
    null_double = F.lit(None).cast("double")
    default_count = null_double if count_fallbacks else F.lit(0.0)
    return {
        "login_hour": F.coalesce(F.hour("activity_date").cast("double"), F.lit(MIDDAY)),
        "file_access_count": default_count,
        "email_sent_count": default_count,
        "device_used": F.lit(UNKNOWN_DEVICE),
        "session_duration_minutes": null_double,
        "failed_login_attempts": null_double,
    }


def fill_missing_columns(df: DataFrame, count_fallbacks: bool = False) -> DataFrame:
    """Add missing measure and device columns. Existing nulls are preserved, and no label column is added."""
    defaults = column_defaults(count_fallbacks)
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def standardize(df: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Resolve aliases, parse times and add missing columns. Measures keep their types; other columns pass through."""
    df = parse_activity_time(resolve_aliases(df), log_format)
    df = fill_missing_columns(
        fill_missing_keys(df, log_format.line_order), log_format.count_fallbacks
    )
    return df.withColumns(
        {name: F.col(name).cast("string") for name in ("user_id", "device_used")}
    )


def to_finite_double(df: DataFrame, name: str) -> Column:
    """Convert a column of any type to double, returning null for invalid or non-finite values or a missing column."""
    if name not in df.columns:
        return F.lit(None).cast("double")
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return parse_number(F.col(name))
    value = F.col(name).cast("double")
    return (
        finite_or_null(value)
        if isinstance(data_type, DoubleType | FloatType)
        else value
    )


def cast_measures(df: DataFrame) -> DataFrame:
    """Cast the five measures to finite doubles and the label, if present, to 0, 1 or null."""
    cast_exprs = {name: to_finite_double(df, name) for name in MEASURES}
    if "anomaly_label" in df.columns:
        cast_exprs["anomaly_label"] = to_binary_label(
            to_finite_double(df, "anomaly_label")
        )
    return df.withColumns(cast_exprs)


def normalize(df: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Convert an activity table to the canonical schema, with one record per input row."""
    return cast_measures(standardize(df, log_format))


def _from_epoch(epoch_value: Column, unit: str) -> Column:
    seconds = (epoch_value.try_cast("decimal(27, 6)") / EPOCH_UNITS[unit]).try_cast(
        "decimal(17, 6)"
    )
    return F.lit("1970-01-01").cast("timestamp_ntz") + seconds.cast("interval second")
