"""Clean log events before they are rolled up."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.errors import NoUsableRowsError
from oddhours.functions.cells import to_binary_label, unless_missing
from oddhours.operators.joins import join_lookup
from oddhours.operators.normalize import LogFormat, to_finite_double, standardize
from oddhours.schema import MEASURES, UNKNOWN_DEVICE
from oddhours.sources.scratch import materialize

# Columns where missing-value tokens need explicit handling. Elsewhere they just fail to parse as numbers or timestamps.
_MISSING_TOKEN_COLUMNS = ("user_id", "device_used", "file_access_count")


def standardize_log(log: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Standardize a log and replace missing-value tokens with nulls."""
    events = standardize(log, log_format)
    string_columns = [
        name
        for name, data_type in events.dtypes
        if name in _MISSING_TOKEN_COLUMNS and data_type == "string"
    ]
    return events.withColumns(
        {name: unless_missing(F.col(name)) for name in string_columns}
    )


def require_non_empty(df: DataFrame, error_message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`NoUsableRowsError` if it is empty."""
    if not _has_rows(df):
        raise NoUsableRowsError(error_message)
    return df


def drop_undated(events: DataFrame) -> DataFrame:
    """Drop events with a null ``activity_date``."""
    return events.filter(F.col("activity_date").isNotNull())


def is_failed_login(activity: Column) -> Column:
    """Return 1 if the activity equals ``failed`` (case-insensitive), otherwise 0."""
    return F.when(activity.rlike(r"(?i)\Afailed\z"), 1).otherwise(0)


def flag_failed_logins(events: DataFrame) -> DataFrame:
    """Derive ``failed_login_attempts`` from the ``activity`` column if present, overwriting any existing values."""
    if "activity" not in events.columns:
        return events
    return events.withColumn(
        "failed_login_attempts", is_failed_login(F.col("activity"))
    )


def filter_events_with_file_counts(events: DataFrame) -> DataFrame:
    """Return dated events with a non-null file count, even if it is not numeric."""
    return drop_undated(events.filter(F.col("file_access_count").isNotNull()))


def count_attachments_as_files(events: DataFrame, per: str | None = None) -> DataFrame:
    """Fall back to the attachment count when the file count is null for every dated event.

    The check runs per group if ``per`` is set. Otherwise it covers the whole log and stops at the first non-null count.
    """
    if "attachments" not in events.columns:
        return events
    attachments = to_finite_double(events, "attachments")
    if per is None:
        return (
            events
            if _has_rows(filter_events_with_file_counts(events))
            else events.withColumn("file_access_count", attachments)
        )
    groups_with_counts = materialize(
        filter_events_with_file_counts(events)
        .select(per, F.lit(True).alias("_counted"))
        .distinct()
    )
    file_count = F.when(
        F.col("_counted"), to_finite_double(events, "file_access_count")
    ).otherwise(attachments)
    return (
        join_lookup(events, groups_with_counts, per)
        .withColumn("file_access_count", file_count)
        .drop("_counted")
    )


def coerce_measures(events: DataFrame) -> DataFrame:
    """Cast the measures of standardized events to numbers and fill in defaults.

    Missing or invalid counts default to one email and zero files. The login hour is truncated to a whole
    number, and falls back to the hour of the event timestamp if missing or invalid.
    """
    parsed = events.withColumns(
        {name: to_finite_double(events, name) for name in (*MEASURES, "anomaly_label")}
    )
    hour = F.col("login_hour")
    return parsed.withColumns(
        {
            "login_hour": F.coalesce(
                hour - hour % 1, F.hour("activity_date").cast("double")
            ),
            "file_access_count": F.coalesce("file_access_count", F.lit(0.0)),
            "email_sent_count": F.coalesce("email_sent_count", F.lit(1.0)),
            "device_used": F.coalesce("device_used", F.lit(UNKNOWN_DEVICE)),
            "anomaly_label": to_binary_label(F.col("anomaly_label")),
        }
    )


def clean_events(events: DataFrame, per: str | None = None) -> DataFrame:
    """Prepare standardized events for the rollup. ``per`` is a grouping column that identifies independent logs."""
    return coerce_measures(flag_failed_logins(count_attachments_as_files(events, per)))


def _has_rows(df: DataFrame) -> bool:
    """Check for rows, scanning past the first partition only if needed. ``isEmpty`` would run a task per partition."""
    return bool(df.select(F.lit(1)).take(1))
