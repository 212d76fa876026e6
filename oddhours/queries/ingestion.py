"""Queries that read, normalise and roll up logs and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.functions.cells import parse_time
from oddhours.operators import events, normalize, rollup, upload_records
from oddhours.plans import ingest
from oddhours.plans.incremental import UserDayStore, split_into_monthly_loads
from oddhours.queries.inputs import read_all_feeds, resolve_output_dir
from oddhours.schema import CANONICAL_COLUMNS, USER_DAY_KEY
from oddhours.sources.commits import publish, read_published
from oddhours.sources.tables import read_table
from oddhours.sources.uploads import extract_relevant_cells


def scan_log_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields used by detection from every uploaded file, regardless of its header."""
    return extract_relevant_cells(read_table(spark, data_dir, "csv_uploads"))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each canonical column to its source column in each uploaded file."""
    return upload_records.resolve_upload_columns(
        read_table(spark, data_dir, "csv_uploads")
    )


def normalize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded files into one table with the canonical schema."""
    return upload_records.parse_upload_records(
        read_table(spark, data_dir, "csv_uploads")
    )


def validate_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each uploaded file's status and row counts, and quarantine rejected files with the reason."""
    return ingest.validate_uploads(
        read_table(spark, data_dir, "csv_uploads"), resolve_output_dir(spark, output)
    )


def ingest_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each uploaded file to user-days independently, then store and return the result."""
    return ingest.ingest_uploads(
        read_table(spark, data_dir, "csv_uploads"), resolve_output_dir(spark, output)
    )


def parse_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logon's raw time string and its parsed timestamp, which is null if parsing fails."""
    log = read_table(spark, data_dir, "logon_log")
    return log.select(
        "logon_id", "event_date", parse_time(F.col("event_date")).alias("activity_date")
    )


def fill_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate user IDs and dates from line order for a log that has neither, so that it can be scored."""
    log_format = normalize.LogFormat(line_order=["line_no"])
    normalized = normalize.normalize(
        read_table(spark, data_dir, "unkeyed_log"), log_format
    )
    return normalized.select(
        "line_no",
        *USER_DAY_KEY,
        "login_hour",
        "file_access_count",
        "email_sent_count",
        "device_used",
    )


def fill_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the logon log to the canonical schema, filling missing columns with defaults."""
    standardized = events.standardize_log(read_table(spark, data_dir, "logon_log"))
    return standardized.select(
        "logon_id", *[name for name in CANONICAL_COLUMNS if name != "anomaly_label"]
    )


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoint events with a valid date, raising an error if there are none."""
    return _read_dated_endpoint_events(spark, data_dir).select(
        "event_id", *USER_DAY_KEY
    )


def coerce_event_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated endpoint events with their string values coerced to clean numeric measures."""
    cleaned_events = events.clean_events(_read_dated_endpoint_events(spark, data_dir))
    return cleaned_events.select(
        "event_id",
        *[name for name in CANONICAL_COLUMNS if name != "failed_login_attempts"],
    )


def flag_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all endpoint events, flagging those whose ``activity`` indicates a failed login."""
    flagged = events.flag_failed_logins(read_table(spark, data_dir, "endpoint_log"))
    return flagged.select("event_id", "activity", "failed_login_attempts")


def dominant_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent login device."""
    return rollup.get_most_frequent_device(
        events.standardize_log(read_table(spark, data_dir, "logon_log"))
    )


def rollup_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the activity records to one row per user and day."""
    return rollup.user_days(
        events.clean_events(
            normalize.standardize(read_table(spark, data_dir, "activity_records"))
        )
    )


def merge_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the endpoint, logon and mail logs into one user-day table, then publish and return it."""
    path = f"{resolve_output_dir(spark, output)}/user_days"
    publish(ingest.merge_feeds(read_all_feeds(spark, data_dir)), path)
    return read_published(spark, path)


def merge_delivery_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the endpoint log's user-days by merging the rollups of its daily deliveries."""
    return ingest.merge_deliveries(
        read_table(spark, data_dir, "endpoint_log"), F.col("received_at").cast("date")
    )


def upsert_user_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the logon log into a user-day table month by month, replaying the last month to simulate a retry."""
    store = UserDayStore(spark, resolve_output_dir(spark, output))
    monthly_loads = list(
        split_into_monthly_loads(read_table(spark, data_dir, "logon_log")).items()
    )
    for month, log in monthly_loads + monthly_loads[-1:]:
        store.add_log(log, month)
    detail_columns = (
        "login_hour",
        "device_used",
        "failed_login_attempts",
        "event_count",
    )
    return store.read().select(
        *USER_DAY_KEY, *detail_columns, F.col("last_load").cast("date")
    )


def _read_dated_endpoint_events(spark: SparkSession, data_dir: str) -> DataFrame:
    dated_events = events.drop_undated(
        events.standardize_log(read_table(spark, data_dir, "endpoint_log"))
    )
    return events.require_non_empty(
        dated_events, "The log has no row with a valid time."
    )
