"""Ingest raw logs and uploaded files into user-day tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oddhours.errors import NoUsableRowsError, UnreadableFileError
from oddhours.operators.events import clean_events, require_non_empty, standardize_log
from oddhours.operators.joins import join_lookup
from oddhours.operators.normalize import (
    LogFormat,
    prune_columns,
    resolve_source_columns,
)
from oddhours.operators.rollup import (
    merge_user_days,
    aggregate_partial_user_days,
    aggregate_partial_user_days_per_file,
    round_hours,
    user_days,
)
from oddhours.operators.upload_records import (
    STATUS_OK,
    EMPTY,
    NO_KEY_COLUMNS,
    NO_USABLE_ROWS,
    UNREADABLE,
    add_rejection_reason,
    check_uploads,
    parse_upload_events,
)
from oddhours.schema import CANONICAL_COLUMNS, USER_DAY_KEY
from oddhours.session import run_concurrently
from oddhours.sources.commits import publish, read_published
from oddhours.sources.csv_files import escape_glob_path, read_csv_text
from oddhours.sources.tables import create_small_dataframe
from oddhours.sources.uploads import get_oversized_files

logger = logging.getLogger(__name__)

MAIL_LOG_FORMAT = LogFormat(count_fallbacks=True)

_INTAKE_METRICS = {
    "data_rows": "count(*)",
    "undated_rows": "count_if(activity_date IS NULL)",
    "userless_rows": "count_if(activity_date IS NOT NULL AND user_id IS NULL)",
}


def read_log(
    spark: SparkSession, path: str, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Read a log from CSV files with headers, pruning unused columns."""
    return prune_columns(read_csv_text(spark, path), also=log_format.line_order)


def roll_up_log(
    log: DataFrame,
    log_format: LogFormat = LogFormat(),
    observation: Observation | None = None,
) -> DataFrame:
    """Aggregate a raw event log into user-days. Raises if no event has both a user and a valid timestamp.

    The first action on the result populates ``observation`` with the input and dropped row counts.
    """
    events = standardize_log(log, log_format)
    require_non_empty(
        events.dropna(subset=list(USER_DAY_KEY)),
        "The log has no row with a user and a valid time.",
    )
    events = clean_events(events).select(*CANONICAL_COLUMNS)
    if observation is not None:
        events = events.observe(
            observation,
            *(
                F.expr(count_expr).alias(name)
                for name, count_expr in _INTAKE_METRICS.items()
            ),
        )
    return user_days(events)


def report_intake_metrics(spark: SparkSession, observation: Observation) -> DataFrame:
    """Return the counts from a completed :func:`roll_up_log` as one row, and log a warning if any rows were dropped."""
    total_count, missing_date_count, missing_user_count = counts = [
        observation.get[name] for name in _INTAKE_METRICS
    ]
    if missing_date_count or missing_user_count:
        logger.warning(
            "Of %d log rows, %d have no time in a known format and %d have no user. They were left out.",
            total_count,
            missing_date_count,
            missing_user_count,
        )
    return create_small_dataframe(
        spark, [counts], ", ".join(f"{name} bigint" for name in _INTAKE_METRICS)
    )


def publish_user_days(
    log: DataFrame, output: str, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Publish a log's user-days to ``<output>/user_days`` and its row counts to ``<output>/intake``."""
    observation = Observation()
    publish(roll_up_log(log, log_format, observation), f"{output}/user_days")
    publish(report_intake_metrics(log.sparkSession, observation), f"{output}/intake")
    return read_published(log.sparkSession, f"{output}/user_days")


def ingest_log(
    spark: SparkSession, path: str, output: str, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Run :func:`publish_user_days` on CSV files."""
    return publish_user_days(read_log(spark, path, log_format), output, log_format)


def merge_feeds(feeds: Sequence[tuple[DataFrame, LogFormat]]) -> DataFrame:
    """Aggregate each log using its own schema, then merge the user-days; ``feeds`` counts the contributing logs."""
    partial_days = [
        aggregate_partial_user_days(clean_events(standardize_log(log, log_format)))
        for log, log_format in feeds
    ]
    return merge_user_days(*partial_days, count_as="feeds").withColumn(
        "feeds", F.col("feeds").cast("int")
    )


def merge_deliveries(
    log: DataFrame, delivery_id: Column, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Aggregate each delivery of a log independently, then merge the partial user-days."""
    events = clean_events(
        standardize_log(log.withColumn("delivery", delivery_id), log_format),
        per="delivery",
    )
    return merge_user_days(
        aggregate_partial_user_days(events, ["delivery"]), count_as="deliveries"
    )


def validate_uploads(uploads: DataFrame, output: str) -> DataFrame:
    """Publish each file's validation status to ``<output>/checks`` and rejected files to ``<output>/quarantine``."""
    if oversized := get_oversized_files(uploads):
        raise ValueError(
            f"{min(oversized.values())} is not held as text, so only ingesting it can check it."
        )
    publish(check_uploads(uploads), f"{output}/checks")
    checks = read_published(uploads.sparkSession, f"{output}/checks")
    reasons = checks.filter(F.col("status") != STATUS_OK).select(
        "upload_id", F.col("status").alias("reason")
    )
    _write_quarantine(
        join_lookup(uploads, reasons, "upload_id").filter(F.col("reason").isNotNull()),
        output,
    )
    return checks


def ingest_uploads(uploads: DataFrame, output: str) -> DataFrame:
    """Publish per-file user-days to ``<output>/user_days``; files that produce none go to ``<output>/quarantine``."""
    rollup = UploadRollup(uploads)
    publish(round_hours(rollup.partial_days), f"{output}/user_days")
    user_days = read_published(uploads.sparkSession, f"{output}/user_days")
    _write_quarantine(rollup.unused(user_days), output)
    return user_days


def with_file_names(df: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add each upload's ``file_name`` by joining on ``upload_id``."""
    joined = join_lookup(df, uploads.select("upload_id", "file_name"), "upload_id")
    return joined.select("upload_id", "file_name", *df.drop("upload_id").columns)


class UploadRollup:
    """Aggregates each uploaded file into partial user-days, exposed as ``partial_days``.

    Files stored as text are parsed in a single scan. Oversized files are read in splits like a regular log,
    with identical results. With ``require_keys``, a file missing a user or date column produces no rows.
    """

    def __init__(self, uploads: DataFrame, require_keys: bool = False):
        self._uploads = uploads
        self._require_keys = require_keys
        self._refusals: list[tuple[int, str]] = []
        self.partial_days = aggregate_partial_user_days_per_file(
            parse_upload_events(uploads, require_keys)
        )
        read_tasks = [
            partial(self._read_in_splits, *file)
            for file in get_oversized_files(uploads).items()
        ]
        for user_days in run_concurrently(uploads.sparkSession, *read_tasks):
            if user_days is not None:
                self.partial_days = self.partial_days.unionByName(user_days)

    def unused(self, user_days: DataFrame) -> DataFrame:
        """Return the files with no rows in the stored ``user_days``, each with its rejection ``reason``."""
        rejected_uploads = join_lookup(
            self._uploads,
            user_days.select("upload_id").distinct(),
            "upload_id",
            "left_anti",
        )
        rejected_uploads = add_rejection_reason(rejected_uploads, self._require_keys)
        if not self._refusals:
            return rejected_uploads
        oversized_reasons = create_small_dataframe(
            user_days.sparkSession, self._refusals, "upload_id bigint, refusal string"
        )
        reason = F.coalesce("refusal", "reason")
        return (
            join_lookup(rejected_uploads, oversized_reasons, "upload_id")
            .withColumn("reason", reason)
            .drop("refusal")
        )

    def _read_in_splits(self, upload_id: int, path: str) -> DataFrame | None:
        try:
            log = read_log(self._uploads.sparkSession, escape_glob_path(path))
        except (UnreadableFileError, NoUsableRowsError) as exc:
            self._refusals.append(
                (
                    upload_id,
                    UNREADABLE if isinstance(exc, UnreadableFileError) else EMPTY,
                )
            )
            return None
        if self._require_keys and not set(USER_DAY_KEY) <= set(
            resolve_source_columns(log.columns)
        ):
            self._refusals.append((upload_id, NO_KEY_COLUMNS))
            return None
        self._refusals.append((upload_id, NO_USABLE_ROWS))
        user_days = aggregate_partial_user_days(clean_events(standardize_log(log)))
        return user_days.withColumn("upload_id", F.lit(upload_id).cast("bigint"))


def _write_quarantine(rejected_uploads: DataFrame, output: str) -> None:
    """Quarantine rejected files in full so that they can be fixed and resubmitted."""
    quarantine_dir = publish(rejected_uploads, f"{output}/quarantine")
    if count := read_published(
        rejected_uploads.sparkSession, f"{output}/quarantine"
    ).count():
        logger.warning(
            "%d uploaded files have no usable row; they are listed in %s.",
            count,
            quarantine_dir,
        )
