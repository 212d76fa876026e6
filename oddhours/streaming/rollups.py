"""Streaming updates to user-day aggregates and user baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oddhours.operators.normalize import LogFormat, normalize
from oddhours.plans.incremental import BaselineStore, UserDayStore
from oddhours.plans.ingest import UploadRollup
from oddhours.session import run_concurrently
from oddhours.sources.growing_tables import AppendTable
from oddhours.sources.scratch import materialize
from oddhours.streaming.running import for_each_batch


def maintain_user_days(
    log_df: DataFrame,
    output: str,
    log_format: LogFormat = LogFormat(),
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of raw events into the :class:`UserDayStore` at ``output``."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        UserDayStore(batch_df.sparkSession, output).add_log(
            batch_df, load_id, log_format
        )

    return for_each_batch(log_df, process_batch, output, interval)


def merge_uploads(
    uploads: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate each incoming file separately and merge its user-days into the :class:`UserDayStore` at ``output``.

    Synthetic user IDs and dates are not comparable across files, so files missing either column are
    quarantined, as are files with no valid rows.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        rollup = UploadRollup(batch_df, require_keys=True)
        user_days = materialize(rollup.partial_days)
        run_concurrently(
            spark,
            lambda: UserDayStore(spark, output).add_user_days(user_days, load_id),
            lambda: get_upload_quarantine_table(spark, output).write(
                rollup.unused(user_days), load_id
            ),
        )

    return for_each_batch(uploads, process_batch, output, interval)


def get_upload_quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of files quarantined by :func:`merge_uploads`, each with its ``reason``."""
    return AppendTable(spark, f"{output}/quarantine")


def maintain_baselines(
    records: DataFrame,
    output: str,
    history: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Backfill ``history`` once, then ingest incoming records into the :class:`BaselineStore` at ``output``."""
    if history is not None:
        BaselineStore(history.sparkSession, output).add(normalize(history), "history")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        BaselineStore(batch_df.sparkSession, output).add(normalize(batch_df), load_id)

    return for_each_batch(records, process_batch, output, interval)
