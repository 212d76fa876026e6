"""Streaming normalisation and validation of sign-in events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddhours.operators.events import flag_failed_logins, standardize_log
from oddhours.operators.features import device_or_unknown
from oddhours.streaming.running import start_parquet_sink

STATUS_OK = "ok"


def validate_logons(
    log_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Clean sign-in events and add a ``status`` column: ``undated``, ``no_user`` or ``ok``."""
    status = F.when(F.col("activity_date").isNull(), "undated").when(
        F.col("user_id").isNull(), "no_user"
    )
    return flag_failed_logins(standardize_log(log_df)).select(
        *passthrough_columns,
        "user_id",
        "activity_date",
        F.hour("activity_date").alias("login_hour"),
        device_or_unknown().alias("device_used"),
        "failed_login_attempts",
        status.otherwise(STATUS_OK).alias("status"),
    )


def clean_logons(
    log_df: DataFrame,
    output: str,
    passthrough_columns: Sequence[str] = (),
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append valid events to ``<output>/clean`` and invalid events to ``<output>/quarantine``."""
    events = validate_logons(log_df, passthrough_columns)
    return [
        start_parquet_sink(
            events.filter(F.col("status") == STATUS_OK), f"{output}/clean", interval
        ),
        start_parquet_sink(
            events.filter(F.col("status") != STATUS_OK),
            f"{output}/quarantine",
            interval,
        ),
    ]
