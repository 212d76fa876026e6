"""Input tables for the built-in queries.

==================  ===========================================================================
activity_records    Labelled activity records in the canonical schema, keyed by ``record_id``
incoming_activity   Newer, unlabelled records with a ``received_at`` timestamp
scored_history      Archived records with an ``anomaly_score`` from a previous model
endpoint_log        Workstation events with aliased column names and string values
logon_log           Login events without counts or labels
email_log           One row per message sent
unkeyed_log         An export without user IDs or dates, ordered by ``line_no``
csv_uploads         One uploaded CSV file per row
saved_forest        An Isolation Forest trained on the five measures, one row per tree
==================  ===========================================================================
"""

from pyspark.sql import DataFrame, SparkSession

from oddhours.functions.cells import to_binary_label
from oddhours.operators.forest import Forest
from oddhours.operators.normalize import LogFormat, normalize, to_finite_double
from oddhours.plans.ingest import MAIL_LOG_FORMAT
from oddhours.sources.scratch import new_unique_dir
from oddhours.sources.tables import read_table

RECORD_KEY = ("record_id",)


def records(
    spark: SparkSession, data_dir: str, table_name: str = "activity_records"
) -> DataFrame:
    """Read and normalize a table of activity records, casting its measures to double."""
    return normalize(read_table(spark, data_dir, table_name))


def read_records_with_source_types(
    spark: SparkSession, data_dir: str, table_name: str = "activity_records"
) -> DataFrame:
    """Read activity records with their source types, only nulling non-finite durations and invalid labels."""
    source_df = read_table(spark, data_dir, table_name)
    return source_df.withColumns(
        {
            "session_duration_minutes": to_finite_double(
                source_df, "session_duration_minutes"
            ),
            "anomaly_label": to_binary_label(
                to_finite_double(source_df, "anomaly_label")
            ),
        }
    )


def read_all_feeds(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, LogFormat]]:
    """Read the endpoint, logon and email logs, pairing each with its log format."""
    formats = {
        "endpoint_log": LogFormat(),
        "logon_log": LogFormat(),
        "email_log": MAIL_LOG_FORMAT,
    }
    return [
        (read_table(spark, data_dir, name), log_format)
        for name, log_format in formats.items()
    ]


def saved_forest(spark: SparkSession, data_dir: str) -> Forest:
    return Forest.from_tree_table(read_table(spark, data_dir, "saved_forest"))


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if provided, otherwise a new unique directory path."""
    return output or new_unique_dir(spark, "output")
