"""End-to-end detection queries. The forests are randomised, so these queries have no SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.operators.evaluation import OUTCOMES, metrics_from_counts
from oddhours.operators.normalize import LogFormat
from oddhours.plans import experiments, jobs, per_upload
from oddhours.plans.detection import Settings, detect
from oddhours.plans.ingest import ingest_uploads
from oddhours.queries.inputs import (
    RECORD_KEY,
    read_all_feeds,
    resolve_output_dir,
    records,
)
from oddhours.schema import CANONICAL_COLUMNS, USER_DAY_KEY, PREDICTION_COLUMNS
from oddhours.sources.commits import publish
from oddhours.sources.tables import read_table


def run_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every activity record with its features, score, anomaly flag and risk tier."""
    return detect(read_table(spark, data_dir, "activity_records"), RECORD_KEY).scored


def evaluate_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row of metrics comparing predictions with labels, and publish the classification report."""
    detection = detect(read_table(spark, data_dir, "activity_records"), RECORD_KEY)
    detection.reports.publish(
        resolve_output_dir(spark, output), ["classification_report"]
    )
    counts = detection.reports.totals().select(
        "total_records",
        "labelled_records",
        (F.col("true_positives") + F.col("false_negatives")).alias(
            "labelled_anomalies"
        ),
        F.lit(detection.threshold).alias("threshold"),
        "detected_anomalies",
        *OUTCOMES,
    )
    return counts.withColumns(metrics_from_counts())


def detect_without_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return predictions from a model trained without labels, and publish its metrics against the labels."""
    detection = detect(
        read_table(spark, data_dir, "activity_records"),
        RECORD_KEY,
        Settings(use_labels=False),
    )
    detection.reports.publish(resolve_output_dir(spark, output), ["metrics"])
    return detection.scored.select("record_id", "anomaly_label", *PREDICTION_COLUMNS)


def detect_and_rank_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all users in the endpoint log, most anomalous first, and publish the top ten as CSV."""
    return jobs.rank_users(
        read_table(spark, data_dir, "endpoint_log"), resolve_output_dir(spark, output)
    )


def review_event_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the twenty highest-risk users in the endpoint log, and publish the remaining dashboard data."""
    return jobs.review_log(
        read_table(spark, data_dir, "endpoint_log"), resolve_output_dir(spark, output)
    )


def detect_logon_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect anomalous user-days in the logon log, which has no labels or activity counts."""
    log = read_table(spark, data_dir, "logon_log")
    scored = jobs.detect_log(
        log, resolve_output_dir(spark, output), reports=jobs.BRIEF_REPORTS
    ).scored
    return scored.select(
        *USER_DAY_KEY, "login_hour", "failed_login_attempts", *PREDICTION_COLUMNS
    )


def detect_unkeyed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in a log without user IDs or dates, treating each line as a separate user."""
    log = read_table(spark, data_dir, "unkeyed_log")
    log_format = LogFormat(line_order=["line_no"])
    scored = detect(log, ["line_no"], log_format=log_format).scored
    return scored.select(
        "line_no",
        "file_access_count",
        "email_sent_count",
        "device_used",
        *PREDICTION_COLUMNS,
    )


def detect_all_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return predictions for the merged user-days of the endpoint, logon and mail logs."""
    scored = jobs.detect_feeds(
        read_all_feeds(spark, data_dir), resolve_output_dir(spark, output)
    ).scored
    return scored.select(*CANONICAL_COLUMNS, *PREDICTION_COLUMNS)


def detect_each_upload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return predictions for the user-days of every uploaded file, scoring each file independently."""
    user_days = ingest_uploads(
        read_table(spark, data_dir, "csv_uploads"), resolve_output_dir(spark, output)
    )
    return per_upload.detect_each_upload(user_days)


def train_then_score_incoming(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on historical records, save it, and use it to score the incoming records."""
    output = resolve_output_dir(spark, output)
    jobs.train(
        read_table(spark, data_dir, "activity_records"),
        f"{output}/model",
        key=RECORD_KEY,
    )
    scored = jobs.score(
        read_table(spark, data_dir, "incoming_activity"), f"{output}/model", output
    )
    return scored.select(
        "record_id", "user_id", *PREDICTION_COLUMNS, "threshold", "medium_cutoff"
    )


def detect_holdout_period(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split_date: str = "2025-04-01",
) -> DataFrame:
    """Score records on or after ``split_date`` with a model trained only on earlier ones, and publish the metrics."""
    holdout = experiments.evaluate_temporal_holdout(
        records(spark, data_dir), RECORD_KEY, split_date
    )
    publish(holdout.metrics, f"{resolve_output_dir(spark, output)}/metrics")
    scored = holdout.scored.withColumns(holdout.model.cutoffs.columns())
    return scored.select(
        "record_id", "anomaly_label", "anomaly_score", "predicted_anomaly", "threshold"
    )


def flag_stability_across_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of five differently seeded forests flag each record, to separate stable alerts from noise."""
    return experiments.vote_across_seeds(records(spark, data_dir), RECORD_KEY)


def refit_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsupervised predictions after refitting without the flagged records until the flags converge."""
    scored = experiments.refit_until_stable(records(spark, data_dir), RECORD_KEY)
    return scored.select(
        "record_id", "anomaly_score", "predicted_anomaly", "previous_flag", "rounds"
    )
