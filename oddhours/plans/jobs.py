"""End-to-end jobs, called by the CLI, that read input, run detection and publish the results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.operators.normalize import LogFormat, normalize
from oddhours.operators.users import (
    SUSPICIOUS_USER_LIMIT,
    rank_all_users,
    aggregate_user_totals,
)
from oddhours.plans.detection import (
    Detection,
    Settings,
    detect,
    detect_user_days,
    fit_model,
    prepare_keyed_records,
)
from oddhours.plans.ingest import merge_feeds, read_log
from oddhours.plans.model import Model
from oddhours.plans.reporting import CHARTS, EXPORTS, to_single_sorted_partition
from oddhours.schema import RISK_LEVELS
from oddhours.session import run_concurrently
from oddhours.sources.commits import publish, read_published
from oddhours.sources.csv_files import read_csv
from oddhours.sources.scratch import drop_materialized, materialize

# Reports published by each job type. The slowest are listed first so that they start first.
ACTIVITY_REPORTS = (
    "feature_importance",
    *EXPORTS,
    "metrics",
    "classification_report",
    *CHARTS,
    "key_findings",
)
LOG_REPORTS = ("feature_importance", *EXPORTS, "metrics")
BRIEF_REPORTS = (*EXPORTS, "metrics")
DASHBOARD_REPORTS = (
    "risk_insights",
    "scored_records",
    "overview_kpis",
    "metrics",
    *CHARTS,
)


def detect_activity(
    df: DataFrame,
    output: str,
    settings: Settings = Settings(),
    *,
    key: Sequence[str] = (),
    log_format: LogFormat = LogFormat(),
) -> Detection:
    """Score every row of an activity table without aggregation, and publish all reports under ``output``."""
    detection = detect(df, key, settings, log_format=log_format)
    detection.reports.publish(output, ACTIVITY_REPORTS)
    return detection


def detect_csv(
    spark: SparkSession,
    path: str,
    output: str,
    settings: Settings = Settings(),
    *,
    key: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    log_format: LogFormat = LogFormat(),
) -> Detection:
    """Run :func:`detect_activity` on CSV files with headers, materializing them so that they are parsed only once.

    Columns outside the canonical schema pass through as strings, unless ``types`` specifies their types.
    """
    df = materialize(read_csv(spark, path, types or {}))
    detection = detect_activity(df, output, settings, key=key, log_format=log_format)
    drop_materialized(df)
    return detection


def detect_log(
    log: DataFrame,
    output: str,
    settings: Settings = Settings(),
    *,
    log_format: LogFormat = LogFormat(),
    reports: Sequence[str] = LOG_REPORTS,
) -> Detection:
    """Aggregate a raw log into user-days, score them and publish ``reports`` and intake metrics under ``output``."""
    detection = detect(log, settings=settings, rollup=True, log_format=log_format)
    run_concurrently(
        log.sparkSession,
        lambda: detection.reports.publish(output, reports),
        lambda: publish(detection.intake, f"{output}/intake"),
    )
    return detection


def detect_log_csv(
    spark: SparkSession,
    path: str,
    output: str,
    settings: Settings = Settings(),
    *,
    log_format: LogFormat = LogFormat(),
) -> Detection:
    """Run :func:`detect_log` on CSV files, pruning unused columns."""
    return detect_log(
        read_log(spark, path, log_format), output, settings, log_format=log_format
    )


def detect_feeds(
    feeds: Sequence[tuple[DataFrame, LogFormat]],
    output: str,
    settings: Settings = Settings(),
) -> Detection:
    """Run detection on the merged user-days of several logs."""
    detection = detect_user_days(merge_feeds(feeds), settings)
    detection.reports.publish(output, BRIEF_REPORTS)
    return detection


def rank_users(
    df: DataFrame,
    output: str,
    settings: Settings = Settings(),
    *,
    rollup: bool = True,
    key: Sequence[str] = (),
    list_length: int = SUSPICIOUS_USER_LIMIT,
    log_format: LogFormat = LogFormat(),
) -> DataFrame:
    """Rank all users by anomalous behaviour, and publish the top ``list_length`` as a single CSV file."""
    scored = detect(df, key, settings, rollup=rollup, log_format=log_format).scored
    ranking = rank_all_users(aggregate_user_totals(scored))
    top_users = (
        ranking.filter(F.col("user_rank") <= list_length)
        .orderBy("user_rank")
        .limit(list_length)
    )
    publish(
        to_single_sorted_partition(top_users), f"{output}/top_suspicious_users", "csv"
    )
    return ranking


def review_log(
    log: DataFrame,
    output: str,
    settings: Settings = Settings(),
    *,
    tiers: Sequence[str] = RISK_LEVELS,
    flagged_only: bool = True,
    high_only: bool = False,
    log_format: LogFormat = LogFormat(),
) -> DataFrame:
    """Publish the review dashboard's reports and return its top-risk users.

    The filters apply only to the user list. KPIs, insights, charts and the export cover every user-day.
    """
    reports = detect(log, settings=settings, rollup=True, log_format=log_format).reports
    run_concurrently(
        log.sparkSession,
        lambda: reports.publish(output, DASHBOARD_REPORTS),
        lambda: publish(
            reports.top_risk_users(tiers, flagged_only, high_only),
            f"{output}/top_risk_users",
        ),
    )
    return read_published(log.sparkSession, f"{output}/top_risk_users")


def train(
    df: DataFrame,
    model_path: str,
    settings: Settings = Settings(),
    *,
    key: Sequence[str] = (),
    log_format: LogFormat = LogFormat(),
) -> Model:
    """Fit a model on historical activity records and save it to ``model_path``."""
    model = fit_model(*prepare_keyed_records(df, key, log_format), settings)
    model.save(model_path)
    return model


def score(
    df: DataFrame, model_path: str, output: str, *, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Score new activity records from a stored model alone, and publish them as ``<output>/scored_records``."""
    model = Model.load(df.sparkSession, model_path)
    publish(model.score(normalize(df, log_format)), f"{output}/scored_records")
    return read_published(df.sparkSession, f"{output}/scored_records")
