"""Reporting queries that derive anomaly flags, risk tiers, rankings, metrics and chart data from historical scores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.functions.draws import Draws
from oddhours.operators import charts, evaluation, importance, risk, summaries, users
from oddhours.operators.features import add_time_features, engineer_features
from oddhours.operators.risk import Cutoffs
from oddhours.plans.model import FeatureTable
from oddhours.plans.reporting import CHARTS, Reports, to_single_sorted_partition
from oddhours.queries.inputs import (
    RECORD_KEY,
    resolve_output_dir,
    records,
    read_records_with_source_types,
)
from oddhours.schema import USER_DAY_KEY, PREDICTION_COLUMNS
from oddhours.session import run_concurrently
from oddhours.sources.commits import publish, read_published
from oddhours.sources.scratch import materialize

ARCHIVE_REPORTS = (
    "feature_importance",
    "rank_scored_rows",
    "top_suspicious_users",
    "user_risk_table",
    "classification_report",
    *CHARTS,
    "overview_kpis",
)


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose score exceeds the threshold derived from the contamination rate."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return classified_df.select(
        "record_id", "anomaly_score", "threshold", "predicted_anomaly"
    )


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's risk tier and the cutoffs used to assign it."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return classified_df.select(
        "record_id", "anomaly_score", "threshold", "medium_cutoff", "risk_level"
    )


def approx_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign anomaly flags and risk tiers using approximate cutoffs computed in a single pass."""
    scored_df = read_records_with_source_types(spark, data_dir, "scored_history")
    cutoffs = Cutoffs.approximate(scored_df)
    return (
        cutoffs.apply(scored_df)
        .select("record_id", *PREDICTION_COLUMNS)
        .withColumns(cutoffs.columns())
    )


def rank_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all records by descending anomaly score to build a review queue."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    ranked_df = risk.rank_records(
        classified_df.select("record_id", *USER_DAY_KEY, *PREDICTION_COLUMNS),
        RECORD_KEY,
    )
    return ranked_df.select(
        "record_id", "score_rank", *USER_DAY_KEY, *PREDICTION_COLUMNS
    )


def filter_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the results of two analyst filters: flagged records only, and all High and Medium risk records."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    default_df = risk.filter_records(classified_df).withColumn(
        "filter_name", F.lit("default")
    )
    high_and_medium_df = risk.filter_records(
        classified_df, ["High", "Medium"], flagged_only=False
    )
    combined_df = default_df.unionByName(
        high_and_medium_df.withColumn("filter_name", F.lit("high_and_medium"))
    )
    return combined_df.select(
        "filter_name", "record_id", "user_id", *PREDICTION_COLUMNS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 of the predictions on labelled records."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return evaluation.classification_metrics(classified_df)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return evaluation.classification_report(classified_df)


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold, alert volume and metrics for contamination rates from 1% to 30%."""
    return evaluation.contamination_sweep(
        read_records_with_source_types(spark, data_dir, "scored_history")
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the anomaly count and score distribution, for runs without labels."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return evaluation.score_summary(classified_df)


def approx_daily_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily score distribution to monitor drift against a fixed threshold."""
    return evaluation.daily_score_summary(
        read_records_with_source_types(spark, data_dir, "scored_history")
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores in 35 equal-width bins and include the threshold for plotting as a reference line."""
    classified_df, cutoffs = _load_classified_history(spark, data_dir)
    return charts.score_histogram(classified_df, cutoffs.threshold)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 15,000 records for the scatter plot of login hour against file access count."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return charts.scatter_sample(classified_df, Draws(RECORD_KEY))


def daily_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged records per day."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return charts.daily_trend(classified_df)


def trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with an unusually high number of flagged records."""
    return charts.trend_spikes(materialize(daily_anomaly_trend(spark, data_dir)))


def top_suspicious_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten users with the most flagged records and publish them as a single CSV file."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    top_users_df = materialize(
        users.get_top_suspicious_users(users.aggregate_user_totals(classified_df))
    )
    publish(
        to_single_sorted_partition(top_users_df),
        f"{resolve_output_dir(spark, output)}/top_suspicious_users",
        "csv",
    )
    return top_users_df


def write_top_users_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ten most suspicious users to CSV and read the result back."""
    output = resolve_output_dir(spark, output)
    top_suspicious_users(spark, data_dir, output)
    return read_published(spark, f"{output}/top_suspicious_users")


def user_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a risk tier based on their maximum anomaly score."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return users.user_risk_table(classified_df)


def top_risk_users(
    spark: SparkSession, data_dir: str, high_only: bool = False
) -> DataFrame:
    """Return the top twenty users by maximum anomaly score, computing ranks and tiers from flagged records only."""
    classified_df, _ = _load_classified_history(spark, data_dir)
    return users.get_top_risk_users(
        risk.filter_records(classified_df), high_only=high_only
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by absolute Spearman correlation with the anomaly score."""
    return importance.feature_importance(_build_history_features(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features most strongly correlated with the anomaly score."""
    return importance.select_top_features(feature_importance(spark, data_dir))


def approx_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the feature importance ranking without sorting the data."""
    return importance.approx_feature_importance(
        _build_history_features(spark, data_dir)
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs as a single row."""
    classified_df, cutoffs = _load_classified_history(spark, data_dir)
    return summaries.compute_overview_kpis(
        classified_df,
        cutoffs.threshold,
        users.get_top_suspicious_users(users.aggregate_user_totals(classified_df)),
    )


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of anomalies, their off-hours percentage, the top feature and the highest-risk user."""
    return _build_reports(spark, data_dir).key_findings()


def risk_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of users with a High risk record, the off-hours percentage of anomalies and the top feature."""
    return _build_reports(spark, data_dir).risk_insights()


def write_scored_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all records with features and predictions to CSV by descending score, and read the result back."""
    output = resolve_output_dir(spark, output)
    scored_df = records(spark, data_dir, "scored_history")
    features_df, cutoffs = run_concurrently(
        spark, lambda: engineer_features(scored_df), lambda: Cutoffs.exact(scored_df)
    )
    Reports(cutoffs.apply(features_df), cutoffs, RECORD_KEY).publish(
        output, ["scored_records"]
    )
    return read_published(spark, f"{output}/scored_records")


def publish_score_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Publish the ten reports in ``ARCHIVE_REPORTS`` and return the persisted row count of each."""
    output = resolve_output_dir(spark, output)
    _build_reports(spark, data_dir).publish(output, ARCHIVE_REPORTS, run)
    row_count_dfs = [
        read_published(spark, f"{output}/{name}").agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name in ARCHIVE_REPORTS
    ]
    return reduce(DataFrame.unionByName, row_count_dfs)


def _load_classified_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Cutoffs]:
    """Return the classified historical records and their cutoffs, for reports that do not need baselines."""
    scored_df = read_records_with_source_types(spark, data_dir, "scored_history")
    cutoffs = Cutoffs.exact(scored_df)
    return (
        cutoffs.apply(add_time_features(scored_df)).withColumns(cutoffs.columns()),
        cutoffs,
    )


def _build_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureTable.build(
        records(spark, data_dir, "scored_history"), use_labels=False
    ).rows


def _build_reports(spark: SparkSession, data_dir: str) -> Reports:
    features_df, (_, cutoffs) = run_concurrently(
        spark,
        lambda: _build_history_features(spark, data_dir),
        lambda: _load_classified_history(spark, data_dir),
    )
    return Reports(cutoffs.apply(features_df), cutoffs, RECORD_KEY)
