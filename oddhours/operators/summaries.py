"""Single-row summaries of a detection run, for dashboards and notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.literals import double_literal
from oddhours.functions.sums import alias_columns, stable_mean
from oddhours.operators.evaluation import (
    metrics_from_counts,
    outcome_counts,
    safe_ratio,
    ensure_label_column,
)

# Fallback values for when there is no top feature or user to report.
NOT_AVAILABLE = "N/A"
FALLBACK_INDICATOR = "Behavioral Activity Volume"


def compute_overview_kpis(
    predictions_df: DataFrame, threshold: float | None, top_users_df: DataFrame
) -> DataFrame:
    """Compute the overview KPIs, with evaluation metrics if any record is labelled and score statistics otherwise."""
    totals_df = ensure_label_column(predictions_df).agg(
        F.count("*").alias("total_records"),
        F.count_if(_is_flagged()).alias("total_anomalies"),
        (F.count("anomaly_label") > 0).alias("has_labels"),
        stable_mean("anomaly_score").alias("mean_anomaly_score"),
        F.max("anomaly_score").alias("max_anomaly_score"),
        *alias_columns(outcome_counts()),
    )
    has_labels = F.col("has_labels")
    return totals_df.select(
        "total_records",
        "total_anomalies",
        safe_ratio(100 * F.col("total_anomalies"), F.col("total_records")).alias(
            "anomaly_percent"
        ),
        double_literal(threshold).alias("threshold"),
        top_users_df.agg(F.count("*")).scalar().alias("top_users_count"),
        *[
            F.when(has_labels, metric).alias(name)
            for name, metric in metrics_from_counts().items()
        ],
        *[
            F.when(~has_labels, F.col(name)).alias(name)
            for name in ("mean_anomaly_score", "max_anomaly_score")
        ],
    )


def key_findings(
    predictions_df: DataFrame, importance_df: DataFrame, top_users_df: DataFrame
) -> DataFrame:
    """Return the anomaly count, off-hours percentage of anomalies, most important feature and highest-risk user."""
    totals_df = predictions_df.agg(
        F.count_if(_is_flagged()).alias("anomaly_count"), _off_hours_percent()
    )
    return totals_df.withColumns(
        {
            "strongest_feature": F.coalesce(
                _top_ranked_value(importance_df, "feature_rank", "feature"),
                F.lit(NOT_AVAILABLE),
            ),
            "riskiest_user": F.coalesce(
                _top_ranked_value(top_users_df, "user_rank", "user_id"),
                F.lit(NOT_AVAILABLE),
            ),
        }
    )


def risk_insights(predictions_df: DataFrame, importance_df: DataFrame) -> DataFrame:
    """Return the count of users with a High risk record, off-hours percentage of anomalies and top feature's display name."""
    high_risk_df = predictions_df.filter(F.col("risk_level") == "High")
    totals_df = high_risk_df.agg(
        F.count_distinct("user_id").alias("high_risk_users"), _off_hours_percent()
    )
    display_name = F.initcap(
        F.translate(
            _top_ranked_value(importance_df, "feature_rank", "feature"), "_", " "
        )
    )
    return totals_df.withColumn(
        "top_feature", F.coalesce(display_name, F.lit(FALLBACK_INDICATOR))
    )


def _is_flagged() -> Column:
    return F.col("predicted_anomaly") == 1


def _off_hours_percent() -> Column:
    off_hours_count = F.count_if(_is_flagged() & (F.col("off_hours_activity") == 1))
    return safe_ratio(100 * off_hours_count, F.count_if(_is_flagged())).alias(
        "off_hours_percent"
    )


def _top_ranked_value(ranked_df: DataFrame, rank_col: str, value_col: str) -> Column:
    return ranked_df.filter(F.col(rank_col) == 1).select(value_col).scalar()
