"""Rank users by their scored records. Records with a null ``user_id`` are excluded from per-user aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.literals import double_literal
from oddhours.functions.sums import stable_mean, stable_sum
from oddhours.operators.ordering import add_row_numbers, select_top_rows
from oddhours.operators.quantiles import compute_quantiles
from oddhours.operators.risk import MEDIUM_QUANTILE, risk_level

# Row limits for the two user rankings, and the record score quantile at which a user becomes High risk.
SUSPICIOUS_USER_LIMIT = 10
REVIEW_USER_LIMIT = 20
HIGH_RISK_USER_QUANTILE = 0.90


def aggregate_user_totals(predictions_df: DataFrame) -> DataFrame:
    """Aggregate anomaly counts, scores and activity per user. Also supports streaming DataFrames."""
    return (
        predictions_df.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("predicted_anomaly").alias("anomaly_events"),
            stable_mean("anomaly_score").alias("avg_anomaly_score"),
            F.max("anomaly_score").alias("max_anomaly_score"),
            stable_sum("file_access_count").alias("total_file_access"),
            stable_sum("email_sent_count").alias("total_emails_sent"),
            F.sum("off_hours_activity").alias("off_hours_activity_count"),
        )
    )


def get_top_suspicious_users(
    totals_df: DataFrame, limit: int = SUSPICIOUS_USER_LIMIT
) -> DataFrame:
    """Return the top users from :func:`aggregate_user_totals` by anomaly count, then max score, then mean score."""
    return _reorder_rank_columns(
        select_top_rows(totals_df, _user_rank_order(), limit, "user_rank", "bigint")
    )


def rank_all_users(totals_df: DataFrame) -> DataFrame:
    """Rank all users in the same order as :func:`get_top_suspicious_users`."""
    return _reorder_rank_columns(
        add_row_numbers(totals_df, _user_rank_order(), "user_rank", start=1)
    )


def user_risk_table(predictions_df: DataFrame) -> DataFrame:
    """Assign each user a risk level by comparing their max score with the score quantiles of all input records."""
    high_cutoff, medium_cutoff = compute_quantiles(
        predictions_df, "anomaly_score", [HIGH_RISK_USER_QUANTILE, MEDIUM_QUANTILE]
    )
    max_score = F.max("anomaly_score")
    return (
        predictions_df.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            max_score.alias("anomaly_score"),
            risk_level(
                max_score, double_literal(high_cutoff), double_literal(medium_cutoff)
            ).alias("risk_level"),
            F.sum("predicted_anomaly").alias("anomaly_events"),
            F.sum("off_hours_activity").alias("off_hours_activity_count"),
        )
    )


def get_top_risk_users(
    predictions_df: DataFrame, limit: int = REVIEW_USER_LIMIT, high_only: bool = False
) -> DataFrame:
    """Return the top users by max score. ``high_only`` filters after the limit, so fewer users may be returned."""
    top_users_df = select_top_rows(
        user_risk_table(predictions_df),
        [F.desc("anomaly_score"), "user_id"],
        limit,
        "user_rank",
        "bigint",
    )
    return (
        top_users_df.filter(F.col("risk_level") == "High")
        if high_only
        else top_users_df
    )


def _user_rank_order() -> list[Column]:
    return [
        F.desc("anomaly_events"),
        F.desc("max_anomaly_score"),
        F.desc("avg_anomaly_score"),
        F.asc("user_id"),
    ]


def _reorder_rank_columns(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.select(
        "user_id", "user_rank", *ranked_df.drop("user_id", "user_rank").columns
    )
