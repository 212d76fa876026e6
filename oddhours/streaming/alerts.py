"""Streaming anomaly scoring, with sinks for alerts, the daily trend and the top suspicious users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddhours.functions.literals import double_literal
from oddhours.operators.charts import daily_counts
from oddhours.operators.features import add_time_features
from oddhours.operators.forest import Forest
from oddhours.operators.normalize import LogFormat, normalize
from oddhours.operators.risk import Cutoffs
from oddhours.operators.users import (
    SUSPICIOUS_USER_LIMIT,
    get_top_suspicious_users,
    aggregate_user_totals,
)
from oddhours.plans.model import Model
from oddhours.plans.saved_forest import add_raw_score
from oddhours.sources.commits import CommitLog, publish, read_published
from oddhours.sources.growing_tables import AppendTable, UpsertTable
from oddhours.sources.scratch import materialize
from oddhours.streaming.running import start_parquet_sink, for_each_batch


def start_scoring_stream(
    records: DataFrame,
    model: Model,
    output: str,
    log_format: LogFormat = LogFormat(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming record, with its features and model prediction, to :func:`get_scored_records_table`."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        get_scored_records_table(batch_df.sparkSession, output).write(
            model.score(normalize(batch_df, log_format)), load_id
        )

    return for_each_batch(records, process_batch, output, interval)


def get_scored_records_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table written by :func:`start_scoring_stream`."""
    return AppendTable(spark, f"{output}/scored_records")


def score_with_cutoffs(
    records: DataFrame, forest: Forest, cutoffs: Cutoffs
) -> DataFrame:
    """Score activity records with a forest over the numeric features and apply precomputed cutoffs."""
    scored_df = add_raw_score(add_time_features(normalize(records)), forest)
    return cutoffs.apply(scored_df).withColumn(
        "threshold", double_literal(cutoffs.threshold)
    )


def write_alerts(
    scored_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append every flagged record to ``<output>/alerts``, exactly once."""
    return start_parquet_sink(
        scored_df.filter(F.col("predicted_anomaly") == 1), f"{output}/alerts", interval
    )


def get_daily_trend_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table written by :func:`maintain_daily_trend`."""
    return UpsertTable(spark, f"{output}/daily_trend", ["activity_day"])


def maintain_daily_trend(
    scored_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily counts after each micro-batch. Late records update the counts for their event date."""

    def process_batch(updated_days: DataFrame, _: str) -> None:
        # Spark only commits its state if the batch is consumed, so replays are written again. The upsert is idempotent.
        get_daily_trend_table(updated_days.sparkSession, output).write(
            updated_days.repartition(1)
        )

    return for_each_batch(daily_counts(scored_df), process_batch, output, interval)


def maintain_top_users(
    scored_df: DataFrame,
    output: str,
    limit: int = SUSPICIOUS_USER_LIMIT,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the most suspicious users so far to ``<output>/top_users`` after each micro-batch.

    A user's anomaly count and maximum score never decrease, so a user ranked below the last top user on
    those two metrics cannot enter the list without a new record. Each batch therefore only compares its
    updated users with the candidates stored in ``contenders``: users tied with or above the last top user.
    """
    candidates_path = f"{output}/contenders"

    def process_batch(batch_df: DataFrame, _: str) -> None:
        spark = batch_df.sparkSession
        users = updated_users = materialize(batch_df)
        if CommitLog(spark, candidates_path).find():
            unchanged_users = read_published(spark, candidates_path).join(
                updated_users.hint("merge"), "user_id", "left_anti"
            )
            users = updated_users.unionByName(unchanged_users)
        publish(get_top_suspicious_users(users, limit), f"{output}/top_users")

        rank_key = F.struct("anomaly_events", "max_anomaly_score")
        rank_cutoff = (
            read_published(spark, f"{output}/top_users").agg(F.min(rank_key)).scalar()
        )
        publish(users.filter(rank_key >= rank_cutoff), candidates_path)

    return for_each_batch(
        aggregate_user_totals(scored_df), process_batch, output, interval
    )
