"""Prepare data for the three detection charts: score histogram, scatter plot and daily trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddhours.functions.draws import Draws
from oddhours.functions.literals import array_literal, double_literal, double_sql
from oddhours.operators.ordering import sample_rows
from oddhours.sources.tables import create_small_dataframe

HISTOGRAM_BINS = 35
SCATTER_POINTS = 15_000
SPIKE_QUANTILE = 0.90
_HISTOGRAM_SCHEMA = (
    "bin_no int, bin_low double, bin_high double, records bigint, threshold double"
)


def score_histogram(
    scored: DataFrame,
    threshold: float | None,
    bins: int = HISTOGRAM_BINS,
    score_range: tuple | None = None,
) -> DataFrame:
    """Count scores in equal-width bins over their range, keeping empty bins. The last bin includes its upper edge."""
    low, high = (
        score_range
        or scored.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    )
    if low is None:
        return create_small_dataframe(scored.sparkSession, [], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + step * ((high - low) / bins) for step in range(bins)] + [high]

    # Compare against the edges directly so that a score exactly on an edge falls in the bin starting there.
    count_exprs = ", ".join(
        f"count_if(anomaly_score >= {double_sql(edge)})" for edge in edges[:-1]
    )
    cumulative_counts = scored.agg(
        F.expr(f"array({count_exprs}, 0L)").alias("reaching")
    )
    bin_no = F.col("bin_no")
    edge_array = array_literal(edges, "array<double>")
    return cumulative_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        bin_no,
        F.get(edge_array, bin_no - 1).alias("bin_low"),
        F.get(edge_array, bin_no).alias("bin_high"),
        (F.get("reaching", bin_no - 1) - F.get("reaching", bin_no)).alias("records"),
        double_literal(threshold).alias("threshold"),
    )


def scatter_sample(
    predictions: DataFrame,
    rng: Draws,
    sample_size: int = SCATTER_POINTS,
    rows: int | None = None,
) -> DataFrame:
    """Sample records uniformly for a scatter plot of login hour against file access count."""
    point_class = (
        F.when(F.col("predicted_anomaly") == 1, "Anomaly")
        .otherwise("Normal")
        .alias("point_class")
    )
    return sample_rows(
        predictions.select(*rng.key, "login_hour", "file_access_count", point_class),
        sample_size,
        rng,
        rows,
    )


def daily_counts(predictions: DataFrame) -> DataFrame:
    """Count records and predicted anomalies for each calendar day with data. Supports streaming DataFrames."""
    return (
        predictions.filter(F.col("activity_date").isNotNull())
        .groupBy(F.col("activity_date").cast("date").alias("activity_day"))
        .agg(
            F.count("*").alias("records"),
            F.sum("predicted_anomaly").alias("anomaly_count"),
        )
    )


def daily_trend(predictions: DataFrame) -> DataFrame:
    """Count predicted anomalies per calendar day."""
    return daily_counts(predictions).drop("records")


def trend_spikes(trend: DataFrame) -> DataFrame:
    """Return the days with unusually high anomaly counts. The input is small, with at most one row per day."""
    cutoff = trend.agg(
        F.greatest(F.lit(1.0), F.percentile("anomaly_count", SPIKE_QUANTILE))
    ).scalar()
    return trend.withColumn("spike_cutoff", cutoff).filter(
        F.col("anomaly_count") >= F.col("spike_cutoff")
    )
