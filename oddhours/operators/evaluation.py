"""Evaluate detection results against labels where available, and by score distribution otherwise."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.literals import array_literal, double_literal
from oddhours.functions.ranges import find_range_bucket
from oddhours.functions.sums import alias_columns, stable_mean
from oddhours.operators.quantiles import compute_quantiles
from oddhours.operators.risk import MEDIUM_QUANTILE, judge, threshold_quantile
from oddhours.sources.tables import create_small_dataframe

# The (label, prediction) pair for each cell of the confusion matrix.
OUTCOMES = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}
SWEEP_PERCENTS = range(1, 31)
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def ensure_label_column(df: DataFrame) -> DataFrame:
    """Add an all-null ``anomaly_label`` column if it is missing."""
    return (
        df
        if "anomaly_label" in df.columns
        else df.withColumn("anomaly_label", F.lit(None).cast("int"))
    )


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions for the confusion matrix counts. Unlabelled records are excluded."""
    return {
        name: F.expr(
            f"count_if(anomaly_label = {label} AND predicted_anomaly = {prediction})"
        )
        for name, (label, prediction) in OUTCOMES.items()
    }


def metrics_from_counts() -> dict[str, Column]:
    """Derive accuracy and the anomalous class's precision, recall and F1 from :func:`outcome_counts`."""
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    accuracy = safe_ratio(tp + tn, tp + fp + fn + tn)
    return {"accuracy": accuracy} | _class_metrics(tp, fp, fn)


def totals(predictions: DataFrame) -> DataFrame:
    """Aggregate one row for the basic reports: record and anomaly counts, score range and confusion matrix."""
    return ensure_label_column(predictions).agg(
        F.count("*").alias("total_records"),
        F.count("anomaly_label").alias("labelled_records"),
        F.count_if(F.col("predicted_anomaly") == 1).alias("detected_anomalies"),
        F.min("anomaly_score").alias("min_anomaly_score"),
        F.max("anomaly_score").alias("max_anomaly_score"),
        *alias_columns(outcome_counts()),
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix counts and the metrics derived from them."""
    return metrics_from_totals(totals(predictions))


def metrics_from_totals(counts: DataFrame) -> DataFrame:
    """Compute :func:`classification_metrics` from precomputed :func:`totals`."""
    return counts.select(*OUTCOMES, *alias_columns(metrics_from_counts()))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return a five-row report: metrics for both classes, accuracy, and macro and support-weighted averages."""
    return report_from_totals(totals(predictions))


def report_from_totals(counts: DataFrame) -> DataFrame:
    """:func:`classification_report`, from the :func:`totals`."""
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    normal = _class_metrics(tn, fn, fp)
    anomaly = _class_metrics(tp, fp, fn)
    normal_support, anomaly_support = tn + fp, tp + fn
    total_support = normal_support + anomaly_support
    accuracy = {
        "precision": double_literal(None),
        "recall": double_literal(None),
        "f1_score": safe_ratio(tp + tn, total_support),
    }
    macro = {name: (normal[name] + anomaly[name]) / 2 for name in normal}
    weighted = {
        name: safe_ratio(
            normal[name] * normal_support + anomaly[name] * anomaly_support,
            total_support,
        )
        for name in normal
    }

    def build_row(title: str, metrics: dict[str, Column], support: Column) -> Column:
        return F.struct(
            F.lit(title).alias("report_row"),
            *alias_columns(metrics),
            support.alias("support"),
        )

    report_rows = F.array(
        build_row("Normal", normal, normal_support),
        build_row("Anomaly", anomaly, anomaly_support),
        build_row("accuracy", accuracy, total_support),
        build_row("macro avg", macro, total_support),
        build_row("weighted avg", weighted, total_support),
    )
    return counts.select(F.inline(report_rows))


def contamination_sweep(
    scored: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute the threshold, alert counts and metrics for each contamination percentage, using shared scans."""
    probabilities = [threshold_quantile(Fraction(percent, 100)) for percent in percents]
    *thresholds, medium_cutoff = compute_quantiles(
        scored, "anomaly_score", [*probabilities, MEDIUM_QUANTILE]
    )
    settings = array_literal(
        [
            {"contamination_percent": percent, "threshold": score}
            for percent, score in zip(percents, thresholds)
        ],
        "array<struct<contamination_percent: int, threshold: double>>",
    )
    # Scores between adjacent cutoffs are classified identically under every setting, so keep one score per bucket.
    edges = sorted({*thresholds, medium_cutoff} - {None})
    bucket_id = find_range_bucket(
        F.col("anomaly_score"), array_literal(edges, "array<double>"), len(edges)
    )
    buckets = ensure_label_column(scored).groupBy(bucket_id, "anomaly_label")
    buckets = buckets.agg(
        F.min("anomaly_score").alias("anomaly_score"), F.count("*").alias("records")
    )
    # Add a zero-count row so that every setting appears in the output, even for empty input.
    buckets = buckets.unionByName(
        create_small_dataframe(scored.sparkSession, [[0]], "records bigint"),
        allowMissingColumns=True,
    )
    trials = buckets.coalesce(1).select(
        "anomaly_score", "anomaly_label", "records", F.inline(settings)
    )
    conditions = {
        "flagged": "predicted_anomaly = 1",
        "high_records": "risk_level = 'High'",
        "medium_records": "risk_level = 'Medium'",
    } | {
        name: f"anomaly_label = {label} AND predicted_anomaly = {prediction}"
        for name, (label, prediction) in OUTCOMES.items()
    }
    counts = (
        judge(trials, F.col("threshold"), double_literal(medium_cutoff))
        .groupBy("contamination_percent", "threshold")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, records, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return counts.withColumns(metrics_from_counts()).drop("accuracy", *OUTCOMES)


def score_summary(predictions: DataFrame) -> DataFrame:
    """Return one row with the predicted anomaly count and exact summary statistics of the scores."""
    quartiles = compute_quantiles(
        predictions, "anomaly_score", list(_QUARTILES.values())
    )
    return predictions.agg(
        F.count_if(F.col("predicted_anomaly") == 1).alias("detected_anomalies"),
        F.count("anomaly_score").alias("score_count"),
        stable_mean("anomaly_score").alias("mean_anomaly_score"),
        F.stddev_samp("anomaly_score").alias("std_anomaly_score"),
        F.min("anomaly_score").alias("min_anomaly_score"),
        *[
            double_literal(value).alias(name)
            for name, value in zip(_QUARTILES, quartiles)
        ],
        F.max("anomaly_score").alias("max_anomaly_score"),
    )


def daily_score_summary(scored: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Summarize scores per day: exact count, mean and range, and quantiles within a relative ``rank_error``."""
    percentiles = _QUARTILES | {"p92": 0.92}
    daily_stats = (
        scored.filter(F.col("activity_date").isNotNull())
        .groupBy(F.col("activity_date").cast("date").alias("activity_day"))
        .agg(
            F.count("anomaly_score").alias("score_count"),
            stable_mean("anomaly_score").alias("mean_anomaly_score"),
            F.min("anomaly_score").alias("min_anomaly_score"),
            F.percentile_approx(
                "anomaly_score", list(percentiles.values()), math.ceil(1 / rank_error)
            ).alias("points"),
            F.max("anomaly_score").alias("max_anomaly_score"),
        )
    )
    estimates = [
        F.col("points")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return daily_stats.select(
        "activity_day",
        "score_count",
        "mean_anomaly_score",
        "min_anomaly_score",
        *estimates,
        "max_anomaly_score",
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1_score": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }
