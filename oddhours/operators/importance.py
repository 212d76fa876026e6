"""Feature importance based on Spearman's rank correlation with the anomaly score.

Each feature and the score are ranked over the records where that feature is non-null, with ties assigned
their average rank. Ranks are centred and doubled, as (rows below) - (rows above), which makes them
integers with mean 0, so a correlation needs only three sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddhours.functions.literals import array_literal
from oddhours.functions.ranges import is_single_value_bucket, find_range_bucket
from oddhours.operators.ordering import select_top_rows
from oddhours.operators.quantiles import QuantileSketch, build_quantile_sketches
from oddhours.schema import NUMERIC_FEATURES
from oddhours.session import run_concurrently
from oddhours.sources.tables import create_small_dataframe

TOP_FEATURE_COUNT = 8
_SCORE_COLUMN = "anomaly_score"
_BUCKETS_PER_CORE = 4
_MAX_BUCKETS = 8000
_APPROX_STEPS = 500
_EXACT_SCHEMA = "feature string, correlation double, variance double"
_APPROX_SCHEMA = "feature string, value_count bigint, correlation double"


def feature_importance(scored_df: DataFrame) -> DataFrame:
    """Rank features by their exact absolute correlation with the score. Expects a materialized input.

    A feature is omitted if it is constant, or if the score is constant wherever the feature is non-null.
    """
    correlations_df = _compute_exact_correlations(scored_df).withColumn(
        "abs_correlation", F.abs("correlation")
    )
    # Round so that floating-point error in large sums does not break ties between features with identical rankings.
    order_by = [F.round("abs_correlation", 13).desc(), F.desc("variance"), "feature"]
    ranked_df = select_top_rows(
        correlations_df, order_by, len(NUMERIC_FEATURES), "feature_rank", "int"
    )
    in_report = (F.col("feature_rank") <= TOP_FEATURE_COUNT).alias("in_report")
    return ranked_df.select(
        "feature",
        "feature_rank",
        "correlation",
        "abs_correlation",
        "variance",
        in_report,
    )


def select_top_features(importance_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`feature_importance` that are included in the report, ordered by rank."""
    return importance_df.filter("in_report").drop("in_report").orderBy("feature_rank")


def approx_feature_importance(scored_df: DataFrame) -> DataFrame:
    """Estimate the correlations to within about 0.01, in two scans and without shuffling records.

    Ranks are approximated from a quantile sketch of each column. A mostly null feature gets a separate
    score sketch, since its non-null records may cover only a narrow range of scores.
    """
    score_sketch, feature_sketches = _sketch_non_constant_columns(
        scored_df, _APPROX_STEPS
    )
    sparse_features = [
        name
        for name, sketch in feature_sketches.items()
        if 2 * sketch.count < score_sketch.count
    ]
    sparse_score_sketches = (
        build_quantile_sketches(
            scored_df,
            [f"nvl2({name}, {_SCORE_COLUMN}, NULL)" for name in sparse_features],
            _APPROX_STEPS,
        )
        if sparse_features
        else []
    )
    score_grids = {_SCORE_COLUMN: score_sketch.grid} | {
        name: sketch.grid
        for name, sketch in zip(sparse_features, sparse_score_sketches)
    }
    feature_grids = {name: sketch.grid for name, sketch in feature_sketches.items()}
    moments = ("rows", "x", "y", "xx", "yy", "xy")

    def sum_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def estimate_ranks(grid: Sequence[float], values: np.ndarray) -> np.ndarray:
            return (
                np.searchsorted(grid, values, "left")
                + np.searchsorted(grid, values, "right")
                - len(grid)
            )

        sums = np.zeros((len(feature_grids), len(moments)), np.int64)
        for batch in batches:
            scores = batch[_SCORE_COLUMN].to_numpy(zero_copy_only=False)
            score_ranks = {
                name: estimate_ranks(grid, scores) for name, grid in score_grids.items()
            }
            for index, (name, grid) in enumerate(feature_grids.items()):
                values = batch[name].to_numpy(zero_copy_only=False)
                not_null = ~np.isnan(values)
                x = estimate_ranks(grid, values[not_null])
                y = score_ranks.get(name, score_ranks[_SCORE_COLUMN])[not_null]
                sums[index] += (len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y)
        yield pa.record_batch(
            {"feature": list(feature_grids)} | dict(zip(moments, sums.T))
        )

    correlations_df = create_small_dataframe(scored_df.sparkSession, [], _APPROX_SCHEMA)
    if feature_sketches:
        n, x, y, xx, yy, xy = (
            F.sum(F.col(name).cast("decimal(19, 0)")) for name in moments
        )
        stddev_product = F.sqrt(
            (n * xx - x * x).cast("double") * (n * yy - y * y).cast("double")
        )
        correlations_df = (
            _select_as_doubles(scored_df, [_SCORE_COLUMN, *feature_sketches])
            .mapInArrow(
                sum_ranks,
                "feature string, " + ", ".join(f"{name} bigint" for name in moments),
            )
            .groupBy("feature")
            .agg(
                n.cast("bigint").alias("value_count"),
                _correlation((n * xy - x * y).cast("double"), stddev_product),
            )
            .dropna(subset=["correlation"])
        )
    return select_top_rows(
        correlations_df,
        [F.abs("correlation").desc(), "feature"],
        len(NUMERIC_FEATURES),
        "feature_rank",
        "int",
    )


def _sketch_non_constant_columns(
    scored_df: DataFrame, steps: int
) -> tuple[QuantileSketch, dict[str, QuantileSketch]]:
    """Sketch the score and the non-constant features. No features are returned if the score is constant."""
    features = [name for name in NUMERIC_FEATURES if name in scored_df.columns]
    score_sketch, *sketches = build_quantile_sketches(
        scored_df, [_SCORE_COLUMN, *features], steps
    )
    return score_sketch, {
        name: sketch
        for name, sketch in zip(features, sketches)
        if sketch.varies and score_sketch.varies
    }


def _select_as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*[f"double({name}) AS {name}" for name in columns])


def _correlation(covariance: Column, stddev_product: Column) -> Column:
    clamped = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(covariance, stddev_product))
    )
    return F.when(stddev_product > 0, clamped).alias("correlation")


def _compute_exact_correlations(scored_df: DataFrame) -> DataFrame:
    """Compute exact correlations, ranking within quantile buckets so that no task ranks a whole column."""
    spark = scored_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = min(
        max(
            _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism,
            shuffle_partitions,
        ),
        _MAX_BUCKETS,
    )
    score_sketch, feature_sketches = _sketch_non_constant_columns(scored_df, steps)
    if not feature_sketches:
        return create_small_dataframe(spark, [], _EXACT_SCHEMA)
    numeric_df = _select_as_doubles(scored_df, [_SCORE_COLUMN, *feature_sketches])

    # Features without nulls share a single ranking of the score.
    subset_by_feature = {
        name: _SCORE_COLUMN if sketch.count == score_sketch.count else name
        for name, sketch in feature_sketches.items()
    }
    ranked_df, variances = run_concurrently(
        spark,
        lambda: _add_score_ranks(
            numeric_df,
            sorted(set(score_sketch.grid)),
            sorted(set(subset_by_feature.values())),
        ),
        lambda: numeric_df.selectExpr(
            *[f"var_samp({name})" for name in feature_sketches]
        ).first(),
    )
    stack_args = ", ".join(
        f"{index}, {name}, rank_among_{subset_by_feature[name]}"
        for index, name in enumerate(feature_sketches)
    )
    value_stats_df = (
        ranked_df.selectExpr(
            f"stack({len(feature_sketches)}, {stack_args}) AS (place, value, score_rank)"
        )
        .filter("value IS NOT NULL")
        .groupBy("place", "value")
        .agg(
            F.count("*").alias("rows"),
            F.sum("score_rank").alias("y"),
            F.expr("sum(score_rank * score_rank) AS yy"),
        )
    )
    sums_df = _sum_rank_products(
        value_stats_df,
        [sorted(set(sketch.grid)) for sketch in feature_sketches.values()],
    )
    return sums_df.select(
        F.get(array_literal(feature_sketches, "array<string>"), "place").alias(
            "feature"
        ),
        _correlation(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy"))),
        F.get(array_literal(variances, "array<double>"), "place").alias("variance"),
    ).dropna(subset=["correlation"])


def _add_score_ranks(
    df: DataFrame, edges: Sequence[float], subset_columns: Sequence[str]
) -> DataFrame:
    """Add ``rank_among_<column>``: the score's centred rank among records where that column is non-null.

    Each rank is the bucket's overall rank plus the record's rank within the bucket. Records in a
    single-value bucket need only the bucket rank, so the most frequent scores are never shuffled.
    """
    bucketed_df = df.withColumn(
        "slice",
        find_range_bucket(
            F.col(_SCORE_COLUMN), array_literal(edges, "array<double>"), len(edges)
        ),
    )
    bucket_sizes = np.zeros((2 * len(edges) + 1, len(subset_columns)), np.int64)
    for bucket_id, *counts in (
        bucketed_df.groupBy("slice")
        .agg(*[F.count(name) for name in subset_columns])
        .collect()
    ):
        bucket_sizes[bucket_id] = counts
    bucket_ranks = (
        2 * bucket_sizes.cumsum(axis=0) - bucket_sizes - bucket_sizes.sum(axis=0)
    )

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.get(array_literal(values.tolist(), "array<double>"), "slice")

    score_window = Window.partitionBy("slice").orderBy(_SCORE_COLUMN)
    cumulative_window = score_window.rangeBetween(Window.unboundedPreceding, 0)
    ties_window = score_window.rangeBetween(0, 0)
    bucket_rank_exprs, row_rank_exprs = {}, {}
    for index, name in enumerate(subset_columns):
        rank_column = f"rank_among_{name}"
        local_rank = 2 * F.count(name).over(cumulative_window) - F.count(name).over(
            ties_window
        )
        bucket_rank_exprs[rank_column] = lookup_by_bucket(bucket_ranks[:, index])
        row_rank_exprs[rank_column] = (
            lookup_by_bucket((bucket_ranks - bucket_sizes)[:, index]) + local_rank
        )
    is_tied = is_single_value_bucket(F.col("slice"))
    return (
        bucketed_df.filter(is_tied)
        .withColumns(bucket_rank_exprs)
        .unionByName(bucketed_df.filter(~is_tied).withColumns(row_rank_exprs))
    )


def _sum_rank_products(
    value_stats_df: DataFrame, edges: Sequence[Sequence[float]]
) -> DataFrame:
    """Sum x*x, y*y and x*y over each feature's records, where x is the feature rank and y is the score rank.

    As with the score, x is the bucket rank plus the rank within the bucket. The latter has mean 0 in every
    bucket, so the two parts are summed separately, which avoids joining the bucket ranks back.
    """

    def aggregate_rank_sums(
        df: DataFrame, group_columns: Sequence[str], order_by: str
    ) -> DataFrame:
        window = Window.partitionBy(*group_columns).orderBy(order_by)
        cumulative_count = F.sum("rows").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        total_count = F.sum("rows").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        sum_terms = {
            "rows": "rows",
            "y": "y",
            "yy": "yy",
            "xx": "xx + rows * x * x",
            "xy": "xy + x * y",
        }
        ranked_df = df.withColumn(
            "x", (2 * cumulative_count - F.col("rows") - total_count).cast("double")
        )
        return ranked_df.groupBy(*group_columns).agg(
            *[F.expr(f"sum({term})").alias(name) for name, term in sum_terms.items()]
        )

    feature_edges = F.get(array_literal(edges, "array<array<double>>"), "place")
    bucket_id = find_range_bucket(F.col("value"), feature_edges, max(map(len, edges)))
    bucketed_df = value_stats_df.withColumns(
        {"slice": bucket_id, "xx": F.lit(0.0), "xy": F.lit(0.0)}
    )
    return aggregate_rank_sums(
        aggregate_rank_sums(bucketed_df, ["place", "slice"], "value"),
        ["place"],
        "slice",
    )
