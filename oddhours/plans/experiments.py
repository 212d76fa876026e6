"""Robustness experiments: temporal holdout and stability across seeds, forest sizes and training sets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.cells import named
from oddhours.functions.literals import double_literal
from oddhours.operators.evaluation import classification_metrics
from oddhours.operators.events import require_non_empty
from oddhours.operators.forest import Forest, assemble_measure_vector
from oddhours.operators.quantiles import compute_distributions
from oddhours.operators.risk import DEFAULT_CONTAMINATION, threshold_quantile
from oddhours.plans.detection import Settings, calibrate, fit_and_score, fit_model
from oddhours.plans.model import FeatureTable, Model
from oddhours.schema import MEASURES
from oddhours.session import run_concurrently
from oddhours.sources.scratch import drop_materialized, materialize
from oddhours.sources.tables import ensure_min_partitions


@dataclass(frozen=True)
class HoldoutResult:
    """A model fitted on the training period, with its predictions and metrics for the holdout period."""

    model: Model
    scored: DataFrame
    metrics: DataFrame


def jaccard_similarity(flagged: Column, previously_flagged: Column) -> Column:
    """Return an aggregate expression for the Jaccard similarity of two flag columns, or 1 if no row is flagged."""
    intersection = F.count_if(flagged & previously_flagged)
    union = F.count_if(flagged | previously_flagged)
    return F.coalesce(F.try_divide(intersection, union), F.lit(1.0))


def evaluate_temporal_holdout(
    records: DataFrame,
    key: Sequence[str],
    split_time: str,
    settings: Settings = Settings(),
) -> HoldoutResult:
    """Fit the whole pipeline on records before ``split_time`` and evaluate it on records at or after that time."""
    is_training = F.col("activity_date") < F.lit(split_time).cast("timestamp_ntz")
    training_records = require_non_empty(
        records.filter(is_training), f"No record precedes {split_time}."
    )
    model = fit_model(training_records, key, settings)
    scored = materialize(model.score(records.filter(~is_training)))
    return HoldoutResult(model, scored, classification_metrics(scored))


def vote_across_seeds(
    records: DataFrame,
    key: Sequence[str],
    seeds: int = 5,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run detection with consecutive seeds and return each record's flag count and min, mean and max score.

    Features and preprocessing do not depend on the seed, and all forests score the data in a single pass.
    """
    features = FeatureTable.build(records, settings.use_labels)
    vector = features.fit_vectorizer().vector
    forest_configs = [
        replace(settings.forest, seed=settings.forest.seed + i) for i in range(seeds)
    ]
    fit_tasks = [
        partial(Forest.fit, features.training, vector, key, config)
        for config in forest_configs
    ]
    score_exprs = {
        f"_isolation_{i}": forest.isolation_score(F.col("_vector"))
        for i, forest in enumerate(run_concurrently(records.sparkSession, *fit_tasks))
    }
    output_columns = [
        *key,
        *(["anomaly_label"] if "anomaly_label" in records.columns else []),
    ]
    materialized = materialize(
        features.rows.withColumn("_vector", vector)
        .withColumns(score_exprs)
        .select(*output_columns, *score_exprs)
    )

    calibrations = calibrate(
        materialized, list(score_exprs), features.is_training, settings.contamination
    )
    scores = [
        F.col(name) - offset for name, (offset, _) in zip(score_exprs, calibrations)
    ]
    votes = [
        (score > cutoffs.threshold).cast("int")
        for score, (_, cutoffs) in zip(scores, calibrations)
    ]
    min_score = F.array_min(F.array(*scores))
    max_score = F.array_max(F.array(*scores))
    return materialized.select(
        *output_columns,
        reduce(add, votes).alias("flag_votes"),
        min_score.alias("min_score"),
        (
            min_score + reduce(add, [score - min_score for score in scores]) / seeds
        ).alias("mean_score"),
        max_score.alias("max_score"),
    )


def grow_until_stable(
    records: DataFrame,
    forest: Forest,
    trees_per_step: int = 25,
    enough_overlap: float = 0.98,
    contamination: float = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """Score the measures with an increasing number of the forest's trees until the flagged set converges.

    The score for the first k trees comes from a running mean, so one forest traversal covers every tree count.
    """
    tree_counts = [
        *range(trees_per_step, forest.tree_count, trees_per_step),
        forest.tree_count,
    ]
    score_columns = [f"with_{tree_count}_trees" for tree_count in tree_counts]
    path_lengths = ensure_min_partitions(records.select(*MEASURES)).select(
        forest.mean_path_lengths(assemble_measure_vector(), tree_counts).alias("paths")
    )
    scores = materialize(
        path_lengths.select(
            *[
                forest.score_of(F.get("paths", step)).alias(name)
                for step, name in enumerate(score_columns)
            ]
        )
    )
    high_quantile = threshold_quantile(contamination)
    thresholds = [
        double_literal(dist.quantile(high_quantile))
        for dist in compute_distributions(scores, score_columns, [high_quantile])
    ]
    flags = [
        F.col(name) > threshold for name, threshold in zip(score_columns, thresholds)
    ]

    def build_round_metrics(step: int) -> Column:
        overlap = (
            jaccard_similarity(flags[step], flags[step - 1])
            if step
            else double_literal(None)
        )
        return F.struct(
            F.lit(step + 1).alias("round_no"),
            F.lit(tree_counts[step]).alias("trees"),
            thresholds[step].alias("threshold"),
            F.count_if(flags[step]).alias("flagged"),
            overlap.alias("overlap"),
            F.coalesce(overlap >= enough_overlap, F.lit(False)).alias("converged"),
        )

    trials = scores.agg(
        F.array(*map(build_round_metrics, range(len(tree_counts)))).alias("trials")
    )
    first_converged = F.array_position("trials.converged", True).cast("int")
    return trials.select(
        F.inline(
            F.slice(
                "trials",
                1,
                F.when(first_converged > 0, first_converged).otherwise(
                    len(tree_counts)
                ),
            )
        )
    )


def refit_until_stable(
    records: DataFrame,
    key: Sequence[str],
    enough_overlap: float = 0.9,
    max_fits: int = 5,
    settings: Settings = Settings(),
) -> DataFrame:
    """Iteratively refit on the previous fit's unflagged records, ignoring labels, until the flags converge.

    Returns the final predictions, with ``previous_flag`` and the number of fits as ``rounds``.
    """
    if max_fits < 2:
        raise ValueError("Comparing flags takes at least two fits.")
    features = FeatureTable.build(records, use_labels=False)
    _, scored, materialized = fit_and_score(features, key, settings)
    drop_materialized(features.stored)
    for fit_count in range(2, max_fits + 1):
        refit_input = scored.select(
            *map(named, features.stored.columns),
            F.col("predicted_anomaly").alias("previous_flag"),
        )
        refit_result = fit_and_score(
            replace(features, stored=refit_input, is_training="previous_flag = 0"),
            key,
            settings,
        )
        drop_materialized(materialized)
        _, scored, materialized = refit_result
        [overlap] = scored.agg(
            jaccard_similarity(
                F.col("predicted_anomaly") == 1, F.col("previous_flag") == 1
            )
        ).first()
        if overlap >= enough_overlap:
            break
    return scored.withColumn("rounds", F.lit(fit_count))
