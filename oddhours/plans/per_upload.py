"""Run anomaly detection per uploaded file, with separate baselines, model and threshold for each.

All uploads share the same Spark jobs, regardless of their number and size. Statistics are aggregated by upload. Each
upload's user-days are then scored in blocks of bounded size, and every block refits the upload's forest from the same
bounded training pool and the same seed. Refitting is cheaper than shuffling the forests, which for most uploads are
larger than the data.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddhours.functions.draws import Draws
from oddhours.functions.sums import alias_columns
from oddhours.operators import trees
from oddhours.operators.baselines import add_deltas, baseline_sums, means_from_sums
from oddhours.operators.features import (
    MAX_DEVICES,
    add_time_features,
    add_volume_features,
)
from oddhours.operators.forest import ForestSettings
from oddhours.operators.joins import join_lookup
from oddhours.operators.quantiles import interpolate, compute_quantiles_by_group
from oddhours.operators.risk import MEDIUM_QUANTILE, judge, threshold_quantile
from oddhours.plans.detection import Settings
from oddhours.schema import (
    NUMERIC_FEATURES,
    OTHER_DEVICE,
    USER_DAY_KEY,
    PREDICTION_COLUMNS,
)
from oddhours.sources.scratch import drop_materialized, materialize

DAYS_PER_BLOCK = 100_000
# Approximate size of an upload's training pool, as a multiple of the per-tree sample size.
_SAMPLES_PER_POOL = 32
_DAYS_PER_SCORING_BATCH = 10_000
_PASSTHROUGH_COLUMNS = ("upload_id", *USER_DAY_KEY, "anomaly_label")


def detect_each_upload(
    user_days: DataFrame,
    settings: Settings = Settings(),
    days_per_block: int = DAYS_PER_BLOCK,
) -> DataFrame:
    """Return a prediction for each stored user-day, based only on rows with the same ``upload_id``.

    ``days_per_block`` bounds how much data a task holds in memory and does not affect the predictions.
    """
    features = materialize(build_features_per_upload(user_days, settings.use_labels))
    scores = materialize(
        _compute_isolation_scores(features, settings.forest, days_per_block)
    )
    drop_materialized(features)

    high_quantile = threshold_quantile(settings.contamination)
    quantile_specs = {
        "offset": ("IF(is_training, isolation, NULL)", high_quantile),
        "threshold": ("isolation", high_quantile),
        "medium_cutoff": ("isolation", MEDIUM_QUANTILE),
    }
    offset = interpolate("offset")
    scored = join_lookup(
        scores,
        materialize(compute_quantiles_by_group(scores, "upload_id", quantile_specs)),
        "upload_id",
    )
    scored = scored.withColumn("anomaly_score", F.col("isolation") - offset)
    predictions = judge(
        scored,
        interpolate("threshold", minus=offset),
        interpolate("medium_cutoff", minus=offset),
    )
    return predictions.select(*_PASSTHROUGH_COLUMNS, *PREDICTION_COLUMNS)


def build_features_per_upload(
    user_days: DataFrame, use_labels: bool = True
) -> DataFrame:
    """Compute each user-day's numeric features, ``is_training`` flag and device ``indicator`` index, per upload.

    An upload has one row per user and day, so its date range bounds the size of each user's window partition.
    """
    is_normal = F.col("anomaly_label").eqNullSafe(0) & F.lit(use_labels)
    baseline_aggs = baseline_sums() | {"user_activity_days": F.count("*")}
    user_window = Window.partitionBy("upload_id", "user_id")
    features = means_from_sums(
        user_days.withColumns(
            {name: agg.over(user_window) for name, agg in baseline_aggs.items()}
        )
    )
    features = add_deltas(add_volume_features(add_time_features(features)))

    def get_device_rank(device: Column) -> Column:
        return F.nullif(F.array_position("devices", device), F.lit(0))

    # Devices unseen in training rank last, so they share an indicator with training data only if it reaches the cap.
    device_rank = F.coalesce(
        get_device_rank(F.col("device_used")), get_device_rank(F.lit(OTHER_DEVICE))
    )
    derived_columns = {
        "is_training": is_normal | ~F.col("has_normal"),
        "indicator": F.least(device_rank, F.lit(MAX_DEVICES)),
    }
    features = join_lookup(
        features, materialize(_compute_upload_stats(user_days, is_normal)), "upload_id"
    )
    return features.select(
        *_PASSTHROUGH_COLUMNS,
        *NUMERIC_FEATURES,
        *alias_columns(derived_columns),
        "n_days",
        "n_training",
    )


def _compute_upload_stats(user_days: DataFrame, is_normal: Column) -> DataFrame:
    """Return each upload's row counts and top ``devices`` plus ``OTHER_DEVICE``, by descending training frequency."""
    device_counts = user_days.groupBy("upload_id", "device_used").agg(
        F.count("*").alias("days"), F.count_if(is_normal).alias("normal")
    )
    frequency_window = Window.partitionBy("upload_id").orderBy(
        F.desc("days"), "device_used"
    )
    top_devices = (
        device_counts.withColumn("rank", F.row_number().over(frequency_window))
        .filter((F.col("rank") <= MAX_DEVICES) & (F.col("device_used") != OTHER_DEVICE))
        .select("upload_id", F.struct("days", "normal", "device_used").alias("kept"))
    )
    upload_totals = (
        device_counts.unionByName(top_devices, allowMissingColumns=True)
        .groupBy("upload_id")
        .agg(
            F.sum("days").alias("days"),
            F.sum("normal").alias("normal"),
            F.collect_list("kept").alias("kept"),
        )
    )

    has_normal = F.col("normal") > 0
    n_training = F.when(has_normal, F.col("normal")).otherwise(F.col("days"))
    top_device_counts = F.when(has_normal, F.col("kept.normal")).otherwise(
        F.col("kept.days")
    )
    other_device_count = F.aggregate(
        top_device_counts, n_training, lambda acc, count: acc - count
    )
    device_sort_keys = F.zip_with(
        F.array_append(top_device_counts, other_device_count),
        F.array_append("kept.device_used", OTHER_DEVICE),
        lambda count, device: F.struct(-count, device.alias("device")),
    )
    stats_columns = {
        "has_normal": has_normal,
        "n_training": n_training,
        "devices": F.sort_array(device_sort_keys)["device"],
    }
    return upload_totals.select(
        "upload_id", F.col("days").alias("n_days"), *alias_columns(stats_columns)
    )


def _compute_isolation_scores(
    features: DataFrame, forest_settings: ForestSettings, days_per_block: int
) -> DataFrame:
    row_count, *non_null_counts = features.agg(
        F.count("*"), *map(F.count, NUMERIC_FEATURES)
    ).first()
    features = _impute_upload_medians(
        features,
        [
            name
            for name, count in zip(NUMERIC_FEATURES, non_null_counts)
            if count < row_count
        ],
    )

    rng = Draws(USER_DAY_KEY, forest_settings.seed)
    pool_size = _SAMPLES_PER_POOL * max(
        forest_settings.sample_size, ForestSettings.sample_size
    )
    in_pool = F.col("is_training") & (
        rng.uniform("pool") < pool_size / F.col("n_training")
    )
    block_count = F.ceil(F.col("n_days") / days_per_block)
    assigned_block = F.pmod(rng.bits("block"), block_count)
    block_columns = {
        "numbers": F.array(*[F.col(name).cast("double") for name in NUMERIC_FEATURES]),
        "in_pool": in_pool,
        "own_block": assigned_block,
        "block": F.explode(
            F.when(in_pool, F.sequence(F.lit(0), block_count - 1)).otherwise(
                F.array(assigned_block)
            )
        ),
    }
    block_rows = features.select(
        *_PASSTHROUGH_COLUMNS, "is_training", "indicator", *alias_columns(block_columns)
    )
    partition_count = max(
        features.sparkSession.sparkContext.defaultParallelism,
        row_count // DAYS_PER_BLOCK,
    )
    schema = (
        features.select(*_PASSTHROUGH_COLUMNS, "is_training").schema.toDDL()
        + ", isolation double"
    )
    by_block = block_rows.repartition(partition_count, "upload_id", "block").groupBy(
        "upload_id", "block"
    )
    return by_block.applyInArrow(_make_block_scorer(forest_settings), schema)


def _impute_upload_medians(features: DataFrame, feature_names: list[str]) -> DataFrame:
    """Fill nulls with the upload's training median, or 0 if there is none (a constant feature is never split on)."""
    if not feature_names:
        return features
    quantile_specs = {
        f"median_{name}": (f"IF(is_training, {name}, NULL)", 0.5)
        for name in feature_names
    }
    medians = materialize(
        compute_quantiles_by_group(features, "upload_id", quantile_specs)
    )
    imputed_columns = {
        name: F.coalesce(name, interpolate(f"median_{name}"), F.lit(0.0))
        for name in feature_names
    }
    return join_lookup(features, medians, "upload_id").withColumns(imputed_columns)


def _make_block_scorer(
    forest_settings: ForestSettings,
) -> Callable[[pa.Table], pa.Table]:
    """Return an Arrow function that fits a forest on a block's training pool and scores its assigned rows.

    Features are not scaled: splits are uniform between a node's min and max, so scaling would give the same partitions.
    """
    tree_count = forest_settings.trees
    sample_size = forest_settings.sample_size
    seed = forest_settings.seed

    def fit_and_score(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in USER_DAY_KEY])
        in_pool = block["in_pool"].to_numpy()
        indicator = block["indicator"].to_numpy()
        is_assigned = block["block"].to_numpy() == block["own_block"].to_numpy()
        numeric_features = (
            block["numbers"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
        )
        vectors = np.hstack(
            [numeric_features, indicator[:, None] == np.unique(indicator[in_pool])]
        )
        training_vectors = vectors[in_pool]
        scoring_vectors = vectors[is_assigned]

        n_samples = min(sample_size, len(training_vectors))
        scores = np.full(len(scoring_vectors), 0.5)
        if n_samples > 1:
            nodes = trees.grow_trees(
                training_vectors,
                range(tree_count),
                n_samples,
                np.random.default_rng(seed),
            )
            for start in range(0, len(scoring_vectors), _DAYS_PER_SCORING_BATCH):
                path_lengths = trees.mean_path_lengths(
                    nodes,
                    scoring_vectors[start : start + _DAYS_PER_SCORING_BATCH],
                    [tree_count],
                )[:, 0]
                scores[start : start + _DAYS_PER_SCORING_BATCH] = 2 ** (
                    -path_lengths / trees.average_path_length(n_samples)
                )
        return (
            block.select([*_PASSTHROUGH_COLUMNS, "is_training"])
            .filter(is_assigned)
            .append_column("isolation", [scores])
        )

    return fit_and_score
