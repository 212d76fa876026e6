"""Queries that derive behavioural features and build labelled benchmark datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.functions.draws import Draws
from oddhours.operators import baselines, benchmarks, features
from oddhours.operators.events import standardize_log
from oddhours.plans.incremental import DeltaStore
from oddhours.plans.ingest import roll_up_log
from oddhours.queries.inputs import (
    RECORD_KEY,
    resolve_output_dir,
    records,
    read_records_with_source_types,
)
from oddhours.schema import (
    BASELINE_FEATURES,
    CANONICAL_COLUMNS,
    DELTA_FEATURES,
    DERIVED_FEATURES,
    MEASURES,
    TIME_FEATURES,
    VOLUME_FEATURES,
)
from oddhours.sources.commits import publish, read_published
from oddhours.sources.scratch import materialize
from oddhours.sources.tables import read_table


def cap_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's device, grouping all but the 25 most frequent into one category to limit vector size."""
    activity = records(spark, data_dir)
    return features.cap_device_cardinality(
        activity, features.get_top_devices(activity)
    ).select("record_id", "device_used")


def approx_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25 most frequent hosts in the endpoint log using a fixed-size sketch."""
    return features.estimate_top_devices(
        standardize_log(read_table(spark, data_dir, "endpoint_log"))
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's weekend and off-hours flags and its deviation from typical hours."""
    return features.add_time_features(records(spark, data_dir)).select(
        "record_id", *TIME_FEATURES
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's total activity and file-to-email ratio."""
    return features.add_volume_features(records(spark, data_dir)).select(
        "record_id", *VOLUME_FEATURES
    )


def user_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's baseline file access count, email count and login hour."""
    return baselines.user_baselines(records(spark, data_dir))


def approx_user_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines with an approximate distinct count of activity times, to limit cost for high-volume users."""
    return baselines.approx_user_baselines(records(spark, data_dir))


def attach_user_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's baseline columns to each record."""
    return baselines.attach_baselines(records(spark, data_dir))


def user_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's deviation from its user's baseline."""
    deltas = baselines.add_deltas(attach_user_baselines(spark, data_dir))
    return deltas.select("record_id", "user_id", *BASELINE_FEATURES, *DELTA_FEATURES)


def past_only_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's deviation from a point-in-time baseline of its user's earlier records."""
    deltas = baselines.add_deltas(
        baselines.attach_past_baselines(records(spark, data_dir))
    )
    return deltas.select("record_id", *BASELINE_FEATURES, *DELTA_FEATURES)


def upsert_user_deltas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored user deltas after upserting the incoming records twice to simulate a retry."""
    store = DeltaStore(
        spark,
        f"{resolve_output_dir(spark, output)}/user_deltas",
        ["source_table", *RECORD_KEY],
    )
    for table in ("activity_records", "incoming_activity", "incoming_activity"):
        store.merge(
            records(spark, data_dir, table).withColumn("source_table", F.lit(table))
        )
    return store.read().select(
        *store.key, "user_id", *BASELINE_FEATURES, *DELTA_FEATURES
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table for the activity records."""
    feature_table = features.engineer_features(records(spark, data_dir))
    return feature_table.select("record_id", *CANONICAL_COLUMNS, *DERIVED_FEATURES)


def event_log_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the feature table for the endpoint log's user-days, ready for training or scoring."""
    path = f"{resolve_output_dir(spark, output)}/features"
    publish(
        features.engineer_features(
            materialize(roll_up_log(read_table(spark, data_dir, "endpoint_log")))
        ),
        path,
    )
    return read_published(spark, path)


def inject_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add benign activity to some normal records to create hard negatives."""
    noisy = benchmarks.inject_noise(records(spark, data_dir), Draws(RECORD_KEY))
    return noisy.select("record_id", "noisy", *MEASURES, "anomaly_label")


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a few values to null to test how detection handles missing data."""
    with_nulls = benchmarks.inject_nulls(
        read_records_with_source_types(spark, data_dir), Draws(RECORD_KEY)
    )
    return with_nulls.select(
        "record_id",
        "user_id",
        "file_access_count",
        "anomaly_label",
        *benchmarks.NULLABLE_COLUMNS,
    )


def mix_populations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine current normal records and archived anomalies in random order, and publish the population sizes."""
    populations = {
        table: read_records_with_source_types(spark, data_dir, table)
        .filter(F.col("anomaly_label") == label)
        .select(*RECORD_KEY, *CANONICAL_COLUMNS)
        for table, label in (("activity_records", 0), ("scored_history", 1))
    }
    mixed = benchmarks.mix_populations(populations, RECORD_KEY)
    publish(
        benchmarks.population_sizes(mixed),
        f"{resolve_output_dir(spark, output)}/population_sizes",
    )
    return mixed
