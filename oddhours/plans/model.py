"""Immutable fitted model state, used to score new records without the training data.

A model is saved as a single commit of a directory::

    baselines/        a Parquet table with one row per user; it grows with the data and is never collected
    forest/           a Parquet table with one row per node
    vectorizer.json   retained devices, imputation and scaling statistics, device vocabulary
    calibration.json  the score offset and the risk cut-offs
"""

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from oddhours.operators.baselines import attach_baselines
from oddhours.operators.features import (
    Habits,
    add_derived_features,
    cap_device_cardinality,
    capped_device_expr,
)
from oddhours.operators.forest import Forest
from oddhours.operators.preprocess import Preprocessor, build_training_filter
from oddhours.operators.risk import Cutoffs
from oddhours.schema import ADDED_COLUMNS
from oddhours.sources.commits import CommitLog
from oddhours.sources.files import Location
from oddhours.sources.scratch import materialize
from oddhours.sources.tables import ensure_min_partitions


@dataclass(frozen=True)
class Vectorizer:
    """Converts canonical records to feature vectors using only previously fitted state."""

    habits: Habits
    preprocessor: Preprocessor

    @cached_property
    def vector(self) -> Column:
        """The feature vector expression, valid both before and after device cardinality is capped."""
        return self.preprocessor.vector(capped_device_expr(self.habits.devices))

    def transform(self, records: DataFrame) -> DataFrame:
        """Add the feature columns and the assembled ``features`` vector."""
        return self.habits.features(records).withColumn("features", self.vector)

    def save(self, path: str, forest: Forest | None = None) -> None:
        """Save the vectorizer and, optionally, a forest fitted on its vectors, overwriting ``path``."""
        with CommitLog(self.habits.baselines.sparkSession, path).commit() as commit_dir:
            _write_model_artifacts(commit_dir, self, forest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vectorizer":
        """Load the latest vectorizer saved at ``path``, whether standalone or as part of a model."""
        return _read_vectorizer(CommitLog(spark, path).latest())


@dataclass(frozen=True)
class FeatureTable:
    """Features for a set of records, backed by a materialized table for cheap repeated reads.

    Attributes:
        habits: The most frequent devices and the user baselines of these records.
        stored: The materialized records with their baselines. Other features are cheaper to recompute than to store.
        is_training: SQL predicate that selects the training rows.
    """

    habits: Habits
    stored: DataFrame
    is_training: str

    @classmethod
    def build(cls, records: DataFrame, use_labels: bool = True) -> "FeatureTable":
        """Compute frequent devices and user baselines, and materialize each canonical record with its baseline."""
        habits = Habits.learn(records)
        materialized = materialize(
            attach_baselines(ensure_min_partitions(records), habits.baselines)
        )
        return cls(
            habits,
            materialized,
            build_training_filter(materialized) if use_labels else "true",
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The records with all derived features and with device cardinality capped."""
        return cap_device_cardinality(
            add_derived_features(self.stored), self.habits.devices
        )

    @property
    def training(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(self.is_training)

    def fit_vectorizer(self) -> Vectorizer:
        """Fit imputation, scaling and one-hot device encoding on the training rows."""
        return Vectorizer(self.habits, Preprocessor.fit(self.training))


@dataclass(frozen=True)
class Model:
    """A fitted anomaly detector. ``offset`` is the isolation score that maps to an anomaly score of 0."""

    vectorizer: Vectorizer
    forest: Forest
    offset: float
    cutoffs: Cutoffs

    def score(self, records: DataFrame) -> DataFrame:
        """Add features, predictions and the cut-offs used to canonical records. Each record is scored independently."""
        with_baselines = attach_baselines(
            ensure_min_partitions(records.drop(*ADDED_COLUMNS)),
            self.vectorizer.habits.baselines,
        )
        scored = self.judge(
            with_baselines, self.forest.isolation_score(self.vectorizer.vector)
        )
        return scored.withColumns(self.cutoffs.columns())

    def judge(self, records: DataFrame, isolation_score: Column) -> DataFrame:
        """Add derived features, and predictions based on ``isolation_score``, to records that already have baselines.

        The original device value is preserved for investigators; ``device_group`` holds the value the model used.
        """
        new_columns = {
            "device_group": capped_device_expr(self.vectorizer.habits.devices),
            "anomaly_score": isolation_score - self.offset,
        }
        return self.cutoffs.apply(
            add_derived_features(records).withColumns(new_columns)
        )

    def save(self, path: str) -> None:
        """Atomically overwrite the model at ``path``. Readers see either the complete new model or the previous one."""
        with CommitLog(self.forest.spark, path).commit() as commit_dir:
            _write_model_artifacts(commit_dir, self.vectorizer, self.forest)
            (commit_dir / "calibration.json").create(
                json.dumps({"offset": self.offset, "cutoffs": asdict(self.cutoffs)})
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load the latest model saved at ``path``."""
        commit_dir = CommitLog(spark, path).latest()
        calibration = json.loads((commit_dir / "calibration.json").read_text())
        forest = Forest.from_node_table(
            spark.read.parquet((commit_dir / "forest").path)
        )
        return cls(
            _read_vectorizer(commit_dir),
            forest,
            calibration["offset"],
            Cutoffs(**calibration["cutoffs"]),
        )


def read_forest_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table of the forest saved at ``path``."""
    return spark.read.parquet((CommitLog(spark, path).latest() / "forest").path)


def _write_model_artifacts(
    commit_dir: Location, vectorizer: Vectorizer, forest: Forest | None
) -> None:
    vectorizer.habits.baselines.write.parquet((commit_dir / "baselines").path)
    state = {
        "devices": vectorizer.habits.devices,
        "preprocessor": vectorizer.preprocessor.to_dict(),
    }
    (commit_dir / "vectorizer.json").create(json.dumps(state, indent=2))
    if forest:
        forest.node_table().coalesce(1).write.parquet((commit_dir / "forest").path)


def _read_vectorizer(commit_dir: Location) -> Vectorizer:
    state = json.loads((commit_dir / "vectorizer.json").read_text())
    habits = Habits(
        tuple(state["devices"]),
        commit_dir.spark.read.parquet((commit_dir / "baselines").path),
    )
    return Vectorizer(habits, Preprocessor.from_dict(state["preprocessor"]))
