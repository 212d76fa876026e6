"""Anomaly detection pipeline: build features, fit an isolation forest on normal behaviour and score every record."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from oddhours.functions.cells import named
from oddhours.operators.features import add_derived_features
from oddhours.operators.forest import Forest, ForestSettings
from oddhours.operators.normalize import LogFormat, normalize
from oddhours.operators.ordering import with_content_key
from oddhours.operators.quantiles import compute_distributions
from oddhours.operators.risk import (
    DEFAULT_CONTAMINATION,
    MEDIUM_QUANTILE,
    Cutoffs,
    threshold_quantile,
)
from oddhours.plans.ingest import report_intake_metrics, roll_up_log
from oddhours.plans.model import FeatureTable, Model
from oddhours.plans.reporting import Reports
from oddhours.schema import (
    ADDED_COLUMNS,
    CANONICAL_COLUMNS,
    USER_DAY_KEY,
    PREDICTION_COLUMNS,
)
from oddhours.sources.scratch import drop_materialized, materialize

GENERATED_KEY = "row_key"


@dataclass(frozen=True)
class Settings:
    """Configuration for a detection run.

    Attributes:
        contamination: Expected fraction of anomalies, in the range (0, 0.5].
        use_labels: Train only on records labelled normal, if there are any.
        forest: Size and random seed of the isolation forest.
    """

    contamination: float = DEFAULT_CONTAMINATION
    use_labels: bool = True
    forest: ForestSettings = ForestSettings()

    def __post_init__(self):
        threshold_quantile(self.contamination)


@dataclass(frozen=True)
class Detection:
    """Result of a detection run. Scores are materialized; reports are computed on demand.

    Attributes:
        scored: The records with their features, ``anomaly_score``, ``predicted_anomaly`` and ``risk_level``.
            Original device values are preserved; ``device_group`` holds the value after grouping rare devices.
        model: The fitted model, for scoring new records.
        reports: Top users, metrics, feature importance, chart data and summaries.
        intake: Single row of counts: total rows, rows without a date and rows without a user. Set only after a rollup.
    """

    scored: DataFrame
    model: Model
    reports: Reports
    intake: DataFrame | None = None

    @property
    def records(self) -> DataFrame:
        """The input in the canonical schema, after the rollup if there was one."""
        return self.scored.drop(*ADDED_COLUMNS)

    @property
    def features(self) -> DataFrame:
        """The model input: records with derived features and with rare devices grouped."""
        return self.scored.withColumn("device_used", F.col("device_group")).drop(
            "device_group", *PREDICTION_COLUMNS
        )

    @property
    def threshold(self) -> float:
        """The score above which a record is flagged."""
        return self.model.cutoffs.threshold


def detect(
    df: DataFrame,
    key: Sequence[str] = (),
    settings: Settings = Settings(),
    *,
    rollup: bool = False,
    log_format: LogFormat = LogFormat(),
) -> Detection:
    """Detect anomalous rows in an activity table with arbitrary column names and types.

    Args:
        df: Activity records or, with ``rollup``, raw events.
        key: Columns that uniquely identify a record. If empty, a ``row_key`` is generated, which requires a sort.
        settings: Contamination, use of labels and forest size.
        rollup: Aggregate to one record per user and day before scoring.
        log_format: Parsing options that cannot be inferred from the column names.
    """
    if not rollup:
        return detect_records(*prepare_keyed_records(df, key, log_format), settings)
    observation = Observation()
    detection = detect_user_days(roll_up_log(df, log_format, observation), settings)
    return replace(
        detection, intake=report_intake_metrics(df.sparkSession, observation)
    )


def prepare_keyed_records(
    df: DataFrame, key: Sequence[str], log_format: LogFormat
) -> tuple[DataFrame, Sequence[str]]:
    """Return an activity table's canonical records and key columns, generating a ``row_key`` if ``key`` is empty."""
    records = normalize(df.drop(*ADDED_COLUMNS), log_format)
    return (
        (records, key)
        if key
        else (with_content_key(records, GENERATED_KEY), [GENERATED_KEY])
    )


def detect_user_days(
    user_days: DataFrame, settings: Settings = Settings()
) -> Detection:
    """Run detection on user-days, materializing them so that the rollup is computed only once."""
    materialized = materialize(user_days)
    detection = detect_records(materialized, USER_DAY_KEY, settings)
    drop_materialized(materialized)
    return detection


def detect_records(
    records: DataFrame, key: Sequence[str], settings: Settings = Settings()
) -> Detection:
    """Run detection on canonical records that are unique by ``key``. The input is scanned three times."""
    features = FeatureTable.build(records, settings.use_labels)
    model, scored, _ = fit_and_score(features, key, settings)
    drop_materialized(features.stored)
    return Detection(
        scored, model, Reports(scored, model.cutoffs, key, settings.forest.seed)
    )


class FitResult(NamedTuple):
    """A fitted model, the scored rows and the materialized scratch table that backs them."""

    model: Model
    scored: DataFrame
    stored: DataFrame


def fit_and_score(
    features: FeatureTable, key: Sequence[str], settings: Settings
) -> FitResult:
    """Fit a model on the training rows and score all rows."""
    model, materialized = _fit(features, key, settings, features.stored.columns)
    return FitResult(
        model,
        model.judge(materialized, F.col("_isolation")).drop("_isolation"),
        materialized,
    )


def fit_model(
    records: DataFrame, key: Sequence[str], settings: Settings = Settings()
) -> Model:
    """Fit the same model as :func:`detect_records`, pruning extra columns and skipping the full scored output."""
    required_columns = [
        name for name in records.columns if name in (*key, *CANONICAL_COLUMNS)
    ]
    features = FeatureTable.build(
        records.select(*map(named, required_columns)), settings.use_labels
    )
    model, scores = _fit(
        features,
        key,
        settings,
        [name for name in required_columns if name == "anomaly_label"],
    )
    drop_materialized(scores)
    drop_materialized(features.stored)
    return model


def _fit(
    features: FeatureTable,
    key: Sequence[str],
    settings: Settings,
    output_columns: list[str],
) -> tuple[Model, DataFrame]:
    """Fit a model, and materialize ``output_columns`` and the ``_isolation`` score for every row."""
    vectorizer = features.fit_vectorizer()
    training_row_count = vectorizer.preprocessor.training_rows
    forest = Forest.fit(
        features.training, vectorizer.vector, key, settings.forest, training_row_count
    )
    isolation_score = forest.isolation_score(vectorizer.vector).alias("_isolation")
    materialized = materialize(
        add_derived_features(features.stored).select(
            *map(named, output_columns), isolation_score
        )
    )
    [(offset, cutoffs)] = calibrate(
        materialized, ["_isolation"], features.is_training, settings.contamination
    )
    return Model(vectorizer, forest, offset, cutoffs), materialized


def calibrate(
    df: DataFrame,
    score_columns: Sequence[str],
    training_filter: str,
    contamination: float,
) -> list[tuple[float, Cutoffs]]:
    """For each isolation score column, return the offset to subtract and the cut-offs for the adjusted scores.

    The offset is computed from the training rows and the cut-offs from all rows. Subtracting the offset
    preserves score order, so both are computed in the same passes.
    """
    high_quantile = threshold_quantile(contamination)
    training_exprs = [f"IF({training_filter}, {name}, NULL)" for name in score_columns]
    distributions = compute_distributions(
        df, [*training_exprs, *score_columns], [high_quantile, MEDIUM_QUANTILE]
    )
    offsets = [
        dist.quantile(high_quantile) for dist in distributions[: len(training_exprs)]
    ]
    return [
        (
            offset,
            Cutoffs(
                dist.quantile(high_quantile, minus=offset),
                dist.quantile(MEDIUM_QUANTILE, minus=offset),
            ),
        )
        for offset, dist in zip(offsets, distributions[len(training_exprs) :])
    ]
