"""Score records with a pretrained forest that splits on the five unscaled measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddhours.functions.literals import double_literal
from oddhours.operators.explain import shapley_values
from oddhours.operators.features import add_time_features
from oddhours.operators.forest import Forest, assemble_measure_vector
from oddhours.operators.preprocess import training_rows
from oddhours.operators.quantiles import compute_quantiles
from oddhours.operators.risk import DEFAULT_CONTAMINATION, Cutoffs, threshold_quantile
from oddhours.operators.users import get_top_suspicious_users, aggregate_user_totals
from oddhours.schema import MEASURES
from oddhours.sources.scratch import materialize
from oddhours.sources.tables import ensure_min_partitions


def add_raw_score(records: DataFrame, forest: Forest) -> DataFrame:
    """Add the isolation score, without an offset, as ``anomaly_score``. Also supports streaming DataFrames."""
    return ensure_min_partitions(records).withColumn(
        "anomaly_score", forest.isolation_score(assemble_measure_vector())
    )


def compute_raw_score_cutoffs(
    history: DataFrame, forest: Forest, contamination: float = DEFAULT_CONTAMINATION
) -> Cutoffs:
    """Compute cutoffs from the isolation scores of historical records, for classifying future records."""
    scores = add_raw_score(history.select(*MEASURES), forest).select("anomaly_score")
    return Cutoffs.exact(materialize(scores), contamination)


def classify_by_raw_score(
    records: DataFrame, forest: Forest, contamination: float = DEFAULT_CONTAMINATION
) -> DataFrame:
    """Score records, then assign anomaly flags and risk tiers using cutoffs computed from those scores."""
    scored = materialize(add_raw_score(records, forest))
    return Cutoffs.exact(scored, contamination).apply(scored)


def score_records(
    records: DataFrame, forest: Forest, contamination: float = DEFAULT_CONTAMINATION
) -> DataFrame:
    """Replace the measures with the mean path length, the isolation score and an anomaly score.

    The anomaly score is offset so that a ``contamination`` fraction of the normal records scores above 0.
    """
    path_lengths = (
        ensure_min_partitions(records)
        .withColumn(
            "mean_path_length", forest.mean_path_length(assemble_measure_vector())
        )
        .drop(*MEASURES)
    )
    scored = materialize(path_lengths).withColumn(
        "isolation_score", forest.score_of(F.col("mean_path_length"))
    )
    [offset] = compute_quantiles(
        training_rows(scored), "isolation_score", [threshold_quantile(contamination)]
    )
    return scored.withColumn(
        "anomaly_score", F.col("isolation_score") - double_literal(offset)
    )


def find_suspicious_users(
    records: DataFrame, forest: Forest, contamination: float = DEFAULT_CONTAMINATION
) -> DataFrame:
    """Return the most suspicious users in stored records, without training a model."""
    predictions = classify_by_raw_score(records, forest, contamination)
    return get_top_suspicious_users(
        aggregate_user_totals(add_time_features(predictions))
    )


def explain_flagged(
    records: DataFrame,
    forest: Forest,
    key: Sequence[str],
    contamination: float = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """Compute each measure's contribution (Shapley value) to the score of each flagged record."""
    predictions = classify_by_raw_score(
        records.select(*key, *MEASURES), forest, contamination
    )
    return shapley_values(
        predictions.filter(F.col("predicted_anomaly") == 1), forest, key
    )
