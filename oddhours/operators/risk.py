"""Derive anomaly flags and risk levels from anomaly scores."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.cells import named
from oddhours.functions.literals import double_literal
from oddhours.operators.ordering import add_row_numbers
from oddhours.operators.quantiles import to_exact_fraction, compute_quantiles
from oddhours.schema import RISK_LEVELS

# The expected fraction of anomalies, and the score quantile at which Medium risk starts.
DEFAULT_CONTAMINATION = 0.08
MEDIUM_QUANTILE = 0.75


def threshold_quantile(contamination: float) -> Fraction:
    """Return the score quantile used as the anomaly threshold, ``1 - contamination``."""
    if not 0 < contamination <= 0.5:
        raise ValueError(
            f"Contamination must be above 0 and at most 0.5, not {contamination}."
        )
    return 1 - to_exact_fraction(contamination)


def risk_level(score: Column, high_cutoff: Column, medium_cutoff: Column) -> Column:
    """Map a score to its risk level. A score equal to a cutoff gets the higher level."""
    return (
        F.when(score >= high_cutoff, "High")
        .when(score >= medium_cutoff, "Medium")
        .otherwise("Low")
    )


def judge(scored_df: DataFrame, threshold: Column, medium_cutoff: Column) -> DataFrame:
    """Add ``predicted_anomaly`` and ``risk_level``. Only scores strictly above the threshold are flagged."""
    score = F.col("anomaly_score")
    return scored_df.withColumns(
        {
            "predicted_anomaly": F.when(score > threshold, 1).otherwise(0),
            "risk_level": risk_level(score, threshold, medium_cutoff),
        }
    )


@dataclass(frozen=True)
class Cutoffs:
    """The scores at which High and Medium risk start. Both are None if there were no scores."""

    threshold: float | None
    medium_cutoff: float | None

    @classmethod
    def exact(
        cls, scored_df: DataFrame, contamination: float = DEFAULT_CONTAMINATION
    ) -> "Cutoffs":
        return cls(
            *compute_quantiles(
                scored_df,
                "anomaly_score",
                [threshold_quantile(contamination), MEDIUM_QUANTILE],
            )
        )

    @classmethod
    def approximate(
        cls,
        scored_df: DataFrame,
        contamination: float = DEFAULT_CONTAMINATION,
        relative_error: float = 0.0005,
    ) -> "Cutoffs":
        """Estimate the cutoffs in a single pass, with a rank error of at most ``relative_error`` times the row count."""
        probabilities = [float(threshold_quantile(contamination)), MEDIUM_QUANTILE]
        return cls(
            *scored_df.approxQuantile("anomaly_score", probabilities, relative_error)
            or (None, None)
        )

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add ``predicted_anomaly`` and ``risk_level``."""
        return judge(
            scored_df,
            double_literal(self.threshold),
            double_literal(self.medium_cutoff),
        )

    def columns(self) -> dict[str, Column]:
        """Return the cutoffs as literal columns."""
        return {
            "threshold": double_literal(self.threshold),
            "medium_cutoff": double_literal(self.medium_cutoff),
        }


def score_rank_order(key_cols: Sequence[str]) -> list[Column]:
    """Return the sort order of the review queue: descending score, with ties broken by ``key_cols``."""
    return [F.desc("anomaly_score"), *map(named, key_cols)]


def rank_records(scored_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``score_rank``, a global row number starting at 1 for the most anomalous record."""
    return add_row_numbers(scored_df, score_rank_order(key_cols), "score_rank", start=1)


def filter_records(
    predictions_df: DataFrame,
    risk_levels: Sequence[str] = RISK_LEVELS,
    flagged_only: bool = True,
) -> DataFrame:
    """Filter records by risk level and anomaly flag. Cutoffs, flags and levels are not recomputed for the subset."""
    if unknown_levels := set(risk_levels) - set(RISK_LEVELS):
        raise ValueError(f"Unknown risk tiers: {sorted(unknown_levels)}.")
    filtered_df = predictions_df.filter(F.col("risk_level").isin(list(risk_levels)))
    return (
        filtered_df.filter(F.col("predicted_anomaly") == 1)
        if flagged_only
        else filtered_df
    )
