"""Explain each record's score using exact Shapley values of its features."""

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.operators.forest import Forest
from oddhours.schema import MEASURES


def shapley_values(
    records: DataFrame,
    forest: Forest,
    key_columns: Sequence[str],
    features: Sequence[str] = MEASURES,
) -> DataFrame:
    """Attribute each record's isolation score, minus the ``base_score`` of an all-null record, to its features.

    Each record is scored once per feature subset, with the remaining features set to null so that the
    forest imputes them. Subsets are encoded as bitmasks. A record's subsets stay adjacent within one
    task, so partial aggregation reduces them to a single row before the shuffle.
    """
    num_subsets = 2 ** len(features)
    subset = F.col("subset")
    masked = F.array(
        *[
            F.when(subset.bitwiseAND(1 << bit) > 0, F.col(name))
            for bit, name in enumerate(features)
        ]
    )
    scores = (
        records.select(
            *key_columns,
            *features,
            F.explode(F.sequence(F.lit(0), F.lit(num_subsets - 1))).alias("subset"),
        )
        .withColumn("score", forest.isolation_score(masked.cast("array<double>")))
        .groupBy(*key_columns)
        .agg(
            *[
                F.expr(f"max(IF(subset = {mask}, score, NULL)) AS score_{mask}")
                for mask in range(num_subsets)
            ]
        )
    )
    contributions = scores.select(
        *key_columns,
        *[
            _mean_marginal_contribution(bit, len(features)).alias(name)
            for bit, name in enumerate(features)
        ],
        F.col("score_0").alias("base_score"),
        F.col(f"score_{num_subsets - 1}").alias("isolation_score"),
    )
    score_columns = ["base_score", "isolation_score"]
    unpivoted = contributions.unpivot(
        [*key_columns, *score_columns], list(features), "feature", "contribution"
    )
    return unpivoted.select(*key_columns, "feature", "contribution", *score_columns)


def _mean_marginal_contribution(bit: int, num_features: int) -> Column:
    """Average a feature's marginal contribution over all subsets that exclude it, using Shapley weights."""
    weighted_terms = [
        f"(score_{mask | 1 << bit} - score_{mask}) / {num_features * comb(num_features - 1, mask.bit_count())}"
        for mask in range(2**num_features)
        if not mask & 1 << bit
    ]
    return F.expr(" + ".join(weighted_terms))
