"""Exact quantiles for columns of any size, without a global sort or collecting a column in one task.

Spark's ``percentile`` keeps every distinct value in one buffer. This module instead uses a KLL sketch to
bracket each target rank. The bracket is sketched again until few values remain inside it. A final pass
counts the values below the bracket and sorts those within it, which also validates the bracket. Each
pass narrows a bracket about 100x, processes all columns at once and shuffles only sketches and counts.

A series is a numeric column name or SQL expression. Nulls are ignored, and values must be finite.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddhours.functions.literals import array_literal, double_sql
from oddhours.operators.sketches import aggregate_sketches

GRID_STEPS = 500
# The distinct values within a bracket are sorted in a single task.
MAX_COLLECTED_VALUES = 1_000_000
# With this many slots per grid step, a step is about seven standard deviations of a sketch's rank error.
_SLOTS_PER_STEP = 8
# Number of log-scale buckets for each group's values, per factor of e in magnitude.
_BUCKETS_PER_MAGNITUDE = 2**16
_NEG_INFINITY_SQL = double_sql(-math.inf)

Probability = float | Fraction


@dataclass(frozen=True)
class QuantileSketch:
    """Evenly spaced, approximate quantiles of ``count`` values, from their exact minimum to their exact maximum."""

    count: int = 0
    grid: Sequence[float] = ()
    skipped_below: int = 0

    @property
    def varies(self) -> bool:
        return self.count > 0 and self.grid[0] < self.grid[-1]


@dataclass(frozen=True)
class Distribution:
    """The exact count, range and requested quantiles of one series."""

    count: int
    minimum: float | None
    maximum: float | None
    value_at_rank: dict[int, float]

    def quantile(self, probability: Probability, minus: float = 0.0) -> float | None:
        """Return the linearly interpolated quantile after subtracting ``minus`` from each value, or None if empty."""
        if not self.count:
            return None
        position = _quantile_position(probability, self.count)
        lower = self.value_at_rank[math.floor(position)] - minus
        upper = self.value_at_rank[math.ceil(position)] - minus
        return lower + float(position % 1) * (upper - lower)


@dataclass(frozen=True)
class _Bracket:
    """Bounds ``low`` and ``high`` on the values at ``ranks``, with at most ``inside`` values strictly between them."""

    series: str
    ranks: tuple[int, int]
    low: float = -math.inf
    high: float = math.inf
    inside: float = math.inf

    def clipped(self, keep_ends: bool) -> str:
        """Return SQL for the series that maps values below the bracket to -infinity and values above it to null."""
        lower_op, upper_op = ("<", "<=") if keep_ends else ("<=", "<")
        value_sql = f"double({self.series})"
        return (
            f"CASE WHEN {value_sql} {lower_op} {double_sql(self.low)} THEN {_NEG_INFINITY_SQL} "
            f"WHEN {value_sql} {upper_op} {double_sql(self.high)} THEN {value_sql} END"
        )

    def narrowed(self, sketch: QuantileSketch) -> "_Bracket":
        """Narrow the bounds to grid points one step beyond the ranks, a margin larger than the sketch's error."""
        if not sketch.count:
            return replace(self, inside=0)
        lower_rank, upper_rank = (rank - sketch.skipped_below for rank in self.ranks)
        start = lower_rank * GRID_STEPS // sketch.count - 1
        stop = (upper_rank + 1) * GRID_STEPS // sketch.count + 2
        low = sketch.grid[min(start, GRID_STEPS)] if start >= 0 else self.low
        high = sketch.grid[max(stop, 0)] if stop <= GRID_STEPS else self.high
        interior_count = (
            sketch.count * (stop - start + 1) / GRID_STEPS if low < high else 0
        )
        return replace(self, low=low, high=high, inside=interior_count)


def to_exact_fraction(value: Probability) -> Fraction:
    """Convert a probability to a fraction using its decimal representation, so that 0.92 * 25 is exactly 23."""
    return Fraction(str(value))


def build_quantile_sketches(
    df: DataFrame, series: Sequence[str], steps: int = GRID_STEPS
) -> list[QuantileSketch]:
    """Build a sketch for every series in one pass. Values equal to -infinity are counted but not sketched."""
    value_sql = f"nullif(value, {_NEG_INFINITY_SQL})"
    probabilities = ",".join(str(step / steps) for step in range(1, steps))
    quantiles_sql = f"kll_sketch_get_quantile_double(kll, CAST(split('{probabilities}', ',') AS ARRAY<DOUBLE>))"
    aggregates = {
        "count": (f"count({value_sql})", "sum"),
        "kll": (
            f"kll_sketch_agg_double({value_sql}, {steps * _SLOTS_PER_STEP})",
            "kll_merge_agg_double",
        ),
        "least": (f"min({value_sql})", "min"),
        "greatest": (f"max({value_sql})", "max"),
        "rows": ("count(*)", "sum"),
    }
    grid_sql = (
        f"IF(count > 0, array(least) || {quantiles_sql} || array(greatest), NULL)"
    )
    rows = (
        aggregate_sketches(_unpivot_series(df, series), ["series"], aggregates)
        .selectExpr("series", "count", grid_sql, "rows - count")
        .collect()
    )
    sketches = {index: QuantileSketch(*fields) for index, *fields in rows}
    return [sketches.get(index, QuantileSketch()) for index in range(len(series))]


def compute_distributions(
    df: DataFrame,
    series: Sequence[str],
    probabilities: Sequence[Probability],
    max_listed: int = MAX_COLLECTED_VALUES,
) -> list[Distribution]:
    """Compute the exact quantiles of every series at the given probabilities.

    ``df`` is scanned twice, plus once for every factor of 100 beyond 100 million rows, so it should be
    persisted or cheap to recompute. At most ``max_listed`` values per quantile are sorted, and two are collected.
    """
    sketches = build_quantile_sketches(df, series)
    brackets = []
    for name, sketch in zip(series, sketches):
        positions = {
            _quantile_position(probability, sketch.count)
            for probability in probabilities
            if sketch.count
        }
        brackets += [
            _Bracket(name, (math.floor(pos), math.ceil(pos))).narrowed(sketch)
            for pos in sorted(positions)
        ]

    while oversized := [bracket for bracket in brackets if bracket.inside > max_listed]:
        bracket_sketches = build_quantile_sketches(
            df, [bracket.clipped(keep_ends=False) for bracket in oversized]
        )
        refined = {
            bracket: bracket.narrowed(bracket_sketch)
            for bracket, bracket_sketch in zip(oversized, bracket_sketches)
        }
        brackets = [refined.get(bracket, bracket) for bracket in brackets]

    values_at_ranks = _find_values_at_ranks(df, brackets) if brackets else {}
    return [
        (
            Distribution(
                sketch.count, sketch.grid[0], sketch.grid[-1], values_at_ranks[name]
            )
            if sketch.count
            else Distribution(0, None, None, {})
        )
        for name, sketch in zip(series, sketches)
    ]


def compute_quantiles(
    df: DataFrame, series: str, probabilities: Sequence[Probability]
) -> list[float | None]:
    """Compute the exact, linearly interpolated quantiles of one series."""
    [distribution] = compute_distributions(df, [series], probabilities)
    return [distribution.quantile(probability) for probability in probabilities]


def compute_quantiles_by_group(
    df: DataFrame, group_col: str, specs: Mapping[str, tuple[str, Probability]]
) -> DataFrame:
    """Compute exact quantiles per group, for any number of groups of any size.

    ``specs`` maps each output column name to a series and a probability. The result has one row per group and one
    array column per name, to be read with :func:`interpolate`. Values are counted in narrow buckets, and only the
    buckets around a target rank are sorted.
    """
    series = list(dict.fromkeys(name for name, _ in specs.values()))
    bucket_key = [group_col, "series", "slice"]
    counts_df = (
        _unpivot_series(df, series, group_col)
        .groupBy(group_col, "series", "value")
        .count()
    )
    counts_df = counts_df.withColumn(
        "slice",
        F.expr(f"floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_MAGNITUDE})"),
    )
    series_window = Window.partitionBy(group_col, "series")
    buckets_df = counts_df.groupBy(*bucket_key).agg(F.sum("count").alias("size"))
    buckets_df = buckets_df.withColumns(
        {
            "end": F.sum("size").over(series_window.orderBy("slice")),
            "total": F.sum("size").over(series_window),
        }
    )

    bucket_filters, quantile_aggs = [], []
    for name, (target_series, probability) in specs.items():
        numerator, denominator = to_exact_fraction(probability).as_integer_ratio()
        is_target, position = (
            f"series = {series.index(target_series)}",
            f"{numerator}BD * (total - 1)",
        )
        ranks = [
            f"({position}) DIV {denominator}",
            f"({position} + {denominator - 1}) DIV {denominator}",
        ]
        # This filter runs on every bucket, so it uses doubles with a margin. Exact ranks need slow decimal arithmetic.
        bucket_filters.append(
            f"{is_target} AND {float(probability)}D * (total - 1) BETWEEN end - size - 1.5D AND end + 0.5D"
        )
        bounds = [
            f"max(IF({is_target} AND {rank} BETWEEN through - count AND through - 1, value, NULL))"
            for rank in ranks
        ]
        weight = f"max(IF({is_target}, double({position} % {denominator}) / {denominator}, NULL))"
        quantile_aggs.append(
            F.expr(f"array({', '.join(bounds)}, {weight})").alias(name)
        )

    running_count = F.sum("count").over(
        Window.partitionBy(*bucket_key).orderBy("value")
    )
    candidates_df = counts_df.join(
        buckets_df.filter(" OR ".join(bucket_filters)).hint("merge"), bucket_key
    )
    return (
        candidates_df.withColumn(
            "through", F.col("end") - F.col("size") + running_count
        )
        .groupBy(group_col)
        .agg(*quantile_aggs)
    )


def interpolate(name: str, minus: Column | float = 0.0) -> Column:
    """Interpolate a quantile from :func:`compute_quantiles_by_group` after subtracting ``minus`` from each value.

    The result is null for a group with no values.
    """
    lower, upper, weight = (F.get(name, index) for index in range(3))
    return (lower - minus) + weight * ((upper - minus) - (lower - minus))


def _quantile_position(probability: Probability, count: int) -> Fraction:
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {probability}.")
    return to_exact_fraction(probability) * (count - 1)


def _unpivot_series(df: DataFrame, series: Sequence[str], *id_cols: str) -> DataFrame:
    values_sql = ", ".join(f"double({expr})" for expr in series)
    return df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (series, value)"
    ).filter("value IS NOT NULL")


def _find_values_at_ranks(
    df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[str, dict[int, float]]:
    """Return the exact values at each bracket's ranks, keyed by series and rank.

    Rows are counted per distinct value first, so even a very frequent value adds only one row to the sort.
    """
    clipped_df = _unpivot_series(
        df, [bracket.clipped(keep_ends=True) for bracket in brackets]
    )
    ranks = array_literal(
        [bracket.ranks for bracket in brackets], "array<array<bigint>>"
    )
    rows = (
        clipped_df.groupBy("series", "value")
        .count()
        .withColumn(
            "through",
            F.sum("count").over(Window.partitionBy("series").orderBy("value")),
        )
        .withColumn("rank", F.explode(F.get(ranks, "series")))
        .filter(
            f"rank BETWEEN through - count AND through - 1 AND abs(value) < {double_sql(math.inf)}"
        )
        .select("series", "rank", "value")
        .collect()
    )
    if len(rows) != 2 * len(brackets):
        raise ValueError("A series is not finite, or changed while it was being read.")

    values_at_ranks = defaultdict(dict)
    for index, rank, value in rows:
        values_at_ranks[brackets[index].series][rank] = value
    return values_at_ranks
