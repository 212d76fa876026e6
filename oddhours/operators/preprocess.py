"""Impute, scale and one-hot encode features into input vectors for the forest.

MLlib's transformers are not used because their semantics differ: they use an approximate median, the
sample standard deviation, and one indicator per category regardless of frequency.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.functions.literals import array_literal, double_literal, double_sql
from oddhours.functions.sums import stable_sum
from oddhours.operators.features import MAX_DEVICES, get_most_frequent_values
from oddhours.operators.quantiles import compute_distributions
from oddhours.operators.sketches import aggregate_sketches
from oddhours.schema import NUMERIC_FEATURES
from oddhours.session import run_concurrently
from oddhours.sources.tables import create_small_dataframe

# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
_MEDIAN_SKETCH_SLOTS = 16_000


def build_training_filter(df: DataFrame) -> str:
    """Return a SQL predicate that selects the rows labelled normal, or all rows if there are none."""
    normal_filter = "anomaly_label = 0"
    return (
        normal_filter
        if "anomaly_label" in df.columns and not df.filter(normal_filter).isEmpty()
        else "true"
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the records labelled normal, or all records if there are none."""
    return df.filter(build_training_filter(df))


def fit_medians(
    training_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute the exact median of each column, or None if it has no non-null values."""
    return {
        name: dist.quantile(0.5)
        for name, dist in zip(
            columns, compute_distributions(training_df, columns, [0.5])
        )
    }


def estimate_medians(training_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate median, with a rank error well under 0.1%."""
    values_df = training_df.select(
        *[F.col(name).cast("double") for name in columns]
    ).unpivot([], None, "feature", "value")
    aggregates = {
        "value_count": ("count(*)", "sum"),
        "kll": (
            f"kll_sketch_agg_double(value, {_MEDIAN_SKETCH_SLOTS})",
            "kll_merge_agg_double",
        ),
    }
    median = F.kll_sketch_get_quantile_double("kll", F.lit(0.5)).alias("median")
    return aggregate_sketches(values_df.dropna(), ["feature"], aggregates).select(
        "feature", "value_count", median
    )


def impute_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls with fitted medians. A column whose median is None is not part of the model and is set to null."""
    return df.withColumns(
        {
            name: (
                double_literal(None)
                if median is None
                else F.coalesce(name, double_literal(median))
            )
            for name, median in medians.items()
        }
    )


def fit_mode(training_df: DataFrame, column: str) -> str | None:
    """Return the mode of a string column (the smallest value on ties), or None if it has no non-null values."""
    return next(iter(get_most_frequent_values(training_df, F.col(column), 1)), None)


def impute_mode(value: Column, mode: str | None) -> Column:
    """Fill nulls with the fitted mode."""
    return F.coalesce(value, F.lit(mode))


@dataclass(frozen=True)
class ScalerParams:
    """Imputation and scaling parameters for one numeric feature. Mean and scale are fitted after imputation."""

    feature: str
    filled_rows: int
    median: float
    mean: float
    scale: float
    rows: int | None = None

    def apply(self) -> Column:
        """Return the imputed and scaled feature."""
        imputed_sql = f"coalesce({self.feature}, {double_sql(self.median)})"
        return F.expr(
            f"({imputed_sql} - {double_sql(self.mean)}) / {double_sql(self.scale)}"
        )


def fit_scaler_params(
    training_df: DataFrame, columns: Sequence[str]
) -> tuple[ScalerParams, ...]:
    """Fit scaler parameters for each column with a non-null training value. Constant columns get scale 1.

    Moments are computed about the median, so imputed values contribute zero and catastrophic cancellation
    is avoided. Offsets are divided by a power of two near the column's range so they can be summed exactly.
    """
    distributions = {
        name: dist
        for name, dist in zip(
            columns, compute_distributions(training_df, columns, [0.5])
        )
        if dist.count
    }
    if not distributions:
        return ()
    medians = {name: dist.quantile(0.5) for name, dist in distributions.items()}
    divisors = {
        name: math.ldexp(0.5, math.frexp(dist.maximum - dist.minimum)[1])
        for name, dist in distributions.items()
    }
    offsets_sql = ", ".join(
        f"({name} - {double_sql(medians[name])}) / {double_sql(divisors[name])}"
        for name in distributions
    )
    moments = (
        training_df.selectExpr(f"posexplode(array({offsets_sql})) AS (place, x)")
        .groupBy("place")
        .agg(F.count("*"), stable_sum("x"), stable_sum("x * x"))
        .collect()
    )
    scaler_params = []
    for name, (_, row_count, total, sum_squares) in zip(distributions, sorted(moments)):
        stddev = (
            math.sqrt(sum_squares / row_count - (total / row_count) ** 2)
            * divisors[name]
        )
        mean = medians[name] + total / row_count * divisors[name]
        scaler_params.append(
            ScalerParams(
                name,
                row_count - distributions[name].count,
                medians[name],
                mean,
                stddev or 1.0,
                row_count,
            )
        )
    return tuple(scaler_params)


def standard_scale(
    df: DataFrame, columns: Sequence[str], scaler_params: Sequence[ScalerParams]
) -> DataFrame:
    """Replace ``columns`` with their imputed and scaled values. Columns that were not fitted are set to null."""
    scaled_exprs = {params.feature: params.apply() for params in scaler_params}
    return df.withColumns(
        {name: scaled_exprs.get(name, double_literal(None)) for name in columns}
    )


@dataclass(frozen=True)
class Vocabulary:
    """The one-hot encoding vocabulary of a string column.

    Attributes:
        levels: The categories that have their own indicator, in code point order.
        pooled: Whether all other categories share an extra, final indicator. If not, they encode as all zeros.
        mode: The most frequent category, used to impute nulls.
    """

    levels: tuple[str, ...]
    pooled: bool
    mode: str | None

    @classmethod
    def fit(
        cls, training_df: DataFrame, value: Column, max_width: int = MAX_DEVICES
    ) -> "Vocabulary":
        """Fit a vocabulary of at most ``max_width`` indicators on the training data."""
        top_values = get_most_frequent_values(training_df, value, max_width)
        return cls(
            tuple(sorted(top_values[: max_width - 1])),
            len(top_values) == max_width,
            next(iter(top_values), None),
        )

    @property
    def width(self) -> int:
        return len(self.levels) + self.pooled

    def position(self, value: Column) -> Column:
        """Return the zero-based index of the value's indicator, or null if it has none."""
        level_position = F.array_position(
            array_literal(self.levels, "array<string>"), impute_mode(value, self.mode)
        )
        indices = [len(self.levels) if self.pooled else None, *range(len(self.levels))]
        return F.get(array_literal(indices, "array<int>"), level_position.cast("int"))

    def encode(self, value: Column) -> Column:
        """One-hot encode the value as an array of ``width`` doubles."""
        vectors = [
            [float(index == hot_index) for index in range(self.width)]
            for hot_index in range(self.width + 1)
        ]
        return F.get(
            array_literal(vectors, "array<array<double>>"),
            F.coalesce(self.position(value), F.lit(self.width)),
        )


@dataclass(frozen=True)
class Preprocessor:
    """Assembles feature vectors: the scaled numeric features followed by the one-hot encoded device."""

    scalings: tuple[ScalerParams, ...]
    devices: Vocabulary

    @classmethod
    def fit(cls, training_df: DataFrame) -> "Preprocessor":
        """Fit on the training rows of a materialized feature table, using whichever numeric features are present."""
        numeric_columns = [
            name for name in NUMERIC_FEATURES if name in training_df.columns
        ]
        scaler_params, device_vocabulary = run_concurrently(
            training_df.sparkSession,
            lambda: fit_scaler_params(training_df, numeric_columns),
            lambda: Vocabulary.fit(training_df, F.col("device_used")),
        )
        return cls(scaler_params, device_vocabulary)

    @property
    def training_rows(self) -> int | None:
        """The number of training rows, or None if unknown."""
        return self.scalings[0].rows if self.scalings else None

    def vector(self, device: Column) -> Column:
        """Build the feature vector. The cardinality of ``device`` must already be capped."""
        return F.concat(
            F.array(*[params.apply() for params in self.scalings]),
            self.devices.encode(device),
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters of each numeric feature as a DataFrame."""
        rows = [
            (
                params.feature,
                params.filled_rows,
                params.median,
                params.mean,
                params.scale,
            )
            for params in self.scalings
        ]
        return create_small_dataframe(
            spark,
            rows,
            "feature string, filled_rows bigint, median double, mean double, scale double",
        )

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, state: dict) -> "Preprocessor":
        device_vocabulary = Vocabulary(
            **state["devices"] | {"levels": tuple(state["devices"]["levels"])}
        )
        return cls(
            tuple(ScalerParams(**params) for params in state["scalings"]),
            device_vocabulary,
        )
