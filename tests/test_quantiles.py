"""Compare exact quantiles and order-independent sums with reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddhours.functions.sums import stable_mean, stable_sum
from oddhours.operators.features import estimate_top_devices
from oddhours.operators.preprocess import estimate_medians
from oddhours.operators.quantiles import (
    compute_distributions,
    interpolate,
    compute_quantiles,
    compute_quantiles_by_group,
)
from oddhours.sources.tables import create_small_dataframe

PROBABILITIES = [0, 0.001, 0.25, 0.5, 0.75, 0.92, 0.999, 1]


def brute_force_quantile(values, probability):
    sorted_values = sorted(values)
    position = Fraction(str(probability)) * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + float(position % 1) * (upper - lower)


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.sampled_from([0.0, -0.0, 1.0]) | st.floats(-1e12, 1e12),
        max_size=60,
    )
)
def test_quantiles_match_brute_force_on_small_inputs(spark, values):
    actual = compute_quantiles(
        create_small_dataframe(spark, [[value] for value in values], "x double"),
        "x",
        PROBABILITIES,
    )
    non_null_values = [value for value in values if value is not None]
    assert actual == [
        brute_force_quantile(non_null_values, probability) if non_null_values else None
        for probability in PROBABILITIES
    ]


@pytest.mark.parametrize("max_listed", [50_000, 40])
def test_distributions_match_brute_force_on_large_inputs(spark, max_listed):
    rng, num_rows = np.random.default_rng(0), 150_000
    series = {
        "smooth": rng.normal(size=num_rows),
        "ascending": np.arange(num_rows) * 0.1,
        "heavy_tail": rng.standard_cauchy(num_rows) ** 3,
        "one_third_tied": np.where(
            rng.random(num_rows) < 1 / 3, 0.6, rng.random(num_rows)
        ),
        "step_at_the_median": np.repeat([1.0, 1e9], num_rows // 2),
        "constant": np.ones(num_rows),
    }
    df = spark.createDataFrame(pa.table(series)).repartition(7)
    for values, distribution in zip(
        series.values(),
        compute_distributions(df, list(series), PROBABILITIES, max_listed),
    ):
        sorted_values = sorted(values)
        assert (distribution.count, distribution.minimum, distribution.maximum) == (
            num_rows,
            sorted_values[0],
            sorted_values[-1],
        )
        assert [distribution.quantile(p) for p in PROBABILITIES] == [
            brute_force_quantile(sorted_values, p) for p in PROBABILITIES
        ]


def test_integer_quantile_position_has_no_floating_point_error(spark):
    assert 0.07 * 100 != 7
    assert compute_quantiles(spark.range(101), "id", [0.07, 0.57]) == [7, 57]


def test_probability_above_one_is_rejected(spark):
    with pytest.raises(ValueError):
        compute_quantiles(spark.range(3), "id", [92])


def test_sums_do_not_depend_on_partitioning(spark):
    values = np.random.default_rng(1).uniform(5, 600, 20_000).round(1)
    df = spark.createDataFrame(pa.table({"x": values}))
    actual = {
        df.repartition(num_partitions).agg(stable_sum("x"), stable_mean("x")).first()
        for num_partitions in (1, 3, 16)
    }
    assert actual == {(math.fsum(values), math.fsum(values) / len(values))}


def test_quantiles_by_group_are_exact_for_groups_of_any_size(spark):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=30_000),
        rng.integers(3, size=999) * 1.0,
        0.5 + rng.random(500) * 1e-9,
    ]
    groups += [np.array([7.0]), np.array([-1e300, 0.0, 1e300]), np.full(5, np.nan)]
    values = pa.array(np.concatenate(groups), from_pandas=True)
    df = spark.createDataFrame(
        pa.table(
            {"id": np.repeat(range(len(groups)), list(map(len, groups))), "x": values}
        )
    )
    quantile_specs = {
        f"q{index}": ("x", probability)
        for index, probability in enumerate(PROBABILITIES)
    }
    actual = (
        compute_quantiles_by_group(df, "id", quantile_specs)
        .select("id", *map(interpolate, quantile_specs))
        .collect()
    )
    assert len(actual) == len(groups) - 1
    for group_id, *values in actual:
        assert values == pytest.approx(
            np.quantile(groups[group_id], PROBABILITIES), rel=1e-12
        )


def test_two_level_sketch_merge_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "768")
    df = session.range(300_001, numPartitions=7).selectExpr(
        "double(id) AS x", "string(id % 3) AS device_used"
    )
    [distribution] = compute_distributions(df, ["x"], [0.5, 0.92], max_listed=100)
    assert (
        distribution.count,
        distribution.maximum,
        distribution.quantile(0.5),
        distribution.quantile(0.92),
    ) == (300_001, 3e5, 1.5e5, 2.76e5)
    assert estimate_medians(df, ["x"]).first()[1:] == (
        300_001,
        pytest.approx(150_000, abs=300),
    )
    assert estimate_top_devices(df, limit=1).first() == ("0", 100_001, 1)
