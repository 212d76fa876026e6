"""Check that seeded random operators produce the expected proportions and ranges regardless of row order."""

import math

import pytest

from oddhours import read_published
from oddhours.functions.draws import Draws
from oddhours.operators import benchmarks, charts
from oddhours.operators.risk import Cutoffs
from oddhours.queries import features, reports
from oddhours.queries.inputs import RECORD_KEY, records
from oddhours.schema import MEASURES
from tests.helpers import assert_same_table, collect_sorted_rows


def to_pandas_by_record_id(df):
    return df.toPandas().set_index("record_id").sort_index()


def get_value_proportions(values):
    return dict(values.value_counts(normalize=True))


def assert_binomial(successes, trials, probability):
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_noise_affects_only_normal_records_and_stays_in_range(spark, sample_dir):
    before = to_pandas_by_record_id(records(spark, sample_dir))
    after = to_pandas_by_record_id(features.inject_noise(spark, sample_dir))
    is_noisy = after["noisy"] == 1
    measures = list(MEASURES)
    assert_binomial(is_noisy.sum(), (before["anomaly_label"] == 0).sum(), 0.14)
    assert (
        after["anomaly_label"].equals(before["anomaly_label"])
        and (after["anomaly_label"][is_noisy] == 0).all()
    )
    assert after[~is_noisy][measures].equals(before[~is_noisy][measures])
    assert set(after["login_hour"][is_noisy]) == {5, 6, 7, 18, 19, 20, 21}
    for name, noise_range in benchmarks.NOISE_RANGES.items():
        noise = (after[name] - before[name])[is_noisy].round(6)
        assert (noise.min(), noise.max()) == noise_range and noise.isna().equals(
            before[name][is_noisy].isna()
        )


def test_nulls_are_injected_independently_per_column(spark, sample_dir):
    before = to_pandas_by_record_id(records(spark, sample_dir))
    after = to_pandas_by_record_id(features.inject_nulls(spark, sample_dir))
    columns = list(benchmarks.NULLABLE_COLUMNS)
    is_injected_null = after[columns].isna() & before[columns].notna()
    for name in columns:
        assert_binomial(is_injected_null[name].sum(), before[name].count(), 0.02)
        assert (after[name] == before[name])[after[name].notna()].all()
    assert (is_injected_null.sum(axis=1) > 1).mean() < 0.005


@pytest.mark.parametrize(
    "perturb",
    [benchmarks.inject_noise, benchmarks.inject_nulls, benchmarks.draw_activity],
)
def test_random_operators_are_invariant_to_row_order(spark, awkward_dir, perturb):
    df = records(spark, awkward_dir)
    assert_same_table(
        perturb(df, Draws(RECORD_KEY)),
        perturb(df.repartition(5), Draws(RECORD_KEY)),
        tolerance=0,
    )


def test_mixed_populations_are_randomly_ordered(spark, sample_dir, tmp_path):
    mixed_pdf = features.mix_populations(spark, sample_dir, str(tmp_path)).toPandas()
    anomaly_count = (
        records(spark, sample_dir, "scored_history").where("anomaly_label = 1").count()
    )
    normal_count = records(spark, sample_dir).where("anomaly_label = 0").count()
    assert dict(mixed_pdf.value_counts(["source_table", "is_anomaly"])) == {
        ("activity_records", 0): normal_count,
        ("scored_history", 1): anomaly_count,
    }
    assert sorted(mixed_pdf["shuffle_position"]) == list(
        range(normal_count + anomaly_count)
    )
    assert (
        mixed_pdf[["is_anomaly", "record_id"]]
        .rank()
        .corrwith(mixed_pdf["shuffle_position"])
        .abs()
        .max()
        < 0.05
    )
    assert collect_sorted_rows(
        read_published(spark, f"{tmp_path}/population_sizes")
    ) == [(normal_count + anomaly_count, anomaly_count)]


def test_generated_activity_matches_expected_distributions(spark):
    activity_pdf = benchmarks.generate_sample_activity(spark, rows=50_000).toPandas()
    normal_pdf = activity_pdf[activity_pdf["anomaly_label"] == 0]
    anomalous_pdf = activity_pdf[activity_pdf["anomaly_label"] == 1]
    assert (
        len(anomalous_pdf),
        activity_pdf["user_id"].nunique(),
        activity_pdf["activity_date"].nunique(),
    ) == (4000, 349, 90)
    for name, mean in (
        benchmarks.NORMAL_COUNTS | {"session_duration_minutes": 180}
    ).items():
        assert normal_pdf[name].mean() == pytest.approx(
            mean + 0.14 * sum(benchmarks.NOISE_RANGES[name]) / 2, rel=0.03
        )
        assert (
            anomalous_pdf[name].min(),
            anomalous_pdf[name].max(),
        ) == benchmarks.ANOMALOUS_RANGES[name]
    assert get_value_proportions(normal_pdf["device_used"]) == pytest.approx(
        benchmarks.NORMAL_DEVICES, abs=0.01
    )
    assert get_value_proportions(anomalous_pdf["login_hour"]) == pytest.approx(
        benchmarks.ANOMALOUS_HOURS, abs=0.025
    )


def test_scatter_sample_preserves_full_dataset_predictions(spark, sample_dir):
    scored_df = records(spark, sample_dir, "scored_history")
    classified_df = Cutoffs.exact(scored_df).apply(scored_df)
    predictions = to_pandas_by_record_id(classified_df)["predicted_anomaly"]
    sample_pdf = to_pandas_by_record_id(
        charts.scatter_sample(classified_df, Draws(RECORD_KEY), 3000)
    )
    assert (
        len(sample_pdf) == 3000
        and (
            (sample_pdf["point_class"] == "Anomaly") == predictions[sample_pdf.index]
        ).all()
    )
    assert predictions[sample_pdf.index].mean() == pytest.approx(
        predictions.mean(), abs=0.02
    )
    assert reports.scatter_sample(spark, sample_dir).count() == len(predictions)
