"""Check that each approximation is within its stated error bound of the exact result."""

import numpy as np
import pytest

from oddhours.operators.features import estimate_top_devices
from oddhours.queries import features, features_sql, modelling, reports, reports_sql
from oddhours.queries.shared_sql import null_if_missing_sql
from oddhours.schema import NUMERIC_FEATURES
from tests.helpers import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "barren_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, probability, rank_error):
    tolerance = rank_error + 2 / len(values)
    low, high = np.quantile(
        values, np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )
    assert low <= estimate <= high


def test_risk_tiers(spark, data_dir):
    tiers_pdf = reports.approx_risk_tiers(spark, data_dir).toPandas()
    [threshold], [medium_cutoff], scores = (
        set(tiers_pdf["threshold"]),
        set(tiers_pdf["medium_cutoff"]),
        tiers_pdf["anomaly_score"],
    )
    assert_near_quantile(threshold, scores, 0.92, 0.001)
    assert_near_quantile(medium_cutoff, scores, 0.75, 0.001)
    assert (tiers_pdf["predicted_anomaly"] == (scores > threshold)).all()
    assert (
        tiers_pdf["risk_level"]
        == np.select(
            [scores >= threshold, scores >= medium_cutoff], ["High", "Medium"], "Low"
        )
    ).all()


def test_daily_score_summary(spark, data_dir):
    sql = "SELECT activity_date::DATE AS d, list(anomaly_score) AS s FROM scored_history WHERE d IS NOT NULL GROUP BY d"
    scores_by_day = {row["d"]: row["s"] for row in run_sql(sql, data_dir).to_pylist()}
    summaries = reports.approx_daily_score_summary(spark, data_dir).collect()
    assert {summary.activity_day for summary in summaries} == set(scores_by_day)
    for summary in summaries:
        values = scores_by_day[summary.activity_day]
        assert summary.score_count == len(values)
        assert (summary.min_anomaly_score, summary.max_anomaly_score) == (
            min(values),
            max(values),
        )
        assert summary.mean_anomaly_score == pytest.approx(np.mean(values))
        for percentile in (25, 50, 75, 92):
            assert_near_quantile(
                summary[f"p{percentile}"], values, percentile / 100, 0.005
            )


def test_training_medians(spark, data_dir):
    features_pdf = run_sql(features_sql.RECORD_FEATURES, data_dir).to_pandas()
    normal_pdf = features_pdf[features_pdf["anomaly_label"] == 0]
    training_pdf = normal_pdf if len(normal_pdf) else features_pdf
    medians = modelling.approx_training_medians(spark, data_dir).collect()
    assert {row.feature for row in medians} == {
        name for name in NUMERIC_FEATURES if training_pdf[name].count()
    }
    for feature, value_count, median in medians:
        assert value_count == training_pdf[feature].count()
        assert_near_quantile(median, training_pdf[feature].dropna(), 0.5, 0.001)


def test_user_baselines(spark, data_dir):
    exact = run_sql(features_sql.USER_BASELINES, data_dir)
    estimated_df = features.approx_user_baselines(spark, data_dir)
    assert_same_table(
        estimated_df.drop("user_activity_days"),
        exact.drop_columns("user_activity_days"),
    )
    expected = dict(
        zip(exact["user_id"].to_pylist(), exact["user_activity_days"].to_pylist())
    )
    assert dict(
        collect_sorted_rows(estimated_df, "user_id", "user_activity_days")
    ) == pytest.approx(expected, rel=0.05)


def test_top_devices(spark, data_dir):
    sql = f"SELECT coalesce({null_if_missing_sql('machine')}, 'unknown') AS d, count(*) AS n FROM endpoint_log GROUP BY d"
    counts_table = run_sql(sql, data_dir)
    exact = dict(zip(counts_table["d"].to_pylist(), counts_table["n"].to_pylist()))
    error_bound = 0.0002 * sum(exact.values())
    top_devices = collect_sorted_rows(
        features.approx_top_devices(spark, data_dir),
        "device_rank",
        "device_used",
        "estimated_events",
    )
    assert [rank for rank, _, _ in top_devices] == list(
        range(1, min(25, len(exact)) + 1)
    )
    assert top_devices == sorted(top_devices, key=lambda row: (-row[2], row[1]))
    true_counts = [exact.pop(device) for _, device, _ in top_devices]
    assert [estimate for _, _, estimate in top_devices] == pytest.approx(
        true_counts, abs=error_bound
    )
    assert max(exact.values(), default=0) <= min(true_counts) + 2 * error_bound


@pytest.mark.parametrize("busy_share", [0, 3])
def test_top_devices_when_cardinality_exceeds_sketch_capacity(spark, busy_share):
    device_expr = f"IF(id % 10 < {busy_share}, concat('shared', id DIV 10 % 25), concat('own', id)) AS device_used"
    counts = dict(
        collect_sorted_rows(
            estimate_top_devices(spark.range(500_000).selectExpr(device_expr)).drop(
                "device_rank"
            )
        )
    )
    assert list(counts.values()) == pytest.approx(
        [2000 * busy_share or 1] * 25, abs=100
    )


def test_feature_importance(spark, data_dir):
    exact = run_sql(reports_sql.FEATURE_IMPORTANCE, data_dir).to_pydict()
    estimated = dict(
        collect_sorted_rows(
            reports.approx_feature_importance(spark, data_dir), "feature", "correlation"
        )
    )
    assert estimated == pytest.approx(
        dict(zip(exact["feature"], exact["correlation"])), abs=0.01
    )
