"""Whole detections: their accuracy against labels, and the properties that any random forest must keep."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddhours import (
    ForestSettings,
    Model,
    NoUsableRowsError,
    Settings,
    detect,
    read_published,
)
from oddhours.operators.benchmarks import generate_sample_activity
from oddhours.operators.features import engineer_features
from oddhours.operators.rollup import user_days
from oddhours.plans import experiments, jobs, per_upload
from oddhours.plans.detection import fit_model
from oddhours.plans.model import FeatureTable
from oddhours.queries import detection, ingestion, ingestion_sql
from oddhours.queries.inputs import RECORD_KEY, records
from oddhours.queries.shared_sql import roll_up, round_hours_sql
from oddhours.schema import (
    CANONICAL_COLUMNS,
    NUMERIC_FEATURES,
    USER_DAY_KEY,
    PREDICTION_COLUMNS,
)
from oddhours.sources.scratch import materialize
from oddhours.sources.tables import read_table
from tests.helpers import (
    assert_same_table,
    assert_predictions_match_scores,
    counting_jobs,
    read_csv_rows,
    compute_roc_auc,
    collect_sorted_rows,
    run_sql,
)


def select_predictions(scored, key=RECORD_KEY):
    return scored.select(*key, *PREDICTION_COLUMNS)


@pytest.fixture(scope="module")
def endpoint_days(sample_dir):
    return run_sql(
        round_hours_sql(roll_up(ingestion_sql.ENDPOINT_EVENTS)), sample_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def awkward_detection(spark, awkward_dir):
    return detect(read_table(spark, awkward_dir, "activity_records"), RECORD_KEY)


def test_scores_separate_the_labels(spark, sample_dir):
    scored = detection.run_detection(spark, sample_dir).toPandas()
    assert (
        len(scored)
        == scored["record_id"].nunique()
        == records(spark, sample_dir).count()
    )
    assert compute_roc_auc(scored) >= 0.93
    assert_predictions_match_scores(scored)
    assert scored["anomaly_score"][scored["anomaly_label"] == 0].quantile(
        0.92
    ) == pytest.approx(0, abs=1e-9)


def test_drawn_anomalies_are_found_with_any_seed(spark):
    found = []
    for seed in (1, 2, 3):
        settings = Settings(forest=ForestSettings(seed=seed))
        metrics = (
            detect(generate_sample_activity(spark, seed=seed), RECORD_KEY, settings)
            .reports.metrics()
            .first()
        )
        assert metrics.true_positives + metrics.false_positives == 200
        found.append(metrics.f1_score)
    assert np.mean(found) >= 0.7


def test_evaluation_counts_add_up(spark, sample_dir, tmp_path):
    row = detection.evaluate_detection(spark, sample_dir, str(tmp_path)).first()
    assert (
        row.true_positives
        + row.false_positives
        + row.false_negatives
        + row.true_negatives
        == row.labelled_records
    )
    assert row.true_positives + row.false_negatives == row.labelled_anomalies
    assert row.detected_anomalies == pytest.approx(0.08 * row.total_records, abs=2)
    assert row.f1_score >= 0.65 and row.threshold > 0
    assert read_published(spark, f"{tmp_path}/classification_report").count() == 5


def test_row_order_changes_no_bit_of_any_score(spark, awkward_dir, awkward_detection):
    shuffled = read_table(spark, awkward_dir, "activity_records").repartition(
        5, "login_hour"
    )
    assert_same_table(
        select_predictions(detect(shuffled, RECORD_KEY).scored),
        select_predictions(awkward_detection.scored),
        tolerance=0,
    )


def test_event_order_changes_no_bit_of_any_score(spark, sample_dir):
    log = read_table(spark, sample_dir, "endpoint_log")
    first, second = (
        detect(table, rollup=True).scored for table in (log, log.repartition(7))
    )
    assert_same_table(first, second, tolerance=0)


def test_equal_features_score_equally(awkward_detection):
    scored = awkward_detection.scored.toPandas()
    copies = scored.groupby([*NUMERIC_FEATURES, "device_used"], dropna=False)[
        "anomaly_score"
    ]
    assert copies.size().max() > 10 and copies.nunique().max() == 1
    assert_predictions_match_scores(scored)


def test_a_table_needs_no_key(spark, awkward_dir):
    table = read_table(spark, awkward_dir, "activity_records").drop("record_id")
    first, second = (detect(rows).scored for rows in (table, table.repartition(3)))
    assert first.count() == table.count()
    assert_same_table(first, second, tolerance=0)


@pytest.mark.parametrize("rows", [1, 2, 12])
def test_tiny_tables_with_empty_columns_can_be_scored(
    spark, barren_dir, rows, tmp_path
):
    table = (
        read_table(spark, barren_dir, "activity_records")
        .orderBy("record_id")
        .limit(rows)
    )
    scored = jobs.detect_activity(
        table, str(tmp_path), key=RECORD_KEY
    ).scored.toPandas()
    assert len(scored) == rows
    assert_predictions_match_scores(scored)


@pytest.mark.parametrize("count", [1e20, 1e200, 1e308])
def test_one_absurd_count_does_not_break_a_detection(spark, awkward_dir, count):
    table = records(spark, awkward_dir)
    absurd = (
        table.where("anomaly_label = 0 AND email_sent_count > 0")
        .orderBy("record_id")
        .limit(1)
    )
    absurd = absurd.withColumns(
        {"record_id": F.lit(-1), "file_access_count": F.lit(count)}
    )
    found = detect(table.unionByName(absurd), RECORD_KEY)
    assert_predictions_match_scores(found.scored.toPandas())
    scalings = found.model.vectorizer.preprocessor.scalings
    assert np.isfinite([(scaling.mean, scaling.scale) for scaling in scalings]).all()
    assert found.reports.feature_importance().count() == len(NUMERIC_FEATURES)


def test_an_empty_table_is_an_error(spark, barren_dir):
    with pytest.raises(NoUsableRowsError):
        detect(records(spark, barren_dir).limit(0), RECORD_KEY)


@pytest.mark.parametrize("contamination", [0, -0.1, 0.51, float("nan")])
def test_contamination_must_be_a_minority_share(contamination):
    with pytest.raises(ValueError, match="Contamination"):
        Settings(contamination)


def test_a_high_contamination_leaves_no_medium_tier(spark, awkward_dir):
    scored = detect(
        records(spark, awkward_dir), RECORD_KEY, Settings(0.3)
    ).scored.toPandas()
    assert_predictions_match_scores(scored, 0.3)
    assert set(scored["risk_level"]) == {"High", "Low"}


def test_unsupervised_scores_ignore_the_labels(spark, sample_dir, tmp_path):
    scored = detection.detect_without_labels(spark, sample_dir, str(tmp_path))
    unlabelled = detect(records(spark, sample_dir).drop("anomaly_label"), RECORD_KEY)
    assert_same_table(
        select_predictions(scored), select_predictions(unlabelled.scored), tolerance=0
    )
    assert unlabelled.threshold == pytest.approx(0, abs=1e-9)
    assert compute_roc_auc(scored.toPandas()) >= 0.92
    assert read_published(spark, f"{tmp_path}/metrics").first().f1_score > 0.5


def test_a_stored_model_repeats_its_verdicts_on_any_subset(
    spark, awkward_detection, tmp_path
):
    awkward_detection.model.save(str(tmp_path))
    some = F.col("login_hour") > 12
    rescored = Model.load(spark, str(tmp_path)).score(
        awkward_detection.records.where(some)
    )
    assert_same_table(
        select_predictions(rescored),
        select_predictions(awkward_detection.scored.where(some)),
        tolerance=0,
    )


def test_incoming_records_are_judged_by_frozen_cutoffs(spark, sample_dir):
    scored = detection.train_then_score_incoming(spark, sample_dir).toPandas()
    incoming = scored.merge(
        records(spark, sample_dir, "incoming_activity").toPandas(),
        on="record_id",
        validate="1:1",
    )
    files = incoming.groupby("predicted_anomaly")["file_access_count"].median()
    assert len(scored[["threshold", "medium_cutoff"]].drop_duplicates()) == 1
    assert (
        scored["predicted_anomaly"] == (scored["anomaly_score"] > scored["threshold"])
    ).all()
    assert 0.02 <= scored["predicted_anomaly"].mean() <= 0.2 and files[1] > files[0]


def test_a_held_out_period_is_still_detected_well(spark, sample_dir, tmp_path):
    scored = detection.detect_holdout_period(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert (
        len(scored)
        == records(spark, sample_dir).where("activity_date >= '2025-04-01'").count()
    )
    assert (
        compute_roc_auc(scored) >= 0.88
        and read_published(spark, f"{tmp_path}/metrics").first().f1_score >= 0.55
    )
    with pytest.raises(NoUsableRowsError):
        experiments.evaluate_temporal_holdout(
            records(spark, sample_dir), RECORD_KEY, "2000-01-01"
        )


def test_most_flags_are_the_same_with_every_seed(spark, sample_dir):
    votes = detection.flag_stability_across_seeds(spark, sample_dir).toPandas()
    assert votes["mean_score"].between(votes["min_score"], votes["max_score"]).all()
    assert (votes["min_score"] < votes["max_score"]).mean() > 0.9
    assert (votes["flag_votes"] == 5).sum() >= (votes["flag_votes"] > 0).sum() / 2
    assert compute_roc_auc(votes, "mean_score") >= 0.93


def test_votes_are_those_of_separate_detections(spark, awkward_dir, awkward_detection):
    table = records(spark, awkward_dir)
    other = detect(table, RECORD_KEY, Settings(forest=ForestSettings(seed=43)))
    both = awkward_detection.scored.union(other.scored).groupBy(
        "record_id", "anomaly_label"
    )
    scores = [aggregate("anomaly_score") for aggregate in (F.min, F.mean, F.max)]
    votes = experiments.vote_across_seeds(table, RECORD_KEY, seeds=2)
    assert_same_table(
        votes,
        both.agg(F.sum("predicted_anomaly").cast("int"), *scores).toDF(*votes.columns),
    )


def test_refitting_stops_once_the_flags_settle(spark, sample_dir):
    scored = (
        detection.refit_until_stable(spark, sample_dir)
        .join(records(spark, sample_dir), "record_id")
        .toPandas()
    )
    [fits] = set(scored["rounds"])
    now = scored["predicted_anomaly"] == 1
    before = scored["previous_flag"] == 1
    assert fits == 5 or (
        fits >= 2 and (now & before).sum() >= 0.9 * (now | before).sum()
    )
    assert compute_roc_auc(scored) >= 0.92


def test_the_first_refit_starts_from_the_unsupervised_flags(spark, awkward_dir):
    table = records(spark, awkward_dir)
    first = detect(table, RECORD_KEY, Settings(use_labels=False)).scored
    second = experiments.refit_until_stable(table, RECORD_KEY, max_fits=2)
    assert collect_sorted_rows(
        second, "record_id", "previous_flag"
    ) == collect_sorted_rows(first, "record_id", "predicted_anomaly")


def test_every_user_is_ranked_and_the_first_ten_are_exported(
    spark, sample_dir, endpoint_days, tmp_path
):
    ranking = detection.detect_and_rank_users(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    order = ["anomaly_events", "max_anomaly_score", "avg_anomaly_score", "user_id"]
    ranking = ranking.sort_values(
        order, ascending=[False, False, False, True]
    ).set_index("user_id")
    per_user = endpoint_days.groupby("user_id")
    assert list(ranking["user_rank"]) == list(range(1, per_user.ngroups + 1))
    assert dict(ranking["total_file_access"]) == pytest.approx(
        dict(per_user["file_access_count"].sum())
    )
    assert (per_user["anomaly_label"].max()[ranking.index[:10]] == 1).sum() >= 5

    [export] = Path(tmp_path).glob("top_suspicious_users/*/*.csv")
    assert [row["user_id"] for row in read_csv_rows(export.parent)] == list(
        ranking.index[:10]
    )


def test_the_dashboard_lists_flagged_users_and_counts_all_days(
    spark, sample_dir, endpoint_days, tmp_path
):
    listed = (
        detection.review_event_log(spark, sample_dir, str(tmp_path))
        .toPandas()
        .sort_values("user_rank")
    )
    scored = read_published(spark, f"{tmp_path}/scored_records").toPandas()
    worst = (
        scored[scored["predicted_anomaly"] == 1]
        .groupby("user_id")["anomaly_score"]
        .max()
        .nlargest(20)
    )
    assert list(zip(listed["user_id"], listed["anomaly_score"])) == list(worst.items())
    assert (
        endpoint_days.groupby("user_id")["anomaly_label"].max()[listed["user_id"]] == 1
    ).mean() >= 0.5
    assert (
        read_published(spark, f"{tmp_path}/overview_kpis").first().total_records
        == len(scored)
        == len(endpoint_days)
    )
    assert compute_roc_auc(scored) >= 0.9
    assert all(
        read_published(spark, f"{tmp_path}/{name}").count()
        for name in jobs.DASHBOARD_REPORTS
    )


def test_the_dashboard_s_filters_narrow_its_list(awkward_detection):
    reports = awkward_detection.reports
    everyone = reports.top_risk_users()
    high_only = reports.top_risk_users(high_only=True)
    assert 0 < high_only.count() < everyone.count()
    assert_same_table(high_only, everyone.where("risk_level = 'High'"))
    assert (
        reports.top_risk_users(["Low"]).isEmpty()
        and reports.top_risk_users([], flagged_only=False).isEmpty()
    )
    assert collect_sorted_rows(
        reports.top_risk_users(["Low"], flagged_only=False)
        .select("anomaly_events")
        .distinct()
    ) == [(0,)]


def test_without_labels_odd_hours_stand_out(spark, sample_dir, tmp_path):
    scored = detection.detect_logon_log(spark, sample_dir, str(tmp_path)).toPandas()
    off_hours = ~scored["login_hour"].between(8, 18)
    assert off_hours[scored["predicted_anomaly"] == 1].mean() >= 2 * off_hours.mean()
    assert_predictions_match_scores(scored)
    assert (
        read_published(spark, f"{tmp_path}/metrics").first().detected_anomalies
        == scored["predicted_anomaly"].sum()
    )


def test_a_detection_hands_back_its_input_and_its_features(
    spark, awkward_dir, awkward_detection
):
    table = records(spark, awkward_dir)
    assert_same_table(awkward_detection.scored.select(table.columns), table)
    assert_same_table(awkward_detection.records, table)
    assert_same_table(awkward_detection.features, engineer_features(table))


def test_an_export_can_be_scored_again(awkward_detection):
    assert_same_table(
        detect(awkward_detection.scored, RECORD_KEY).scored,
        awkward_detection.scored,
        tolerance=0,
    )


def test_the_busiest_lines_of_an_unkeyed_export_are_flagged(spark, sample_dir):
    scored = detection.detect_unkeyed_log(spark, sample_dir).toPandas()
    assert (
        len(scored)
        == scored["line_no"].nunique()
        == read_table(spark, sample_dir, "unkeyed_log").count()
    )
    assert_predictions_match_scores(scored)
    files = scored.groupby("predicted_anomaly")["file_access_count"].median()
    assert files[1] > files[0]


def test_all_feeds_are_scored_together(spark, sample_dir):
    scored = detection.detect_all_feeds(spark, sample_dir)
    merged = run_sql(ingestion_sql.MERGED_FEED_DAYS, sample_dir).drop_columns("feeds")
    assert_same_table(scored.select(*CANONICAL_COLUMNS), merged)
    assert compute_roc_auc(scored.toPandas()) >= 0.88


def test_each_upload_has_its_own_cutoffs(spark, sample_dir):
    scored = detection.detect_each_upload(spark, sample_dir)
    identity = ["upload_id", *USER_DAY_KEY, "anomaly_label"]
    assert_same_table(
        scored.select(identity),
        run_sql(ingestion_sql.UPLOAD_USER_DAYS, sample_dir).select(identity),
    )
    scored = scored.toPandas()
    for _, upload in scored.groupby("upload_id"):
        assert_predictions_match_scores(upload)
        assert "High" in set(upload["risk_level"])
    anomalous = scored.groupby("predicted_anomaly")["anomaly_label"].mean()
    assert anomalous[1] >= 2 * anomalous[0]


def test_uploads_do_not_affect_each_other(spark, awkward_dir):
    days = ingestion.ingest_uploads(spark, awkward_dir)
    some = F.col("upload_id") < 20
    alone = per_upload.detect_each_upload(days.where(some).repartition(3))
    assert_same_table(
        alone, per_upload.detect_each_upload(days).where(some), tolerance=0
    )


def test_verdicts_and_the_number_of_jobs_do_not_depend_on_how_many_uploads_are_split(
    spark, sample_dir
):
    upload = F.expr("greatest(pmod(xxhash64(user_id, activity_date), 30), 9)")
    days = materialize(
        ingestion.rollup_user_day(spark, sample_dir).withColumn("upload_id", upload)
    )
    assert days.where("upload_id = 9").count() == pytest.approx(
        days.count() / 3, rel=0.1
    )
    found, jobs_run = [], []
    for days_per_block in (100_000, 1000, 150):
        with counting_jobs(spark) as started:
            found.append(
                per_upload.detect_each_upload(
                    days, days_per_block=days_per_block
                ).toArrow()
            )
        jobs_run.append(len(started))
    for other in found[1:]:
        assert_same_table(other, found[0], tolerance=0)
    assert found[0].num_rows == days.count() and len(set(jobs_run)) == 1


def test_an_upload_larger_than_its_training_pool_is_scored_like_a_detection_of_its_own(
    spark,
):
    days = materialize(
        user_days(generate_sample_activity(spark, rows=20_000, users=2000)).withColumn(
            "upload_id", F.lit(1)
        )
    )
    found = per_upload.detect_each_upload(days, days_per_block=7000)
    assert_same_table(found, per_upload.detect_each_upload(days), tolerance=0)
    tables = [
        table.toPandas().sort_values(list(USER_DAY_KEY))
        for table in (found, detect(days, USER_DAY_KEY).scored)
    ]
    assert_predictions_match_scores(tables[0])
    assert np.corrcoef([table["anomaly_score"] for table in tables])[0, 1] > 0.95


def make_upload_with_forty_hosts(spark, data_dir):
    return ingestion.rollup_user_day(spark, data_dir).withColumns(
        {
            "upload_id": F.lit(1),
            "device_used": F.expr(
                "concat('host', pmod(hash(user_id, activity_date), 40))"
            ),
        }
    )


def test_statistics_per_upload_give_the_features_of_a_detection_on_its_own(
    spark, awkward_dir
):
    days = make_upload_with_forty_hosts(spark, awkward_dir)
    alone = FeatureTable.build(days)
    numbers = F.array(*[F.col(name).cast("double") for name in NUMERIC_FEATURES]).alias(
        "numbers"
    )
    windowed = per_upload.build_features_per_upload(days)
    assert_same_table(
        windowed.select(*USER_DAY_KEY, numbers),
        alone.rows.select(*USER_DAY_KEY, numbers),
        tolerance=0,
    )


def test_statistics_per_upload_pool_the_same_devices(spark, sample_dir):
    days = make_upload_with_forty_hosts(spark, sample_dir)
    alone = FeatureTable.build(days)
    windowed = per_upload.build_features_per_upload(days)
    devices = alone.fit_vectorizer().preprocessor.devices
    places = windowed.join(alone.rows, list(USER_DAY_KEY)).select(
        "indicator", devices.position(F.col("device_used"))
    )
    pairs = pd.DataFrame(collect_sorted_rows(places.distinct()))
    assert (
        devices.pooled and len(pairs) == pairs[0].nunique() == pairs[1].nunique() == 25
    )


def test_training_alone_gives_the_detection_s_model_and_leaves_only_its_baselines(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    table = records(session, awkward_dir)
    model = fit_model(table, RECORD_KEY)
    expected = detect(records(spark, awkward_dir), RECORD_KEY).model
    assert (model.offset, model.cutoffs) == (expected.offset, expected.cutoffs)
    assert len(list(tmp_path.glob("*/scratch-*"))) == 1

    # Each refit frees the table of the one before, so this adds its own baselines and the last scores.
    experiments.refit_until_stable(table, RECORD_KEY, enough_overlap=2, max_fits=3)
    assert len(list(tmp_path.glob("*/scratch-*"))) == 3
