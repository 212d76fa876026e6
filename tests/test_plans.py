"""Check that physical plans scale: column pruning, few shuffles, and Python UDFs only for tree traversal."""

import re

import pytest

from oddhours import NoUsableRowsError, detect
from oddhours.operators.evaluation import contamination_sweep
from oddhours.plans import jobs
from oddhours.plans.ingest import roll_up_log
from oddhours.queries import detection, features, ingestion, modelling, reports
from oddhours.queries.inputs import RECORD_KEY, records
from oddhours.sources.csv_files import write_csv
from oddhours.sources.growing_tables import UpsertTable
from tests.helpers import counting_jobs, get_executed_plan, collect_sorted_rows

EXPECTED_SHUFFLES = {
    ingestion.coerce_event_measures: 0,
    ingestion.dominant_device: 2,
    ingestion.rollup_user_day: 2,
    features.user_baselines: 2,
    features.approx_user_baselines: 1,
    features.past_only_baselines: 1,
    features.engineer_features: 0,
    modelling.standard_scale: 0,
    modelling.one_hot_encode: 0,
    reports.risk_tiers: 0,
    reports.contamination_sweep: 1,
    reports.scatter_sample: 0,
    reports.top_risk_users: 1,
}
# Maximum Spark jobs per query, including eager jobs that run while it is built and so are not in its plan.
MAX_JOBS = {
    features.engineer_features: 10,
    detection.evaluate_detection: 33,
    detection.detect_and_rank_users: 42,
}
EXPECTED_SCAN_COLUMNS = {
    ingestion.dominant_device: {"employee", "pc"},
    features.volume_features: {"record_id", "file_access_count", "email_sent_count"},
    modelling.one_hot_encode: {"record_id", "device_used"},
    reports.daily_anomaly_trend: {"activity_date", "anomaly_score"},
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_query_runs_in_jvm_with_expected_shuffle_count(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLES[query]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query", EXPECTED_SCAN_COLUMNS, ids=lambda query: query.__name__
)
def test_query_prunes_unused_columns(spark, sample_dir, query):
    [scan_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(query(spark, sample_dir))
    )
    assert set(re.findall(r"(\w+)#", scan_columns)) == EXPECTED_SCAN_COLUMNS[query]


@pytest.mark.parametrize("query", MAX_JOBS, ids=lambda query: query.__name__)
def test_query_job_count_is_bounded(spark, awkward_dir, query):
    with counting_jobs(spark) as job_ids:
        query(spark, awkward_dir).collect()
    assert len(job_ids) <= MAX_JOBS[query]


def test_detect_csv_job_count_is_bounded_with_all_reports(spark, awkward_dir, tmp_path):
    write_csv(records(spark, awkward_dir), f"{tmp_path}/csv")
    with counting_jobs(spark) as job_ids:
        jobs.detect_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/reports", key=RECORD_KEY)
    assert len(job_ids) <= 70


def make_log_with_twenty_partitions(spark, user="'ann'", file_count="'2'"):
    column_exprs = (
        f"{user} AS user",
        "'2025-01-06' AS date",
        f"{file_count} AS file_count",
        "'1' AS attachments",
    )
    return spark.range(100, numPartitions=20).selectExpr(*column_exprs)


def test_log_validation_short_circuits_on_first_partition(spark):
    with counting_jobs(spark) as job_ids:
        roll_up_log(make_log_with_twenty_partitions(spark))
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [1, 1]


@pytest.mark.parametrize(
    ("user", "file_count", "files"),
    [
        ("IF(id = 99, 'ann', NULL)", "'2'", 2),
        ("'ann'", "IF(id = 99, '7', NULL)", 7),
        ("'ann'", "IF(id = 99, 'NA', NULL)", 100),
    ],
)
def test_user_and_file_count_checks_scan_through_last_partition(
    spark, user, file_count, files
):
    assert collect_sorted_rows(
        roll_up_log(make_log_with_twenty_partitions(spark, user, file_count)),
        "file_access_count",
    ) == [(files,)]


@pytest.mark.parametrize("kept", ["true", "false"])
def test_log_without_users_is_rejected(spark, kept):
    with pytest.raises(NoUsableRowsError):
        roll_up_log(
            make_log_with_twenty_partitions(spark, user="IF(id = 99, '', NULL)").filter(
                kept
            )
        )


def test_normalize_uploads_scans_input_once(spark, sample_dir):
    assert (
        get_executed_plan(ingestion.normalize_uploads(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_contamination_sweep_returns_all_rates_for_empty_input(spark, awkward_dir):
    sweep_df = contamination_sweep(
        records(spark, awkward_dir, "scored_history").limit(0)
    )
    assert collect_sorted_rows(sweep_df) == [
        (percent, None, 0, 0, 0, 0, 0, 0) for percent in range(1, 31)
    ]


def test_user_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_executed_plan(
        features.user_baselines(spark, sample_dir).filter("user_id = 'ann'")
    )
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(user_id,ann\)", plan)


def test_read_after_small_upsert_avoids_shuffle(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for version, keys_df in enumerate([spark.range(1000), spark.range(2)]):
        table.write(keys_df.selectExpr("nullif(id, 0) AS id", f"{version} AS version"))
    assert "hashpartitioning" not in get_executed_plan(table.read())
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (0, 998),
        (1, 2),
    ]


def test_score_flag_and_tier_share_one_forest_traversal(spark, barren_dir):
    df = records(spark, barren_dir)
    assert (
        get_executed_plan(detect(df, RECORD_KEY).model.score(df)).count("walk_trees(")
        == 1
    )
