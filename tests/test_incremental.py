"""Test that incremental stores and streams match batch results regardless of input splits or interruptions."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from oddhours import detect, normalize, read_published
from oddhours.operators.baselines import add_deltas, attach_baselines, user_baselines
from oddhours.operators.charts import daily_counts
from oddhours.operators.rollup import merge_user_days, aggregate_partial_user_days
from oddhours.operators.upload_records import check_uploads, parse_upload_events
from oddhours.operators.users import get_top_suspicious_users, aggregate_user_totals
from oddhours.plans.incremental import BaselineStore, DeltaStore, UserDayStore
from oddhours.plans.ingest import roll_up_log
from oddhours.plans.saved_forest import compute_raw_score_cutoffs
from oddhours.queries.inputs import RECORD_KEY, records, saved_forest
from oddhours.schema import CANONICAL_COLUMNS
from oddhours.sources import growing_tables
from oddhours.sources.files import Location
from oddhours.sources.tables import read_table, create_small_dataframe
from oddhours.streaming import alerts, cleaning, rollups
from oddhours.streaming.running import read_file_stream
from tests.helpers import assert_same_table, collect_sorted_rows


@contextmanager
def stopping_before_commit(table_name):
    """Fail a write to the named table after its data files are written but before the commit marker is created."""
    original_create = Location.create

    def create_or_fail(location, text=""):
        if location.name == "_COMMITTED" and f"/{table_name}/" in location.path:
            raise InterruptedError
        original_create(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (InterruptedError, StreamingQueryException)
    ):
        patch.setattr(Location, "create", create_or_fail)
        yield


@pytest.fixture
def run_stream(spark, tmp_path):
    """Return a runner that restarts the stream for each input batch and forces a replay of the second batch."""

    def run(batches, start_stream, failing_table=None):
        input_dir = tmp_path / "inbox"
        output = tmp_path / "output"

        def process_available():
            queries = start_stream(
                read_file_stream(spark, str(input_dir), batches[0].schema), str(output)
            )
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()

        for batch_id, batch in enumerate(batches):
            batch.write.mode("append").parquet(str(input_dir))
            if failing_table and batch_id == 1:
                with stopping_before_commit(failing_table):
                    process_available()
            process_available()
            if batch_id == 1:
                # Spark treats a batch missing from its checkpoint commit log as interrupted and replays it.
                for commit_file in [
                    *output.glob("**/commits/1"),
                    *output.glob("**/commits/.1.crc"),
                ]:
                    commit_file.unlink()
                process_available()
        return str(output)

    return run


def split_into_thirds(df):
    return [
        df.filter(F.pmod(F.hash(df.columns[0]), F.lit(3)) == bucket)
        for bucket in range(3)
    ]


@pytest.fixture(scope="module")
def judge(spark, awkward_dir):
    forest = saved_forest(spark, awkward_dir)
    cutoffs = compute_raw_score_cutoffs(records(spark, awkward_dir), forest)
    return lambda df: alerts.score_with_cutoffs(df, forest, cutoffs)


@pytest.fixture(scope="module")
def incoming(spark, awkward_dir):
    return read_table(spark, awkward_dir, "incoming_activity")


def test_logons_are_split_into_clean_and_quarantined(spark, awkward_dir, run_stream):
    log = read_table(spark, awkward_dir, "logon_log")
    output = run_stream(split_into_thirds(log), cleaning.clean_logons)
    expected = cleaning.validate_logons(log)
    assert_same_table(spark.read.parquet(f"{output}/clean"), expected.dropna())
    assert_same_table(
        spark.read.parquet(f"{output}/quarantine"),
        expected.exceptAll(expected.dropna()),
    )


def test_streamed_user_days_match_batch_rollup(spark, awkward_dir, run_stream):
    log = read_table(spark, awkward_dir, "endpoint_log")
    output = run_stream(
        split_into_thirds(log), rollups.maintain_user_days, failing_table="user_days"
    )
    assert_same_table(
        UserDayStore(spark, output).read().select(*CANONICAL_COLUMNS), roll_up_log(log)
    )


def test_streamed_uploads_are_merged_or_quarantined(spark, awkward_dir, run_stream):
    uploads = read_table(spark, awkward_dir, "csv_uploads")
    output = run_stream(
        split_into_thirds(uploads), rollups.merge_uploads, failing_table="tallies"
    )
    per_file = aggregate_partial_user_days(
        parse_upload_events(uploads, require_keys=True), ["upload_id"]
    )
    merged = merge_user_days(per_file, count_as="event_count")
    assert_same_table(UserDayStore(spark, output).read().drop("last_load"), merged)

    rejected = collect_sorted_rows(
        check_uploads(uploads, require_keys=True).filter("status <> 'ok'"),
        "upload_id",
        "status",
    )
    assert (
        collect_sorted_rows(
            rollups.get_upload_quarantine_table(spark, output).read(),
            "upload_id",
            "reason",
        )
        == rejected
    )
    assert {reason for _, reason in rejected} == {
        "unreadable",
        "empty",
        "no_key_columns",
        "no_usable_rows",
    }


def test_streamed_baselines_include_historical_and_incoming_records(
    spark, awkward_dir, incoming, run_stream
):
    history = records(spark, awkward_dir)

    def start_stream(stream_df, output):
        return rollups.maintain_baselines(stream_df, output, history)

    output = run_stream(
        split_into_thirds(incoming), start_stream, failing_table="baselines"
    )
    all_records = history.unionByName(
        records(spark, awkward_dir, "incoming_activity"), allowMissingColumns=True
    )
    assert_same_table(BaselineStore(spark, output).read(), user_baselines(all_records))


def test_alerts_are_written_exactly_once(spark, incoming, judge, run_stream):
    output = run_stream(
        split_into_thirds(incoming),
        lambda stream_df, output: alerts.write_alerts(judge(stream_df), output),
    )
    expected = judge(incoming).filter("predicted_anomaly = 1")
    assert expected.count() > 5
    assert_same_table(spark.read.parquet(f"{output}/alerts"), expected)


def test_streamed_model_predictions_match_batch(
    spark, awkward_dir, incoming, run_stream
):
    model = detect(records(spark, awkward_dir), RECORD_KEY).model

    def start_stream(stream_df, output):
        return alerts.start_scoring_stream(stream_df, model, output)

    output = run_stream(
        split_into_thirds(incoming), start_stream, failing_table="scored_records"
    )
    assert_same_table(
        alerts.get_scored_records_table(spark, output).read(),
        model.score(normalize(incoming)),
        tolerance=0,
    )


def test_late_records_update_daily_trend(spark, incoming, judge, run_stream):
    def start_stream(stream_df, output):
        return alerts.maintain_daily_trend(judge(stream_df), output)

    output = run_stream(
        split_into_thirds(incoming), start_stream, failing_table="daily_trend"
    )
    assert_same_table(
        alerts.get_daily_trend_table(spark, output).read(),
        daily_counts(judge(incoming)),
    )


def test_streamed_top_users_match_batch(spark, incoming, judge, run_stream):
    def start_stream(stream_df, output):
        return alerts.maintain_top_users(judge(stream_df), output, limit=4)

    output = run_stream(
        split_into_thirds(incoming), start_stream, failing_table="contenders"
    )
    assert_same_table(
        read_published(spark, f"{output}/top_users"),
        get_top_suspicious_users(aggregate_user_totals(judge(incoming)), 4),
    )


def test_inactive_user_moves_up_when_top_user_mean_score_drops(spark, run_stream):
    def make_scored_batch(*rows):
        df = create_small_dataframe(
            spark, rows, "user_id string, anomaly_score double, predicted_anomaly int"
        )
        return df.selectExpr(
            "*",
            "0D AS file_access_count",
            "0D AS email_sent_count",
            "0 AS off_hours_activity",
        )

    batches = [
        make_scored_batch(("ann", 0.9, 1), ("bo", 0.9, 1)),
        make_scored_batch(("cy", 0.2, 0)),
        make_scored_batch(("ann", 0.1, 0)),
    ]
    output = run_stream(
        batches,
        lambda stream_df, output: alerts.maintain_top_users(stream_df, output, limit=1),
    )
    assert collect_sorted_rows(
        read_published(spark, f"{output}/top_users"), "user_id"
    ) == [("bo",)]


def test_attachment_fallback_is_disabled_once_any_load_has_file_counts(spark, tmp_path):
    store = UserDayStore(spark, str(tmp_path))
    schema = "user string, date string, file_count string, attachments string"
    store.add_log(
        create_small_dataframe(spark, [("ann", "2025-01-06", "", "4")], schema), "first"
    )
    assert collect_sorted_rows(store.read(), "user_id", "file_access_count") == [
        ("ann", 4)
    ]
    store.add_log(
        create_small_dataframe(spark, [(None, "2025-01-07", "9", "1")], schema),
        "second",
    )
    assert collect_sorted_rows(store.read(), "user_id", "file_access_count") == [
        ("ann", 0)
    ]


def test_rejects_load_without_user_column(spark, tmp_path):
    with pytest.raises(ValueError, match="user and a date"):
        UserDayStore(spark, str(tmp_path)).add_log(
            create_small_dataframe(spark, [["2025-01-06"]], "date string"), "first"
        )


def test_load_rewrites_only_affected_user_days_after_compaction(
    spark, awkward_dir, tmp_path
):
    log = read_table(spark, awkward_dir, "logon_log")
    store = UserDayStore(spark, str(tmp_path))
    late_events = log.filter("employee = 'busy' AND event_date LIKE '2025-03-08 %'")
    store.add_log(log, "march")
    store.compact()
    store.add_log(late_events, "may")
    store.add_log(log, "march")
    assert store.days.read_commit("may").count() == 1
    assert_same_table(
        store.read().select(*CANONICAL_COLUMNS), roll_up_log(log.union(late_events))
    )


def test_delta_store_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    df = records(spark, awkward_dir)
    store = DeltaStore(spark, str(tmp_path / "deltas"), RECORD_KEY)
    new_records = df.filter("user_id = 'ann' AND login_hour > 12")
    store.merge(df.exceptAll(new_records))
    snapshot = store.read().toArrow()
    with stopping_before_commit("deltas"):
        store.merge(new_records)
    assert_same_table(store.read(), snapshot)

    store.merge(new_records)
    store.merge(new_records)
    assert_same_table(
        store.read(), add_deltas(attach_baselines(df)).select(store.read().columns)
    )
    *_, latest_marker = markers = sorted(tmp_path.glob("deltas/*/_COMMITTED"))
    assert len(markers) == 2
    assert collect_sorted_rows(
        spark.read.parquet(str(latest_marker.parent)).select("user_id").distinct()
    ) == [("ann",)]


def test_compaction_bounds_commit_count_and_recovers_from_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(growing_tables, "COMMITS_PER_FOLD", 2)
    log = read_table(spark, awkward_dir, "logon_log")
    store = UserDayStore(spark, str(tmp_path))
    loads = [
        log.filter(F.pmod(F.hash("logon_id"), F.lit(9)) == bucket)
        for bucket in range(9)
    ]
    for index, load in enumerate(loads):
        if index in (2, 4):
            with stopping_before_commit("tallies" if index == 2 else "user_days"):
                store.add_log(load, f"load-{index}")
        store.add_log(load, f"load-{index}")
        for table in (store.tallies, store.days):
            assert (
                len(
                    {file.split("commit=")[1][:8] for file in table.read().inputFiles()}
                )
                <= 4
            )
    store.add_log(loads[0], "load-0")
    assert_same_table(store.read().select(*CANONICAL_COLUMNS), roll_up_log(log))
    assert not list(tmp_path.glob("*/commit=*-load-[0-5]"))
