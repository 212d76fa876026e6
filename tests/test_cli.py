"""End-to-end CLI tests, from input files to published results."""

import pytest

from oddhours import read_published
from oddhours.cli import main
from oddhours.plans import jobs
from oddhours.plans.incremental import UserDayStore
from oddhours.plans.ingest import MAIL_LOG_FORMAT, roll_up_log
from oddhours.schema import CANONICAL_COLUMNS, DERIVED_FEATURES, PREDICTION_COLUMNS
from oddhours.sources.csv_files import read_csv_text, write_csv
from oddhours.sources.tables import read_table
from oddhours.streaming.alerts import get_scored_records_table
from tests.helpers import (
    assert_same_table,
    assert_predictions_match_scores,
    collect_sorted_rows,
)


@pytest.fixture
def as_csv(spark, awkward_dir, tmp_path):
    def export_table(name, transform=lambda df: df):
        write_csv(
            transform(read_table(spark, awkward_dir, name)).repartition(3),
            str(tmp_path / name),
        )
        return str(tmp_path / name)

    return export_table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI job and returns a reader for its published tables."""

    def run_job(*args):
        assert main([*args, "--output", f"{tmp_path}/{args[0]}"]) == 0
        return lambda name: read_published(spark, f"{tmp_path}/{args[0]}/{name}")

    return run_job


def test_detect_maps_aliases_and_publishes_every_report(run, as_csv, capsys):
    aliases = {
        "user_id": "Employee",
        "activity_date": "Day",
        "anomaly_label": "malicious",
    }
    path = as_csv(
        "activity_records", lambda df: df.drop("record_id").withColumnsRenamed(aliases)
    )
    read_output = run("detect", path, "--contamination", "0.05")
    scored_pdf = read_output("scored_records").toPandas()
    assert len(scored_pdf) == 401 and set(scored_pdf) >= {
        *CANONICAL_COLUMNS,
        *DERIVED_FEATURES,
        *PREDICTION_COLUMNS,
    }
    assert_predictions_match_scores(scored_pdf, 0.05)
    assert all(read_output(name).count() for name in jobs.ACTIVITY_REPORTS)
    assert "f1_score" in capsys.readouterr().out


def test_demo_runs_without_input(run):
    assert (
        run("demo", "--rows", "500", "--trees", "50")("key_findings")
        .first()
        .anomaly_count
        == 40
    )


def test_ingest_reads_multiline_messages(spark, awkward_dir, run, as_csv):
    path = as_csv("email_log")
    log_df = read_table(spark, awkward_dir, "email_log")
    assert_same_table(
        run("ingest", path, "--mail-log")("user_days"),
        roll_up_log(log_df, MAIL_LOG_FORMAT),
    )
    assert set(
        collect_sorted_rows(
            run("ingest", path)("user_days"), "file_access_count", "email_sent_count"
        )
    ) == {(0, 0)}


def test_detect_log_scores_user_days(spark, awkward_dir, run, as_csv):
    scored_df = run("detect-log", as_csv("endpoint_log"))("scored_records")
    assert_same_table(
        scored_df.select(*CANONICAL_COLUMNS),
        roll_up_log(read_table(spark, awkward_dir, "endpoint_log")),
    )


def test_rank_users_applies_top_n_limit(awkward_dir, run):
    options = ["--format", "parquet", "--no-rollup", "--key", "record_id", "--top", "3"]
    read_output = run("rank-users", f"{awkward_dir}/activity_records.parquet", *options)
    assert collect_sorted_rows(read_output("top_suspicious_users"), "user_rank") == [
        (1,),
        (2,),
        (3,),
    ]


def test_review_applies_filters(awkward_dir, run):
    read_output = run(
        "review",
        f"{awkward_dir}/logon_log.parquet",
        "--format",
        "parquet",
        "--high-only",
    )
    assert set(collect_sorted_rows(read_output("top_risk_users"), "risk_level")) == {
        ("High",)
    }


def test_score_requires_only_saved_model_artifacts(spark, run, as_csv, tmp_path):
    run("train", as_csv("activity_records"), "--key", "record_id")
    read_output = run(
        "score", as_csv("incoming_activity"), "--model", f"{tmp_path}/train"
    )
    assert (
        read_output("scored_records").dropna(subset=list(PREDICTION_COLUMNS)).count()
        == 401
    )

    input_dir = f"{tmp_path}/incoming_activity"
    run(
        "watch-activity",
        input_dir,
        "--model",
        f"{tmp_path}/train",
        "--schema",
        read_csv_text(spark, input_dir).schema.toDDL(),
    )
    assert_same_table(
        get_scored_records_table(spark, f"{tmp_path}/watch-activity").read(),
        read_output("scored_records"),
    )


def test_watch_log_processes_existing_csv_files(
    spark, awkward_dir, run, as_csv, tmp_path
):
    input_dir = as_csv("logon_log")
    output_dir = f"{tmp_path}/watch-log"
    run(
        "watch-log",
        input_dir,
        "--schema",
        read_csv_text(spark, input_dir).schema.toDDL(),
        "--files-per-batch",
        "2",
    )
    assert main(["compact", "--output", output_dir]) == 0
    user_days_df = UserDayStore(spark, output_dir).read().select(*CANONICAL_COLUMNS)
    assert_same_table(
        user_days_df, roll_up_log(read_table(spark, awkward_dir, "logon_log"))
    )


def test_watch_uploads_merges_files_with_different_schemas(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    texts = {
        "a": "user,date,file_count\nann,2025-01-06,1",
        "b": "Day,actor,file_accesses\n1/6/2025,ann,2",
    }
    for name, text in texts.items():
        (input_dir / f"{name}.csv").write_text(text)
        run("watch-uploads", str(input_dir))
    user_days_df = UserDayStore(spark, f"{tmp_path}/watch-uploads").read()
    assert collect_sorted_rows(
        user_days_df, "user_id", "file_access_count", "event_count"
    ) == [("ann", 3, 2)]


def test_detect_uploads_quarantines_malformed_files(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Both files are synthetic; the second is deliberately truncated.
    (input_dir / "good.csv").write_text(
        "user,date,file_count\nann,2025-01-06,1\nbo,2025-01-06,90\n"
    )
    (input_dir / "cut.csv").write_text('user,date\n"ann')
    read_output = run("detect-uploads", str(input_dir))
    assert collect_sorted_rows(
        read_output("scored_records"), "file_name", "user_id"
    ) == [("good.csv", "ann"), ("good.csv", "bo")]
    assert collect_sorted_rows(read_output("quarantine"), "file_name", "reason") == [
        ("cut.csv", "unreadable")
    ]


def test_invalid_input_exits_with_error_and_no_output(spark, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "output")]
    assert main(["detect", str(tmp_path / "nowhere.csv"), *output_args]) == 1
    assert main(["demo", "--contamination", "0.9", *output_args]) == 1
    assert (
        capsys.readouterr().err.count("error: ") == 2
        and not (tmp_path / "output").exists()
    )


@pytest.mark.parametrize(
    "job",
    [["detect"], ["ingest"], ["watch-log", "--schema", "user string, date string"]],
)
def test_unclosed_quote_fails_job_before_publishing(spark, tmp_path, capsys, job):
    (tmp_path / "inbox").mkdir()
    # Synthetic log with an unclosed quote.
    (tmp_path / "inbox" / "cut.csv").write_text(
        'user,date\nann,2025-01-06\n"bo,2025-01-06\ncy,2025-01-06\n'
    )
    assert main([*job, f"{tmp_path}/inbox", "--output", f"{tmp_path}/output"]) == 1
    assert "cut.csv ends inside a quoted cell" in capsys.readouterr().err and not list(
        tmp_path.glob("**/_COMMITTED")
    )


def test_rollup_reports_dropped_row_counts(run, tmp_path, caplog):
    (tmp_path / "log.csv").write_text(
        "user,date\nann,2025-01-06\nbo,06.01.2025\n,06.01.2025\nNA,2025-01-06\n"
    )
    assert collect_sorted_rows(run("ingest", f"{tmp_path}/log.csv")("intake")) == [
        (4, 2, 1)
    ]
    assert "2 have no time in a known format and 1 have no user" in caplog.text
    assert collect_sorted_rows(
        run("ingest", f"{tmp_path}/log.csv", "--time-format", "dd.MM.yyyy")("intake")
    ) == [(4, 0, 2)]
