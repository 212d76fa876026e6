"""Tests for CSV I/O, published results and scratch tables. All file contents are synthetic."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from oddhours import (
    NoUsableRowsError,
    Reports,
    UnreadableFileError,
    normalize,
    read_csv,
    read_published,
)
from oddhours.operators.upload_records import check_uploads, parse_upload_records
from oddhours.plans.ingest import ingest_uploads
from oddhours.queries import ingestion, reports
from oddhours.queries.inputs import records
from oddhours.sources.commits import CommitLog, publish
from oddhours.sources.csv_files import read_csv_text
from oddhours.sources.growing_tables import AppendTable, UpsertTable
from oddhours.sources.scratch import drop_materialized, materialize, scratch_scope
from oddhours.sources.tables import read_table, create_small_dataframe
from oddhours.sources.uploads import read_upload_folder
from tests.helpers import assert_same_table, read_csv_rows, collect_sorted_rows


def write_files(folder, **texts):
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(
            text.encode() if isinstance(text, str) else text
        )
    return str(folder)


def test_csv_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    df = records(spark, awkward_dir, "scored_history")
    publish(df.repartition(3), str(tmp_path), "csv")
    assert_same_table(read_published(spark, str(tmp_path)), df, tolerance=0)


def test_csv_schema_inference_ignores_null_tokens(spark, tmp_path):
    header = "id,share,seen,note,blank\n"
    first_row = "9007199254740993,1,2025-01-04,7,\n"
    second_row = "NA,2.5,3/4/2025, x ,null\n"
    folder = write_files(tmp_path, a=header + first_row, b=header + second_row)
    df = read_csv(spark, folder)
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (None, 2.5, datetime(2025, 3, 4), " x ", None),
        (2**53 + 1, 1, datetime(2025, 1, 4), "7", None),
    ]


@pytest.mark.parametrize("line_break", ["", "\n"])
def test_read_csv_handles_bom_crlf_quoting_and_ragged_rows(spark, tmp_path, line_break):
    text = (
        f'\ufeffuser, pc\r\nann,"a,{line_break}""b"""\r\n\r\nbo\r\ncy,c\\,surplus\r\n'
    )
    df = read_csv(spark, write_files(tmp_path, a=text))
    assert collect_sorted_rows(df, "user", "pc") == [
        ("ann", f'a,{line_break}"b"'),
        ("bo", None),
        ("cy", "c\\"),
    ]


@pytest.fixture
def in_small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_only_files_without_multiline_records_are_split(in_small_splits, tmp_path):
    folder = write_files(
        tmp_path,
        plain="user,date\n" + "".join(f'"u,{row}",{row}\n' for row in range(1000)),
    )
    assert (
        read_csv_text(in_small_splits, folder)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 3
    )
    write_files(
        tmp_path,
        **{"with 100% breaks": "user,date\n" + 'ann,"one\n""two""\n"\n' * 1000},
    )
    expected = [("ann", 'one\n"two"\n')] * 1000 + sorted(
        (f"u,{row}", str(row)) for row in range(1000)
    )
    assert collect_sorted_rows(read_csv_text(in_small_splits, folder)) == expected


def test_synthetic_user_ids_follow_line_order_across_splits(in_small_splits, tmp_path):
    texts = {
        f"part{part}": "pc\n" + "".join(f"U{part}{row:03d}\n" for row in range(1000))
        for part in range(2)
    }
    normalized_df = normalize(
        read_csv_text(in_small_splits, write_files(tmp_path, **texts))
    )
    assert normalized_df.filter("user_id = device_used").count() == 2000


@pytest.mark.parametrize(
    "earlier", ["bo,usb\n", 'bo,"u\nsb"\n', 'bo,"\n"\n', 'bo,3.5" disk\n']
)
def test_unclosed_quote_raises_error_with_file_name(in_small_splits, tmp_path, earlier):
    malformed_csv = "user,pc\n" + earlier * 500 + 'ann,"vpn\n' + "cy,vpn\n" * 1000
    with pytest.raises(
        UnreadableFileError, match="broken.csv ends inside a quoted cell"
    ):
        read_csv(
            in_small_splits,
            write_files(tmp_path, whole="user,pc\n" + earlier, broken=malformed_csv),
        )


def test_unclosed_quote_is_detected_despite_later_quoted_field(
    in_small_splits, tmp_path
):
    text = 'user,pc\nann,"vpn\n' + "bo,usb\n" * 1000 + 'cy,"laptop"\n'
    with pytest.raises(
        UnreadableFileError,
        match="stray.csv has a quoted cell that runs into a later one",
    ):
        read_csv(in_small_splits, write_files(tmp_path, stray=text))


@pytest.mark.parametrize(
    "header, names",
    [
        (",user,date", ["_c0", "user", "date"]),
        ("user,date,", ["user", "date", "_c2"]),
        ("User,date,user", ["User_0", "date", "user"]),
        ('user_id,"long\nname",USER_ID', ["user_id", "long\nname", "USER_ID_2"]),
    ],
)
def test_blank_and_duplicate_column_names_are_resolved_by_position(
    spark, tmp_path, header, names
):
    df = read_csv_text(spark, write_files(tmp_path, a=f"{header}\na,b,c\n"))
    assert df.columns == names and collect_sorted_rows(df) == [("a", "b", "c")]


def test_missing_or_empty_csv_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_csv(spark, str(tmp_path / "nowhere"))
    with pytest.raises(NoUsableRowsError):
        read_csv(spark, write_files(tmp_path, empty=""))


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    with pytest.raises(UnreadableFileError, match="header of .*b.csv differs"):
        read_csv(
            spark, write_files(tmp_path, a="user,pc\nann,vpn\n", b="pc,user\nvpn,bo\n")
        ).collect()


def test_upload_folder_supports_mixed_schemas(spark, tmp_path):
    folder = write_files(
        tmp_path, a="user,pc\nann,vpn\n", b=b"Machine,actor\nusb,b\xffo\n"
    )
    uploads_df = read_upload_folder(spark, folder)
    assert collect_sorted_rows(uploads_df, "file_name") == [("a.csv",), ("b.csv",)]
    assert collect_sorted_rows(
        parse_upload_records(uploads_df), "user_id", "device_used"
    ) == [("ann", "vpn"), ("b\ufffdo", "usb")]


def test_uploads_above_max_text_bytes_produce_same_user_days_and_rejections(
    spark, tmp_path
):
    texts = {
        "plain": "User,Day,pc,file_count\nann,2025-01-06 08:00:00,vpn,2\nann,1/6/2025,usb,NA\n,2025-01-06,vpn,1\n",
        "mail": 'user,date,file_count,attachments,note\nbo,2025-01-07,,3,"two\nlines"\n',
        "unkeyed [1]": "pc,file_count\nvpn,1\nusb,2\n",
        "cut": 'user,date\n"ann',
        "undated": "user,date\nann,never\n",
        "blank": "\n\n",
    }
    (tmp_path / "inbox").mkdir()
    inbox = write_files(tmp_path / "inbox", **texts)
    results = []
    for max_bytes in (1, 1000):
        user_days_df = ingest_uploads(
            read_upload_folder(spark, inbox, max_text_bytes=max_bytes),
            f"{tmp_path}/{max_bytes}",
        )
        quarantine_df = read_published(spark, f"{tmp_path}/{max_bytes}/quarantine")
        results.append(
            (
                collect_sorted_rows(user_days_df),
                collect_sorted_rows(quarantine_df, "file_name", "reason"),
            )
        )
    assert results[0] == results[1] and list(map(len, results[0])) == [4, 3]


def test_large_fields_and_files_are_not_truncated(spark):
    long_field = 'line,""quoted""\n' * 100_000
    texts = [
        f'user,pc\nann,"{long_field}"\n',
        "user,pc\n" + '"ann",vpn\n' * 100_000,
        f'user,pc\nann,"{long_field}',
    ]
    uploads_df = create_small_dataframe(
        spark, enumerate(texts), "upload_id bigint, csv_text string"
    )
    assert collect_sorted_rows(check_uploads(uploads_df), "status", "data_rows") == [
        ("ok", 1),
        ("ok", 100_000),
        ("unreadable", 0),
    ]
    assert parse_upload_records(uploads_df).filter(
        "upload_id = 0"
    ).first().device_used == long_field.replace('""', '"')


@pytest.mark.parametrize("job", [ingestion.validate_uploads, ingestion.ingest_uploads])
def test_rejected_uploads_are_quarantined_intact(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    uploads_df = read_table(spark, awkward_dir, "csv_uploads")
    reasons_df = (
        check_uploads(uploads_df)
        .filter("status <> 'ok'")
        .selectExpr("upload_id", "status AS reason")
    )
    assert_same_table(
        read_published(spark, f"{tmp_path}/quarantine"),
        uploads_df.join(reasons_df, "upload_id"),
    )


def test_export_is_sorted_by_descending_score_across_files(spark, sample_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for _ in range(2):
        exported_df = reports.write_scored_csv(session, sample_dir, str(tmp_path))
    folder = CommitLog(spark, f"{tmp_path}/scored_records").latest().path
    sort_keys = [
        (-float(row["anomaly_score"]), int(row["record_id"]))
        for row in read_csv_rows(folder)
    ]
    assert len(exported_df.inputFiles()) > 1 and sort_keys == sorted(sort_keys)
    assert (
        len(sort_keys)
        == exported_df.count()
        == records(spark, sample_dir, "scored_history").count()
    )
    assert spark.read.csv(
        f"{tmp_path}/scored_records", header=True, multiLine=True, escape='"'
    ).count() == len(sort_keys)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_publish_overwrites_previous_result_only_on_success(
    spark, tmp_path, file_format
):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path, file_format)
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
            path,
            file_format,
        )
    native_reader = spark.read.format(file_format).option("header", True)
    assert read_published(spark, path).count() == native_reader.load(path).count() == 3
    publish(spark.range(5), path, file_format)
    assert native_reader.load(path).count() == 5

    (tmp_path / "notes.txt").write_text("the caller's own")
    publish(spark.range(0), path, file_format)
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "commit=00000004",
        "_superseded",
        "notes.txt",
    }
    assert_same_table(read_published(spark, path), spark.range(0))


def test_interrupted_publish_resumes_without_duplicate_commits(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected_df = reports.publish_score_reports(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Reports, "user_risk_table", lambda self: 1 / 0)
        reports.publish_score_reports(spark, awkward_dir, str(tmp_path), run="monday")
    assert_same_table(
        reports.publish_score_reports(spark, awkward_dir, str(tmp_path), run="monday"),
        expected_df,
    )
    assert len(list(tmp_path.glob("*/*/_COMMITTED"))) == 10


def test_appends_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for tag in ("first", "second", "first"):
        table.write(spark.range(2), tag)
    table.compact()
    table.write(spark.range(2), "second")
    table.write(spark.range(1), "third")
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (0,), (1,), (1,)]


def test_upsert_replaces_only_matching_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], partition_by=["half"])
    for version, keys_df in enumerate(
        [spark.range(3), spark.range(2, 4), spark.range(0)]
    ):
        table.write(
            keys_df.selectExpr("id", "id DIV 2 AS half", f"{version} AS version")
        )
    expected = [(0, 0, 0), (1, 0, 0), (2, 1, 1), (3, 1, 1)]
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert collect_sorted_rows(table.read()) == expected


def test_upsert_commits_are_ordered_numerically(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for version in range(1, 12):
        table.write(
            spark.range(1, numPartitions=1).withColumn("version", F.lit(version))
        )
    assert collect_sorted_rows(table.read()) == [(0, 11)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_df = materialize(session.range(3))
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(session.range(3)).inputFiles()[0]).path)
        assert scoped_file.is_relative_to(tmp_path) and scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_drop_materialized_only_deletes_scratch_tables(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    data_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    drop_materialized(materialized_df)
    assert not data_file.exists()

    publish(spark.range(3), str(tmp_path))
    with pytest.raises(KeyError):
        drop_materialized(read_published(spark, str(tmp_path)))
    assert read_published(spark, str(tmp_path)).count() == 3
