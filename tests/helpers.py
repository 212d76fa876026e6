"""Table comparisons and other assertions shared across test modules."""

import csv
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    assert_same_table(result, run_sql(sql, data_dir))


def assert_same_table(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or Arrow tables have the same schema and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    return _get_sorted_rows((df.select(*columns) if columns else df).toArrow())


def read_csv_rows(directory) -> list[dict]:
    """Read the records from a directory of CSV files with headers, in file name order."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def compute_roc_auc(pdf: pd.DataFrame, score_column: str = "anomaly_score") -> float:
    labelled = pdf.dropna(subset=["anomaly_label"])
    is_anomaly = labelled["anomaly_label"] == 1
    n_positive = is_anomaly.sum()
    n_negative = (~is_anomaly).sum()
    return (
        labelled[score_column].rank()[is_anomaly].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)


def assert_predictions_match_scores(
    pdf: pd.DataFrame, contamination: float = 0.08
) -> None:
    scores = pdf["anomaly_score"]
    high, medium = scores.quantile([1 - contamination, 0.75])
    assert scores.between(-1, 1).all()
    assert (pdf["predicted_anomaly"] == (scores > high)).all()
    assert list(pdf["risk_level"]) == [
        "High" if s >= high else "Medium" if s >= medium else "Low" for s in scores
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle in its plan."""

    def collect_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


@contextmanager
def counting_jobs(spark) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of all Spark jobs run in the block.

    This includes jobs triggered while building queries.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
