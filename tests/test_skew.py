"""Check that skew-aware operators match their naive equivalents and balance work across partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oddhours.functions.draws import Draws
from oddhours.operators.baselines import (
    add_deltas,
    attach_past_baselines,
    user_baselines,
)
from oddhours.operators.importance import approx_feature_importance, feature_importance
from oddhours.operators.joins import find_hot_keys, join_lookup
from oddhours.operators.ordering import (
    add_row_numbers,
    sample_rows,
    select_top_rows,
    with_content_key,
)
from oddhours.operators.upload_records import parse_upload_records
from oddhours.queries.features_sql import POINT_IN_TIME_DELTAS
from oddhours.queries.inputs import records
from oddhours.schema import BASELINE_FEATURES, DELTA_FEATURES
from oddhours.sources.scratch import materialize
from oddhours.sources.tables import create_small_dataframe
from tests.helpers import (
    assert_matches_sql,
    assert_same_table,
    get_executed_plan,
    collect_sorted_rows,
)

CONSTANT_MEASURES = (
    "1D AS file_access_count",
    "2D AS email_sent_count",
    "9D AS login_hour",
)


@pytest.fixture
def unaided(spark):
    """Return a session with auto-broadcast and AQE disabled, so each operator's partitioning is preserved."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_table(spark, num_rows=30_000):
    """Build a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('user', id % 1000) END"
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id", f"{key_expr} AS user_id"
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_large_lookup_is_salted_instead_of_broadcast(unaided, how):
    df = make_skewed_table(unaided)
    lookup_df = df.where("user_id NOT LIKE '%7'").groupBy("user_id").count()
    joined_df = join_lookup(
        df, lookup_df, "user_id", how, max_broadcast_bytes=1000, hot_key_rows=100
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 0.15
    assert_same_table(
        joined_df, df.join(lookup_df, "user_id", how).select(joined_df.columns)
    )


def test_highly_compressed_large_lookup_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(1000).selectExpr(
            "concat('user', id) AS user_id", "repeat('x', 70000) AS note"
        )
    )
    assert "Broadcast" not in get_executed_plan(
        join_lookup(make_skewed_table(spark), lookup_df, "user_id")
    )


def test_small_lookup_join_avoids_shuffle(unaided):
    joined_df = join_lookup(
        make_skewed_table(unaided),
        unaided.range(1).selectExpr("'hot' AS user_id", "7 AS level"),
        "user_id",
    )
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df.groupBy("level").count()) == [
        (None, 20_000),
        (7, 10_000),
    ]


def test_hot_keys_are_counted_exactly(spark):
    assert find_hot_keys(make_skewed_table(spark), "user_id", 100) == {"hot": 10_000}


def test_row_numbers_are_contiguous_with_skewed_sort_key(unaided):
    df = make_skewed_table(unaided)
    sort_order = [F.desc("user_id"), "id"]
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    )
    numbered_df = add_row_numbers(df, sort_order, "place", start=1)
    assert len(numbered_df.inputFiles()) == 16
    assert_same_table(numbered_df, expected_df)
    assert add_row_numbers(df.limit(0), sort_order, "place").count() == 0


@pytest.mark.parametrize("rows", [3, 1000])
def test_top_rows_are_ranked_for_inputs_below_and_above_limit(unaided, rows):
    top_df = select_top_rows(
        unaided.range(rows, numPartitions=3), [F.desc("id")], 5, "place", "int"
    )
    assert collect_sorted_rows(top_df, "place", "id") == [
        (index + 1, rows - 1 - index) for index in range(min(rows, 5))
    ]


def test_content_key_distinguishes_duplicates_and_ignores_row_order(spark):
    df = make_skewed_table(spark, 600).drop("id")
    keyed_df = with_content_key(df, "key")
    assert collect_sorted_rows(keyed_df, "key") == [(key,) for key in range(600)]
    assert_same_table(keyed_df, with_content_key(df.orderBy(F.rand(1)), "key"))


def test_sample_has_exact_size_and_ignores_row_order(spark):
    df = make_skewed_table(spark)
    sample_df = sample_rows(df, 2000, Draws(["id"]))
    ids = sample_df.toPandas()["id"]
    assert ids.nunique() == 2000 and abs((ids < 15_000).mean() - 0.5) < 0.04
    assert_same_table(sample_df, sample_rows(df.repartition(5), 2000, Draws(["id"])))
    assert sample_rows(df.limit(5), 2000, Draws(["id"])).count() == 5


@pytest.mark.parametrize("busy_rows", [5, 60])
def test_past_baselines_match_sql_when_hot_keys_are_split(
    spark, awkward_dir, busy_rows
):
    deltas_df = add_deltas(
        attach_past_baselines(records(spark, awkward_dir), busy_rows)
    )
    assert_matches_sql(
        deltas_df.select("record_id", *BASELINE_FEATURES, *DELTA_FEATURES),
        POINT_IN_TIME_DELTAS,
        awkward_dir,
    )


@pytest.mark.parametrize("seconds", ["id", "0"], ids=["distinct times", "one time"])
def test_hot_key_history_is_spread_across_partitions(unaided, seconds):
    timestamp_expr = (
        f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '2025-01-01') AS activity_date"
    )
    df = make_skewed_table(unaided).selectExpr("*", timestamp_expr, *CONSTANT_MEASURES)
    baselines_df = attach_past_baselines(df, busy_rows=100)
    assert (
        get_max_partition_fraction(baselines_df.where("user_activity_days >= 0")) < 0.15
    )
    assert baselines_df.agg(F.max("user_activity_days")).first()[0] == (
        9_999 if seconds == "id" else 0
    )


def test_all_hot_keys_are_split_regardless_of_key_count(unaided):
    num_users, num_hours = 1200, 12
    timestamp_expr = f"timestampadd(HOUR, id DIV {num_users}, TIMESTAMP_NTZ '2025-01-01') AS activity_date"
    df = unaided.range(num_users * num_hours).selectExpr(
        "id", f"string(id % {num_users}) AS user_id", timestamp_expr, *CONSTANT_MEASURES
    )
    actual_pdf = (
        attach_past_baselines(df, busy_rows=4)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        len(actual_pdf) == num_users * num_hours
        and (actual_pdf["user_activity_days"] == actual_pdf["id"] // num_users).all()
    )
    assert actual_pdf.groupby("user_id")["task"].nunique().min() > 1


def test_distinct_timestamps_are_counted_across_date_ranges_and_before_epoch(spark):
    timestamp_expr = "timestampadd(HOUR, 8 * (id % 1500), TIMESTAMP_NTZ '1969-06-01') AS activity_date"
    df = (
        make_skewed_table(spark)
        .selectExpr("user_id", timestamp_expr, *CONSTANT_MEASURES)
        .dropna()
    )
    expected_df = df.groupBy("user_id").agg(
        F.count_distinct("activity_date").alias("user_activity_days")
    )
    assert_same_table(user_baselines(df).select(expected_df.columns), expected_df)


def test_large_upload_is_parsed_in_parallel_and_preserves_row_numbers(unaided):
    num_rows = 200_001
    large_csv = "user,file_count\n" + "".join(
        f"ann,{row_number}\n" for row_number in range(num_rows)
    )
    parsed_df = parse_upload_records(
        create_small_dataframe(
            unaided,
            [(1, large_csv), (2, "file_count\n0")],
            "upload_id bigint, csv_text string",
        )
    )
    assert get_max_partition_fraction(parsed_df) < 0.15
    assert (
        parsed_df.count()
        == parsed_df.where("row_no = file_access_count").distinct().count()
        == num_rows + 1
    )


@pytest.fixture(scope="module")
def hard_to_rank():
    """Return data with many ties, a rare flag, a feature present only for top scores, and two uninformative features."""
    rng, num_rows = np.random.default_rng(3), 20_000
    score = np.where(rng.random(num_rows) < 1 / 3, 0.1, rng.normal(size=num_rows))
    return pd.DataFrame(
        {
            "anomaly_score": score,
            "login_hour": np.where(
                rng.random(num_rows) < 0.1,
                np.nan,
                (score + rng.normal(size=num_rows)).round(),
            ),
            "file_access_count": -(score**3) + rng.normal(size=num_rows),
            "is_weekend": (score > 3).astype(float),
            "session_duration_minutes": np.where(
                score > 2.7, score + rng.normal(0, 0.1, num_rows), np.nan
            ),
            "email_sent_count": np.where(score == 0.1, rng.random(num_rows), np.nan),
            "failed_login_attempts": 1.0,
        }
    )


@pytest.mark.parametrize(
    ("rank_features", "tolerance"),
    [(feature_importance, 1e-12), (approx_feature_importance, 0.01)],
)
def test_rank_correlations_match_pandas(spark, hard_to_rank, rank_features, tolerance):
    scored_df = spark.createDataFrame(hard_to_rank).replace(float("nan"), None)
    expected = {
        name: hard_to_rank[[name, "anomaly_score"]].dropna().rank().corr().iloc[0, 1]
        for name in (
            "login_hour",
            "file_access_count",
            "is_weekend",
            "session_duration_minutes",
        )
    }
    assert dict(
        collect_sorted_rows(rank_features(scored_df), "feature", "correlation")
    ) == pytest.approx(expected, abs=tolerance)
    assert (
        rank_features(
            scored_df.select("anomaly_score", "failed_login_attempts")
        ).count()
        == 0
    )
