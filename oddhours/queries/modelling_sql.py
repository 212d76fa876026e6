"""DuckDB SQL equivalents of the queries in :mod:`oddhours.queries.modelling`."""

from oddhours.queries.ingestion_sql import ENDPOINT_EVENTS
from oddhours.queries.shared_sql import (
    ACTIVITY,
    INCOMING,
    ISOLATION_SCORE,
    features,
    top_devices_sql,
    judged,
    leaf_path_lengths_sql,
    percentile_sql,
    quoted_list_sql,
    roll_up,
    saved_forest_score_sql,
    top_users_sql,
    training,
    round_hours_sql,
)
from oddhours.schema import MEASURES, NUMERIC_FEATURES


def _statistics_sql(feature_names) -> str:
    """Build SQL that computes per-feature imputation and scaling statistics from the ``train`` CTE."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, count(*) - count({name}) AS filled_rows, median({name}::DOUBLE) AS median,
                   favg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
            FROM (SELECT {name}, coalesce({name}, (SELECT median({name}::DOUBLE) FROM train)) AS x FROM train)
            HAVING count({name}) > 0"""
        for name in feature_names
    )


def _fitted_statistic_sql(statistic: str, name: str) -> str:
    return f"(SELECT {statistic} FROM statistics WHERE feature = '{name}')"


def _impute_sql(name: str) -> str:
    return f"if({_fitted_statistic_sql('median', name)} IS NULL, NULL, coalesce({name}, {_fitted_statistic_sql('median', name)}))"


def _scale_sql(name: str) -> str:
    return f"({_impute_sql(name)} - {_fitted_statistic_sql('mean', name)}) / {_fitted_statistic_sql('scale', name)}"


def _one_hot_encode_sql(source: str) -> str:
    """Build SQL that adds the device's ``hot_index`` and ``encoded`` vector to ``source``, fitted on ``train``."""
    return f"""(
        SELECT *, [coalesce(place = hot_index, false)::DOUBLE
                   FOR place IN range(len(levels) + pooled::INTEGER)] AS encoded
        FROM (SELECT *, coalesce(list_position(levels, coalesce(device_used, 'unknown')) - 1,
                                 if(pooled, 24, NULL))::INTEGER AS hot_index
              FROM (SELECT *, (SELECT list(d ORDER BY d) FROM {top_devices_sql("train", 24)}) AS levels,
                           (SELECT count(*) = 25 FROM {top_devices_sql("train", 25)}) AS pooled
                    FROM {source})))"""


_FITTED_MEASURES = (
    f"WITH train AS {training(ACTIVITY)}, statistics AS ({_statistics_sql(MEASURES)})"
)
_FITTED_FEATURES = f"""
    WITH featured AS {features(ACTIVITY)}, train AS {training("featured")},
    statistics AS ({_statistics_sql(NUMERIC_FEATURES)})"""
_VECTOR = f"[x FOR x IN [{', '.join(map(_scale_sql, NUMERIC_FEATURES))}] IF x IS NOT NULL] || encoded"

TRAINING_ROWS = (
    f"SELECT record_id, user_id, activity_date, anomaly_label FROM {training(ACTIVITY)}"
)

MEDIAN_IMPUTED_MEASURES = f"""
    {_FITTED_MEASURES}
    SELECT record_id, {", ".join(f"{_impute_sql(name)} AS {name}" for name in MEASURES)} FROM {ACTIVITY}"""

SCALED_MEASURES = f"""
    {_FITTED_MEASURES}
    SELECT record_id, {", ".join(f"{_scale_sql(name)} AS {name}" for name in MEASURES)} FROM {ACTIVITY}"""

MODE_IMPUTED_DEVICES = f"""
    SELECT record_id, coalesce(given, usual) AS device_used,
           (given IS NULL AND usual IS NOT NULL)::INTEGER AS was_filled
    FROM (SELECT record_id, device_used AS given,
                 (SELECT device_used FROM {training(ACTIVITY)} WHERE device_used IS NOT NULL
                  GROUP BY device_used ORDER BY count(*) DESC, device_used LIMIT 1) AS usual
          FROM {ACTIVITY})"""

ONE_HOT_DEVICES = f"""
    WITH train AS {training(ACTIVITY)} SELECT record_id, hot_index, encoded FROM {_one_hot_encode_sql(ACTIVITY)}"""

FEATURE_STATISTICS = f"{_FITTED_FEATURES} SELECT * FROM statistics"

FEATURE_VECTORS = f"""
    {_FITTED_FEATURES}
    SELECT record_id, (record_id IN (SELECT record_id FROM train))::INTEGER AS is_training, {_VECTOR} AS features
    FROM {_one_hot_encode_sql("featured")}"""

INCOMING_VECTORS = f"""
    {_FITTED_FEATURES}
    SELECT record_id, coalesce(user_id IN (SELECT user_id FROM activity_records), false)::INTEGER AS known_user,
           {_VECTOR} AS features
    FROM {_one_hot_encode_sql(features(INCOMING, ACTIVITY))}"""

SAVED_FOREST_SCORES = f"""
    WITH scores AS (
        SELECT record_id, anomaly_label, sum(path)::DOUBLE / count(*) AS mean_path_length,
               {ISOLATION_SCORE} AS isolation_score
        FROM {leaf_path_lengths_sql(ACTIVITY, "record_id, anomaly_label")} GROUP BY record_id, anomaly_label)
    SELECT record_id, mean_path_length, isolation_score,
           isolation_score - {percentile_sql(training("scores"), "isolation_score", 92)} AS anomaly_score
    FROM scores"""

SAVED_FOREST_TOP_USERS = f"""
    WITH days AS ({round_hours_sql(roll_up(ENDPOINT_EVENTS))}),
    scores AS {saved_forest_score_sql("days", "user_id, activity_date")}
    {top_users_sql(judged("scores"))}"""

_MASKED_MEASURES = ", ".join(
    f"if(subset & {1 << bit} > 0, {name}, NULL) AS {name}"
    for bit, name in enumerate(MEASURES)
)
SHAPLEY_VALUES = f"""
    WITH scores AS {saved_forest_score_sql(ACTIVITY)},
    masked AS (SELECT record_id, subset, {_MASKED_MEASURES}
               FROM (SELECT *, unnest(range(32)) AS subset FROM {judged("scores")} WHERE predicted_anomaly = 1)),
    worth AS (SELECT record_id, subset, bit_count(subset)::INTEGER AS members, {ISOLATION_SCORE} AS score
              FROM {leaf_path_lengths_sql("masked", "record_id, subset")} GROUP BY record_id, subset)
    SELECT record_id, feature,
           sum(if(subset & bit > 0, [24, 6, 4, 6, 24][members], -[24, 6, 4, 6, 24][members + 1]) * score)
               / 120 AS contribution,
           max(score) FILTER (subset = 0) AS base_score, max(score) FILTER (subset = 31) AS isolation_score
    FROM (SELECT *, unnest([{quoted_list_sql(MEASURES)}]) AS feature, unnest([1, 2, 4, 8, 16]) AS bit FROM worth)
    GROUP BY record_id, feature"""

FLAGS_BY_FOREST_SIZE = f"""
    WITH tree_sizes AS (
        SELECT tree_id, unnest(range((row_number() OVER (ORDER BY tree_id) + 24) // 25,
                                     (count(*) OVER () + 24) // 25 + 1))::INTEGER AS round_no
        FROM saved_forest),
    scores AS (SELECT round_no, record_id, {ISOLATION_SCORE} AS score
               FROM {leaf_path_lengths_sql(ACTIVITY, "record_id")} JOIN tree_sizes USING (tree_id) GROUP BY round_no, record_id),
    trials AS (SELECT *, {percentile_sql("(FROM scores s WHERE s.round_no = t.round_no)", "score", 92)} AS threshold
               FROM (SELECT round_no, count(*)::INTEGER AS trees FROM tree_sizes GROUP BY round_no) t),
    flags AS (SELECT *, score > threshold AS flag, lag(flag) OVER (PARTITION BY record_id ORDER BY round_no) AS earlier
              FROM trials LEFT JOIN scores USING (round_no)),
    compared AS (
        SELECT round_no, trees, threshold, count(*) FILTER (flag) AS flagged,
               if(round_no > 1, coalesce(count(*) FILTER (flag AND earlier)
                                          / nullif(count(*) FILTER (flag OR earlier), 0), 1),
                  NULL) AS overlap,
               coalesce(overlap >= 0.98, false) AS converged
        FROM flags GROUP BY round_no, trees, threshold)
    SELECT * FROM compared WHERE round_no <= coalesce((SELECT min(round_no) FROM compared WHERE converged), round_no)"""
