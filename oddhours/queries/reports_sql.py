"""DuckDB SQL equivalents of the queries in :mod:`oddhours.queries.reports`."""

from oddhours.queries.shared_sql import (
    HISTORY,
    OFF_HOURS,
    null_if_missing_sql,
    features,
    judged,
    percentile_sql,
    top_users_sql,
)
from oddhours.schema import NUMERIC_FEATURES

_CLASSIFIED = judged(HISTORY)
_FLAGGED = f"(FROM {_CLASSIFIED} WHERE predicted_anomaly = 1)"
_PREDICTION_COLUMNS = "anomaly_score, predicted_anomaly, risk_level"
_OFF_HOURS_PERCENT = f"(SELECT coalesce(100 * avg({OFF_HOURS}), 0) FROM {_FLAGGED})"

_CONFUSION_COUNTS = """
    count(*) FILTER (anomaly_label = 1 AND predicted_anomaly = 1) AS tp,
    count(*) FILTER (anomaly_label = 0 AND predicted_anomaly = 1) AS fp,
    count(*) FILTER (anomaly_label = 1 AND predicted_anomaly = 0) AS fn,
    count(*) FILTER (anomaly_label = 0 AND predicted_anomaly = 0) AS tn"""


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> str:
    return f"""{_ratio_sql(tp, f"{tp} + {fp}")} AS precision, {_ratio_sql(tp, f"{tp} + {fn}")} AS recall,
               {_ratio_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")} AS f1_score"""


def _user_tiers_sql(source: str) -> str:
    return f"""
        SELECT user_id, worst AS anomaly_score,
               CASE WHEN worst >= {percentile_sql(source, "anomaly_score", 90)} THEN 'High'
                    WHEN worst >= {percentile_sql(source, "anomaly_score", 75)} THEN 'Medium' ELSE 'Low' END AS risk_level,
               anomaly_events, off_hours_activity_count
        FROM (SELECT user_id, max(anomaly_score) AS worst, sum(predicted_anomaly)::BIGINT AS anomaly_events,
                     sum({OFF_HOURS})::BIGINT AS off_hours_activity_count
              FROM {source} WHERE user_id IS NOT NULL GROUP BY user_id)"""


_METRICS = f"{_ratio_sql('tp + tn', 'tp + fp + fn + tn')} AS accuracy, {_class_metrics_sql('tp', 'fp', 'fn')}"

ANOMALY_FLAGS = (
    f"SELECT record_id, anomaly_score, threshold, predicted_anomaly FROM {_CLASSIFIED}"
)

RISK_TIERS = f"SELECT record_id, anomaly_score, threshold, medium_cutoff, risk_level FROM {_CLASSIFIED}"

REVIEW_QUEUE = f"""
    SELECT record_id, row_number() OVER (ORDER BY anomaly_score DESC, record_id) AS score_rank,
           user_id, activity_date, {_PREDICTION_COLUMNS}
    FROM {_CLASSIFIED}"""

FILTERED_RECORDS = f"""
    SELECT 'default' AS filter_name, record_id, user_id, {_PREDICTION_COLUMNS} FROM {_FLAGGED}
    UNION ALL SELECT 'high_and_medium', record_id, user_id, {_PREDICTION_COLUMNS} FROM {_CLASSIFIED} WHERE risk_level <> 'Low'"""

CLASSIFICATION_METRICS = f"""
    SELECT tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives, {_METRICS}
    FROM (SELECT {_CONFUSION_COUNTS} FROM {_CLASSIFIED})"""

CLASSIFICATION_REPORT = f"""
    WITH outcomes AS (SELECT {_CONFUSION_COUNTS} FROM {_CLASSIFIED}),
    classes AS (
        SELECT 'Normal' AS report_row, {_class_metrics_sql("tn", "fn", "fp")}, tn + fp AS support FROM outcomes
        UNION ALL SELECT 'Anomaly', {_class_metrics_sql("tp", "fp", "fn")}, tp + fn FROM outcomes)
    SELECT * FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, {_ratio_sql("tp + tn", "tp + fp + fn + tn")}, tp + fp + fn + tn FROM outcomes
    UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', {_ratio_sql("sum(precision * support)", "sum(support)")},
                     {_ratio_sql("sum(recall * support)", "sum(support)")},
                     {_ratio_sql("sum(f1_score * support)", "sum(support)")}, sum(support)::BIGINT FROM classes"""

CONTAMINATION_SWEEP = f"""
    WITH settings AS (
        SELECT p::INTEGER AS contamination_percent,
               {percentile_sql(HISTORY, "anomaly_score", "100 - percents.p")} AS threshold
        FROM range(1, 31) percents(p)),
    trials AS (
        SELECT *, (anomaly_score > threshold)::INTEGER AS predicted_anomaly
        FROM (SELECT anomaly_score, anomaly_label, medium_cutoff, unnest(range(1, 31))::INTEGER AS contamination_percent
              FROM {_CLASSIFIED})
        JOIN settings USING (contamination_percent))
    SELECT * EXCLUDE (tp, fp, fn, tn), {_class_metrics_sql("tp", "fp", "fn")}
    FROM (SELECT contamination_percent, threshold, sum(predicted_anomaly)::BIGINT AS flagged,
                 count(*) FILTER (anomaly_score >= threshold) AS high_records,
                 count(*) FILTER (anomaly_score < threshold AND anomaly_score >= medium_cutoff) AS medium_records,
                 {_CONFUSION_COUNTS}
          FROM trials GROUP BY contamination_percent, threshold)"""

SCORE_SUMMARY = f"""
    SELECT count(*) FILTER (predicted_anomaly = 1) AS detected_anomalies, count(*) AS score_count,
           avg(anomaly_score) AS mean_anomaly_score, stddev_samp(anomaly_score) AS std_anomaly_score,
           min(anomaly_score) AS min_anomaly_score, quantile_cont(anomaly_score, 0.25) AS p25,
           median(anomaly_score) AS p50, quantile_cont(anomaly_score, 0.75) AS p75,
           max(anomaly_score) AS max_anomaly_score
    FROM {_CLASSIFIED}"""

SCORE_HISTOGRAM = f"""
    WITH span AS (
        SELECT if(min(anomaly_score) = max(anomaly_score), 0.5, 0) AS margin,
               min(anomaly_score) - margin AS low, max(anomaly_score) + margin AS high,
               unnest(range(1, 36))::INTEGER AS bin_no
        FROM scored_history HAVING count(*) > 0),
    bins AS (SELECT bin_no, low + (bin_no - 1) * ((high - low) / 35) AS bin_low,
                    if(bin_no = 35, high, low + bin_no * ((high - low) / 35)) AS bin_high FROM span)
    SELECT *, (SELECT count(*) FROM scored_history
               WHERE anomaly_score >= bin_low AND (anomaly_score < bin_high OR bin_no = 35)) AS records,
           {percentile_sql(HISTORY, "anomaly_score", 92)} AS threshold
    FROM bins"""

DAILY_TREND = f"""
    SELECT activity_date::DATE AS activity_day, sum(predicted_anomaly)::BIGINT AS anomaly_count
    FROM {_CLASSIFIED} WHERE activity_date IS NOT NULL GROUP BY activity_day"""

TREND_SPIKES = f"""
    WITH trend AS ({DAILY_TREND})
    SELECT * FROM (SELECT *, greatest(1, {percentile_sql("trend", "anomaly_count", 90)}) AS spike_cutoff FROM trend)
    WHERE anomaly_count >= spike_cutoff"""

TOP_SUSPICIOUS_USERS = top_users_sql(_CLASSIFIED)

USER_RISK_TIERS = _user_tiers_sql(_CLASSIFIED)

TOP_RISK_USERS = f"""
    WITH flagged AS {_FLAGGED}
    SELECT *, row_number() OVER (ORDER BY anomaly_score DESC, user_id) AS user_rank
    FROM ({_user_tiers_sql("flagged")}) ORDER BY user_rank LIMIT 20"""

FEATURE_IMPORTANCE = f"""
    WITH known AS (
        UNPIVOT (SELECT anomaly_score, {", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)}
                 FROM {features(HISTORY)})
        ON {", ".join(NUMERIC_FEATURES)} INTO NAME feature VALUE x),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY feature ORDER BY x) + count(*) OVER (PARTITION BY feature, x) / 2 AS x_rank,
               rank() OVER (PARTITION BY feature ORDER BY anomaly_score)
                   + count(*) OVER (PARTITION BY feature, anomaly_score) / 2 AS score_rank
        FROM known),
    correlations AS (
        SELECT feature, corr(x_rank, score_rank) AS correlation, abs(correlation) AS abs_correlation,
               var_samp(x) AS variance
        FROM ranked GROUP BY feature HAVING min(x) < max(x) AND min(anomaly_score) < max(anomaly_score))
    SELECT feature, row_number() OVER (
               ORDER BY round(abs_correlation, 12) DESC, variance::FLOAT DESC, feature)::INTEGER AS feature_rank,
           correlation, abs_correlation, variance, feature_rank <= 8 AS in_report
    FROM correlations"""

TOP_FEATURES = (
    f"SELECT * EXCLUDE (in_report) FROM ({FEATURE_IMPORTANCE}) WHERE in_report"
)

_STRONGEST_FEATURE = (
    f"(SELECT feature FROM ({FEATURE_IMPORTANCE}) WHERE feature_rank = 1)"
)

OVERVIEW_KPIS = f"""
    SELECT total_records, total_anomalies, {_ratio_sql("100 * total_anomalies", "total_records")} AS anomaly_percent,
           threshold, top_users_count, if(labelled, accuracy, NULL) AS accuracy,
           if(labelled, precision, NULL) AS precision,
           if(labelled, recall, NULL) AS recall, if(labelled, f1_score, NULL) AS f1_score,
           if(labelled, NULL, mean_score) AS mean_anomaly_score, if(labelled, NULL, max_score) AS max_anomaly_score
    FROM (SELECT count(*) AS total_records, count(*) FILTER (predicted_anomaly = 1) AS total_anomalies,
                 max(threshold) AS threshold, least(10, count(DISTINCT user_id)) AS top_users_count,
                 count(anomaly_label) > 0 AS labelled, avg(anomaly_score) AS mean_score,
                 max(anomaly_score) AS max_score,
                 {_CONFUSION_COUNTS}, {_METRICS}
          FROM {_CLASSIFIED})"""

KEY_FINDINGS = f"""
    SELECT (SELECT count(*) FROM {_FLAGGED}) AS anomaly_count, {_OFF_HOURS_PERCENT} AS off_hours_percent,
           coalesce({_STRONGEST_FEATURE}, 'N/A') AS strongest_feature,
           coalesce((SELECT user_id FROM ({TOP_SUSPICIOUS_USERS}) WHERE user_rank = 1), 'N/A') AS riskiest_user"""

RISK_INSIGHTS = f"""
    SELECT (SELECT count(DISTINCT user_id) FROM {_CLASSIFIED} WHERE risk_level = 'High') AS high_risk_users,
           {_OFF_HOURS_PERCENT} AS off_hours_percent,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(feature, '_')], ' ') AS top_feature
    FROM (SELECT coalesce({_STRONGEST_FEATURE}, 'behavioral_activity_volume') AS feature)"""

SCORED_EXPORT = f"""
    SELECT * EXCLUDE (threshold, medium_cutoff, {_PREDICTION_COLUMNS})
             REPLACE ({null_if_missing_sql("user_id")} AS user_id, {null_if_missing_sql("device_used")} AS device_used), {_PREDICTION_COLUMNS}
    FROM {judged(features(HISTORY), HISTORY)}"""

_PUBLISHED_REPORTS = {
    "rank_scored_rows": REVIEW_QUEUE,
    "top_suspicious_users": TOP_SUSPICIOUS_USERS,
    "user_risk_table": USER_RISK_TIERS,
    "classification_report": CLASSIFICATION_REPORT,
    "feature_importance": FEATURE_IMPORTANCE,
    "score_histogram": SCORE_HISTOGRAM,
    "scatter_sample": "FROM scored_history LIMIT 15000",
    "daily_anomaly_trend": DAILY_TREND,
    "trend_spikes": TREND_SPIKES,
    "overview_kpis": OVERVIEW_KPIS,
}
PUBLISHED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in _PUBLISHED_REPORTS.items()
)
