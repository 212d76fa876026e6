"""DuckDB SQL equivalents of the queries in :mod:`oddhours.queries.features`."""

from oddhours.queries.ingestion_sql import ENDPOINT_EVENTS
from oddhours.queries.shared_sql import (
    ACTIVITY,
    DELTAS,
    INCOMING,
    baselines,
    features,
    roll_up,
    round_hours_sql,
)
from oddhours.schema import (
    BASELINE_FEATURES,
    DELTA_FEATURES,
    TIME_FEATURES,
    VOLUME_FEATURES,
)

_BASELINE_COLUMNS = ", ".join(BASELINE_FEATURES)
_BASELINE_AND_DELTA_COLUMNS = ", ".join(BASELINE_FEATURES + DELTA_FEATURES)

HISTORICAL_AND_INCOMING = f"""(
    SELECT 'activity_records' AS source_table, * FROM {ACTIVITY}
    UNION ALL BY NAME SELECT 'incoming_activity' AS source_table, * FROM {INCOMING})"""

RECORD_FEATURES = f"SELECT * FROM {features(ACTIVITY)}"

CAPPED_DEVICES = f"SELECT record_id, device_used FROM {features(ACTIVITY)}"

RECORD_TIME_FEATURES = (
    f"SELECT record_id, {', '.join(TIME_FEATURES)} FROM {features(ACTIVITY)}"
)

RECORD_VOLUME_FEATURES = (
    f"SELECT record_id, {', '.join(VOLUME_FEATURES)} FROM {features(ACTIVITY)}"
)

USER_BASELINES = baselines(ACTIVITY)

RECORDS_WITH_BASELINES = (
    f"SELECT * FROM {ACTIVITY} LEFT JOIN ({USER_BASELINES}) USING (user_id)"
)

USER_DELTAS = f"SELECT record_id, user_id, {_BASELINE_AND_DELTA_COLUMNS} FROM {features(ACTIVITY)}"

MERGED_USER_DELTAS = f"SELECT source_table, record_id, user_id, {_BASELINE_AND_DELTA_COLUMNS} FROM {features(HISTORICAL_AND_INCOMING)}"

POINT_IN_TIME_DELTAS = f"""
    SELECT record_id, {_BASELINE_COLUMNS}, {DELTAS}
    FROM (SELECT *, avg(file_access_count) OVER earlier AS user_avg_file_access,
                 avg(email_sent_count) OVER earlier AS user_avg_email_sent,
                 avg(login_hour) OVER earlier AS user_avg_login_hour,
                 count(DISTINCT activity_date) OVER earlier AS user_activity_days
          FROM {ACTIVITY}
          WINDOW earlier AS (PARTITION BY user_id, if(user_id IS NULL OR activity_date IS NULL, record_id, NULL)
                             ORDER BY activity_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))"""

ENDPOINT_DAY_FEATURES = f"WITH days AS ({round_hours_sql(roll_up(ENDPOINT_EVENTS))}) SELECT * FROM {features('days')}"
