"""DuckDB SQL equivalents of the queries in :mod:`oddhours.queries.ingestion`."""

from oddhours.queries.shared_sql import (
    ACTIVITY,
    null_if_missing_sql,
    binary_label_sql,
    parse_number_sql,
    quoted_list_sql,
    roll_up,
    parse_timestamp_sql,
    round_hours_sql,
)
from oddhours.schema import (
    ALIASES,
    CANONICAL_COLUMNS,
    NUMERIC_COLUMNS,
    RECOGNIZED_COLUMNS,
)

_IS_FAILED = "coalesce(lower(activity) = 'failed', false)::INTEGER"
_QUOTED_CELL = '"((?:[^"]|"")*)"'
_COLUMN_ALIASES = {**ALIASES, "attachments": (), "activity": ()}
_ALIAS_CANDIDATES = ", ".join(
    f"('{name}', '{candidate}', {priority})"
    for name, aliases in _COLUMN_ALIASES.items()
    for priority, candidate in enumerate((name, *aliases))
)
_PIVOT_COLUMNS = ", ".join(
    f"bool_or(canonical_name = '{name}') AS has_{name}, max(text) FILTER (canonical_name = '{name}') AS raw_{name}"
    for name in _COLUMN_ALIASES
)

# Shared CTEs that parse each CSV upload into cells, extract its header and map source columns to canonical names.
_UPLOAD_TABLES = rf"""
    tokens AS (
        SELECT upload_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT upload_id, regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', '') || chr(13) || chr(10),
                     '(?:{_QUOTED_CELL}(?:[^",\n][^,\n]*)?|[^,\n]*)[,\n]') AS found FROM csv_uploads)),
    unreadable AS (
        SELECT DISTINCT upload_id FROM tokens
        WHERE token LIKE '"%' AND NOT regexp_matches(token, '^{_QUOTED_CELL}[^"]')),
    placed AS (
        SELECT upload_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
               count(*) FILTER (ends_with(token, chr(10))) OVER (
                   PARTITION BY upload_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM tokens ANTI JOIN unreadable USING (upload_id)),
    cells AS (
        SELECT upload_id, dense_rank() OVER (PARTITION BY upload_id ORDER BY line) - 2 AS row_no,
               (row_number() OVER (PARTITION BY upload_id, line ORDER BY place) - 1)::INTEGER AS column_no,
               replace(regexp_extract(raw, '^{_QUOTED_CELL}', 1), '""', '"')
                   || regexp_replace(raw, '^{_QUOTED_CELL}', '') AS text
        FROM (FROM placed QUALIFY raw <> '' OR count(*) OVER (PARTITION BY upload_id, line) > 1)),
    header AS (SELECT upload_id, column_no, trim(text, ' ') AS column_name FROM cells WHERE row_no = -1),
    data_rows AS (SELECT DISTINCT upload_id, row_no FROM cells WHERE row_no >= 0),
    sources AS (
        SELECT upload_id, canonical_name, column_no, column_name
        FROM header JOIN (VALUES {_ALIAS_CANDIDATES}) c(canonical_name, candidate, priority) ON lower(column_name) = candidate
        QUALIFY row_number() OVER (PARTITION BY upload_id, canonical_name
                                   ORDER BY priority, column_name <> canonical_name, column_no DESC) = 1),
    picked AS (
        SELECT upload_id, row_no, {_PIVOT_COLUMNS}
        FROM data_rows LEFT JOIN sources USING (upload_id) LEFT JOIN cells USING (upload_id, row_no, column_no)
        GROUP BY upload_id, row_no),
    uploaded AS (
        SELECT *, if(has_user_id, {null_if_missing_sql("raw_user_id")}, printf('U%04d', row_no)) AS user_id,
               if(has_activity_date, {parse_timestamp_sql("raw_activity_date")},
                  TIMESTAMP '2025-01-01' + to_hours(row_no)) AS activity_date,
               if(has_login_hour, {parse_number_sql("raw_login_hour")}, coalesce(hour(activity_date), 12)) AS login_hour,
               if(has_file_access_count, {parse_number_sql("raw_file_access_count")}, 0) AS file_access_count,
               if(has_email_sent_count, {parse_number_sql("raw_email_sent_count")}, 0) AS email_sent_count,
               if(has_device_used, {null_if_missing_sql("raw_device_used")}, 'unknown') AS device_used,
               {parse_number_sql("raw_session_duration_minutes")} AS session_duration_minutes,
               {parse_number_sql("raw_failed_login_attempts")} AS failed_login_attempts,
               {binary_label_sql(parse_number_sql("raw_anomaly_label"))} AS anomaly_label, raw_activity AS activity
        FROM picked)"""

PRUNED_UPLOAD_CELLS = f"""
    WITH {_UPLOAD_TABLES},
    kept AS (SELECT *, lower(column_name) IN ({quoted_list_sql(RECOGNIZED_COLUMNS)}) AS useful,
                    lower(column_name) IN ({quoted_list_sql(NUMERIC_COLUMNS)}) AS is_number
             FROM header QUALIFY useful OR (column_no < 12 AND NOT bool_or(useful) OVER (PARTITION BY upload_id)))
    SELECT upload_id, row_no, column_no, column_name, if(is_number, NULL, {null_if_missing_sql("text")}) AS text_value,
           if(is_number, {parse_number_sql("text")}, NULL) AS number_value
    FROM data_rows JOIN kept USING (upload_id) LEFT JOIN cells USING (upload_id, row_no, column_no)"""

UPLOAD_COLUMN_SOURCES = f"""
    WITH {_UPLOAD_TABLES}
    SELECT upload_id, canonical_name, column_name AS source_column
    FROM (SELECT DISTINCT upload_id, unnest([{quoted_list_sql(CANONICAL_COLUMNS)}]) AS canonical_name FROM header)
    LEFT JOIN sources USING (upload_id, canonical_name)"""

NORMALIZED_UPLOADS = f"WITH {_UPLOAD_TABLES} SELECT upload_id, row_no, {', '.join(CANONICAL_COLUMNS)} FROM uploaded"

UPLOAD_CHECKS = f"""
    WITH {_UPLOAD_TABLES},
    counts AS (
        SELECT upload_id, count(row_no) AS data_rows, count(row_no) FILTER (activity_date IS NULL) AS undated_rows,
               count(activity_date) FILTER (user_id IS NULL) AS userless_rows,
               count(activity_date) FILTER (user_id IS NOT NULL) AS usable_rows
        FROM (SELECT upload_id FROM csv_uploads) LEFT JOIN uploaded USING (upload_id) GROUP BY upload_id)
    SELECT upload_id, CASE WHEN upload_id IN (FROM unreadable) THEN 'unreadable'
                           WHEN upload_id NOT IN (SELECT upload_id FROM header) THEN 'empty'
                           WHEN usable_rows = 0 THEN 'no_usable_rows' ELSE 'ok' END AS status, * EXCLUDE (upload_id)
    FROM counts"""

UPLOAD_EVENTS = f"""(
    WITH {_UPLOAD_TABLES}
    SELECT upload_id, has_user_id AND has_activity_date AS has_keys, user_id, activity_date,
           coalesce(trunc(login_hour), hour(activity_date)) AS login_hour,
           coalesce(if(has_file_access_count AND count({null_if_missing_sql("raw_file_access_count")})
                           FILTER (activity_date IS NOT NULL) OVER (PARTITION BY upload_id) = 0,
                       {parse_number_sql("raw_attachments")}, file_access_count), 0) AS file_access_count,
           coalesce(email_sent_count, 1) AS email_sent_count, coalesce(device_used, 'unknown') AS device_used,
           session_duration_minutes, if(has_activity, {_IS_FAILED}, failed_login_attempts) AS failed_login_attempts,
           anomaly_label
    FROM uploaded)"""

UPLOAD_USER_DAYS = round_hours_sql(roll_up(UPLOAD_EVENTS, "upload_id,"))

PARSED_LOGON_TIMES = f"SELECT logon_id, event_date, {parse_timestamp_sql('event_date')} AS activity_date FROM logon_log"

SYNTHETIC_KEYS = """
    SELECT line_no, printf('U%04d', i) AS user_id, TIMESTAMP '2025-01-01' + to_hours(i) AS activity_date,
           (i % 24)::DOUBLE AS login_hour, file_accesses::DOUBLE AS file_access_count,
           email_activity::DOUBLE AS email_sent_count, device_type AS device_used
    FROM (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS i FROM unkeyed_log)"""

STANDARDIZED_LOGONS = f"""
    SELECT logon_id, {null_if_missing_sql("employee")} AS user_id, {parse_timestamp_sql("event_date")} AS activity_date,
           coalesce(hour(activity_date), 12)::DOUBLE AS login_hour, 0::DOUBLE AS file_access_count,
           0::DOUBLE AS email_sent_count, {null_if_missing_sql("pc")} AS device_used, NULL::DOUBLE AS session_duration_minutes,
           NULL::DOUBLE AS failed_login_attempts
    FROM logon_log"""


def _endpoint_events_sql(partition_clause: str = "") -> str:
    return f"""(
        SELECT event_id, {null_if_missing_sql("username")} AS user_id, activity_date,
               coalesce(trunc({parse_number_sql("logon_hour")}), hour(activity_date)) AS login_hour,
               coalesce(if(count({null_if_missing_sql("files_accessed")}) OVER ({partition_clause}) = 0,
                           {parse_number_sql("attachments")}, {parse_number_sql("files_accessed")}), 0) AS file_access_count,
               coalesce({parse_number_sql("emails_sent")}, 1) AS email_sent_count,
               coalesce({null_if_missing_sql("machine")}, 'unknown') AS device_used,
               {parse_number_sql("session_duration_minutes")} AS session_duration_minutes, {_IS_FAILED} AS failed_login_attempts,
               {binary_label_sql(parse_number_sql("is_malicious"))} AS anomaly_label, received_at::DATE AS delivery
        FROM (SELECT *, {parse_timestamp_sql("event_date")} AS activity_date FROM endpoint_log) WHERE activity_date IS NOT NULL)"""


ENDPOINT_EVENTS = _endpoint_events_sql()

LOGON_EVENTS = f"""(
    SELECT logon_id, {null_if_missing_sql("employee")} AS user_id, {parse_timestamp_sql("event_date")} AS activity_date,
           hour(activity_date)::INTEGER AS login_hour, 0 AS file_access_count, 0 AS email_sent_count,
           coalesce({null_if_missing_sql("pc")}, 'unknown') AS device_used, NULL::DOUBLE AS session_duration_minutes,
           {_IS_FAILED} AS failed_login_attempts, NULL::INTEGER AS anomaly_label, received_at
    FROM logon_log)"""

EMAIL_EVENTS = f"""(
    SELECT {null_if_missing_sql("employee_id")} AS user_id, {parse_timestamp_sql("event_date")} AS activity_date, hour(activity_date) AS login_hour,
           {parse_number_sql("attachments")} AS file_access_count, 1 AS email_sent_count,
           coalesce({null_if_missing_sql("pc")}, 'unknown') AS device_used, NULL::DOUBLE AS session_duration_minutes,
           0 AS failed_login_attempts, NULL::INTEGER AS anomaly_label
    FROM email_log)"""

DATED_EVENTS = f"SELECT event_id, user_id, activity_date FROM {ENDPOINT_EVENTS}"

CLEAN_EVENT_MEASURES = (
    f"SELECT * EXCLUDE (failed_login_attempts, delivery) FROM {ENDPOINT_EVENTS}"
)

FAILED_LOGIN_FLAGS = f"SELECT event_id, activity, {_IS_FAILED} AS failed_login_attempts FROM endpoint_log"

MOST_FREQUENT_DEVICES = f"""
    SELECT user_id, device_used, count(*) AS device_events,
           sum(count(*)) OVER (PARTITION BY user_id)::BIGINT AS total_events
    FROM {LOGON_EVENTS} WHERE user_id IS NOT NULL GROUP BY user_id, device_used
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY device_events DESC, device_used) = 1"""

RECORD_USER_DAYS = round_hours_sql(roll_up(f"""(
        SELECT * REPLACE (coalesce(login_hour, hour(activity_date)) AS login_hour,
                          coalesce(email_sent_count, 1) AS email_sent_count,
                          coalesce(device_used, 'unknown') AS device_used)
        FROM {ACTIVITY})"""))

_FEED_DAYS = (
    "("
    + " UNION ALL ".join(map(roll_up, (ENDPOINT_EVENTS, LOGON_EVENTS, EMAIL_EVENTS)))
    + ")"
)
MERGED_FEED_DAYS = round_hours_sql(
    roll_up(_FEED_DAYS, extra=", count(*)::INTEGER AS feeds")
)

_DELIVERY_DAYS = roll_up(
    _endpoint_events_sql("PARTITION BY received_at::DATE"), "delivery,"
)
MERGED_DELIVERY_DAYS = round_hours_sql(
    roll_up(_DELIVERY_DAYS, extra=", count(*) AS deliveries")
)

_LOAD_AGGREGATES = ", count(*) AS event_count, date_trunc('month', max(received_at))::DATE AS last_load"
LOADED_LOGON_DAYS = f"""
    SELECT user_id, activity_date, login_hour, device_used, failed_login_attempts, event_count, last_load
    FROM ({round_hours_sql(roll_up(LOGON_EVENTS, extra=_LOAD_AGGREGATES))})"""
