"""Building blocks of the DuckDB statements that the queries are tested against.

They state each rule in the plainest way, with no regard for scale. A ``source`` is a table name or a
query in parentheses.
"""

from oddhours.functions.cells import MISSING_TOKENS
from oddhours.schema import MEASURES


def quoted_list_sql(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def null_if_missing_sql(text: str) -> str:
    return (
        f"CASE WHEN {text} NOT IN ({quoted_list_sql(MISSING_TOKENS)}) THEN {text} END"
    )


def finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_number_sql(text: str) -> str:
    is_decimal = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_decimal} THEN {finite_or_null_sql(f'try_cast({text} AS DOUBLE)')} END"


def binary_label_sql(value: str) -> str:
    return f"CASE {value} WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def parse_timestamp_sql(text: str) -> str:
    clock = r":[0-5]\d:[0-5]\d"
    shape = rf" *(\d{{4}}-\d\d-\d\d([ T]\d\d{clock})?|\d\d?/\d\d?/\d{{4}}( \d\d?{clock})?) *"
    formats = quoted_list_sql(
        [
            "%Y-%m-%d",
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S",
            "%m/%d/%Y",
            "%m/%d/%Y %H:%M:%S",
        ]
    )
    is_time = f"regexp_full_match({text}, '{shape}') AND NOT contains({text}, '0000')"
    return f"CASE WHEN {is_time} THEN try_strptime(trim({text}), [{formats}]) END"


def percentile_sql(source: str, value: str, percent: int | str) -> str:
    """The exact, linearly interpolated percentile, with its position worked out in whole numbers."""
    return f"""(
        SELECT v[p // 100 + 1] + p % 100 / 100 * (v[(p + 99) // 100 + 1] - v[p // 100 + 1])
        FROM (SELECT v, ({percent}) * (len(v) - 1) AS p
              FROM (SELECT list({value} ORDER BY {value}) AS v FROM {source} WHERE {value} IS NOT NULL)))"""


def records(table: str) -> str:
    measures = ", ".join(
        f"{finite_or_null_sql(f'{name}::DOUBLE')} AS {name}" for name in MEASURES
    )
    labels = (
        ""
        if table == "incoming_activity"
        else f", {binary_label_sql('anomaly_label')} AS anomaly_label"
    )
    return f"(SELECT * REPLACE ({measures}{labels}) FROM {table})"


def training(source: str) -> str:
    return f"(FROM {source} WHERE anomaly_label = 0 OR NOT EXISTS (FROM {source} WHERE anomaly_label = 0))"


def roll_up(events: str, scope: str = "", extra: str = "") -> str:
    """User-days with an unrounded hour. ``scope`` ends in a comma and ``extra`` starts with one."""
    return f"""(
        SELECT {scope} user_id, activity_date::DATE AS activity_date,
               median(login_hour) AS login_hour,
               coalesce(fsum(file_access_count), 0) AS file_access_count,
               coalesce(fsum(email_sent_count), 0) AS email_sent_count,
               first(device_used ORDER BY uses DESC, device_used) AS device_used,
               favg(session_duration_minutes) AS session_duration_minutes,
               coalesce(fsum(failed_login_attempts), 0) AS failed_login_attempts,
               max(anomaly_label) AS anomaly_label {extra}
        FROM (SELECT *, count(*) OVER (PARTITION BY {scope} user_id, activity_date::DATE, device_used) AS uses
              FROM {events} WHERE user_id IS NOT NULL AND activity_date IS NOT NULL)
        GROUP BY {scope} user_id, activity_date::DATE)"""


def round_hours_sql(days: str) -> str:
    return f"SELECT * REPLACE (try_cast(round_even(login_hour, 0) AS INTEGER) AS login_hour) FROM {days}"


def baselines(source: str) -> str:
    return f"""
        SELECT user_id, favg(file_access_count) AS user_avg_file_access, favg(email_sent_count) AS user_avg_email_sent,
               favg(login_hour) AS user_avg_login_hour, count(DISTINCT activity_date) AS user_activity_days
        FROM {source} WHERE user_id IS NOT NULL GROUP BY user_id"""


def top_devices_sql(source: str, limit: int) -> str:
    return f"""(
        SELECT coalesce(device_used, 'unknown') AS d FROM {source}
        GROUP BY d ORDER BY count(*) DESC, d LIMIT {limit})"""


OFF_HOURS = "coalesce(login_hour < 8 OR login_hour > 18, false)::INTEGER"

DELTAS = """
    coalesce(file_access_count, 0) - coalesce(user_avg_file_access, 0) AS file_access_user_delta,
    coalesce(email_sent_count, 0) - coalesce(user_avg_email_sent, 0) AS email_sent_user_delta,
    abs(coalesce(login_hour, 12) - coalesce(user_avg_login_hour, 12)) AS login_hour_user_delta"""


def features(source: str, history: str | None = None) -> str:
    """The features of ``source``, measured against ``history`` or else itself."""
    device = "coalesce(device_used, 'unknown')"
    kept = top_devices_sql(history or source, 25)
    return f"""(
        SELECT r.* REPLACE (CASE WHEN {device} IN {kept} THEN {device} ELSE 'other_device' END AS device_used),
               coalesce(isodow(activity_date) > 5, false)::INTEGER AS is_weekend,
               {OFF_HOURS} AS off_hours_activity,
               least(abs(login_hour - 9), abs(login_hour - 17))::DOUBLE AS login_hour_deviation,
               coalesce(file_access_count, 0) + coalesce(email_sent_count, 0) AS daily_activity_volume,
               coalesce(file_access_count, 0) / nullif(coalesce(email_sent_count, 0) + 1, 0) AS files_per_email_ratio,
               b.* EXCLUDE (user_id), {DELTAS}
        FROM {source} r LEFT JOIN ({baselines(history or source)}) b ON r.user_id = b.user_id)"""


def judged(scored: str, history: str | None = None) -> str:
    """Cut-offs, flags and tiers, by the scores of ``history`` or else the records' own."""
    return f"""(
        SELECT *, coalesce(anomaly_score > threshold, false)::INTEGER AS predicted_anomaly,
               CASE WHEN anomaly_score >= threshold THEN 'High'
                    WHEN anomaly_score >= medium_cutoff THEN 'Medium' ELSE 'Low' END AS risk_level
        FROM (SELECT *, {percentile_sql(history or scored, "anomaly_score", 92)} AS threshold,
                     {percentile_sql(history or scored, "anomaly_score", 75)} AS medium_cutoff
              FROM {scored}))"""


def top_users_sql(source: str) -> str:
    return f"""
        SELECT user_id, row_number() OVER (
                   ORDER BY anomaly_events DESC, max_anomaly_score DESC, avg_anomaly_score DESC, user_id) AS user_rank,
               * EXCLUDE (user_id)
        FROM (SELECT user_id, sum(predicted_anomaly)::BIGINT AS anomaly_events,
                     favg(anomaly_score) AS avg_anomaly_score, max(anomaly_score) AS max_anomaly_score,
                     coalesce(fsum(file_access_count), 0) AS total_file_access,
                     coalesce(fsum(email_sent_count), 0) AS total_emails_sent,
                     sum({OFF_HOURS})::BIGINT AS off_hours_activity_count
              FROM {source} WHERE user_id IS NOT NULL GROUP BY user_id)
        ORDER BY user_rank LIMIT 10"""


def average_path_length_sql(rows: str) -> str:
    formula = (
        f"2 * (ln(greatest({rows} - 1, 1)) + 0.5772156649) - 2 * ({rows} - 1) / {rows}"
    )
    return f"CASE {rows} WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE {formula} END"


def leaf_path_lengths_sql(source: str, key: str) -> str:
    """Each row's ``path`` length in each tree of ``saved_forest``, as a decimal that adds up exactly."""
    measures = ", ".join(MEASURES)
    value = (
        "CASE feature "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in MEASURES)
        + " END"
    )
    return f"""(
        WITH RECURSIVE nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM saved_forest),
        walk AS (
            SELECT {key}, {measures}, unnest((SELECT list(tree_id) FROM saved_forest)) AS tree_id,
                   1 AS node_no, 0 AS depth
            FROM {source}
            UNION ALL
            SELECT {key}, {measures}, tree_id, 2 * node_no + (coalesce({value}, if_null) > cut)::INTEGER, depth + 1
            FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NOT NULL)
        SELECT {key}, tree_id, (depth + {average_path_length_sql("n_rows")})::DECIMAL(18, 15) AS path
        FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL)"""


ISOLATION_SCORE = (
    f"pow(2, -(sum(path)::DOUBLE / count(*)) / ({average_path_length_sql('256')}))"
)


def saved_forest_score_sql(source: str, key: str = "record_id") -> str:
    """``source`` with its isolation score as ``anomaly_score``."""
    scores = f"(SELECT {key}, {ISOLATION_SCORE} AS anomaly_score FROM {leaf_path_lengths_sql(source, key)} GROUP BY {key})"
    return f"(FROM {source} JOIN {scores} USING ({key}))"


ACTIVITY = records("activity_records")
INCOMING = records("incoming_activity")
HISTORY = records("scored_history")
