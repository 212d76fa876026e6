"""Small input tables of edge-case values. All names, messages and corrupted text are synthetic test data."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from oddhours.schema import MEASURES, RECOGNIZED_COLUMNS

TIMESTAMP_TYPE = pa.timestamp("us")
USERS = ["busy"] * 8 + [
    "ann",
    "Ann",
    "ann ",
    " bo",
    "o'neil",
    'say "hi"',
    "a,b",
    "two\nlines",
    "back\\",
    "#1",
    None,
]
USERS += ["caf\u00e9", "cafe\u0301", "\uff5a", "\U0001f600"]
DEVICES = ["laptop"] * 12 + ["vpn"] * 6 + [f"lab-{number}" for number in range(28)]
DEVICES += ["Laptop", " usb ", "unknown", "other_device", 'loaner "B", floor 2']
DEVICES += ["\uff5a", "\U0001f600", "x" * 3000, None]
NUMBERS = [
    "0",
    "1",
    "2",
    "3",
    "08",
    "+4",
    "9.9",
    "-0.5",
    "-3",
    "1e1",
    " 7 ",
    ".5",
    "5.",
    "23",
    "99",
] * 2
NUMBERS += [
    "1,200",
    "7:30",
    "x",
    "1d",
    "0x10",
    "Infinity",
    "1e999",
    "\t3",
    "4\n",
    "\u0663",
    " ",
    "",
    "NA",
    "NaN",
    None,
]
SESSION_DURATIONS = [n / 7 for n in range(40)] + [math.nan, math.inf, -0.0, None]
LABELS = ["0", "0", "0", "1", "1.0", "-0", "2", "yes", "", None]
ACTIVITIES = [
    "Logon",
    "Send",
    "Failed",
    "FAILED",
    "failed",
    "Failed ",
    "failed\n",
    "failed login",
    "NA",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-02-30",
    "02/29/2025",
    "13/01/2025",
    "2025-03-08 24:00:00",
    "2025-03-08 10:00:60",
    "2025-3-8",
]
INVALID_TIMESTAMPS += [
    "2025-03-08 10:00",
    "2025-03-08T10:00:00Z",
    "2025-03-08 10:00:00.5",
]
INVALID_TIMESTAMPS += ["0000-01-01", "2025", "", "null", None]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "01/19/2038 03:14:07",
    "0001-01-01",
    "12/31/9999 23:59:59",
    "1582-10-10",
]


def make_edge_case_tables(seed: int = 1, rows: int = 401) -> dict[str, pa.Table]:
    """Build tables with ties, nulls, malformed values, duplicates, a skewed user key and a DST transition."""
    rng = random.Random(seed)

    def sample_column(values, data_type=pa.string()):
        return pa.array(rng.choices(values, k=rows), data_type)

    timestamps = [
        datetime(2025, 3, 7) + timedelta(minutes=30 * rng.randrange(200))
        for _ in range(40)
    ]
    timestamps += [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 3, 30),
        datetime(2025, 4, 1),
        datetime(2025, 4, 5, 9),
    ]
    time_formats = [
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        " %Y-%m-%dT%H:%M:%S ",
        "%m/%d/%Y",
        "%-m/%-d/%Y %-H:%M:%S",
    ]
    timestamp_strings = (
        [ts.strftime(fmt) for ts in timestamps for fmt in time_formats]
        + INVALID_TIMESTAMPS
        + EDGE_CASE_TIMESTAMPS
    )
    arrival_times = [datetime(2025, 3, 9, 2, 30)] * 90 + [
        datetime(2025, 3, 10) + timedelta(days=day) for day in range(45)
    ]

    def make_activity_table(first_id):
        columns = {
            "user_id": sample_column(USERS + [f"only{first_id}"]),
            "activity_date": sample_column(
                timestamps
                + [timestamps[0]] * 20
                + [timestamps[1] + timedelta(microseconds=1), None],
                TIMESTAMP_TYPE,
            ),
            "login_hour": sample_column([*range(24), -1, 24, 99, None], pa.int32()),
            "file_access_count": sample_column(
                [*range(40), 0, 0, 5_000_000, None], pa.int64()
            ),
            "email_sent_count": sample_column([*range(-2, 20), None], pa.int64()),
            "device_used": sample_column(DEVICES),
            "session_duration_minutes": sample_column(SESSION_DURATIONS, pa.float64()),
            "failed_login_attempts": sample_column(
                [0, 0, 0, 0, 1, 2, 9, None], pa.int32()
            ),
            "anomaly_label": sample_column([0] * 9 + [1, 1, 2, None], pa.int32()),
        }
        with_duplicates = pa.table(columns).take(
            [0 if rng.random() < 0.1 else row for row in range(rows)]
        )
        return with_duplicates.add_column(
            0,
            "record_id",
            pa.array(rng.sample(range(first_id, first_id + 9 * rows), rows)),
        )

    def make_csv_upload():
        known_columns = [
            *RECOGNIZED_COLUMNS,
            "user",
            "date",
            "attachments",
            "file_count",
        ]
        header = rng.choice([["user", "date"]] * 3 + [[]]) + rng.choices(
            [*known_columns, "note", ""], k=rng.randrange(1, 9)
        )
        header = [
            rng.choice([name, name, name.upper(), f" {name.title()} "])
            for name in header
        ]
        value_pools = [
            (
                _get_candidate_values(name.strip().lower(), timestamp_strings)
                if rng.random() < 0.9
                else ["", "NA"]
            )
            for name in header
        ]
        lines = [header] + [
            [rng.choice(pool) for pool in value_pools] for _ in range(rng.randrange(25))
        ]
        lines[1:] = [
            rng.choice([line] * 8 + [line[:1], [*line, "surplus"], []])
            for line in lines[1:]
        ]
        text = rng.choice(["\n", "\r\n"]).join(
            ",".join(map(_format_csv_cell, line)) for line in lines
        )
        return (
            rng.choice(["", "\ufeff", "\n"])
            + text
            + rng.choice(["", "\n", "\r\n"] * 4 + [',"cut off'])
        )

    uploads = [make_csv_upload() for _ in range(rows // 8)] + [
        "",
        "\ufeff\r\n\n",
        "user,date",
        '"user","date"\n"a""b"c,2025-03-08\n5" disk,2025-03-08\n""\n \nlone\rreturn,2025-03-08',
        'user,date\nann,"2025-03-08""',
        "user,date,file_count,attachments\nann,2025-03-08,,2\nann,junk,5,1\nann,2025-03-08,NA,3",
        "user,date,file_count,attachments\nann,2025-03-08,,2\n,2025-03-08,junk,1",
        ",".join(f"c{number}" for number in range(15))
        + "\n"
        + ",".join(map(str, range(15))),
    ]
    scores = (
        [rng.uniform(-0.2, 0.2) for _ in range(200)]
        + [-0.05] * 100
        + [0.17] * 20
        + [0.0, -0.0] * 5
    )
    log_ids = [f"id-{number}" for number in range(rows)]
    endpoint_numeric_columns = (
        "logon_hour",
        "files_accessed",
        "emails_sent",
        "attachments",
    )
    return {
        "activity_records": make_activity_table(0),
        "incoming_activity": (
            make_activity_table(5)
            .drop_columns("anomaly_label")
            .append_column("received_at", sample_column(arrival_times, TIMESTAMP_TYPE))
        ),
        "scored_history": make_activity_table(-(2**62)).append_column(
            "anomaly_score", sample_column(scores, pa.float64())
        ),
        "endpoint_log": pa.table(
            {
                "event_id": sample_column(range(rows), pa.int64()),
                "actor": sample_column(["mailer"]),
                "username": sample_column(USERS + ["NA"]),
            }
            | {
                "event_date": sample_column(timestamp_strings),
                "machine": sample_column(DEVICES + ["null"]),
                "activity": sample_column(ACTIVITIES),
            }
            | {
                name: sample_column(NUMBERS)
                for name in (
                    *endpoint_numeric_columns,
                    "session_duration_minutes",
                    "failed_login_attempts",
                )
            }
            | {
                "is_malicious": sample_column(LABELS),
                "received_at": sample_column(arrival_times, TIMESTAMP_TYPE),
            }
        ),
        "logon_log": pa.table(
            {
                "logon_id": sample_column(log_ids),
                "event_date": sample_column(timestamp_strings),
                "employee": sample_column(USERS + [""]),
            }
            | {
                "pc": sample_column(DEVICES + ["n/a"]),
                "activity": sample_column(ACTIVITIES),
                "received_at": sample_column(arrival_times, TIMESTAMP_TYPE),
            }
        ),
        "email_log": pa.table(
            {
                "message_id": sample_column(log_ids),
                "event_date": sample_column(timestamp_strings),
                "employee_id": sample_column(USERS),
                "pc": sample_column(DEVICES),
            }
            | {
                "message_text": sample_column(
                    ['one,\r\n"two"\n', "ends in \\", '"', "\r", "long " * 30_000, None]
                )
            }
            | {
                "content_length": sample_column(NUMBERS),
                "attachments": sample_column(NUMBERS),
            }
        ),
        "unkeyed_log": pa.table(
            {
                "line_no": rng.sample(range(-(10**15), 10**15), rows),
                "file_accesses": sample_column([1, 2, None], pa.int64()),
            }
            | {
                "email_activity": sample_column([3, -1, None], pa.int64()),
                "device_type": sample_column(DEVICES + ["NA", ""]),
            }
        ),
        "csv_uploads": pa.table(
            {
                "upload_id": range(len(uploads)),
                "file_name": ["export.csv"] * len(uploads),
            }
            | {
                "received_at": pa.array(
                    rng.choices(arrival_times, k=len(uploads)), TIMESTAMP_TYPE
                ),
                "csv_text": uploads,
            }
        ),
        "saved_forest": forest(rng),
    }


def make_degenerate_tables() -> dict[str, pa.Table]:
    """Build small unlabelled tables in which some columns are all null or constant."""
    tables = make_edge_case_tables(seed=2, rows=12)
    constants = {
        "session_duration_minutes": None,
        "anomaly_label": None,
        "device_used": None,
        "failed_login_attempts": 3,
    }
    constants |= {"anomaly_score": 0.25, "files_accessed": "NA", "is_malicious": None}
    for name, table in tables.items():
        columns = {
            column: (
                [constants[column]] * len(table)
                if column in constants
                else table[column]
            )
            for column in table.schema.names
        }
        tables[name] = pa.table(columns).cast(table.schema)
    return tables


def forest(rng: random.Random, n_trees: int = 60) -> pa.Table:
    """Build unbalanced trees with thresholds that occur in the data and a random null fill value per split."""

    def build_subtree(node_no, rows):
        if rows == 1 or node_no >= 256 or rng.random() < 0.15:
            return [{"node_no": node_no, "n_rows": rows}]
        left_rows = rng.randrange(1, rows)
        split = {
            "feature": rng.choice(MEASURES),
            "cut": rng.randrange(24),
            "if_null": rng.randrange(24),
        }
        node = {"node_no": node_no, "n_rows": rows} | split
        return [
            *build_subtree(2 * node_no + 1, rows - left_rows),
            node,
            *build_subtree(2 * node_no, left_rows),
        ]

    fields = {
        "node_no": pa.int32(),
        "feature": pa.string(),
        "cut": pa.float64(),
        "if_null": pa.float64(),
    }
    node_list_type = pa.list_(pa.struct(fields | {"n_rows": pa.int32()}))
    tree_nodes = pa.array(
        [build_subtree(1, 256) for _ in range(n_trees)], node_list_type
    )
    return pa.table(
        {"tree_id": rng.sample(range(-(10**17), 10**17), n_trees), "nodes": tree_nodes}
    )


def write(tables: dict[str, pa.Table], output_dir) -> str:
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def _get_candidate_values(column_name: str, timestamp_strings: list) -> list:
    if column_name in (
        "user_id",
        "user",
        "username",
        "employee",
        "employee_id",
        "actor",
    ):
        return USERS
    if "date" in column_name or column_name in ("day", "timestamp"):
        return timestamp_strings
    if "device" in column_name or column_name in ("pc", "machine"):
        return DEVICES
    return ACTIVITIES if column_name == "activity" else NUMBERS + LABELS


def _format_csv_cell(value: str | None) -> str:
    text = value or ""
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
