"""Parse uploaded files into canonical records and events, resolving columns from each file's header.

The rules of :mod:`oddhours.operators.normalize` are applied per row of the uploads table, so
any number of files with different schemas can be processed in one scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.functions.cells import (
    to_binary_label,
    fold_case,
    parse_number,
    parse_time,
    unless_missing,
)
from oddhours.operators.events import coerce_measures, is_failed_login
from oddhours.operators.normalize import column_defaults, synthetic_key_exprs
from oddhours.schema import ALIASES, CANONICAL_COLUMNS, MEASURES
from oddhours.sources.uploads import split_cells, split_files, explode_rows

STATUS_OK = "ok"
UNREADABLE = "unreadable"
EMPTY = "empty"
NO_KEY_COLUMNS = "no_key_columns"
NO_USABLE_ROWS = "no_usable_rows"
_MAPPED_COLUMNS = (*CANONICAL_COLUMNS, "attachments", "activity")


def resolve_upload_columns(uploads_df: DataFrame) -> DataFrame:
    """Map each canonical column to its source column, or null if missing, for every file with a header."""
    mappings = [
        F.struct(
            F.lit(name).alias("canonical_name"),
            F.get("header", _column_position(name)).alias("source_column"),
        )
        for name in CANONICAL_COLUMNS
    ]
    mappings_array = F.when(F.col("header").isNotNull(), F.array(*mappings))
    return _add_column_positions(uploads_df).select(
        "upload_id", F.inline(mappings_array)
    )


def parse_upload_records(uploads_df: DataFrame) -> DataFrame:
    """Parse the data rows of every readable file into the canonical schema."""
    rows_df = explode_rows(_add_column_positions(uploads_df), ["upload_id", "places"])
    return _extract_columns(rows_df).select("upload_id", "row_no", *CANONICAL_COLUMNS)


def parse_upload_events(uploads_df: DataFrame, require_keys: bool = False) -> DataFrame:
    """Parse the rows of every file into cleaned events, ready to be aggregated per ``upload_id``.

    With ``require_keys``, a file missing the user or date column is skipped instead of getting synthetic keys.
    """
    files_df = _add_column_positions(uploads_df)
    if require_keys:
        files_df = files_df.withColumn(
            "lines", F.when(_has_key_columns(), F.col("lines"))
        )
    positions = F.col("places").withField("file_access_count", _file_count_position())
    records_df = _extract_columns(
        explode_rows(files_df.withColumn("places", positions), ["upload_id", "places"])
    )
    failed_logins = F.when(
        _has_column("activity"), is_failed_login(F.col("activity"))
    ).otherwise(F.col("failed_login_attempts"))
    events_df = records_df.withColumn("failed_login_attempts", failed_logins).select(
        "upload_id", *CANONICAL_COLUMNS
    )
    return coerce_measures(events_df)


def check_uploads(uploads_df: DataFrame, require_keys: bool = False) -> DataFrame:
    """Return each file's validation ``status`` and counts of rows that lack a date, lack a user or are usable."""
    files_df = _add_column_positions(uploads_df).withColumn(
        "refusal", _rejection_reason(require_keys)
    )
    rows_df = _extract_columns(
        explode_rows(
            files_df, ["upload_id", "refusal", "places"], keep_empty_files=True
        )
    )
    counts_df = rows_df.groupBy("upload_id", "refusal").agg(
        F.count("row_no").alias("data_rows"),
        F.count("activity_date").alias("dated_rows"),
        F.count_if(
            F.col("activity_date").isNotNull() & F.col("user_id").isNotNull()
        ).alias("usable_rows"),
    )
    return counts_df.select(
        "upload_id",
        F.coalesce(
            "refusal",
            F.when(F.col("usable_rows") == 0, NO_USABLE_ROWS),
            F.lit(STATUS_OK),
        ).alias("status"),
        "data_rows",
        (F.col("data_rows") - F.col("dated_rows")).alias("undated_rows"),
        (F.col("dated_rows") - F.col("usable_rows")).alias("userless_rows"),
        "usable_rows",
    )


def add_rejection_reason(
    rejected_df: DataFrame, require_keys: bool = False
) -> DataFrame:
    """Add a ``reason`` column to files already known to have produced no events, without parsing their rows."""
    files_df = _add_column_positions(
        rejected_df.select("csv_text", F.struct("*").alias("upload"))
    )
    return files_df.select(
        "upload.*",
        _rejection_reason(require_keys).otherwise(NO_USABLE_ROWS).alias("reason"),
    )


def _rejection_reason(require_keys: bool) -> Column:
    """Return the file-level rejection reason, or null if there is none."""
    reason = F.when(~F.col("readable"), UNREADABLE).when(
        F.col("header").isNull(), EMPTY
    )
    return reason.when(~_has_key_columns(), NO_KEY_COLUMNS) if require_keys else reason


def _add_column_positions(uploads_df: DataFrame) -> DataFrame:
    """Split the files and add ``places``, a struct with each mapped column's header index, or null if missing."""

    def position_sql(name: str) -> str:
        candidates = ", ".join(
            f"'{candidate}'" for candidate in (name, *ALIASES.get(name, ()))
        )
        best_match = f"get(array_intersect(array({candidates}), _folded), 0)"
        exact_position = f"array_position(reverse(header), '{name}')"
        position_from_end = f"IF(array_contains(header, '{name}'), {exact_position}, array_position(reverse(_folded), {best_match}))"
        return f"int(array_size(header) - {position_from_end}) AS {name}"

    files_df = split_files(uploads_df).withColumn(
        "_folded", F.transform("header", fold_case)
    )
    return files_df.withColumn(
        "places", F.expr(f"struct({', '.join(map(position_sql, _MAPPED_COLUMNS))})")
    ).drop("_folded")


def _column_position(name: str) -> Column:
    return F.col(f"places.{name}")


def _has_column(name: str) -> Column:
    return _column_position(name).isNotNull()


def _has_key_columns() -> Column:
    return _has_column("user_id") & _has_column("activity_date")


def _file_count_position() -> Column:
    """Return the position of ``file_access_count``, falling back to ``attachments`` if it is empty in every dated row."""

    def has_file_count(line: Column) -> Column:
        cells = split_cells(line)
        has_date = F.exists(
            F.array(F.get(cells, _column_position("activity_date"))),
            lambda cell: parse_time(cell).isNotNull(),
        )
        has_value = F.exists(
            F.array(F.get(cells, count_position)),
            lambda cell: unless_missing(cell).isNotNull(),
        )
        return has_value & (~_has_column("activity_date") | has_date)

    count_position = _column_position("file_access_count")
    use_attachments = (
        _has_column("file_access_count")
        & _has_column("attachments")
        & ~F.exists("lines", has_file_count)
    )
    return F.when(use_attachments, _column_position("attachments")).otherwise(
        count_position
    )


def _extract_columns(rows_df: DataFrame) -> DataFrame:
    """Extract and parse each row's mapped columns, using defaults for columns missing from its file."""

    def fill_missing_columns(defaults: dict[str, Column]) -> dict[str, Column]:
        return {
            name: F.when(_has_column(name), F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }

    parse_exprs = {name: parse_number(F.col(name)) for name in MEASURES} | {
        "user_id": unless_missing(F.col("user_id")),
        "activity_date": parse_time(F.col("activity_date")),
        "device_used": unless_missing(F.col("device_used")),
        "anomaly_label": to_binary_label(parse_number(F.col("anomaly_label"))),
    }
    return (
        rows_df.withColumns(
            {name: F.get("cells", _column_position(name)) for name in _MAPPED_COLUMNS}
        )
        .withColumns(parse_exprs)
        .withColumns(fill_missing_columns(synthetic_key_exprs(F.col("row_no"))))
        .withColumns(fill_missing_columns(column_defaults()))
    )
