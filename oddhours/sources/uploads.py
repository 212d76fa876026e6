"""Parse uploaded CSV files, each with its own header, stored as one ``csv_text`` per ``upload_id``.

Spark's CSV reader requires one schema for all files, so uploads are parsed in the JVM with column
expressions instead. Text without quotes takes a fast path. Lines are repartitioned in blocks, so a large
file is parsed by multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.functions.cells import fold_case, parse_number, unless_missing
from oddhours.schema import NUMERIC_COLUMNS, FALLBACK_COLUMN_COUNT, RECOGNIZED_COLUMNS
from oddhours.sources.csv_files import (
    CELL_PATTERN,
    QUOTED_CONTENT_PATTERN,
    RECORD_PATTERN,
)

_LINES_PER_BLOCK = 2000
# Files above this size are referenced by ``oversized_path`` instead of being loaded as a single string.
MAX_TEXT_BYTES = 2**26

# After an unterminated quote, the rest of the file matches as one final, malformed record.
_NEXT_RECORD_PATTERN = rf"\G({RECORD_PATTERN}|(?s:.++))(?:\r?\n|\z)"
_QUOTED_PREFIX_PATTERN = rf'\A"({QUOTED_CONTENT_PATTERN})"'
_BYTE_ORDER_MARK = "\ufeff"


def read_upload_folder(
    spark: SparkSession, path: str, max_text_bytes: int = MAX_TEXT_BYTES
) -> DataFrame:
    """Read a directory of CSV files of any schema and size into an uploads table."""
    return binary_files_to_uploads(
        spark.read.format("binaryFile").load(path), max_text_bytes
    )


def binary_files_to_uploads(
    binary_files: DataFrame, max_text_bytes: int = MAX_TEXT_BYTES
) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to an uploads table, replacing invalid UTF-8 bytes.

    Files larger than ``max_text_bytes`` are not read here. They get an ``oversized_path`` instead of ``csv_text``.
    """
    metadata_cols = [
        F.xxhash64("path").alias("upload_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    ]
    within_limit = F.col("length") <= max_text_bytes
    text_df = binary_files.filter(within_limit).select(
        *metadata_cols, F.expr("make_valid_utf8(string(content)) AS csv_text")
    )
    oversized_df = binary_files.filter(~within_limit).select(
        *metadata_cols, F.col("path").alias("oversized_path")
    )
    return text_df.unionByName(oversized_df, allowMissingColumns=True)


def get_oversized_files(uploads: DataFrame) -> dict[int, str]:
    """Return the paths of files too large to load as text, keyed by ``upload_id``."""
    if "oversized_path" not in uploads.columns:
        return {}
    return dict(
        uploads.filter(F.col("oversized_path").isNotNull())
        .select("upload_id", "oversized_path")
        .collect()
    )


def split_cells(line: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        content = F.replace(
            F.regexp_extract(cell, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(cell, _QUOTED_PREFIX_PATTERN, "")
        return F.when(cell.startswith('"'), F.concat(content, suffix)).otherwise(cell)

    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({CELL_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, unquote)).otherwise(
        F.split(line, ",")
    )


def split_files(uploads: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with a ``readable`` flag, the ``header`` names and the data ``lines``.

    A file is unreadable if it ends inside a quoted cell. Unreadable and empty files have a null header.
    """
    raw, text = F.col("csv_text"), F.col("_text")
    without_bom = F.when(
        raw.startswith(_BYTE_ORDER_MARK), F.substr(raw, F.lit(2))
    ).otherwise(raw)
    quoted_records = F.regexp_extract_all(text, F.lit(_NEXT_RECORD_PATTERN), 1)
    records = F.when(text.contains('"'), quoted_records).otherwise(
        F.split(text, r"\r?\n")
    )
    last_record = F.coalesce(F.try_element_at("_records", F.lit(-1)), F.lit(""))
    return (
        uploads.withColumn("_text", without_bom)
        .withColumn("_records", F.array_remove(records, ""))
        .withColumn("readable", last_record.rlike(rf"\A{RECORD_PATTERN}\z"))
        .withColumn("_records", F.when(F.col("readable"), F.col("_records")))
        .withColumn(
            "header",
            F.transform(split_cells(F.get("_records", 0)), lambda name: F.trim(name)),
        )
        .withColumn("lines", F.slice("_records", 2, F.array_size("_records")))
        .drop("csv_text", "_text", "_records")
    )


def explode_rows(
    files: DataFrame, keep_cols: Sequence[str], keep_empty_files: bool = False
) -> DataFrame:
    """Explode the output of :func:`split_files` into one row per line, with ``keep_cols``, ``row_no`` and ``cells``.

    With ``keep_empty_files``, a file without data produces one row with null ``row_no`` and ``cells``.
    """
    offsets = F.sequence(
        F.lit(0),
        F.greatest(F.array_size("lines") - 1, F.lit(0)),
        F.lit(_LINES_PER_BLOCK),
    )
    blocks = F.transform(
        offsets, lambda offset: F.slice("lines", offset + 1, _LINES_PER_BLOCK)
    )
    spark = files.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    blocks_df = files.select(
        *keep_cols, F.posexplode_outer(blocks).alias("_block", "lines")
    )
    blocks_df = blocks_df.repartition(num_partitions, "upload_id", "_block")

    # A non-outer explode would make Spark split each file again to check whether it has any lines.
    rows = blocks_df.select(
        *keep_cols, "_block", F.posexplode_outer("lines").alias("_place", "_line")
    )
    if not keep_empty_files:
        rows = rows.filter(F.col("_place").isNotNull())
    row_no = (F.col("_block") * _LINES_PER_BLOCK + F.col("_place")).cast("bigint")
    return rows.select(
        *keep_cols, row_no.alias("row_no"), split_cells(F.col("_line")).alias("cells")
    )


def extract_relevant_cells(uploads: DataFrame) -> DataFrame:
    """Unpivot the relevant columns of each file into one row per cell, with a text or numeric value."""

    def build_column_metadata(name: Column, index: Column) -> Column:
        return F.struct(
            index.alias("column_no"),
            name.alias("column_name"),
            fold_case(name).isin(*NUMERIC_COLUMNS).alias("is_number"),
        )

    recognized_cols = F.filter(
        "_all",
        lambda column: fold_case(column["column_name"]).isin(*RECOGNIZED_COLUMNS),
    )
    selected_cols = F.when(F.array_size("_useful") > 0, F.col("_useful")).otherwise(
        F.slice("_all", 1, FALLBACK_COLUMN_COUNT)
    )
    files = (
        split_files(uploads)
        .withColumn("_all", F.transform("header", build_column_metadata))
        .withColumn("_useful", recognized_cols)
        .withColumn("kept", selected_cols)
    )
    cells = explode_rows(files, ["upload_id", "kept"]).select(
        "upload_id", "row_no", "cells", F.inline_outer("kept")
    )
    cell = F.get("cells", F.col("column_no"))
    return cells.select(
        "upload_id",
        "row_no",
        "column_no",
        "column_name",
        F.when(~F.col("is_number"), unless_missing(cell)).alias("text_value"),
        F.when(F.col("is_number"), parse_number(cell)).alias("number_value"),
    )
