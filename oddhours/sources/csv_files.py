"""Read and write CSV files with a header row and standard quoting.

A parallel line scan runs before parsing. It determines which files are splittable (no multiline records) and detects
files that Spark's reader would silently misread: those with a mismatched header, and those with an unbalanced quote,
which would merge the following rows into one cell.
"""

import csv
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from oddhours.errors import NoUsableRowsError, UnreadableFileError
from oddhours.functions.cells import (
    finite_or_null,
    named,
    parse_integer,
    parse_number,
    parse_time,
    unless_missing,
)
from oddhours.schema import ALIASES, USER_DAY_KEY

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells or files.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"{CELL_PATTERN}(?:,{CELL_PATTERN})*+"

# Inferable types mapped to their parsers, narrowest first.
_PARSERS = {
    "bigint": parse_integer,
    "double": parse_number,
    "timestamp_ntz": parse_time,
}
_FILE_PATH_COLUMN = "_metadata.file_path"
_MAX_HEADER_LINES = 100


def read_csv_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV files that share a header, with every column as a string.

    Raises an error for an unreadable path, a mismatched header or an unbalanced quote.
    Files are split across tasks unless they contain multiline cells. A blank column name becomes ``_c<index>``.
    Among names that differ only in case, the canonical spelling (or else the last occurrence) is kept, and the
    others are suffixed with their index.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths).select(
        F.col(_FILE_PATH_COLUMN).alias("file"), "_metadata.file_block_start", "value"
    )
    lines = lines.filter(F.trim("value") != "")
    header_hash = F.first(
        F.when(F.col("file_block_start") == 0, F.xxhash64("value")), ignorenulls=True
    )
    is_multiline = F.bool_or(_ends_inside_quotes(F.col("value")))
    files = sorted(
        lines.groupBy("file")
        .agg(header_hash.alias("opening"), is_multiline.alias("has_breaks"))
        .collect()
    )
    if not files:
        raise NoUsableRowsError(f"No CSV header was found in {path}.")
    unsplittable = [row.file for row in files if row.has_breaks]
    if unsplittable:
        _validate_quotes(lines.filter(F.col("file").isin(unsplittable)))
    names = _deduplicate_column_names(
        _resolve_common_header(
            lines, list({row.opening: row.file for row in files}.values())
        )
    )

    positional_schema = StructType(
        [StructField(f"cell_{index}", StringType()) for index in range(len(names))]
    )
    dfs = [spark.read.csv(paths, positional_schema, **CSV_DIALECT)]
    if unsplittable:
        multiline_df = spark.read.csv(
            paths, positional_schema, multiLine=True, **CSV_DIALECT
        )
        dfs = [
            dfs[0].filter(~F.col(_FILE_PATH_COLUMN).isin(unsplittable)),
            multiline_df.filter(F.col(_FILE_PATH_COLUMN).isin(unsplittable)),
        ]
    if len(files) > 1 and not _has_user_and_date_columns(names):
        return _sort_by_line_order(dfs).toDF(*names)
    return reduce(DataFrame.union, dfs).toDF(*names)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all columns of the CSV files into a typed DataFrame, replacing missing-value tokens with null.

    ``types`` maps column names to Spark types; unlisted columns remain strings. If it is omitted, types are
    inferred from all rows in one extra pass.
    """
    df = nullify_missing_values(read_csv_text(spark, path))
    if types is None:
        types = infer_types(df)
    return df.select(
        *[
            _parse_cell(named(name), types.get(name, "string")).alias(name)
            for name in df.columns
        ]
    )


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][\\{}*?]", r"\\\g<0>", path)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits every value of each string column. All-null columns remain strings."""

    def infer_column_type(cell: Column) -> Column:
        candidates = [
            F.when(
                F.bool_and(F.when(cell.isNotNull(), parse(cell).isNotNull())), data_type
            )
            for data_type, parse in _PARSERS.items()
        ]
        return F.coalesce(*candidates, F.lit("string"))

    inferred_types = df.agg(
        *[infer_column_type(named(name)) for name in df.columns]
    ).first()
    return dict(zip(df.columns, inferred_types))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files to a new directory. File names follow partition order."""
    cells = [
        _format_cell(named(name), data_type).alias(name)
        for name, data_type in df.dtypes
    ]
    df.select(*cells).write.options(**CSV_DIALECT, emptyValue="").csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. It needs no lenient parsing, so malformed values fail fast."""
    return nullify_missing_values(
        spark.read.schema(schema)
        .options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    return df.withColumns(
        {
            name: unless_missing(named(name))
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(rf"\A{RECORD_PATTERN}\z")


def _validate_quotes(lines: DataFrame) -> None:
    """Reject files with a quote that is never closed, or is closed only by the opening quote of a later cell.

    Each line either resets the in-quotes state (its end state is independent of its start state), preserves it or
    toggles it. The state after a line therefore follows from the last reset and the toggles since. Only lines with
    quotes are checked, and only in unsplittable files, which a single task has to read anyway.
    """
    line = F.col("value")
    transitions = lines.filter(line.contains('"')).select(
        "file",
        F.struct("file_block_start", F.monotonically_increasing_id()).alias("place"),
        _ends_inside_quotes(line).alias("opens"),
        _ends_inside_quotes(F.concat(F.lit('"'), line)).alias("stays_open"),
        line.rlike(rf'\A{QUOTED_CONTENT_PATTERN}"[^,]').alias("closes_badly"),
    )
    file_window = Window.partitionBy("file").orderBy("place")
    since_reset_window = Window.partitionBy("file", "settled").orderBy("place")
    states = (
        transitions.withColumn(
            "settled",
            F.count_if(F.col("opens") == F.col("stays_open")).over(file_window),
        )
        .withColumn("is_open", F.count_if("opens").over(since_reset_window) % 2 == 1)
        .withColumn("closes_badly", F.lead("closes_badly").over(file_window))
    )
    bad_row = (
        states.filter(F.col("is_open") & F.coalesce("closes_badly", F.lit(True)))
        .orderBy("file", "place")
        .first()
    )
    if bad_row:
        reason = (
            "has a quoted cell that runs into a later one"
            if bad_row.closes_badly
            else "ends inside a quoted cell"
        )
        raise UnreadableFileError(f"{bad_row.file} {reason}.")


def _resolve_common_header(lines: DataFrame, files: Sequence[str]) -> list[str]:
    """Return the files' shared column names. Headers must match, ignoring case, quoting and surrounding spaces."""

    def read_header(file: str) -> list[str]:
        first_lines = (
            lines.filter(F.col("file") == file)
            .filter("file_block_start = 0")
            .take(_MAX_HEADER_LINES)
        )
        return [
            name.strip(" ")
            for name in next(csv.reader(f"{line.value}\n" for line in first_lines))
        ]

    header = read_header(files[0])
    for file in files[1:]:
        if [name.lower() for name in read_header(file)] != [
            name.lower() for name in header
        ]:
            raise UnreadableFileError(
                f"The header of {file} differs from that of {files[0]}."
            )
    return header


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    index_by_name = {name.lower(): index for index, name in enumerate(header)}
    index_by_name |= {
        name: index for index, name in enumerate(header) if name in ALIASES
    }
    names = []
    for index, name in enumerate(header):
        name = name or f"_c{index}"
        while index_by_name.setdefault(name.lower(), index) != index:
            name = f"{name}_{index}"
        names.append(name)
    return names


def _has_user_and_date_columns(names: Sequence[str]) -> bool:
    lowercase_names = {name.lower() for name in names}
    return all(lowercase_names & {key, *ALIASES[key]} for key in USER_DAY_KEY)


def _sort_by_line_order(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames and sort by file and line position.

    Missing users and dates are generated from line numbers, which must not depend on how the files were split.
    """
    position = F.struct(
        _FILE_PATH_COLUMN, "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    return (
        reduce(DataFrame.union, [df.withColumn("place", position) for df in dfs])
        .orderBy("place")
        .drop("place")
    )


def _parse_cell(cell: Column, data_type: str) -> Column:
    if data_type in ("double", "float"):
        return parse_number(cell).cast(data_type)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return F.coalesce(
            cell.try_cast(data_type), parse_number(cell).try_cast(data_type)
        )
    if data_type == "timestamp_ntz":
        return F.coalesce(parse_time(cell), cell.try_cast(data_type))
    return cell.try_cast(data_type)


def _format_cell(value: Column, data_type: str) -> Column:
    """Null out non-finite numbers, and cast timestamps to strings so the CSV writer does not truncate microseconds."""
    if data_type in ("double", "float"):
        return finite_or_null(value)
    return value.cast("string") if data_type.startswith("timestamp") else value
