"""File stream sources and helpers for starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from oddhours.errors import UnreadableFileError
from oddhours.sources.csv_files import escape_glob_path, read_csv
from oddhours.sources.scratch import scratch_scope
from oddhours.sources.uploads import binary_files_to_uploads

FILES_PER_BATCH = 1000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DEFERRED_CSV_COLUMNS = ["csv_path", "csv_schema"]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from the files that land in ``path``, oldest file first.

    CSV files need whole-file validation before parsing, so a CSV stream carries only paths and the schema,
    and :func:`for_each_batch` reads each batch. An unreadable file, or a header that does not match
    ``schema``, fails the query.
    """
    if file_format == "csv":
        schema_ddl = F.lit(schema if isinstance(schema, str) else schema.toDDL())
        files = read_file_stream(
            spark, path, _BINARY_FILE_SCHEMA, files_per_batch, "binaryFile"
        ).filter("length > 0")
        return files.select("path", schema_ddl).toDF(*_DEFERRED_CSV_COLUMNS)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .format(file_format)
        .load(path)
    )


def read_upload_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream CSV files with arbitrary schemas from ``path``, one row per file."""
    return binary_files_to_uploads(
        read_file_stream(
            spark, path, _BINARY_FILE_SCHEMA, files_per_batch, "binaryFile"
        )
    )


def start_parquet_sink(
    stream_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log guarantees exactly-once output."""
    if stream_df.columns == _DEFERRED_CSV_COLUMNS:
        raise ValueError("Arriving CSV files can only be read load by load.")
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", path),
        f"{path}.progress",
        interval,
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a load ID that is stable across replays.

    For a streaming aggregation, each batch contains only the updated rows.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            df = (
                _read_deferred_csv(batch_df)
                if batch_df.columns == _DEFERRED_CSV_COLUMNS
                else batch_df
            )
            if df is not None:
                process_batch(df, f"batch-{batch_id:010d}")

    return _start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(run_batch),
        f"{output}/progress",
        interval,
    )


def _read_deferred_csv(batch_df: DataFrame) -> DataFrame | None:
    files = batch_df.collect()
    if not files:
        return None
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(files[0].csv_schema)
    }
    df = read_csv(
        batch_df.sparkSession,
        [escape_glob_path(file.csv_path) for file in files],
        column_types,
    )
    if [name.lower() for name in df.columns] != [name.lower() for name in column_types]:
        raise UnreadableFileError(
            f"The header of {files[0].csv_path} is not {', '.join(column_types)}."
        )
    return df.toDF(*column_types)


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``1 minute``). If unset, process available data and stop."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()
