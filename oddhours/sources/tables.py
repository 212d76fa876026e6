"""Helpers for reading Parquet tables, creating small DataFrames, measuring size and repartitioning."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddhours.functions.cells import named

MAX_BROADCAST_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of rows, using Arrow to keep Python workers out of the plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as a join input. Supports scalar and array columns.

    Spark's own estimate is based on compressed file size, which can be a hundred times smaller. Every
    join therefore either broadcasts a side measured here or uses the ``merge`` hint.
    """
    row_bytes = F.lit(32 + 8 * len(df.columns)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type == "string":
            row_bytes += F.coalesce(F.octet_length(named(name)), F.lit(0))
        elif data_type.startswith("array"):
            string_bytes = (
                F.octet_length(F.array_join(named(name), ""))
                if data_type == "array<string>"
                else 0
            )
            row_bytes += F.coalesce(
                16 + 16 * F.array_size(named(name)) + string_bytes, F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so that expensive per-row work uses all cores. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > parallelism / 2:
        return df
    return df.repartition(parallelism)
