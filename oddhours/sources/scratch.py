"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of what is built on it, and lets each later
pass read only the columns it needs. Every scratch table gets a fresh folder, and only these
folders are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from oddhours.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scoped_scratch_dirs: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)
_scratch_dir_by_table: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="oddhours-"))
    return spark.sparkContext.getCheckpointDir()


def new_unique_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/oddhours/{prefix}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing :func:`scratch_scope`, or else the application, exits."""
    scratch_dir = Location(spark, new_unique_dir(spark, "scratch"))
    file_system, path = scratch_dir.resolve()
    file_system.mkdirs(path)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        file_system.deleteOnExit(path)
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so it is computed only once, and return a DataFrame that reads it."""
    spark = df.sparkSession
    scratch_dir = Location(spark, new_scratch_dir(spark))
    df.write.parquet((scratch_dir / "table").path)
    materialized_df = spark.read.schema(df.schema).parquet((scratch_dir / "table").path)
    _scratch_dir_by_table[materialized_df] = scratch_dir
    return materialized_df


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete a table created by :func:`materialize` early. It must not be read afterwards."""
    _delete_scratch_dir(_scratch_dir_by_table.pop(materialized_df))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Long-running jobs need this to free storage."""
    scoped_dirs: list[Location] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            _delete_scratch_dir(scratch_dir)


def _delete_scratch_dir(scratch_dir: Location) -> None:
    file_system, path = scratch_dir.resolve()
    file_system.delete(path, True)
