"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from oddhours.sources.files import Location
from oddhours.sources.tables import MAX_BROADCAST_BYTES


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{folder.rstrip('/')}/{name}"


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file, which must be small enough to broadcast. Paths without a scheme are local."""
    file_system, file = Location(
        spark, path if "://" in path else f"file://{Path(path).absolute()}"
    ).resolve()
    if not file_system.exists(file):
        raise FileNotFoundError(f"There is no vocabulary file {path}.")
    if file_system.getFileStatus(file).getLen() > MAX_BROADCAST_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary file.")
    stream = file_system.open(file)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
