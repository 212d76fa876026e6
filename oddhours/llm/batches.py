"""Utilities for running NumPy kernels over size-limited Arrow batches.

Kernels store the values of many rows in one flat array, with ``offsets`` marking the start of each row.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for kernels: convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    Spark's default suits short rows. With documents, each task would hold several 64 MB copies in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column in slices of whole rows, producing one value per row."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield kernel(texts[row_slice])
        pa.default_memory_pool().release_unused()

    return make_arrow_udf(apply_kernel, result_type)(sanitize_text(text))


def make_arrow_udf(
    func: Callable[[Iterator], Iterator[pa.Array]], result_type: str
) -> Callable[..., Column]:
    """Create an iterator Arrow UDF, marked nondeterministic so the optimizer never duplicates it into a filter."""
    return F.arrow_udf(func, result_type).asNondeterministic()


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition. Read the value only inside tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices that each contain at most ``slice_bytes`` of text, plus one row of any length."""
    return find_key_runs(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    )


def find_key_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    bounds = [*np.flatnonzero(key_change_mask(keys)).tolist(), len(keys)]
    return [slice(start, end) for start, end in pairwise(bounds)]


def key_change_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first key and wherever a key differs from the previous one."""
    mask = np.ones(len(keys), bool)
    mask[1:] = keys[1:] != keys[:-1]
    return mask


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys in ascending order."""
    sorted_keys = np.sort(keys)
    return sorted_keys[key_change_mask(sorted_keys)]


def totals(
    sorted_keys: np.ndarray, *columns: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum the columns by key, returning ``[distinct_keys, *sums]`` and each input row's group index."""
    is_first = key_change_mask(sorted_keys)
    starts = np.flatnonzero(is_first)
    return [
        sorted_keys[starts],
        *(np.add.reduceat(column, starts) for column in columns),
    ], np.cumsum(is_first) - 1


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and row offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their row offsets."""
    lengths = pc.utf8_length(texts.cast(pa.large_string())).to_numpy()
    return to_code_points(str(flatten_bytes(texts)[0], "utf-8")), lengths_to_offsets(
        lengths
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map positions in a flat array to row indices."""
    return np.searchsorted(offsets, positions, side="right") - 1
