"""Executor-side helpers for converting between Arrow batches and NumPy in size-bounded chunks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Bytes of text processed per chunk. Splitting it into words takes many times this much memory.
CHUNK_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless it is already configured. Results are unaffected.

    Spark's default suits short rows. With whole documents, it costs on the order of a hundred megabytes of
    off-heap memory per task.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_working_memory() -> None:
    """Release unused memory to the OS.

    Arrow and NumPy cannot reuse each other's freed memory, and an idle worker would otherwise retain both.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def size_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding each slice's last row, is below `limit`."""
    return equal_value_slices((np.cumsum(sizes) - sizes) // limit)


def equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = np.r_[
        0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)
    ].tolist()
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def text_chunks[Rows: (pa.Table, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    """Split on row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    return (
        rows[chunk]
        for chunk in size_bounded_slices(
            np.asarray(pc.binary_length(rows["text"])), CHUNK_BYTES
        )
    )


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_offsets(
    values: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a zero-copy binary array from the bytes of `values` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value in a binary column."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def pack_ids(sequences: pa.ListArray, kind: str = "<u4") -> pa.BinaryArray:
    """Serialize each list of ids as unsigned integers of dtype `kind`.

    Null lists are treated as empty. Raises if an id is out of range for the dtype.
    """
    ids = sequences.flatten().cast(pa.from_numpy_dtype(np.dtype(kind))).to_numpy()
    return binary_array_from_offsets(
        ids, lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    )
