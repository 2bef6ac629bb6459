"""Store token sequences as length-delimited binary records, with an offset index for random access.

Record layout (little-endian): the payload length (8 bytes), the masked checksum of the length (4 bytes), the
payload, and the masked checksum of the payload (4 bytes). The payload is one byte holding the token id width,
followed by the ids as unsigned integers. Checksums are CRC-32, masked so that they remain reliable when computed
over data with embedded checksums.
"""

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from zonewright.functions.draws import random_bits
from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.llm.batches import (
    CHUNK_BYTES,
    size_bounded_slices,
    equal_value_slices,
    limit_arrow_batch_size,
    lengths_to_offsets,
    pack_ids,
)
from zonewright.operators.skew import Lookup
from zonewright.scratch import checkpoint
from zonewright.session import get_partition_count
from zonewright.sources.tables import SUCCESS_MARKER_OPTIONS

# Added to a rotated checksum to mask it, as in the LevelDB and TFRecord formats.
CRC_MASK_DELTA = 0xA282EAD8
LENGTH_BYTES = 8
CHECKSUM_BYTES = 4

_INDEX_NUMERIC_COLUMNS = ("doc_id", "shard", "offset", "n_bytes", "start", "n_tokens")


def write_records(
    sequences: DataFrame, base_dir: str, id_dtype: str = "<u4", shard: str | None = None
) -> DataFrame:
    """Write each row's `ids` as one record under `<base_dir>/records`, in ascending `doc_id` order.

    Returns the index, which is also written as the Parquet table `<base_dir>/index`. It holds each record's
    `doc_id`, `file`, byte `offset`, `n_bytes`, `n_tokens` and global token offset (`start`). The index is written
    last, and files it does not reference are ignored. Each task attempt writes its own files, so failed or
    retried tasks cannot corrupt the output. Raises if the directory already has an index.

    A null list is written as an empty record. An id that is null or does not fit `id_dtype` raises an error. Rows
    with a null `doc_id` sort first, and rows with a duplicate `doc_id` each get their own record.

    Args:
        id_dtype: '<u2' or '<u4', for 16-bit or 32-bit token ids.
        shard: A column that numbers ascending `doc_id` ranges. Each range's rows must already be contiguous and
            sorted, as they are after `bpe.encode`. Each range is then written to one file, which avoids a sort.
    """
    if id_dtype not in ("<u2", "<u4"):
        raise ValueError(f"id_type must be '<u2' or '<u4', not {id_dtype!r}")
    base_dir = _to_absolute_uri(base_dir)
    filesystem, path = fs.FileSystem.from_uri(base_dir)
    if filesystem.get_file_info(f"{path}/index").type != fs.FileType.NotFound:
        raise ValueError(f"{base_dir} already holds records")
    filesystem.create_dir(f"{path}/records")

    limit_arrow_batch_size(sequences.sparkSession)
    df = sequences.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "ids", f"{shard or 0} AS shard"
    )
    if shard is None:
        df = df.repartitionByRange(
            get_partition_count(df), "doc_id"
        ).sortWithinPartitions("doc_id", "ids")
        df = with_sql_columns(df, shard="spark_partition_id()")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in equal_value_slices(batch["shard"].to_numpy())
        )
        for shard_id, shard_chunks in groupby(
            chunks, lambda chunk: chunk["shard"][0].as_py()
        ):
            yield from _write_file(base_dir, shard_id, shard_chunks, id_dtype)

    schema = (
        "".join(f"{name} bigint, " for name in _INDEX_NUMERIC_COLUMNS) + "file string"
    )
    record_locations = checkpoint(df.mapInArrow(write_partition, schema))
    file_totals = summarize(
        record_locations, ["shard", "file"], file_tokens="sum(n_tokens)"
    )
    file_token_offset = F.sum("file_tokens").over(
        Window.orderBy("shard", "file")
    ) - col("file_tokens")
    index = Lookup(
        file_totals.select("file", file_token_offset.alias("earlier")), ["file"]
    ).join(record_locations)
    index = index.selectExpr(
        "doc_id", "file", "offset", "n_bytes", "earlier + start AS start", "n_tokens"
    )
    index.write.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{base_dir}/index")
    return read_index(sequences.sparkSession, base_dir)


def read_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the offset index for the records under `base_dir`."""
    return spark.read.parquet(f"{_to_absolute_uri(base_dir)}/index")


def read_records(index: DataFrame, base_dir: str, seed: int | None = None) -> DataFrame:
    """Read the `doc_id`, `start` and `ids` of the records referenced by the given index rows.

    Records are read in storage order, or in a reproducible random order if `seed` is set. Only the index is
    shuffled. Raises if a record has an invalid length or checksum.
    """
    base_dir = _to_absolute_uri(base_dir)
    sort_keys = (
        ["start", "doc_id"]
        if seed is None
        else [expr(random_bits(seed, "records", "doc_id", "start"))]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in size_bounded_slices(
                batch["n_bytes"].to_numpy(), CHUNK_BYTES
            ):
                ids = list(_read_sequences(base_dir, batch[row_slice]))
                offsets = lengths_to_offsets([*map(len, ids)]).astype(np.int32)
                sequences = pa.ListArray.from_arrays(
                    offsets, pa.array(np.concatenate(ids)).cast(pa.int32())
                )
                yield batch[row_slice].select(["doc_id", "start"]).append_column(
                    "ids", sequences
                )

    sorted_index = index.repartitionByRange(
        get_partition_count(index), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_index.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids array<int>"
    )


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and both checksums."""
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    masked = ((checksum >> 15 | checksum << 17) + CRC_MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(CHECKSUM_BYTES, "little")


def _to_absolute_uri(path: str) -> str:
    """Convert a path to a URI that Spark and Arrow resolve identically in every process."""
    return path if urlparse(path).scheme else f"file://{os.path.abspath(path)}"


def _write_file(
    base_dir: str, shard: int, batches: Iterable[pa.RecordBatch], id_dtype: str
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its index rows, with `start` relative to the beginning of the file."""
    filesystem, path = fs.FileSystem.from_uri(base_dir)
    file_name = f"{shard:08d}-{uuid.uuid4().hex}.rec"
    id_width = bytes([np.dtype(id_dtype).itemsize])
    byte_offsets = token_offsets = np.zeros(1, np.int64)
    with filesystem.open_output_stream(
        f"{path}/records/{file_name}", buffer_size=CHUNK_BYTES
    ) as file:
        for batch in batches:
            sizes = [
                file.write(frame_record(id_width + ids.as_py()))
                for ids in pack_ids(batch["ids"], id_dtype)
            ]
            byte_offsets = byte_offsets[-1] + lengths_to_offsets(sizes)
            token_offsets = token_offsets[-1] + lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            columns = [
                batch["doc_id"],
                [shard] * len(batch),
                byte_offsets[:-1],
                sizes,
                token_offsets[:-1],
                np.diff(token_offsets),
            ]
            yield pa.record_batch(
                {
                    **dict(zip(_INDEX_NUMERIC_COLUMNS, columns)),
                    "file": [file_name] * len(batch),
                }
            )


def _read_sequences(base_dir: str, index_batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    filesystem, path = fs.FileSystem.from_uri(base_dir)
    for file_name, rows in groupby(
        index_batch.select(["file", "offset", "n_bytes"]).to_pylist(),
        itemgetter("file"),
    ):
        with filesystem.open_input_file(f"{path}/records/{file_name}") as file:
            for row in rows:
                record = file.read_at(row["n_bytes"], row["offset"])
                payload = record[LENGTH_BYTES + CHECKSUM_BYTES : -CHECKSUM_BYTES]
                if frame_record(payload) != record:
                    raise ValueError(
                        f"the record at byte {row['offset']} of {file_name} is damaged"
                    )
                yield np.frombuffer(payload, f"<u{payload[0]}", offset=1)
