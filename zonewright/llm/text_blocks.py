"""Join every word or shingle in a corpus to a table of distinct keys, without exploding to a row per occurrence.

A corpus has about one word per six bytes, so shuffling individual occurrences moves many times more data than the
text itself. Instead, the corpus is partitioned into blocks. Each block sends its distinct keys to the shards that
own them, as one packed request per shard. A shard therefore sees every use of a key, with at most one entry per
block even for hot keys, and replies with a value for each. The replies are then cogrouped with their block and
matched to its keys by position.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonewright.functions.draws import uniform
from zonewright.llm.batches import (
    CHUNK_BYTES,
    equal_value_slices,
    limit_arrow_batch_size,
    release_working_memory,
    text_chunks,
)
from zonewright.operators.ranking import with_row_index
from zonewright.operators.skew import repartition_and_group
from zonewright.scratch import measured_checkpoint

# The first id of every block is broadcast, so this caps the broadcast size at 128 MB.
MAX_BLOCKS = 1 << 24
# Documents sampled per block to estimate its boundaries. Relative block size varies by 1 / sqrt(SAMPLES_PER_BLOCK).
SAMPLES_PER_BLOCK = 64
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64


class TextBlocks:
    """A corpus, compressed and shuffled once into blocks of up to roughly `block_bytes` of text.

    Blocks are `doc_id` ranges, numbered in ascending order with null ids first. Block assignment depends only on
    the id, so a retried task produces the same blocks. Rows with the same id are never split across blocks, so
    the size limit holds as long as ids are mostly unique.

    Attributes:
        n_shards: Number of key shards. There is one per block, so a shard receives as many keys as a block sends.
    """

    def __init__(self, texts: DataFrame, block_bytes: int) -> None:
        limit_arrow_batch_size(texts.sparkSession)
        boundaries = _sample_block_boundaries(texts, block_bytes)
        broadcast_boundaries = texts.sparkSession.sparkContext.broadcast(boundaries)

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (chunk for batch in batches for chunk in text_chunks(batch)):
                doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
                block_ids = np.searchsorted(
                    broadcast_boundaries.value, doc_ids, side="right"
                )
                row_slices = list(equal_value_slices(block_ids))
                parts = [_serialize_rows(rows[row_slice]) for row_slice in row_slices]
                yield pa.record_batch(
                    {
                        "block": block_ids[
                            [row_slice.start for row_slice in row_slices]
                        ],
                        "part": parts,
                    }
                )

        self.n_shards = len(boundaries) + 1
        self._parts = texts.sortWithinPartitions("doc_id").mapInArrow(
            serialize_partition, "block bigint, part binary"
        )

    def join_distinct_keys(
        self,
        request_fn: Callable[[pa.Table], pa.BinaryArray],
        reply_fn: Callable[[pa.ChunkedArray], pa.BinaryArray],
        result_fn: Callable[[int, pa.Table, pa.ChunkedArray], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Run the request/reply exchange between blocks and shards, and return the rows produced by `result_fn`.

        Args:
            request_fn: Maps a block's rows, sorted by id, to one request per shard. Empty requests are not sent.
            reply_fn: Takes all of a shard's requests and returns one reply per request.
            result_fn: Takes a block's id, its rows and its replies in shard order, and returns rows matching `schema`.
        """

        def build_requests(parts: pa.Table) -> pa.Table:
            requests = request_fn(_deserialize_rows(parts))
            shard_ids = np.flatnonzero(pc.binary_length(requests))
            block_ids = pa.repeat(parts["block"][0], len(shard_ids))
            return _with_memory_cleanup(
                pa.table(
                    {
                        "shard": shard_ids,
                        "block": block_ids,
                        "request": requests.take(shard_ids),
                    }
                )
            )

        def build_replies(requests: pa.Table) -> pa.Table:
            return _with_memory_cleanup(
                requests.select(["shard", "block"]).append_column(
                    "reply", reply_fn(requests["request"])
                )
            )

        def build_results(parts: pa.Table, replies: pa.Table) -> pa.Table:
            batches = result_fn(
                parts["block"][0].as_py(),
                _deserialize_rows(parts),
                replies.sort_by("shard")["reply"],
            )
            return _with_memory_cleanup(pa.Table.from_batches(batches))

        parts_by_block = repartition_and_group(self._parts, ["block"])
        requests = parts_by_block.applyInArrow(
            build_requests, "shard bigint, block bigint, request binary"
        )
        requests_by_shard = repartition_and_group(requests, ["shard"])
        replies = requests_by_shard.applyInArrow(
            build_replies, "shard bigint, block bigint, reply binary"
        )
        return parts_by_block.cogroup(
            repartition_and_group(replies, ["block"])
        ).applyInArrow(build_results, schema)


def _sample_block_boundaries(texts: DataFrame, block_bytes: int) -> np.ndarray:
    """Return the starting id of every block after the first, estimated from a size-weighted sample of documents."""
    sizes = texts.selectExpr("doc_id", f"octet_length(text) + {ROW_BYTES}L AS n_bytes")
    sizes, metrics = measured_checkpoint(sizes, total="coalesce(sum(n_bytes), 0)")
    if metrics["total"] > MAX_BLOCKS * block_bytes:
        raise ValueError(
            f"the corpus needs over {MAX_BLOCKS} blocks of {block_bytes} bytes; choose larger blocks"
        )
    bytes_per_core = math.ceil(
        metrics["total"] / texts.sparkSession.sparkContext.defaultParallelism
    )
    bytes_per_sample = (
        min(block_bytes, max(bytes_per_core, CHUNK_BYTES)) / SAMPLES_PER_BLOCK
    )
    sample_counts = sizes.selectExpr(
        "doc_id",
        f"int(n_bytes / {bytes_per_sample}D + {uniform(0, 'block limits', 'doc_id')}) AS n_draws",
    )
    samples = sample_counts.filter("doc_id IS NOT NULL").selectExpr(
        "explode(array_repeat(doc_id, n_draws)) AS doc_id"
    )
    boundaries = with_row_index(samples, ["doc_id"]).filter(
        f"(position + 1) % {SAMPLES_PER_BLOCK} = 0"
    )
    return np.unique(boundaries.select("doc_id").toArrow()["doc_id"].to_numpy())


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(parts: pa.Table) -> pa.Table:
    table = pa.concat_tables(
        pa.ipc.open_stream(part.as_buffer()).read_all() for part in parts["part"]
    )
    table = table.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"
    )
    return _with_memory_cleanup(table)


def _with_memory_cleanup(result: pa.Table) -> pa.Table:
    release_working_memory()
    return result
