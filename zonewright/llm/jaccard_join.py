"""Exact Jaccard similarity self-join on word shingles, using prefix filtering on shingle combinations."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.llm.batches import (
    to_bytes_and_offsets,
    binary_array_from_offsets,
    lengths_to_offsets,
    text_chunks,
)
from zonewright.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    with_computed_columns,
)
from zonewright.llm.linking import find_linked_components, filter_shared_buckets
from zonewright.llm.shingles import (
    JaccardSettings,
    frequency_levels,
    shingle_sets,
    signatures,
    max_missing_shingles,
)
from zonewright.llm.text_blocks import TextBlocks
from zonewright.operators.skew import Lookup, salted_join, checkpoint_for_joins

# Shingling a block takes about 12x the block size in memory.
BLOCK_BYTES = 8 << 20

_TEXT_DIGEST = "unhex(sha2(text, 256))"
_PROFILE_SCHEMA = """doc_id bigint, version int, n_shingles bigint,
    shared array<bigint>, buckets array<bigint>, overlaps array<bigint>"""


def jaccard_components(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least `settings.percent`. There
    are no false negatives; shingles are compared by 64-bit hash. Identical texts are deduplicated before the join.
    Shingle document frequencies are computed over the whole corpus, so a text with too many unique shingles is never
    a candidate, however much boilerplate it shares.

    Null, empty and blank texts have no shingles and match nothing. Rows with a null id are dropped. Different texts
    with the same id have separate shingle counts but belong to the same component.
    """
    return _compute_components(select_keyed_texts(docs), settings, block_bytes).drop(
        "version"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the smallest id in each near-duplicate cluster.

    Texts without words and rows with a null id are all kept. Rows that share an id are reduced to one.
    """
    components = _compute_components(select_keyed_texts(docs), settings, BLOCK_BYTES)
    id_stats = summarize(
        components, ["doc_id"], stays="min(component_id) = doc_id", n_rows="count(*)"
    )
    duplicates = Lookup(
        id_stats.filter("NOT stays OR n_rows > 1"),
        ["doc_id"],
        n_repeated="count_if(stays)",
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        unaffected = duplicates.join(df, "anti")
        if not duplicates.figures["n_repeated"]:
            return unaffected
        repeated = duplicates.join(df).filter("stays")
        deduped = summarize(
            repeated,
            ["doc_id"],
            row=f"max_by(struct({', '.join(df.columns)}), coalesce(text, ''))",
        )
        return unaffected.unionByName(deduped.select("row.*"))

    return with_computed_columns(docs, deduplicate)


def _compute_components(
    texts: DataFrame, settings: JaccardSettings, block_bytes: int
) -> DataFrame:
    digests = checkpoint_for_joins(
        texts.selectExpr(*DOCUMENT_KEY, f"{_TEXT_DIGEST} AS digest")
    )
    duplicates = summarize(
        digests, ["digest"], original="min(doc_id)", last="max(doc_id)"
    ).filter("original < last")
    doc_nodes = Lookup(duplicates.drop("last"), ["digest"]).join(digests, "left")
    doc_nodes = doc_nodes.selectExpr(
        *DOCUMENT_KEY, "coalesce(original, doc_id) AS node"
    )
    unique_texts = Lookup(
        doc_nodes.filter("node != doc_id").drop("node").distinct(), DOCUMENT_KEY
    ).join(texts, "anti")

    profiles = _build_shingle_profiles(
        unique_texts, settings, block_bytes
    ).withColumnRenamed("doc_id", "node")
    members = profiles.selectExpr(
        "node",
        "n_shingles",
        "n_shingles - size(shared) AS own",
        "inline(arrays_zip(buckets, overlaps))",
    )
    # The text with the fewest unique shingles is the most central in its cluster, so it makes the best pivot.
    traits_expr = "struct(own, n_shingles AS size, node, overlaps AS overlap) AS traits"

    def build_threshold_predicate(overlap: str) -> str:
        return f"{100 + settings.percent}L * {overlap} >= {settings.percent} * (x.size + y.size)"

    components = find_linked_components(
        filter_shared_buckets(
            members.selectExpr("buckets AS bucket", "node", traits_expr)
        ),
        profiles.filter("size(buckets) > 0").selectExpr(
            "node", "struct(n_shingles AS size, shared) AS content"
        ),
        may_link=build_threshold_predicate("least(x.overlap, y.overlap)"),
        links=build_threshold_predicate("size(array_intersect(x.shared, y.shared))"),
    )
    node_roots = Lookup(components, ["node"]).join(
        profiles.select("node", "version", "n_shingles").distinct(), "left"
    )
    doc_nodes = salted_join(doc_nodes, node_roots, ["node", "version"])
    doc_nodes = with_sql_columns(
        doc_nodes, component_id="IF(n_shingles = 0, doc_id, coalesce(root, node))"
    )
    return doc_nodes.select(*DOCUMENT_KEY, "n_shingles", "component_id")


def _build_shingle_profiles(
    texts: DataFrame, settings: JaccardSettings, block_bytes: int
) -> DataFrame:
    """Return each text's shingle count and, if it can reach the threshold, its shared shingles and signatures."""
    blocks = TextBlocks(texts, block_bytes)
    request_fn, finalize_fn = (
        partial(fn, settings, blocks.n_shards)
        for fn in (_build_count_requests, _compute_block_signatures)
    )
    return checkpoint_for_joins(
        blocks.join_distinct_keys(
            request_fn, _handle_count_requests, finalize_fn, _PROFILE_SCHEMA
        )
    )


def _block_shingle_sets(rows: pa.Table, settings: JaccardSettings) -> list[np.ndarray]:
    return [
        shingles
        for chunk in text_chunks(rows)
        for shingles in shingle_sets(chunk["text"], settings.words)
    ]


def _counter_slots(doc_shingles: list[np.ndarray], n_shards: int) -> np.ndarray:
    """Map each shingle to a counter key: the shard in the upper 32 bits and the slot within it in the lower 32.

    Rare slot collisions overestimate shingle frequencies, which can add candidates but never drops any.
    """
    counter_keys = np.concatenate(doc_shingles)
    counter_keys.view("<u4")[1::2] %= n_shards
    return counter_keys


def _build_count_requests(
    settings: JaccardSettings, n_shards: int, rows: pa.Table
) -> pa.BinaryArray:
    """Build one request per shard: the slots this block uses, followed by the block's document count for each."""
    keys, counts = np.unique(
        _counter_slots(_block_shingle_sets(rows, settings), n_shards),
        return_counts=True,
    )
    slots, shards = keys.view("<u4").reshape(-1, 2).T
    offsets = lengths_to_offsets(np.bincount(shards, minlength=n_shards))
    packed = np.empty(2 * len(slots), "<u4")
    indices = np.arange(len(slots))
    packed[indices + offsets[shards]] = slots
    packed[indices + offsets[shards + 1]] = counts
    return binary_array_from_offsets(packed, 2 * offsets)


def _handle_count_requests(requests: pa.ChunkedArray) -> pa.BinaryArray:
    data, offsets = to_bytes_and_offsets(requests)
    packed, offsets = data.view("<u4"), offsets // 8
    is_slot = np.repeat(
        np.tile([True, False], len(requests)), np.repeat(np.diff(offsets), 2)
    )
    _, slots = np.unique(packed[is_slot], return_inverse=True)
    return binary_array_from_offsets(
        frequency_levels(np.bincount(slots, packed[~is_slot]))[slots], offsets
    )


def _compute_block_signatures(
    settings: JaccardSettings,
    n_shards: int,
    _block: int,
    rows: pa.Table,
    replies: pa.ChunkedArray,
) -> Iterator[pa.RecordBatch]:
    doc_shingles = _block_shingle_sets(rows, settings)
    sizes = np.array([*map(len, doc_shingles)])
    levels = to_bytes_and_offsets(replies)[0][
        np.unique(_counter_slots(doc_shingles, n_shards), return_inverse=True)[1]
    ]
    empty = np.zeros(0, np.int64)
    profiles = []
    for shingles, doc_levels in zip(
        doc_shingles, np.split(levels, np.cumsum(sizes)[:-1])
    ):
        shared = shingles[doc_levels > 0]
        if len(shared) and len(shingles) - len(shared) <= max_missing_shingles(
            len(shingles), settings.percent
        ):
            keys, overlaps = signatures(shingles, doc_levels, settings)
            profiles.append((shared.view(np.int64), keys.view(np.int64), overlaps))
        else:
            profiles.append((empty, empty, empty))
    keys = {name: rows[name].combine_chunks() for name in DOCUMENT_KEY}
    shared, buckets, overlaps = (
        pa.array(column, pa.list_(pa.int64())) for column in zip(*profiles)
    )
    yield pa.record_batch(
        {
            **keys,
            "n_shingles": sizes,
            "shared": shared,
            "buckets": buckets,
            "overlaps": overlaps,
        }
    )
