"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

Split two vectors into the same segments. Within a segment of length L, their squared distance is at least L times
the sum of the squared differences of their means and of their standard deviations. Summing over segments gives a
lower bound on the squared distance, which tightens as segments get shorter (Hwang, Han and Ahn, CVPR 2012). Given
the norms, a lower bound on the distance is an upper bound on the inner product, so one test serves both metrics.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from zonewright.functions.arrays import expand_ranges, positions_in_runs
from zonewright.functions.expressions import with_sql_columns, quoted
from zonewright.operators.ranking import first_rows
from zonewright.operators.skew import repartition_and_group
from zonewright.scratch import measured_checkpoint

SEGMENT_LENGTHS = (16, 4, 2)
# Target number of vector components per task, for candidates and for queries.
CANDIDATE_BLOCK_VALUES = 1 << 22
QUERY_BLOCK_VALUES = 1 << 20
# Query-candidate pairs per tile, and vector components per gather chunk.
TILE_PAIRS = 1 << 19
GATHER_CHUNK_VALUES = 1 << 16
# Below this squared norm, every score and distance fits in 64 bits.
MAX_SQUARED_NORM = 2**61

_MIN_GAIN = np.iinfo(np.int64).min
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: str, scale: int) -> str:
    """Return SQL that quantizes a vector column as `floor(scale * x)`, mapping non-finite values to null."""
    return f"transform({quoted(embedding)}, x -> IF(abs(x) < double('inf'), floor({scale} * double(x)), NULL))"


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    by_distance: bool = False,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
) -> DataFrame:
    """Return the top `k` candidates for each query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. The score is the inner product, descending, or with
    `by_distance` the squared Euclidean distance, ascending. Ties go to the smaller id, and a candidate with the
    query's own id is skipped. Each pair of query batch and candidate block is searched in a task of bounded size,
    which emits up to `k` rows per query.

    A row is dropped if its id, its vector or a component is null, or if its squared norm reaches 2**61. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated. Different vectors with the same id
    are separate candidates, but as queries they share one result list.
    """
    if k < 1 or min(segment_lengths, default=1) < 1:
        raise ValueError("k and all segment lengths must be at least 1")
    (queries, query_stats), (candidates, candidate_stats) = map(
        _checkpoint_valid_vectors, (queries, candidates)
    )
    width = max(query_stats["width"], candidate_stats["width"], 1)
    n_blocks = max(
        1, math.ceil(candidate_stats["n_rows"] * width / CANDIDATE_BLOCK_VALUES)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_batches = max(
        math.ceil(query_stats["n_rows"] * max(width, k) / QUERY_BLOCK_VALUES),
        math.ceil(parallelism / n_blocks),
    )

    def replicate_and_group(
        rows: DataFrame,
        hash_key: str,
        n_buckets: int,
        replica_key: str,
        n_replicas: int,
    ) -> DataFrame:
        key_exprs = {
            hash_key: f"int(pmod(xxhash64(vec_id), {n_buckets}))",
            replica_key: f"explode(sequence(0, {n_replicas - 1}))",
        }
        return repartition_and_group(
            with_sql_columns(rows.toDF(*rows.columns), **key_exprs), ["batch", "block"]
        )

    cogrouped = replicate_and_group(
        queries, "batch", n_batches, "block", n_blocks
    ).cogroup(replicate_and_group(candidates, "block", n_blocks, "batch", n_batches))
    search = partial(
        _search_block, k, by_distance, sorted(segment_lengths, reverse=True), width
    )
    matches = cogrouped.applyInArrow(
        lambda left, right: search(left, right),
        "query_id bigint, vec_id bigint, score bigint",
    )
    order = [asc("score") if by_distance else desc("score"), "vec_id"]
    return first_rows(matches, ["query_id"], order, k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Summarize each vector by its segment means and standard deviations, scaled to preserve its norm.

    The summaries give a lower bound on the original distances and an upper bound on the original inner products.
    """
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _checkpoint_valid_vectors(rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    rows = rows.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    squared_norm = "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)"
    rows = rows.filter(
        f"vec_id IS NOT NULL AND {squared_norm} < {MAX_SQUARED_NORM}D"
    ).distinct()
    return measured_checkpoint(
        rows, n_rows="count(*)", width="coalesce(max(size(vector)), 0)"
    )


def _search_block(
    k: int,
    by_distance: bool,
    lengths: list[int],
    width: int,
    queries: pa.Table,
    candidates: pa.Table,
) -> pa.Table:
    """Find each query's top `k` in one block, scanning in id order so that ties go to the smaller id.

    Both metrics are ranked by maximizing a gain: the inner product, or for distances twice the inner product minus
    the candidate's squared norm. A candidate enters a full top-k list only if its gain is strictly better.
    """
    if not (len(queries) and len(candidates)):
        return _RESULT_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors = _pad_vectors(queries["vector"], width)
    summaries = [segment_statistics(query_vectors, length) for length in lengths]
    query_sq_norms = np.einsum("ij,ij->i", query_vectors, query_vectors)
    top_gains = np.full((len(query_vectors), k), _MIN_GAIN)
    top_ids = np.zeros((len(query_vectors), k), np.int64)

    start, factor = 0, 2 if by_distance else 1
    while start < len(candidate_ids):
        # Start with small tiles, since nothing can be pruned until the top-k lists are full.
        tile = slice(
            start, start + min(start + 2 * k, max(TILE_PAIRS // len(query_vectors), 1))
        )
        tile_vectors = _pad_vectors(candidates["vector"][tile], width)
        tile_sq_norms = np.einsum("ij,ij->i", tile_vectors, tile_vectors)
        penalties = tile_sq_norms * by_distance
        # The bounds are floating point, so allow a tolerance to keep rounding from pruning a true match.
        thresholds = top_gains[:, -1] - 1e-9 * (query_sq_norms + tile_sq_norms.max())
        rows, columns = np.nonzero(query_ids[:, None] != candidate_ids[tile])
        for length, summary in zip(lengths, summaries):
            bounds = (
                factor
                * _inner_products(
                    summary, segment_statistics(tile_vectors, length), rows, columns
                )
                - penalties[columns]
            )
            unpruned = np.flatnonzero(bounds >= thresholds[rows])
            rows, columns = rows[unpruned], columns[unpruned]
        exact_gains = (
            factor
            * _gathered_inner_products(query_vectors, tile_vectors, rows, columns)
            - penalties[columns]
        )
        is_better = exact_gains > top_gains[rows, -1]
        _merge_top_k(
            top_gains,
            top_ids,
            rows[is_better],
            exact_gains[is_better],
            candidate_ids[tile][columns[is_better]],
        )
        start = tile.stop

    rows, ranks = np.nonzero(top_gains > _MIN_GAIN)
    scores = (
        query_sq_norms[rows] - top_gains[rows, ranks]
        if by_distance
        else top_gains[rows, ranks]
    )
    return pa.table(
        [query_ids[rows], top_ids[rows, ranks], scores], schema=_RESULT_SCHEMA
    )


def _pad_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), width), np.int64)
    padded[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return padded


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products of the given pairs. For many pairs, one matrix product is cheaper than gathering."""
    if 16 * len(rows) > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return _gathered_inner_products(left, right, rows, columns)


def _gathered_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    chunk_size = max(GATHER_CHUNK_VALUES // left.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(rows[chunk], 0), right.take(columns[chunk], 0)
        )
    return products


def _merge_top_k(
    top_gains: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    new_gains: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new candidates into each query's sorted top-k list, in place."""
    k = top_gains.shape[1]
    affected_rows = np.unique(rows)
    rows = np.r_[np.repeat(affected_rows, k), rows]
    new_gains = np.r_[top_gains[affected_rows].ravel(), new_gains]
    new_ids = np.r_[top_ids[affected_rows].ravel(), new_ids]
    order = np.lexsort((new_ids, ~new_gains, rows))
    top_indices = order[
        positions_in_runs(np.diff(rows[order], prepend=-1) != 0) < k
    ].reshape(-1, k)
    top_gains[affected_rows], top_ids[affected_rows] = (
        new_gains[top_indices],
        new_ids[top_indices],
    )
