"""Word shingle sets and prefix-filter signatures. Any two similar sets share at least one signature."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonewright.functions.arrays import expand_ranges, positions_in_runs
from zonewright.llm.batches import hash_binary_values, lengths_to_offsets


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and candidate generation settings for near-duplicate matching.

    Attributes:
        words: Number of words per shingle.
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        class_limits: Ascending document frequency thresholds that split shingles into classes. Shingles below the
            first are indexed individually, those below the second in pairs, and so on. They do not affect results.
    """

    words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (16, 1024)

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"words must be at least 1 and percent 1 to 100, not {self.words} and {self.percent}"
            )


def shingle_sets(texts: pa.ChunkedArray, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than `n_words`
    words produces a single shingle containing all of them, and a text with no words produces none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    hashes = hash_binary_values(encoded.dictionary)[codes[is_word]]
    shingles = _rolling_hashes(hashes, n_words)
    for start, end in pairwise(
        lengths_to_offsets(is_word)[words.offsets.to_numpy()].tolist()
    ):
        if end - start < n_words:
            yield _rolling_hashes(hashes[start:end], max(end - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : end - n_words + 1])
            yield sorted_shingles[
                np.concatenate(([True], sorted_shingles[1:] != sorted_shingles[:-1]))
            ]


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to a one-byte log scale, where level 0 means a single document."""
    return np.ceil(2 * np.log2(counts)).astype(np.uint8)


def max_missing_shingles(size: int, percent: int) -> int:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return size * (100 - percent) // 100


def signatures(
    shingles: np.ndarray, levels: np.ndarray, settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures, each with an upper bound on the overlap if it is the first shared signature.

    Shingles are sorted by ascending frequency. Those in class k are hash-partitioned into groups, and a signature
    is any k shingles from one group (Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016).
    The group count scales with the size of the larger set in a pair, rounded to a power of two, which limits the
    number of combinations in long texts. Signatures are generated for every such scale that this set or a larger
    matching set can have.
    """
    order = np.argsort(levels, kind="stable")
    scales = range(
        len(order).bit_length(), (len(order) * 100 // settings.percent).bit_length() + 1
    )
    keys, max_overlaps = zip(
        *(
            _prefix_signatures(shingles[order], levels[order], scale, settings)
            for scale in scales
        )
    )
    return np.concatenate(keys), np.concatenate(max_overlaps)


def _prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, scale: int, settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray]:
    # Sets can share k - 1 shingles in every class-k group without sharing a signature. The group count caps this
    # undetected overlap at half the required overlap. Sets too small for one group use single-shingle signatures.
    undetected_per_group = sum(range(len(settings.class_limits) + 1))
    n_groups = (settings.percent << scale - 1) // (200 * max(undetected_per_group, 1))
    level_limits = frequency_levels(np.array(settings.class_limits if n_groups else ()))
    class_indices = np.searchsorted(level_limits, levels, side="right")
    group_ids = class_indices * n_groups + (shingles % max(n_groups, 1)).astype(
        np.int64
    )

    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = positions_in_runs(np.diff(group_ids[group_order], prepend=-1) != 0)
    positions = np.argsort(group_order)
    # Each shingle that completes a combination implies one more missing shingle in any set with no shared signature
    # so far. Extend the prefix until that count exceeds the allowed maximum. Shingles unique to one document do not
    # need to be indexed.
    combination_ends = np.flatnonzero(rank_in_group[positions] >= class_indices)[
        : max_missing_shingles(len(shingles), settings.percent) + 1
    ]
    n_missing = np.flatnonzero(levels[combination_ends] > 0)
    last_indices = combination_ends[n_missing]

    results = []
    keys = _mix64(shingles[last_indices] + np.uint64(scale))
    positions = positions[last_indices]
    n_remaining = class_indices[last_indices]
    for _ in range(len(level_limits) + 1):
        results.append(
            (keys[n_remaining == 0], len(shingles) - n_missing[n_remaining == 0])
        )
        parents, positions = expand_ranges(
            positions - rank_in_group[positions],
            np.where(n_remaining > 0, rank_in_group[positions], 0),
        )
        keys = _mix64(keys[parents] + shingles[group_order[positions]])
        n_missing = n_missing[parents]
        n_remaining = n_remaining[parents] - 1
    return tuple(map(np.concatenate, zip(*results)))


def _rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + n_windows]
        _mix64(window_hashes)
    return window_hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values in place."""
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values
