"""Deduplicate passages across a corpus by hashing sliding windows of sentences (spans)."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    text_chunks,
)
from zonewright.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_document_results,
)
from zonewright.operators.skew import salted_join, checkpoint_for_joins

# A sentence ends at terminal punctuation followed by whitespace, at CJK terminal punctuation, or at a newline.
SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[。！？]+\s*|\n\s*""")

_HASH_COLUMNS = ("hash_high", "hash_low")
_SPAN_DTYPE = np.dtype(
    [
        ("hash_high", "<i8"),
        ("hash_low", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("again", bool),
    ]
)
_SPAN_SCHEMA = "doc_id bigint, version int, hash_high bigint, hash_low int, start int, end int, again boolean"


@dataclass(frozen=True)
class SpanSettings:
    """Span size thresholds. The shortest valid spans starting and ending at each sentence are compared.

    Attributes:
        sentences: Target number of sentences per span.
        min_words: Minimum words per span. Shorter spans repeat by chance, so they are extended with more sentences.
        long_words: Word count at which a span is complete even with fewer sentences.
    """

    sentences: int = 3
    min_words: int = 16
    long_words: int = 24

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.long_words:
            raise ValueError(
                "sentences must be at least 1, and min_words lie between 1 and long_words"
            )


def remove_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Remove every sentence covered by a span that occurs earlier in the corpus, ordered by id and position.

    Spans are compared by 96-bit hashes of their lowercased words. Sentences are removed with their trailing
    whitespace. Returns all rows and columns of `docs` with the deduplicated `text`, plus `removed_spans`
    (half-open character ranges [`start`, `end`) in the original text) and `n_chars_removed`.

    Texts that are null, empty or too short for a span are unchanged. Repeats within a document are also removed.
    Rows with a null id are excluded from matching and pass through unchanged. Rows with the same id are not
    deduplicated against each other.
    """
    spans = sentence_spans(select_keyed_texts(docs), settings)
    repeated_hashes = summarize(
        spans, _HASH_COLUMNS, first_id="min(doc_id)", n_rows="count(*)"
    ).filter("n_rows > 1")
    repeated_hashes = checkpoint_for_joins(repeated_hashes)
    duplicate_spans = salted_join(
        spans, repeated_hashes.drop("n_rows"), _HASH_COLUMNS, sizes=repeated_hashes
    ).filter("doc_id > first_id OR again")
    # Merge overlapping spans. None is strictly nested in another, so sorting by start also sorts by end,
    # and only adjacent spans need comparing.
    merged_ranges = with_sql_columns(
        summarize(
            duplicate_spans,
            DOCUMENT_KEY,
            spans="sort_array(collect_set(struct(start, end)))",
        ),
        start="filter(spans, (span, no) -> coalesce(span.start > get(spans, no - 1).end, true)).start",
        end="filter(spans, (span, no) -> coalesce(span.end < get(spans, no + 1).start, true)).end",
    )
    gap_bounds_sql = (
        "array_prepend(gone.end, 0), array_append(gone.start, length(text))"
    )
    retained_segments_sql = f"zip_with({gap_bounds_sql}, (start, end) -> substring(text, start + 1, end - start))"
    return join_document_results(
        docs,
        merged_ranges.selectExpr(*DOCUMENT_KEY, "arrays_zip(start, end) AS gone"),
        text=f"IF(gone IS NULL, text, array_join({retained_segments_sql}, ''))",
        removed_spans="coalesce(gone, array())",
        n_chars_removed="coalesce(aggregate(gone, 0, (sum, span) -> sum + span.end - span.start), 0)",
    )


def sentence_spans(texts: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return each span's document key, hash, `start` and `end`, with `again` flagging repeats within a document."""

    def extract_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (chunk for batch in batches for chunk in text_chunks(batch)):
            spans_by_row = [
                _extract_spans(text, settings) for text in rows["text"].to_pylist()
            ]
            row_indices, spans = np.repeat(
                np.arange(len(rows)), [*map(len, spans_by_row)]
            ), np.concatenate(spans_by_row)
            keys = {name: rows[name].take(row_indices) for name in DOCUMENT_KEY}
            yield pa.record_batch(
                keys | {name: spans[name].copy() for name in _SPAN_DTYPE.names}
            )

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(extract_partition_spans, _SPAN_SCHEMA)


def _extract_spans(text: str, settings: SpanSettings) -> np.ndarray:
    text_start = len(text) - len(text.lstrip())
    boundaries = [
        text_start,
        *(match.end() for match in SENTENCE_END.finditer(text, text_start)),
    ]
    boundaries += [len(text)] * (boundaries[-1] < len(text))
    sentences = [text[start:end].lower().split() for start, end in pairwise(boundaries)]
    encoded = [" ".join(words).encode() + b" " for words in sentences]
    normalized = b"".join(encoded)
    offsets = lengths_to_offsets([*map(len, encoded)])

    starts, ends = _minimal_span_bounds(
        lengths_to_offsets([*map(len, sentences)]), settings
    )
    byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    hashes = b"".join(
        [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in byte_ranges]
    )
    spans = np.ones(len(starts), _SPAN_DTYPE)
    spans["hash_high"], spans["hash_low"] = (
        np.frombuffer(hashes, "<i8").reshape(-1, 2).T
    )
    spans["start"], spans["end"] = np.array(boundaries)[[starts, ends]]
    spans["again"][np.unique(spans["hash_high"], return_index=True)[1]] = False
    return spans


def _minimal_span_bounds(
    word_offsets: np.ndarray, settings: SpanSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans' sorted start and exclusive end sentence indices, given each sentence's word offset."""

    def find_shortest_spans(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(len(offsets))
        min_ends, long_ends = (
            np.searchsorted(offsets, offsets + n)
            for n in (settings.min_words, settings.long_words)
        )
        ends = np.minimum(np.maximum(starts + settings.sentences, min_ends), long_ends)
        return starts[ends < len(offsets)], ends[ends < len(offsets)]

    n_boundaries = len(word_offsets)
    starts, ends = find_shortest_spans(word_offsets)
    backward_ends, backward_starts = (
        n_boundaries - 1 - indices
        for indices in find_shortest_spans(-word_offsets[::-1])
    )
    return np.divmod(
        np.union1d(
            starts * n_boundaries + ends, backward_starts * n_boundaries + backward_ends
        ),
        n_boundaries,
    )
