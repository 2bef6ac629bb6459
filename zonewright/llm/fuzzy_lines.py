"""Exact and fuzzy deduplication of lines across a corpus. Runs entirely in the JVM."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, pairwise

from pyspark.sql import DataFrame

from zonewright.functions.expressions import (
    array_of,
    with_sql_columns,
    literal,
    summarize,
)
from zonewright.llm.bucket_links import distinct_shared_buckets, find_bucket_components
from zonewright.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    make_results_joiner,
    join_document_results,
    with_computed_columns,
    extract_words,
)
from zonewright.llm.line_buckets import (
    allowed_edits,
    assign_character_buckets,
    may_be_similar,
)
from zonewright.operators.skew import Lookup, find_large_groups, checkpoint_for_joins
from zonewright.scratch import checkpoint, release_unused

# Maximum number of SimHashes sorted as a single array.
LISTED_LINES = 500_000
# Bit counters are packed into one integer: 4-bit lanes for a small chunk of words, and 16-bit lanes for a whole line.
MAX_WORDS_PER_NIBBLE = 7
MAX_WORDS_PER_LANE = 0x3FFF
_NIBBLE_MASK = 0x1111_1111_1111_1111
_LANE_MASK = 0x0001_0001_0001_0001
# Computes the same SimHash bit by bit, for the rare line that exceeds `MAX_WORDS_PER_LANE`.
_FALLBACK_SIMHASH_EXPR = """aggregate(
    array_distinct(hashes),
    array_repeat(0, 64),
    (votes, bits) -> transform(votes, (vote, no) -> vote + 2 * getbit(bits, 63 - no) - 1),
    votes -> aggregate(votes, 0L, (bits, vote) -> shiftleft(bits, 1) | IF(vote > 0, 1L, 0L))
)"""

_LOOKAHEAD_EXPR = "int(array_position(slice(others, seen.next + 1, least(seen.missed + 3, 256)), word))"
# Upper bound on the edit distance between normalised lines `x` and `y`: delete and insert everything except a common
# subsequence of words. Words are matched greedily, and the lookahead grows after each miss.
EDITS_AT_MOST = f"""length(x) + length(y) + 2 - 2 * transform(array(split(y, ' ')), others -> aggregate(
    split(x, ' '),
    struct(0 AS next, 0 AS missed, 0 AS common),
    (seen, word) -> CASE
        WHEN word = get(others, seen.next)
            THEN struct(seen.next + 1 AS next, 0 AS missed, seen.common + length(word) + 1 AS common)
        WHEN {_LOOKAHEAD_EXPR} > 0
            THEN struct(seen.next + {_LOOKAHEAD_EXPR} AS next, 0 AS missed, seen.common + length(word) + 1 AS common)
        ELSE struct(seen.next, seen.missed + 1 AS missed, seen.common) END
).common)[0]"""
# Unrelated texts differ in over two thirds of their characters, so this many per allowed edit suffice to reject them.
AFFIX_CHARS_PER_EDIT = 1.6
# Two affixes are treated as related if one contains any of a few probe substrings of the other.
N_PROBES, PROBE_LENGTH = 4, 10
# Above this length, the affix distance costs far more than `EDITS_AT_MOST`, so that bound is tried first.
AFFIX_CHECK_LENGTH = 4096
# Up to this many allowed edits, computing the distance directly is cheaper than computing its bounds.
DIRECT_EDIT_LIMIT = 24
AFFIX_SEARCH_STEPS = 8
_STRING_UTILS = "org.apache.commons.lang3.StringUtils"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"

# Lines with the same words in the same order match on both hashes. The chance of a collision is negligible.
_LINE_KEY = ("line_hash", "simhash")
_POSITION_KEY = (*DOCUMENT_KEY, "line_no")
_POSITION_EXPR = f"struct({', '.join(_POSITION_KEY)})"
_NORMALISED_LINE_EXPR = f"array_join({extract_words('line')}, ' ')"
_REMAINING_LINES_EXPR = r"""transform(array(split(text, '\n')), lines ->
    transform(array_except(sequence(0, size(lines) - 1), gone), no -> lines[no]))[0]"""
_REMAINING_TEXT_EXPR = (
    rf"IF(gone IS NULL, text, array_join({_REMAINING_LINES_EXPR}, '\n'))"
)


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings that determine when two normalised lines are duplicates.

    Matches are decided by edit similarity. Lines are compared if they share a character bucket (see `line_buckets`),
    or if their 64-bit SimHashes match in `equal_blocks` of `n_blocks` blocks. The pigeonhole principle guarantees this
    when they differ in at most `n_blocks - equal_blocks` bits. Unrelated SimHashes collide once a corpus has as many
    lines as the matching blocks have values, 2**32 by default; for a larger corpus, increase both settings equally.

    Attributes:
        max_distance: Maximum Hamming distance between SimHashes for a block match to trigger a comparison.
        min_similarity: Minimum edit similarity: one minus the Levenshtein distance divided by the longer length.
    """

    n_blocks: int = 6
    equal_blocks: int = 3
    max_distance: int = 10
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.equal_blocks <= self.n_blocks <= 64:
            raise ValueError(
                "equal_blocks must lie between 1 and n_blocks, and n_blocks be at most 64"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"min_similarity must lie above 0 and at most at 1, not at {self.min_similarity}"
            )

    def blocks(self) -> list[tuple[int, int]]:
        """Return the half-open bit range `(start, end)` of each block."""
        return list(pairwise(64 * i // self.n_blocks for i in range(self.n_blocks + 1)))


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Keep only the first occurrence, by id and line number, in each connected component of similar lines.

    Lines are normalised to their lowercase alphanumeric words, joined by spaces. Returns all rows and columns of
    `docs` with the deduplicated `text`, the original `n_lines`, and the zero-based indices of the `removed_lines`.

    Lines without words are always kept, so null and empty texts are unchanged. Duplicates within a single document
    are also removed. Rows with a null id are ignored and pass through unchanged. Different texts with the same id
    are treated as separate documents, ordered by hash.
    """
    return join_document_results(
        docs,
        _find_duplicate_lines(docs, settings),
        text=_REMAINING_TEXT_EXPR,
        n_lines=r"IF(text != '', octet_length(text) - octet_length(replace(text, '\n')) + 1, 0)",
        removed_lines="coalesce(gone, array())",
    )


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Like `remove_repeated_lines`, but adds no columns and drops documents that lose all their words."""
    join_duplicate_lines = make_results_joiner(_find_duplicate_lines(docs, settings))
    has_remaining_words = (
        f"exists({_REMAINING_LINES_EXPR}, line -> size({extract_words('line')}) > 0)"
    )
    return with_computed_columns(
        docs,
        lambda df: join_duplicate_lines(df).filter(
            f"gone IS NULL OR {has_remaining_words}"
        ),
        text=_REMAINING_TEXT_EXPR,
    )


def line_fingerprints(texts: DataFrame) -> DataFrame:
    """For each line with words, return its position, the `line_hash` of its words and their `simhash`.

    A SimHash bit is set if it is set in the hashes of more than half of the distinct words.
    """
    # Aggregate each input row separately so that duplicate rows cannot overflow a lane.
    lines = with_sql_columns(texts, row="monotonically_increasing_id()")
    lines = lines.selectExpr(
        *DOCUMENT_KEY, "row", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    lines = with_sql_columns(lines, words=extract_words("line"))
    lines = with_sql_columns(
        lines,
        hashes="transform(words, word -> xxhash64(word))",
        line_hash="xxhash64(array_join(words, ' '))",
    )
    features = f"IF(size(hashes) > {MAX_WORDS_PER_LANE}, array({_FALLBACK_SIMHASH_EXPR}), array_distinct(hashes))"
    lines = with_sql_columns(lines, features=features)
    chunks = with_sql_columns(
        lines,
        first=f"explode(sequence(0, nullif(size(features), 0) - 1, {MAX_WORDS_PER_NIBBLE}))",
    )
    words = {
        f"word_{i}": f"coalesce(get(features, first + {i}), 0L)"
        for i in range(MAX_WORDS_PER_NIBBLE)
    }
    nibbles = (
        " + ".join(f"(shiftright({word}, {i}) & {_NIBBLE_MASK}L)" for word in words)
        for i in range(4)
    )
    chunks = with_sql_columns(
        with_sql_columns(chunks, **words),
        **{f"nibbles_{i}": total for i, total in enumerate(nibbles)},
    )
    key_columns = [*DOCUMENT_KEY, "line_no", "line_hash"]
    lanes = {
        f"lanes_{i}": f"sum(shiftright(nibbles_{i % 4}, {i // 4 * 4}) & {15 * _LANE_MASK}L)"
        for i in range(16)
    }
    counts = summarize(
        chunks, [*key_columns, "row"], n_words="max(size(features))", **lanes
    )
    # Set a guard bit in each lane and subtract the majority threshold. The bit stays set only if the count reaches it.
    counts = with_sql_columns(counts, majority=f"(n_words DIV 2 + 1) * {_LANE_MASK}L")
    majority_bits = (
        f"shiftright((lanes_{i} | {_LANE_MASK << 14}L) - majority, 14) & {_LANE_MASK}L"
        for i in range(16)
    )
    simhash = " | ".join(
        f"shiftleft({bits}, {i})" for i, bits in enumerate(majority_bits)
    )
    return counts.selectExpr(*key_columns, f"{simhash} AS simhash")


def _find_duplicate_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the keys of documents with lines to remove, and the indices of those lines as `gone`."""
    texts = select_keyed_texts(docs)
    occurrences = checkpoint(line_fingerprints(texts))
    lines = summarize(
        occurrences, _LINE_KEY, first=f"min({_POSITION_EXPR})", n_rows="count(*)"
    )
    first_occurrences = Lookup(
        lines.select(*_LINE_KEY, "first.*", "n_rows"), _POSITION_KEY
    )
    lines = with_sql_columns(first_occurrences.table, node="line_hash")
    release_unused(docs.sparkSession)
    # A later duplicate that passes the filter has the same node as its first occurrence, so the two are merged.
    contents = with_sql_columns(
        with_sql_columns(
            first_occurrences.sift(_explode_lines(texts)), content=_NORMALISED_LINE_EXPR
        ),
        node="xxhash64(content)",
    )
    members = assign_character_buckets(contents, settings.min_similarity)
    members = distinct_shared_buckets(
        _bucket_members(lines, settings).unionByName(members, allowMissingColumns=True)
    )
    release_unused(docs.sparkSession)
    # Each bucketing strategy populates only its own traits; the others are null.
    within_hamming_distance = (
        f"bit_count(x.simhash ^ y.simhash) <= {settings.max_distance}"
    )
    components = find_bucket_components(
        members,
        partial(_normalised_lines, texts, lines),
        may_link=f"coalesce({within_hamming_distance}, {may_be_similar(settings.min_similarity)})",
        links=_is_edit_similar(settings.min_similarity),
        links_in_join=_is_edit_similar(settings.min_similarity, _within_edit_distance),
    )
    del members
    release_unused(docs.sparkSession)
    duplicates = checkpoint_for_joins(
        components.join(lines, "left").filter("n_rows > 1 OR root IS NOT NULL")
    )
    fuzzy_matches = duplicates.filter("root IS NOT NULL")
    exact_matches = with_sql_columns(
        duplicates.filter("root IS NULL"), first=_POSITION_EXPR
    )
    fuzzy_matches = Lookup(
        summarize(fuzzy_matches, ["root"], first=f"min({_POSITION_EXPR})"), ["root"]
    ).join(fuzzy_matches)
    first_positions = Lookup(
        fuzzy_matches.unionByName(exact_matches).select(*_LINE_KEY, "first"), _LINE_KEY
    )
    lines_to_remove = first_positions.join_few(occurrences).filter(
        f"{_POSITION_EXPR} != first"
    )
    return summarize(
        lines_to_remove, DOCUMENT_KEY, gone="sort_array(collect_set(line_no))"
    )


def _bucket_members(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return a row per line and shared `bucket`, where a bucket is a combination of SimHash blocks and their bits.

    Almost all buckets hold a single line, so their entries are not shuffled. Instead, lines are collected into arrays
    by the first block of a combination, and each array is sorted once per combination starting with that block.
    Only oversized groups fall back to counting lines per bucket.
    """
    masks_by_first_block = {}
    for block_masks in combinations(
        (2**end - 2**start for start, end in settings.blocks()), settings.equal_blocks
    ):
        masks_by_first_block.setdefault(_bigint_literal(block_masks[0]), []).append(
            _bigint_literal(sum(block_masks))
        )
    masks_expr = f"CASE first {' '.join(f'WHEN {first} THEN {array_of(masks)}' for first, masks in masks_by_first_block.items())} END"

    entries = lines.selectExpr(
        "simhash", f"explode({array_of(masks_by_first_block)}) AS first"
    )
    entries = with_sql_columns(entries, block="simhash & first")
    group_keys = ["block", "first"]
    oversized = find_large_groups(entries, group_keys, LISTED_LINES)
    hash_arrays = summarize(
        oversized.join(entries, "anti"), group_keys, simhashes="collect_list(simhash)"
    )
    hash_arrays = with_sql_columns(hash_arrays, mask=f"explode({masks_expr})")
    # Spark sorts much faster when the elements are known to be non-nullable.
    hash_arrays = with_sql_columns(
        hash_arrays,
        ordered="sort_array(transform(simhashes, simhash -> coalesce(simhash & mask, 0L)))",
    )
    duplicate_bits = (
        "array_distinct(filter(ordered, (bits, no) -> bits = get(ordered, no - 1)))"
    )
    shared_buckets = hash_arrays.selectExpr(
        "mask", f"explode({duplicate_bits}) AS bits"
    )
    if oversized.rows:
        oversized_entries = with_sql_columns(
            with_sql_columns(
                oversized.join(entries, "semi"), mask=f"explode({masks_expr})"
            ),
            bits="simhash & mask",
        )
        shared_buckets = shared_buckets.union(
            summarize(oversized_entries, ["mask", "bits"], n="count(*)")
            .filter("n > 1")
            .drop("n")
        )

    shared_buckets = Lookup(
        shared_buckets.selectExpr("xxhash64(mask, bits) AS bucket"), ["bucket"]
    )
    members = with_sql_columns(
        lines, mask=f"explode({array_of(chain(*masks_by_first_block.values()))})"
    )
    members = members.selectExpr(
        "node", "struct(simhash) AS traits", "xxhash64(mask, simhash & mask) AS bucket"
    )
    return checkpoint_for_joins(shared_buckets.join_few(members, "semi"))


def _bigint_literal(mask: int) -> str:
    """Format a 64-bit mask as a signed SQL BIGINT literal."""
    return f"{(mask + 2**63) % 2**64 - 2**63}L"


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )


def _normalised_lines(
    texts: DataFrame, lines: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Return the normalised line `content` for each `node` in `wanted`, without shuffling the rest of its document."""
    positions = (
        Lookup(wanted.select("node").distinct(), ["node"])
        .join_few(lines, "semi")
        .select("node", *_POSITION_KEY)
    )
    matched_lines = Lookup(positions, _POSITION_KEY).join_few(_explode_lines(texts))
    return matched_lines.selectExpr(
        "node", f"{_NORMALISED_LINE_EXPR} AS content"
    ).dropDuplicates(["node"])


def _within_edit_distance(first: str, second: str, edits: str) -> str:
    """Build a SQL predicate for whether the Levenshtein distance between two texts is at most `edits`."""
    return f"levenshtein({first}, {second}, {edits}) >= 0"


def _within_edit_distance_fast(first: str, second: str, edits: str) -> str:
    """Like `_within_edit_distance` but faster. Spark does not accept it as a join condition.

    Spark's `levenshtein` decodes UTF-8 again for every pair of characters. The Commons Lang version bundled with Spark
    is several times faster, but it counts UTF-16 code units, so it is used only when all characters are in the BMP.
    """
    distance = f"java_method('{_STRING_UTILS}', 'getLevenshteinDistance', {first}, {second}, {edits})"
    has_non_bmp = f"concat({first}, {second}) RLIKE {literal(_NON_BMP_PATTERN)}"
    return f"IF({has_non_bmp}, {_within_edit_distance(first, second, edits)}, {distance} != '-1')"


def _is_edit_similar(
    min_similarity: float,
    within: Callable[[str, str, str], str] = _within_edit_distance_fast,
) -> str:
    """Build a SQL predicate for whether lines `x` and `y` have an edit similarity of at least `min_similarity`.

    Edit distance takes quadratic time, so lower and upper bounds are used to decide most pairs. Trimming the same
    number of characters from the same end of both lines never increases their distance, so the remainders give a
    lower bound. Trimming a common prefix or suffix leaves the distance unchanged.
    """
    max_length = "greatest(length(x), length(y))"
    edits = allowed_edits(max_length, min_similarity)
    trim_length = (
        f"greatest({max_length} - int({AFFIX_CHARS_PER_EDIT}D * ({edits} + 2)), 0)"
    )
    pair = f"struct(length(x) AS x_length, length(y) AS y_length, {edits} AS edits, {trim_length} AS cut)"
    prefixes = (f"substring({line}, 1, pair.{line}_length - pair.cut)" for line in "xy")
    suffixes = (f"substring({line}, pair.cut + 1)" for line in "xy")
    exceeds_edits = " OR ".join(
        _lower_bound_exceeds_edits(*affixes, "pair.edits", within)
        for affixes in (prefixes, suffixes)
    )
    min_length = "least(pair.x_length, pair.y_length)"
    trimmed_lines = (
        f"substring({line}, head + 1, pair.{line}_length - head - tail)"
        for line in "xy"
    )
    is_similar = f"""exists(array({_common_affix_length("left", min_length)}), head ->
        exists(array({_common_affix_length("right", f"{min_length} - head")}), tail -> {within(*trimmed_lines, "pair.edits")}))"""
    return f"""exists(array({pair}), pair -> CASE
        WHEN abs(pair.x_length - pair.y_length) > pair.edits THEN false
        WHEN pair.edits <= {DIRECT_EDIT_LIMIT} THEN {within("x", "y", "pair.edits")}
        WHEN pair.x_length > {AFFIX_CHECK_LENGTH} AND {EDITS_AT_MOST} <= pair.edits THEN true
        WHEN {exceeds_edits} THEN false
        WHEN pair.x_length <= {AFFIX_CHECK_LENGTH} AND {EDITS_AT_MOST} <= pair.edits THEN true
        ELSE {is_similar} END)"""


def _common_affix_length(side: str, most: str) -> str:
    """Build SQL for the length of the common prefix ('left') or suffix ('right') of `x` and `y`, capped at `most`.

    Uses a binary search with a fixed number of steps, so the result may be a slight underestimate.
    """
    next_length = f"n_equal + shiftright({most}, halving)"
    step_expr = f"IF({side}(x, {next_length}) = {side}(y, {next_length}), {next_length}, n_equal)"
    return f"aggregate(sequence(1, {AFFIX_SEARCH_STEPS}), 0, (n_equal, halving) -> {step_expr})"


def _lower_bound_exceeds_edits(
    first: str, second: str, edits: str, within: Callable[[str, str, str], str]
) -> str:
    """Build SQL that is true only if the edit distance exceeds `edits`. Texts that look related skip the check."""
    probe_starts = (
        f"1 + int((length(one) - {PROBE_LENGTH}) * {i / (N_PROBES - 1)}D)"
        for i in range(N_PROBES)
    )
    has_probe_match = " OR ".join(
        f"contains(other, substring(one, {start}, {PROBE_LENGTH}))"
        for start in probe_starts
    )
    exceeds_edits = (
        f"IF({has_probe_match}, false, NOT ({within('one', 'other', edits)}))"
    )
    return f"exists(array({first}), one -> exists(array({second}), other -> {exceeds_edits}))"
