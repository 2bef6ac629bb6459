"""Candidate buckets for lines that are similar at the character level, regardless of word-level SimHash distance."""

import random
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonewright.functions.expressions import array_of, with_sql_columns, summarize
from zonewright.operators.skew import Lookup
from zonewright.scratch import checkpoint, release_unused

# Similar lines up to this length are guaranteed to share a bucket. Longer lines have too many deletion variants.
SHORT_LINE_MAX_LENGTH = 14
N_MINHASHES = 32
# Aggregation has a high per-row cost, so each row holds several n-grams.
ROW_GRAMS = 8
MULTIPLIERS = [
    2 * n + 1 for n in random.Random(0).sample(range(2**30, 2**31), N_MINHASHES)
]
_NIBBLE_MASK = 0x1111_1111_1111_1111
_SKETCH_INDICES = range(N_MINHASHES // 16)


@dataclass(frozen=True)
class Banding:
    """MinHash LSH banding scheme for pairs whose longer line has between `shortest` and `longest` characters.

    Attributes:
        gram: Character n-gram size. Unrelated long lines share many short n-grams.
        offsets: Positions of a band's MinHashes relative to its first. No two bands share more than one MinHash.
        step: Stride between the first MinHashes of consecutive bands.
    """

    shortest: int
    longest: int
    gram: int
    offsets: tuple[int, ...]
    step: int

    def covers(self, min_similarity: float) -> str:
        """Return a SQL predicate on `length` for lines that can be on either side of a pair this scheme covers."""
        return f"length BETWEEN {self.shortest} - {allowed_edits(self.shortest, min_similarity)} AND {self.longest}"

    def members(self, lines: DataFrame) -> DataFrame:
        """Assign each line one `bucket` per band, bit-packed from the band id and the band's `minhashes`.

        All bands share one expression. With one per band, Spark generates a method too large for the JVM to compile.
        """
        bands = with_sql_columns(
            lines, first=f"explode(sequence(0, {N_MINHASHES - 1}, {self.step}))"
        )
        band_hashes = (
            f"get(minhashes, (first + {offset}) % {N_MINHASHES})"
            for offset in self.offsets
        )
        bucket_expr = f"shiftleft({self.gram * N_MINHASHES}L + first, 48) | {_pack_bits(band_hashes, 16)}"
        return bands.selectExpr("node", "traits", f"{bucket_expr} AS bucket")


BANDINGS = (
    Banding(SHORT_LINE_MAX_LENGTH + 1, 63, 5, (0, 1, 3), 1),
    Banding(64, 2**31 - 1, 10, (0, 1), 2),
)
# Lines that collide by chance share few MinHashes outside the band, so they are pruned before their texts are fetched.
MIN_MATCHING_MINHASHES = 7


def allowed_edits(length: int | str, min_similarity: float) -> str:
    """Return SQL for the maximum edit distance between two similar lines, given the `length` of the longer one."""
    return f"int({length} * {1 - min_similarity}D + 1e-9)"


def assign_character_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return `node`, `traits` and `bucket` rows for all shared buckets. A few singleton buckets may remain.

    Short lines are bucketed by the deletion variants of their `content`. Longer lines share a bucket if a band of their
    character n-gram MinHashes matches, which is more likely the more n-grams the edits leave intact.
    """
    signatures = checkpoint(_minhash_signatures(lines, min_similarity))
    release_unused(lines.sparkSession)
    deletion_variants = f"""aggregate(
        array_repeat(0, {allowed_edits("length", min_similarity)}),
        array(short),
        (rests, edit) -> array_distinct(flatten(
            transform(rests, rest -> transform(sequence(1, length(rest) + 1), no -> overlay(rest, '', no, 1)))
        ))
    )"""
    short_lines = with_sql_columns(
        signatures.filter("length(short) > 0"), rest=f"explode({deletion_variants})"
    )
    members = short_lines.selectExpr(
        "node", "struct(length) AS traits", "xxhash64(rest) AS bucket"
    )
    sketch_cols = ", ".join(f"sketch_{i}" for i in _SKETCH_INDICES)
    for banding in BANDINGS:
        eligible = signatures.filter(
            f"gram = {banding.gram} AND {banding.covers(min_similarity)}"
        )
        banded = banding.members(
            with_sql_columns(eligible, traits=f"struct(length, {sketch_cols})")
        )
        members = members.unionByName(banded, allowMissingColumns=True)
    # Almost all buckets hold one line, so map-side aggregation would only widen the shuffled rows.
    bucket_sizes = summarize(
        members.select("bucket").repartition("bucket"), ["bucket"], n_rows="count(*)"
    )
    return Lookup(bucket_sizes.filter("n_rows > 1").select("bucket"), ["bucket"]).sift(
        members
    )


def may_be_similar(min_similarity: float) -> str:
    """Return a SQL predicate that prefilters line pairs by their traits `x` and `y`. Short lines have no sketches."""
    mismatch_counts = []
    for i in _SKETCH_INDICES:
        nibble_diffs = " | ".join(
            f"shiftright(x.sketch_{i} ^ y.sketch_{i}, {bit})" for bit in range(4)
        )
        mismatch_counts.append(f"bit_count(({nibble_diffs}) & {_NIBBLE_MASK}L)")
    return (
        f"abs(x.length - y.length) <= {allowed_edits('greatest(x.length, y.length)', min_similarity)}"
        f" AND coalesce({' + '.join(mismatch_counts)}, 0) <= {N_MINHASHES - MIN_MATCHING_MINHASHES}"
    )


def _minhash_signatures(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute 16-bit `minhashes` per line and applicable `gram` size, keeping the content of short lines in `short`.

    Each `sketch_...` column packs 4 bits from each of 16 MinHashes.
    """
    lines = lines.selectExpr("node", "content", "length(content) AS length")
    medium, long = BANDINGS
    gram_sizes = f"IF(length <= {medium.longest}, {medium.gram}, 0), IF({long.covers(min_similarity)}, {long.gram}, 0)"
    lines = with_sql_columns(lines, gram=f"explode(array({gram_sizes}))").filter(
        "least(gram, length) > 0"
    )
    # Fixed-width bytes allow constant-time n-gram slicing, whereas a string is scanned from the start every time.
    padded = "encode(concat(repeat('^', gram DIV 2), content, repeat('$', gram DIV 2)), 'UTF-16BE')"
    lines = with_sql_columns(
        lines,
        padded=padded,
        short=f"IF(length <= {SHORT_LINE_MAX_LENGTH}, content, '')",
    )
    lines = with_sql_columns(lines, last="length(padded) - 2 * gram + 1")
    chunks = with_sql_columns(
        lines, first=f"explode(sequence(1, last, {2 * ROW_GRAMS}))"
    )
    hashes = {
        f"hash_{i}": f"xxhash64(substring(padded, least(first + {2 * i}, last), 2 * gram)) & {2**31 - 1}L"
        for i in range(ROW_GRAMS)
    }
    permuted = (
        ", ".join(f"({name} * {factor}L) & {2**32 - 1}L" for name in hashes)
        for factor in MULTIPLIERS
    )
    min_aggs = {
        f"min_{i}": f"min(least({values}))" for i, values in enumerate(permuted)
    }
    keys = ["node", "length", "gram", "short"]
    minhashes = array_of(f"smallint(({name} & 65535) - 32768)" for name in min_aggs)
    signatures = summarize(
        with_sql_columns(chunks, **hashes), keys, **min_aggs
    ).selectExpr(*keys, f"{minhashes} AS minhashes")
    append_nibble = "(bits, minhash) -> shiftleft(bits, 4) | (minhash & 15L)"
    sketches = {
        f"sketch_{i}": f"aggregate(slice(minhashes, {16 * i + 1}, 16), 0L, {append_nibble})"
        for i in _SKETCH_INDICES
    }
    return with_sql_columns(signatures, **sketches)


def _pack_bits(exprs: Iterable[str], width: int) -> str:
    """Return SQL that packs the low `width` bits of each expression into a single integer."""
    return " | ".join(
        f"shiftleft({expr} & {2**width - 1}L, {i * width})"
        for i, expr in enumerate(exprs)
    )
