"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import re
from functools import cache
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.made_up import (
    TextGenerator,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    create_corpus_df,
    reference_connected_components,
)
from zonewright.llm import fuzzy_lines, line_buckets
from zonewright.llm.corpus import select_keyed_texts
from zonewright.llm.fuzzy_lines import (
    LineDedupSettings,
    drop_repeated_lines,
    line_fingerprints,
    remove_repeated_lines,
)

# The seed used by Spark's xxhash64.
SEED = 42


def normalised(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def simhash(line):
    hashes = [
        xxhash.xxh64_intdigest(word.encode(), SEED)
        for word in set(normalised(line).split())
    ]
    return sum(
        (2 * sum(word_hash >> bit & 1 for word_hash in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def levenshtein(first, second):
    second_chars = np.array(list(second))
    offsets = np.arange(len(second) + 1)
    row = offsets
    for char in first:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second_chars != char))
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


@cache
def minhashes(line, gram):
    padded = ("^" * (gram // 2) + line + "$" * (gram // 2)).encode("utf-16-be")
    ngrams = [
        padded[start : start + 2 * gram]
        for start in range(0, len(padded) - 2 * gram + 1, 2)
    ]
    hashes = [xxhash.xxh64_intdigest(ngram, SEED) % 2**31 for ngram in ngrams]
    return (np.outer(hashes, line_buckets.MULTIPLIERS) % 2**32).min(axis=0)


def is_character_candidate(first, second):
    min_length, max_length = sorted((len(first), len(second)))
    for banding in line_buckets.BANDINGS:
        if min_length >= 0.8 * banding.shortest and max_length <= banding.longest:
            diff_bits = minhashes(first, banding.gram) ^ minhashes(second, banding.gram)
            band_matches = np.all(
                [
                    np.roll(diff_bits % 2**16 == 0, -offset)
                    for offset in banding.offsets
                ],
                axis=0,
            )
            if (
                band_matches[:: banding.step].any()
                and (diff_bits % 16 == 0).sum() >= line_buckets.MIN_MATCHING_MINHASHES
            ):
                return True
    return max_length <= line_buckets.SHORT_LINE_MAX_LENGTH


def is_edit_similar(first, second, settings=LineDedupSettings()):
    return (
        1 - levenshtein(first, second) / max(len(first), len(second))
        >= settings.min_similarity - 1e-12
    )


def reference_removed_lines(texts, settings):
    records = [
        (doc_id, line_no, normalised(line))
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    ]
    records = [(*record, simhash(record[2])) for record in records if record[2]]

    def is_near_duplicate(first, second):
        diff_bits = first[3] ^ second[3]
        is_simhash_candidate = (
            sum(diff_bits % 2**end >> start == 0 for start, end in settings.blocks())
            >= settings.equal_blocks
            and diff_bits.bit_count() <= settings.max_distance
        )
        return (
            is_simhash_candidate or is_character_candidate(first[2], second[2])
        ) and is_edit_similar(first[2], second[2], settings)

    edges = [
        (a, b)
        for a, b in combinations(range(len(records)), 2)
        if is_near_duplicate(records[a], records[b])
    ]
    duplicates = [
        records[node]
        for node, root in enumerate(reference_connected_components(len(records), edges))
        if root != node
    ]
    return [
        [record[1] for record in duplicates if record[0] == doc_id]
        for doc_id in range(len(texts))
    ]


def test_simhash_matches_reference_for_any_line_length(spark):
    lines = [
        "one",
        "One, two!",
        "é 7 é",
        *(" ".join(map(str, range(n_words))) for n_words in (300, 16_383, 20_000)),
    ]
    result = collect_sorted_by_id(
        line_fingerprints(select_keyed_texts(create_corpus_df(spark, lines)))
    )
    assert [row.simhash % 2**64 for row in result] == list(map(simhash, lines))


def test_upper_bound_is_never_below_edit_distance(spark):
    generator = TextGenerator(n_words=12)
    pairs = [
        (line := generator.words(1 + i % 15), generator.edited(line, i % 5) or "a")
        for i in range(3000)
    ]
    pairs_df = spark.createDataFrame(pairs, "x string, y string")
    excess = (
        pairs_df.selectExpr(
            f"{fuzzy_lines.EDITS_AT_MOST} - levenshtein(x, y) AS excess"
        )
        .toPandas()
        .excess
    )
    assert excess.min() == 0


def test_keeps_one_line_per_brute_force_duplicate_group(spark, monkeypatch):
    # Lower the limit so that some SimHash lists are sorted and others are oversized.
    monkeypatch.setattr(fuzzy_lines, "LISTED_LINES", 6)
    generator = TextGenerator()
    base_lines = [generator.words(n_words) for n_words in (8, 25, 60)]
    lines = [
        generator.edited(base, i % 6) for base in base_lines for i in range(40)
    ] + [generator.words(9) for _ in range(30)]
    # Reordering words keeps the SimHash, so only the edit distance distinguishes these lines.
    reordered = " ".join(base_lines[2].split()[::-1])
    lines += [
        reordered,
        reordered + " x",
        base_lines[1].upper() + "!",
        "",
        "---",
        "---",
        *["Subscribe now"] * 60,
    ]
    generator.random.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]

    result = collect_sorted_by_id(remove_repeated_lines(create_corpus_df(spark, texts)))
    expected = reference_removed_lines(texts, LineDedupSettings())
    assert [row.removed_lines for row in result] == expected
    assert sum(map(len, expected)) > len(lines) - len(set(map(normalised, lines))) + 25
    for row, text in zip(result, texts):
        assert row.text == "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in row.removed_lines
        )
    assert_extra_columns_preserved(result)


def test_recall_is_at_least_90_percent_across_line_lengths_and_simhash_distances(spark):
    generator = TextGenerator()
    cases = [(4, 1), (8, 1), (15, 3), (40, 7), (120, 20)]
    pairs = [
        (case, line := generator.words(case[0]), generator.edited(line, case[1]))
        for case in cases
        for _ in range(150)
    ]
    # Inject synthetic typos into lines without spaces.
    unspaced_lines = [generator.words(3 + i % 30).replace(" ", "") for i in range(150)]
    pairs += [
        ("typos", line, re.sub(r"(.{9}).(.{,15})", r"\1é\2", line))
        for line in unspaced_lines
    ]
    pairs = [
        (case, line, variant)
        for case, line, variant in pairs
        if line != variant and is_edit_similar(line, variant)
    ]

    result = collect_sorted_by_id(
        remove_repeated_lines(
            create_corpus_df(
                spark, [f"{line}\n{variant}" for _, line, variant in pairs]
            )
        )
    )
    is_removed = np.array([1 in row.removed_lines for row in result])
    hamming_distances = np.array(
        [(simhash(line) ^ simhash(variant)).bit_count() for _, line, variant in pairs]
    )
    case_masks = [
        np.array([pair[0] == case for pair in pairs]) for case in (*cases, "typos")
    ]
    for mask in (
        *case_masks,
        (hamming_distances > 3) & (hamming_distances <= 10),
        hamming_distances > 10,
    ):
        assert mask.sum() >= 20 and is_removed[mask].mean() >= 0.9


def test_finds_all_near_duplicates_among_short_lines(spark):
    rng = TextGenerator().random
    texts = [
        "".join(rng.choices("aé𠀀", (3, 3, 1), k=rng.randint(1, 14)))
        for _ in range(200)
    ]
    expected = reference_removed_lines(texts, LineDedupSettings())
    assert [
        row.removed_lines
        for row in collect_sorted_by_id(
            remove_repeated_lines(create_corpus_df(spark, texts))
        )
    ] == expected
    assert sum(map(len, expected)) > len(texts) - len(set(texts)) + 25


def test_handles_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    long_text = TextGenerator().words(5000)
    texts = [None, "", "***", "A b\r\n\nc\na, B", "c\n***", "c", "twice", "twice"]
    texts += [long_text, f"{long_text} more" + "\nnew" * 50_000]
    result = collect_sorted_by_id(
        drop_repeated_lines(
            create_corpus_df(spark, texts, [0, 1, 2, 3, 4, None, 5, 5, 6, 7])
        )
    )
    assert [row.doc_id for row in result] == [None, 0, 1, 2, 3, 5, 5, 6, 7]
    assert [row.text for row in result] == [
        "c",
        None,
        "",
        "***",
        "A b\r\n\nc",
        "twice",
        "twice",
        long_text,
        "new",
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_lines(create_corpus_df(spark, [])).collect() == []
