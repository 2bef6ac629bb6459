"""Tests for the bounds that avoid computing the full edit distance. All lines are synthetic."""

import pytest

from tests.llm.made_up import TextGenerator
from zonewright.llm import fuzzy_lines
from zonewright.llm.line_buckets import allowed_edits


def test_prefix_and_suffix_bounds_reject_lines_sharing_only_a_substring(
    spark, monkeypatch
):
    monkeypatch.setattr(
        fuzzy_lines,
        "EDITS_AT_MOST",
        "int(raise_error('the whole lines were compared'))",
    )
    rng = TextGenerator().random

    def random_letters(length):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))

    shared_text = random_letters(200)
    pairs = [
        [
            random_letters(start) + shared_text + random_letters(400 - start)
            for _ in "xy"
        ]
        for start in (0, 200, 400) * 10
    ]
    assert (
        spark.createDataFrame(pairs, "x string, y string")
        .filter(fuzzy_lines._is_edit_similar(0.8))
        .isEmpty()
    )


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 0.95, 1])
def test_bounds_agree_with_exact_edit_distance_near_threshold(spark, min_similarity):
    rng = TextGenerator().random
    alphabet = "abcdefghé𠀀 "
    pairs = []
    for _ in range(3000):
        line = rng.choices(alphabet, k=rng.choice([1, 5, 20, 80, 300]))
        variant, n_edits = list(line), int(
            len(line) * (1 - min_similarity) * rng.uniform(0.7, 1.6)
        ) + rng.randrange(2)
        # Edits concentrated at one end shift the remaining text and make that end look unrelated.
        edit_window = rng.choice([1, n_edits + 1, len(line)])
        for _ in range(n_edits):
            start, (n_deleted, n_inserted) = rng.randrange(edit_window), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            variant[start : start + n_deleted] = rng.choices(alphabet, k=n_inserted)
        direction = rng.choice([1, -1])
        pairs.append(
            [
                " ".join("".join(text[::direction]).split()) or "a"
                for text in rng.sample([line, variant], 2)
            ]
        )

    exact_predicate = f"levenshtein(x, y) <= {allowed_edits('greatest(length(x), length(y))', min_similarity)}"
    pairs_df = spark.createDataFrame(pairs, "x string, y string")
    result = pairs_df.selectExpr(
        fuzzy_lines._is_edit_similar(min_similarity), exact_predicate
    ).collect()
    assert set(map(tuple, result)) == {(True, True), (False, False)}
