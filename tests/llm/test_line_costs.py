"""Tests for line-matching optimizations, which must not change results. All lines are synthetic."""

import re

import pytest

from tests.llm.made_up import TextGenerator
from zonewright.llm import fuzzy_lines
from zonewright.llm.line_buckets import allowed_edits, assign_character_buckets

# The JVM never JIT-compiles a method whose bytecode exceeds this size, however often it runs.
JIT_METHOD_LIMIT_BYTES = 8000


def test_bucket_assignment_codegen_stays_within_jit_limit(spark, capsys):
    generator = TextGenerator()
    contents = [generator.words(n_words) for n_words in (1, 6, 40)] * 2
    members_df = assign_character_buckets(
        spark.createDataFrame(list(enumerate(contents)), "node long, content string"),
        0.8,
    )
    assert {row.node for row in members_df.collect()} == set(range(len(contents)))
    members_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_METHOD_LIMIT_BYTES
    )


def test_edit_distance_skips_common_prefix_and_suffix(spark):
    def compare_short_texts_only(first, second, max_edits):
        predicate = fuzzy_lines._within_edit_distance_fast(first, second, max_edits)
        return f"IF(length({first}) < 100, {predicate}, raise_error('the whole lines were compared'))"

    line = "".join(TextGenerator().random.choices("abcdefgh", k=5000))
    pairs = [
        (line, f"{line[:position]}zz{line[position + 1 :]}")
        for position in (0, 1234, 4999)
    ]
    pairs_df = spark.createDataFrame(pairs, "x string, y string")
    assert pairs_df.filter(
        fuzzy_lines._is_edit_similar(0.8, compare_short_texts_only)
    ).count() == len(pairs)


@pytest.mark.parametrize("alphabet", ["aaaaab", "abcdefgé語 ", "ab𠀀𠀁𡀀 "])
def test_both_edit_distance_implementations_match_levenshtein(spark, alphabet):
    rng = TextGenerator().random
    pairs = []
    for length in [5, 60, 130, 400] * 300 + [4500] * 10:
        line = rng.choices(alphabet, k=length)
        n_changed = int(length * rng.choice([rng.uniform(0.15, 0.35), rng.random()]))
        start = rng.choice([0, rng.randint(0, length - n_changed), length - n_changed])
        replacement = rng.choices(
            alphabet, k=rng.choice([0, n_changed // 2, n_changed])
        )
        texts = rng.sample(
            [line, line[:start] + replacement + line[start + n_changed :]], 2
        )
        pairs.append([" ".join("".join(text).split()) or "a" for text in texts])

    exact_predicate = (
        f"levenshtein(x, y) <= {allowed_edits('greatest(length(x), length(y))', 0.8)}"
    )
    implementations = (
        fuzzy_lines._within_edit_distance,
        fuzzy_lines._within_edit_distance_fast,
    )
    pairs_df = spark.createDataFrame(pairs, "x string, y string")
    result = pairs_df.selectExpr(
        exact_predicate,
        *(fuzzy_lines._is_edit_similar(0.8, impl) for impl in implementations),
    ).collect()
    assert set(map(tuple, result)) == {(True, True, True), (False, False, False)}
