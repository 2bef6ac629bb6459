"""Test exact deduplication against a pure Python reference implementation."""

import hashlib
import re

import pytest

from tests.llm.made_up import TextGenerator, create_corpus_df
from tests.support import assert_same_table, rows, run_sql
from zonewright.llm import exact_dedup, jobs, jobs_sql
from zonewright.llm.exact_dedup import exact_duplicates


def reference_exact_dedup(ids, texts):
    docs = [
        (row_id, text or "", re.sub("[ \t-\r]", "", text or ""))
        for row_id, text in zip(ids, texts)
        if row_id is not None
    ]
    results = []
    for doc_id, text, normalised in docs:
        group = [
            (-len(other_text), other_id)
            for other_id, other_text, other_normalised in docs
            if other_normalised == normalised
        ]
        results.append(
            (doc_id, min(group)[1], len(group), min(group) == (-len(text), doc_id))
        )
    return sorted(results, key=repr)


@pytest.mark.parametrize(("n_partitions", "fan_in"), [(1, 2), (7, 2), (20, 8)])
def test_matches_reference_for_any_partitioning_and_fan_in(spark, n_partitions, fan_in):
    generator = TextGenerator()
    long_text = generator.words(100_000)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a b",
        "ab",
        "a  b",
        "b a",
        "A b",
        "a b",
        "é 🏙",
        "é🏙",
        long_text,
        long_text + "\n",
    ]
    texts += (
        ["hot copy"] * 60
        + [generator.words(1) for _ in range(100)]
        + ["no id", "twice", "twice", "one", "other"]
    )
    ids = [
        *generator.random.sample(range(-50, 900), len(texts) - 5),
        None,
        1000,
        1000,
        1001,
        1001,
    ]
    result = exact_duplicates(
        create_corpus_df(spark, texts, ids, n_partitions), fan_in
    ).collect()
    assert sorted((row[:4] for row in result), key=repr) == reference_exact_dedup(
        ids, texts
    )
    assert {row.doc_id: row.digest for row in result}[ids[9]] == hashlib.sha256(
        "é🏙".encode()
    ).digest()


def test_hash_collisions_are_not_treated_as_duplicates(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(exact_dedup, "DIGEST", "binary(left(normal_text, 1))")
    texts = ["ab", "a b", "ac", "a  c", "b", *["ab"] * 40]
    result_df = exact_duplicates(create_corpus_df(spark, texts))
    assert rows(result_df.drop("digest")) == reference_exact_dedup(
        range(len(texts)), texts
    )


def test_empty_corpus_returns_no_rows(spark):
    assert exact_duplicates(create_corpus_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.find_exact_duplicates(spark, sample_dir).toArrow()
    assert_same_table(result, run_sql(jobs_sql.EXACT_DUPLICATES, sample_dir))
