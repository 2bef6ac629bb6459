"""Tests for domain posteriors and the sampling rates that produce a target domain mix."""

import numpy as np
import pytest

from tests.llm.made_up import (
    TextGenerator,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    create_corpus_df,
)
from zonewright.llm.domains import DomainClassifier
from zonewright.llm.mixing import MixTargets, Mixture

DOMAINS = ["code"] * 40 + ["law"] * 60 + ["web"] * 300


@pytest.fixture(scope="module")
def texts():
    """Generate texts with a distinct alphabet per domain. The last 50 are half code and half law."""
    alphabets = {"code": "abcdefgh", "law": "ijklmnop", "web": "qrstuvwx"}
    generators = {
        domain: TextGenerator(i, alphabets[domain], 60)
        for i, domain in enumerate(alphabets)
    }
    single_domain_texts = [
        generators[domain].words(20 + i % 50) for i, domain in enumerate(DOMAINS)
    ]
    return single_domain_texts + [
        f"{generators['code'].words(6)} {generators['law'].words(6)}" for _ in range(50)
    ]


@pytest.fixture(scope="module")
def classifier(spark, texts):
    labels = [
        *list(enumerate(DOMAINS))[::2],
        (0, "code"),
        (1, None),
        (None, "web"),
        (9999, "unseen"),
    ]
    return DomainClassifier(
        create_corpus_df(spark, texts),
        spark.createDataFrame(labels, "doc_id bigint, domain string"),
        150,
    )


def collect_tokens_and_rates(rows):
    """Return each document's expected token count per domain and its sampling rate."""
    tokens = [
        [row.n_tokens * row.posteriors[domain] for domain in sorted(row.posteriors)]
        for row in rows
    ]
    return np.array(tokens), np.array([row.rate for row in rows])


def test_expected_tokens_match_targets_and_sample_matches_rates(
    spark, texts, classifier
):
    mixture = Mixture(
        create_corpus_df(spark, texts),
        classifier,
        MixTargets({"code": 1, "law": 1, "web": 2, "unseen": 9}),
    )
    result = collect_sorted_by_id(mixture.rates())
    assert [
        max(row.posteriors, key=row.posteriors.get) for row in result[:400]
    ] == DOMAINS
    assert 0.2 < np.mean([row.posteriors["law"] for row in result[400:]]) < 0.8
    tokens, rates = collect_tokens_and_rates(result)
    assert rates @ tokens / sum(len(text.split()) for text in texts) == pytest.approx(
        [0.25, 0.25, 0.5], abs=1e-4
    )

    copies = np.array([row.n_copies for row in result])
    assert (abs(copies - rates) < 1).all() and copies @ tokens == pytest.approx(
        rates @ tokens, rel=0.12
    )
    sample = collect_sorted_by_id(mixture.sample())
    assert [row.text for row in sample] == list(np.repeat(texts, copies))
    assert_extra_columns_preserved(result + sample)


def test_infeasible_targets_yield_closest_rates_within_bounds(spark, texts, classifier):
    mixture = Mixture(
        create_corpus_df(spark, texts),
        classifier,
        MixTargets({"code": 3, "law": 1}, budget=0.5, max_rate=2),
    )
    tokens, rates = collect_tokens_and_rates(collect_sorted_by_id(mixture.rates()))
    residuals = (rates @ tokens - list(mixture.targets.values())) / tokens.sum(axis=0)
    assert (rates.min(), rates.max()) == (0, 2)
    assert np.clip(
        rates - tokens @ residuals / tokens.sum(axis=1), 0, 2
    ) == pytest.approx(rates, abs=1e-3)


def test_handles_edge_case_rows(spark, texts, classifier):
    edge_cases = [
        texts[0],
        None,
        "",
        texts[50],
        texts[50],
        " ".join(texts[100:400] * 10),
    ]
    result = collect_sorted_by_id(
        Mixture(
            create_corpus_df(spark, edge_cases, [None, 0, 1, 2, 2, 3]),
            classifier,
            MixTargets({"other": 1}),
        ).rates()
    )
    assert [(row.rate, row.n_copies) for row in result] == [
        (None, 0),
        *[(pytest.approx(1), 1)] * 5,
    ]
    assert result[1].n_tokens == 0 and result[1].posteriors["web"] == pytest.approx(
        0.75, abs=0.1
    )
    assert (
        result[5].n_tokens == len(edge_cases[5].split())
        and result[5].posteriors["web"] == 1
    )


def test_handles_empty_labels_and_empty_corpus(spark, classifier):
    docs = create_corpus_df(spark, ["some words", None])
    empty_df = create_corpus_df(spark, [])
    untrained = DomainClassifier(
        empty_df, spark.createDataFrame([], "doc_id bigint, domain string")
    )
    assert [
        row.n_copies
        for row in Mixture(docs, untrained, MixTargets({"web": 1})).rates().collect()
    ] == [1, 1]
    assert (
        Mixture(empty_df, classifier, MixTargets({"web": 1})).sample().collect() == []
    )
