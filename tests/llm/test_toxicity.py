"""Tests for fuzzy term matching and document toxicity scoring. All insults are synthetic test data."""

from functools import cache

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    TextGenerator,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    create_corpus_df,
)
from zonewright.llm import jobs, lexicon
from zonewright.llm.lexicon import TermMatcher, allowed_edits, context_score
from zonewright.llm.toxicity import ToxicityModel

MODEL = ToxicityModel(
    {"idiot": 1.0, "worthless": 1.0, "scum": 1.0}, harmless=frozenset(["idiom"])
)


@cache
def edits(first, second):
    if not (first and second):
        return len(first) + len(second)
    costs = [edits(first[1:], second) + 1, edits(first, second[1:]) + 1]
    costs.append(edits(first[1:], second[1:]) + (first[0] != second[0]))
    if len(first) > 1 and first[:2] == second[1::-1]:
        costs.append(edits(first[2:], second[2:]) + 1)
    return min(costs)


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=25)] * 2)
def test_closest_term_matches_brute_force(terms, words):
    matcher = TermMatcher(terms)
    for word in words:
        distances = [
            (edits(word[1:], term[1:]), term) for term in terms if term[0] == word[0]
        ]
        candidates = [
            (n_edits, term)
            for n_edits, term in distances
            if n_edits <= allowed_edits(term)
        ]
        assert matcher.closest(word) == min(candidates, default=None)


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("what an _ that is", lexicon.PLAIN),
        ("you are such an _", lexicon.ADDRESSED),
        ("the word _ comes from greek", lexicon.REPORTED),
        ('the sign read "you _, go home" in red', lexicon.QUOTED),
        ("'don't be an _' is rude", lexicon.QUOTED),
        ("> you _", lexicon.QUOTED),
        ('"fine," you _, "leave"', lexicon.ADDRESSED),
        ("you're an _ and it's true", lexicon.ADDRESSED),
    ],
)
def test_context_score_distinguishes_quotation_from_abuse(line, expected):
    assert context_score(*line.split("_")) == expected


def test_flags_misspelled_abuse_and_keeps_harmless_texts(spark):
    abusive = [
        "You IDIOT!",
        "you idoit",
        "you 1d10t",
        "you id*ot",
        "you wurthles…",
        "¡$cum!",
        "x " * 200_000 + "scum",
    ]
    harmless = [
        None,
        "",
        "a fine idiom for you",
        "they called me “an idiot” once",
        "The term scum means froth.",
    ]
    docs = create_corpus_df(
        spark, [*abusive, *harmless, "idiot", "idiot"], [None, *range(11), 11, 11]
    )
    scored_rows = collect_sorted_by_id(
        MODEL.score(docs.selectExpr("*", "'old' AS score"))
    )
    assert [row.score >= 0.5 for row in scored_rows] == [True] * 7 + [False] * 5 + [
        True
    ] * 2
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert list(map(tuple, scored_rows[4].matches)) == [
        ("wurthles", "worthless", 2, lexicon.ADDRESSED)
    ]
    filtered_rows = collect_sorted_by_id(MODEL.drop_toxic(docs))
    assert [row.text for row in filtered_rows] == harmless and list(
        filtered_rows[0].asDict()
    ) == docs.columns
    assert_extra_columns_preserved(scored_rows + filtered_rows)


def test_learned_lexicon_classifies_unseen_documents(spark):
    generator = TextGenerator()
    insults = ["blargus", "snorfle", "gronk"]
    toxic_flags = [i % 6 == 0 for i in range(600)]
    texts = [
        f"{generator.words(40)} grank {' '.join(generator.random.choices(insults, k=2 * is_toxic))}"
        for is_toxic in toxic_flags
    ]
    texts[594] = f"{generator.words(40)} blargos snorfel gr0nk"
    labels = [
        *((i, int(is_toxic)) for i, is_toxic in enumerate(toxic_flags[:400])),
        (0, 1),
        (401, None),
        (None, 1),
        (9999, 1),
    ]
    docs = create_corpus_df(spark, texts)
    model = ToxicityModel.fit(
        docs,
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        max_examples=300,
    )
    assert set(model.terms) == set(insults) and "grank" in model.harmless
    assert [
        row.score >= 0.5 for row in collect_sorted_by_id(model.score(docs))
    ] == toxic_flags


def test_model_fitted_on_empty_data_flags_nothing(spark):
    empty_df = create_corpus_df(spark, [])
    model = ToxicityModel.fit(
        empty_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert (
        model.score(empty_df).collect() == []
        and model.score(create_corpus_df(spark, ["idiot"])).first().score < 0.5
    )


def test_held_out_accuracy_is_at_least_98_percent(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    scored = (
        jobs.score_toxicity(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    held_out = scored[scored.held_out]
    assert (
        held_out.toxic.sum() >= 5
        and (held_out.predicted == held_out.toxic).mean() >= 0.98
    )
