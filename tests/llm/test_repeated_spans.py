"""Test span deduplication against a sequential reference implementation."""

import re
from itertools import combinations

import pytest

from tests.llm.made_up import (
    TextGenerator,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    create_corpus_df,
)
from zonewright.llm.repeated_spans import SpanSettings, remove_repeated_spans


def reference_span_dedup(texts, settings):
    def meets_min_length(span):
        n_words = len(" ".join(span).split())
        return n_words >= settings.long_words or (
            len(span) >= settings.sentences and n_words >= settings.min_words
        )

    seen = set()
    for text in texts:
        sentences, removed_indices = re.findall(r"[^.]+\.\s*", text), set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = sentences[start:end]
            if meets_min_length(span) and not (
                meets_min_length(span[1:]) and meets_min_length(span[:-1])
            ):
                words = tuple(" ".join(span).lower().split())
                removed_indices |= set(range(start, end)) if words in seen else set()
                seen.add(words)
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )


@pytest.mark.parametrize("chosen", [SpanSettings(), SpanSettings(3, 1, 10_000)])
def test_repeated_span_removal_matches_reference(spark, chosen, no_broadcast):
    generator = TextGenerator()
    passages = [generator.sentences(n_sentences) for n_sentences in (1, 2, 3, 5, 9)]
    texts = [
        "\n".join(
            generator.random.choice(
                [*passages, generator.sentences(3), passages[-1].upper()]
            )
            for _ in range(3)
        )
        for _ in range(90)
    ]
    result = collect_sorted_by_id(
        remove_repeated_spans(create_corpus_df(spark, texts), chosen)
    )
    assert [row.text for row in result] == list(reference_span_dedup(texts, chosen))
    assert [len(row.text) + row.n_chars_removed for row in result] == list(
        map(len, texts)
    )
    assert_extra_columns_preserved(result)


def test_handles_edge_case_rows(spark):
    generator = TextGenerator()
    long_text = generator.sentences(8000)
    other_text = generator.sentences(9)
    texts = [
        None,
        "",
        " \n",
        "Hi. Ho.",
        "Hi. Ho.",
        long_text,
        f"Žďár 🏙 first。{long_text} Last words",
        long_text,
        other_text,
        other_text,
    ]
    result = collect_sorted_by_id(
        remove_repeated_spans(
            create_corpus_df(spark, texts, [0, 1, 2, 3, 4, 5, 6, None, 7, 7])
        )
    )
    assert [row.text for row in result] == [
        long_text,
        *texts[:6],
        "Žďár 🏙 first。Last words",
        other_text,
        other_text,
    ]
    assert list(map(tuple, result[7].removed_spans)) == [(13, 14 + len(long_text))]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_spans(create_corpus_df(spark, [])).collect() == []
