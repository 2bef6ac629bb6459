"""Test that linking within buckets finds the brute-force components without materializing pairs."""

from itertools import combinations

import pytest

from tests.llm.made_up import (
    TextGenerator,
    collect_sorted_by_id,
    create_corpus_df,
    reference_connected_components,
)
from tests.support import rows
from zonewright.llm import bucket_links
from zonewright.llm.fuzzy_lines import drop_repeated_lines
from zonewright.operators import skew


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of every checkpointed lookup table."""
    row_counts = []
    original_checkpoint = skew.measured_checkpoint

    def checkpoint_spy(df, **aggregates):
        df, metrics = original_checkpoint(df, **aggregates)
        row_counts.append(metrics.get("n_rows", 0))
        return df, metrics

    monkeypatch.setattr(skew, "measured_checkpoint", checkpoint_spy)
    return row_counts


def test_dissimilar_candidate_pairs_are_not_materialized(spark, stored_rows):
    generator = TextGenerator()
    words = generator.words(30).split()
    # SimHash ignores word order, so all these lines land in the same buckets.
    texts = [" ".join(generator.random.sample(words, len(words))) for _ in range(150)]
    assert [
        row.text
        for row in collect_sorted_by_id(
            drop_repeated_lines(create_corpus_df(spark, texts))
        )
    ] == texts
    assert max(stored_rows) <= 36 * len(texts)


def test_components_match_brute_force_when_buckets_are_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(bucket_links, "CELL_PAIRS", 50)
    monkeypatch.setattr(bucket_links, "PIVOT_ROWS", (8, 16))
    rng = TextGenerator().random
    values = [rng.randrange(12) * 100 + rng.randrange(14) for _ in range(120)]
    buckets = [set(rng.sample(range(5), 3)) for _ in values]
    entries = [
        (bucket, node, (node % 3,))
        for node, node_buckets in enumerate(buckets)
        for bucket in node_buckets
    ]
    members_df = spark.createDataFrame(
        entries, "bucket long, node long, traits struct<kind: int>"
    )
    contents_df = spark.createDataFrame(
        list(enumerate(values)), "node long, content long"
    )
    members_df = bucket_links.distinct_shared_buckets(members_df)
    components = bucket_links.find_bucket_components(
        members_df,
        lambda _: contents_df,
        "abs(x.kind - y.kind) <= 1",
        "abs(x - y) <= 3",
    )
    roots = dict(rows(components.table, "node", "root"))
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if buckets[a] & buckets[b] and abs(a % 3 - b % 3) <= 1
    ]
    expected = reference_connected_components(
        120, [(a, b) for a, b in candidate_pairs if abs(values[a] - values[b]) <= 3]
    )
    assert [roots.get(node, node) for node in range(120)] == list(expected)
