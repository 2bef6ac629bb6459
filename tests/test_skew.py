"""Tests that lookup joins, salting and ranking are correct regardless of data skew and partitioning."""

import re

import pytest

from tests.support import collect_column, rows
from zonewright.operators import skew
from zonewright.operators.ranking import first_rows, get_latest_rows, shuffle_rows
from zonewright.operators.skew import Lookup, salt_large_groups


@pytest.fixture
def skewed(spark):
    return spark.range(600).selectExpr(
        "id", "CASE WHEN id < 300 THEN 0 WHEN id < 590 THEN id DIV 10 END AS key"
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (31, "c"), (999, "d"), (None, "e")], "key long, tag string"
    )
    assert rows(Lookup(lookup_df, ["key"]).join(skewed, how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_chooses_broadcast_or_salted_join_by_measured_size(
    spark, skewed, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(skew, "JOIN_SLICE_ROWS", 25)
    small, large = (
        spark.sql(f"SELECT 0L AS key, map('k', array(struct(repeat('x', {n})))) AS m")
        for n in (5, 2000)
    )
    assert "_slice" not in get_query_plan(Lookup(small, ["key"]).join(skewed), capsys)
    assert "_slice" in get_query_plan(Lookup(large, ["key"]).join(skewed), capsys)


def test_lookup_without_join_keys_is_inlined_as_literals(spark, skewed, capsys):
    joined_df = Lookup(spark.sql("SELECT 2.5D AS rate"), []).join(skewed)
    assert set(collect_column(joined_df, "rate")) == {2.5}
    assert "Join" not in get_query_plan(joined_df, capsys)
    with pytest.raises(ValueError, match="only one row"):
        Lookup(spark.range(2), []).join(skewed)


def test_chained_lookups_keep_plan_size_estimate_bounded(skewed, capsys):
    for _ in range(8):
        skewed = (
            Lookup(skewed.groupBy("key").count(), ["key"]).join(skewed).drop("count")
        )
    skewed.explain("cost")
    assert (
        max(
            map(int, re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out))
        )
        < 200
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"COPIES_PER_TASK": 3}, {"BROADCAST_BYTES": 0, "JOIN_SLICE_ROWS": 25}],
)
def test_salting_splits_hot_key_and_replicates_matching_rows(
    spark, skewed, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(skew, name, limit)
    tags_df = spark.createDataFrame([(0, "hot"), (31, "cold")], "key long, tag string")
    salted_df, replicated_df, join_keys = salt_large_groups(
        skewed, tags_df, ["key"], ["id"], 30
    )
    assert max(size for *_, size in rows(salted_df.groupBy(*join_keys).count())) < 60
    assert rows(salted_df.join(replicated_df, join_keys), "id", "tag") == rows(
        skewed.join(tags_df, "key"), "id", "tag"
    )


def test_shuffle_rows_depends_on_seed_but_not_partitioning(skewed):
    positions = collect_column(shuffle_rows(skewed, "id", 1), "position")
    assert sorted(positions) == list(range(600))
    assert (
        collect_column(shuffle_rows(skewed.repartition(7), "id", 1), "position")
        == positions
    )
    assert collect_column(shuffle_rows(skewed, "id", 2), "position") != positions


def test_first_rows_applies_partial_limit_before_shuffle(skewed, capsys):
    top_rows_df = first_rows(skewed.filter("key = 0"), ["key"], ["id"], 2, "no")
    assert rows(top_rows_df, "id", "no") == [(0, 1), (1, 2)]
    assert "Partial" in get_query_plan(first_rows(skewed, ["key"], ["id"], 2), capsys)


def test_get_latest_rows_removes_duplicates(spark):
    visits_df = spark.createDataFrame(
        [(1, 5, 1), (1, 5, 2), (1, 5, 2), (1, 4, 9)], "key int, time int, id int"
    )
    assert rows(get_latest_rows(visits_df, ["key"], ["time", "id"])) == [(1, 5, 2)]


def test_large_lookup_filters_most_unmatched_rows_before_shuffle(spark, no_broadcast):
    lookup = Lookup(spark.range(0, 20_000, 100).select("id"), ["id"])
    df = spark.range(20_000).selectExpr("nullif(int(id), 7) AS id")
    assert lookup.sift(df).count() < 1000
    assert collect_column(lookup.join_few(df), "id") == list(range(0, 20_000, 100))
