"""Pipeline integration tests on a corpus with one test case per stage. The insult is synthetic."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, create_corpus_df
from zonewright.llm.domains import DomainClassifier
from zonewright.llm.exact_dedup import exact_duplicates
from zonewright.llm.fuzzy_lines import remove_repeated_lines
from zonewright.llm.mixing import MixTargets, Mixture
from zonewright.llm.url_filter import evaluate_captures

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", *CONFLICTING_COLUMN_NAMES], pa.string()),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def mixed(docs):
    classifier = DomainClassifier(docs, docs.selectExpr("doc_id", "'web' AS domain"))
    return Mixture(docs, classifier, MixTargets({"web": 1})).sample()


def judged(docs):
    entries_df = docs.selectExpr(
        "text AS pattern", "'block' AS action", "timestamp(0) AS listed_at"
    )
    return evaluate_captures(
        docs.selectExpr("text AS url", "timestamp(1) AS fetched_at"), entries_df
    )


@pytest.mark.parametrize(
    "operator", [exact_duplicates, remove_repeated_lines, mixed, judged]
)
def test_native_operators_use_only_equi_joins_and_no_python_udfs(
    spark, operator, monkeypatch, capsys
):
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    operator(create_corpus_df(spark, ["a b", "a b", "b a"])).explain()
    plans = capsys.readouterr().out
    assert "HashJoin" in plans
    assert not [
        name
        for name in ("Python", "InArrow", "Pandas", "Cartesian", "NestedLoop")
        if name in plans
    ]
