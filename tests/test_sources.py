"""Tests for CSV text and files, versioned tables and shared storage. The corrupted text is synthetic."""

import random
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from tests.support import collect_column, rows
from zonewright.functions import csv_text
from zonewright.scratch import resolve_output_dir, get_shared_dir
from zonewright.sources import versions
from zonewright.sources.versions import VersionedTable


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def create_texts_df(spark, texts):
    return spark.createDataFrame(pa.table({"text": texts, "id": range(len(texts))}))


def parse_by_hand(text):
    """Parse CSV text into records one character at a time. Return None if the quoting is malformed."""
    records, fields, state = [], [""], "start"
    chars = list(text + "\r\n")
    while chars:
        char = chars.pop(0)
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == "\n":
            records += [] if (fields, state) == ([""], "start") else [fields]
            fields, state = [""], "start"
        elif char != "\r" or chars[0] != "\n":
            if state == "closed":
                return None
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else records


def test_csv_parsing_matches_reference_parser_on_all_short_strings(spark):
    texts = enumerate_strings('a,"\r\n', 6)
    sql_expr = f"transform({csv_text.split_records('text')}, record -> {csv_text.parse_fields('record')}) AS records"
    actual = collect_column(
        create_texts_df(spark, texts).selectExpr("id", sql_expr), "records"
    )
    assert [None if None in records else records for records in actual] == list(
        map(parse_by_hand, texts)
    )


def test_large_records_are_parsed_without_truncation(spark):
    text = '"' + 'a""\n' * 200_000 + '",' + "b\r" * 200_000 + "," * 50_000
    df = create_texts_df(spark, [text]).selectExpr(
        f"explode({csv_text.split_records('text')}) AS record"
    )
    assert (
        df.selectExpr(csv_text.parse_fields("record")).first()[0]
        == ['a"\n' * 200_000, "b\r" * 200_000] + [""] * 50_000
    )


def test_upserts_replace_all_rows_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_UPSERTS", 2)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    batches = [
        [(1, "a"), (1, "b"), (2, "a"), (3, "a")],
        [(1, "c")],
        [(1, "d"), (4, "a")],
        [(4, "b")],
        [(5, "a")],
    ]
    for i, batch in enumerate(batches):
        delete_keys_df = spark.sql(f"SELECT {i}L AS key") if i in (2, 4) else None
        table.upsert(
            spark.createDataFrame(batch, "key long, value string"), delete_keys_df
        )
    assert rows(table.read()) == [(1, "d"), (3, "a"), (5, "a")]
    assert len(list(tmp_path.glob("*-whole"))) == 2


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    assert not table.exists()
    table.upsert(spark.range(2))
    table.upsert(spark.range(2, 4))
    next(tmp_path.glob("*-upsert/_SUCCESS")).unlink()
    assert collect_column(table.read(), "id") == [0, 1]
    table.upsert(spark.range(7, 8))
    assert collect_column(table.read(), "id") == [0, 1, 7]


def test_shared_dir_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_output_dir_is_outside_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.zonewright.output.dir")
    )
    cluster = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"),
        conf={"spark.sql.warehouse.dir": "/tables"},
    )
    assert resolve_output_dir(cluster, None).startswith("/tables/")
