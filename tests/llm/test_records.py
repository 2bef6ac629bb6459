"""Test record files against an independent reader. One file is deliberately corrupted."""

import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.made_up import collect_sorted_by_id
from zonewright.llm import jobs
from zonewright.llm.records import read_records, write_records

SCHEMA = "doc_id bigint, ids array<int>"


def reference_masked_checksum(data):
    bits = f"{zlib.crc32(data):032b}"
    return (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32


def reference_read_records(directory):
    for path in sorted((directory / "records").iterdir()):
        with path.open("rb") as file:
            while header := file.read(12):
                length, length_checksum = struct.unpack("<QI", header)
                payload = file.read(length)
                assert (length_checksum, *struct.unpack("<I", file.read(4))) == (
                    reference_masked_checksum(header[:8]),
                    reference_masked_checksum(payload),
                )
                yield np.frombuffer(payload[1:], f"<u{payload[0]}").tolist()


def test_records_are_written_in_id_order_and_support_shuffled_reads(spark, tmp_path):
    sequences = [
        (None, [7]),
        (-5, None),
        (-4, []),
        (-3, [1]),
        (-3, [1]),
        (-2, list(range(200_000))),
        (-1, [2**31 - 1]),
    ]
    sequences += [(i * 3, [i] * (i % 9)) for i in range(300)]
    tokens_df = spark.createDataFrame(sequences[::-1], SCHEMA).selectExpr(
        "*", "'x' AS shard", "'x' AS offset"
    )
    index_df = write_records(tokens_df, str(tmp_path))
    starts = np.cumsum([0, *(len(ids or []) for _, ids in sequences)])
    expected = [
        (doc_id, start, ids or []) for (doc_id, ids), start in zip(sequences, starts)
    ]
    assert list(reference_read_records(tmp_path)) == [ids for _, _, ids in expected]
    assert index_df.select("file").distinct().count() > 1

    (tmp_path / "records" / "00000000-left-by-a-lost-task.rec").write_bytes(
        b"half a record"
    )
    assert list(map(tuple, read_records(index_df, str(tmp_path)).collect())) == expected
    first_read, second_read = (
        read_records(index_df, str(tmp_path), seed=1).collect() for _ in range(2)
    )
    assert first_read == second_read and list(map(tuple, first_read)) != expected
    assert sorted(map(tuple, first_read), key=lambda row: (row[1], row[0])) == expected


def test_raises_on_corruption_existing_output_and_dtype_overflow(spark, tmp_path):
    tokens_df = spark.createDataFrame([(1, [1, 2, 70_000])], SCHEMA)
    index_df = write_records(tokens_df, str(tmp_path))
    (path,) = (tmp_path / "records").iterdir()
    data = path.read_bytes()
    path.write_bytes(data[:14] + b"\xff" + data[15:])
    with pytest.raises(PythonException, match="damaged"):
        read_records(index_df, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="already holds"):
        write_records(tokens_df, str(tmp_path))
    with pytest.raises(PythonException, match="70000"):
        write_records(tokens_df, str(tmp_path / "narrow"), "<u2")


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        read_records(
            write_records(spark.createDataFrame([], SCHEMA), str(tmp_path)),
            str(tmp_path),
        ).collect()
        == []
    )


def test_export_contains_every_sample_document(
    spark, sample_dir, word_tokenizer, tmp_path
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in docs.sort_values("doc_id").text
    ]
    result = collect_sorted_by_id(
        jobs.export_token_records(spark, sample_dir, str(tmp_path))
    )
    assert list(reference_read_records(tmp_path / "token_records")) == expected
    assert [row.start + row.n_tokens for row in result] == list(
        np.cumsum([*map(len, expected)])
    )
    assert [row.ids_crc32 for row in result] == [
        zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected
    ]
