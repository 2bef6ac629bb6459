"""Test BPE encoding via the distinct-word lookup table against tokenizing full texts."""

import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import TextGenerator, collect_sorted_by_id, create_corpus_df
from zonewright.llm import bpe

FRAGMENTS = (
    *"  \n\n\t\r\0\x1c\x85\xa0 　.,!'<aZ7é́ΣİÿĠ中🏙",
    *("'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>"),
)


def edge_case_texts():
    rng, generator = random.Random(0), TextGenerator()
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    return [
        None,
        "",
        *random_texts,
        generator.sentences(4000),
        "x" * 20_000,
        *["the same again"] * 100,
    ]


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_encode_matches_full_text_tokenization(spark, request, name):
    path = request.getfixturevalue(name)
    texts = edge_case_texts()
    result = collect_sorted_by_id(
        bpe.encode(create_corpus_df(spark, texts), path, block_bytes=80_000)
    )
    tokenizer = Tokenizer.from_file(path)
    assert [row.ids for row in result] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    blocks = [row.block for row in result]
    assert blocks == sorted(blocks) and len(set(blocks)) > 3


def test_encode_decode_round_trip(spark, byte_tokenizer):
    texts = ["no id", "twice", "twice", "one", "other", *edge_case_texts()]
    ids = [None, -2, -2, -1, -1, *range(len(texts) - 5)]
    decoded_df = bpe.decode(
        bpe.encode(create_corpus_df(spark, texts, ids), byte_tokenizer), byte_tokenizer
    ).select("doc_id", "text")
    assert list(map(tuple, collect_sorted_by_id(decoded_df))) == [
        (doc_id, text or "") for doc_id, text in zip(ids, texts)
    ]


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, byte_tokenizer):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    byte_sequences = [rng.choices(range(300), k=9) for _ in range(200)]
    sequences = [list(range(50_257)), *byte_sequences, [64, None, 99_999, 65], None]
    tokens_df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(sequences)],
        "doc_id int, ids array<int>, text int",
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences[:-2]
    ]
    assert [
        row.text for row in collect_sorted_by_id(bpe.decode(tokens_df, byte_tokenizer))
    ] == [*expected, "ab", ""]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_texts(spark, byte_tokenizer, texts):
    result = bpe.decode(
        bpe.encode(create_corpus_df(spark, texts), byte_tokenizer), byte_tokenizer
    ).collect()
    assert [(row.ids, row.text) for row in result] == [([], "")] * len(texts)


def test_rejects_tokenizer_that_cannot_encode_words_independently(
    spark, byte_tokenizer, tmp_path
):
    config = json.loads(Path(byte_tokenizer).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        bpe.encode(create_corpus_df(spark, []), str(tmp_path / "spaced.json"))
