"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a vocabulary table."""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from zonewright.llm.batches import (
    size_bounded_slices,
    to_bytes_and_offsets,
    binary_array_from_offsets,
    hash_binary_values,
    limit_arrow_batch_size,
    lengths_to_offsets,
    text_chunks,
)
from zonewright.llm.corpus import select_texts
from zonewright.llm.text_blocks import TextBlocks

# Larger blocks shuffle fewer words per byte of text. A block needs about eight times its size in memory.
BLOCK_BYTES = 12 << 20
WORDS_PER_CALL = 10_000
IDS_PER_CHUNK = 1 << 19

# Terminates each word in a request. This byte never occurs in UTF-8.
_WORD_TERMINATOR = b"\xff"
_BLANK, _LETTER, _WORD_START, _STOP = 1, 2, 4, 8
# The UTF-8 lead bytes of all whitespace and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# A tokenizer must produce the same ids for this text whether it is encoded whole or word by word.
_PROBE_TEXT = "It's  one, two...\n\nThree! 4.5 \t é́  x\r\n 'll end. "


def encode(
    docs: DataFrame, tokenizer_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's full text and return its `doc_id`, `block` number and token `ids`.

    Texts are split into words, each distinct word in the corpus is encoded once, and its ids are joined back to
    every occurrence. The ids match what the `tokenizers` library produces for the full text without added special
    tokens, truncation or padding. A tokenizer whose tokens depend on neighbouring words is rejected.

    Each block covers a range of document ids, and its rows are returned together in id order. Null or empty texts
    produce no token ids. Rows with a null id, duplicate rows and rows that share an id are all encoded normally.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    roles = _classify_bytes(tokenizer)
    kind = get_token_id_dtype(tokenizer_path)
    blocks = TextBlocks(select_texts(docs), block_bytes)
    return blocks.join_distinct_keys(
        partial(_build_encode_requests, roles, blocks.n_shards),
        partial(
            _handle_encode_requests,
            docs.sparkSession.sparkContext.broadcast(tokenizer),
            kind,
        ),
        partial(_assemble_token_sequences, roles, blocks.n_shards, kind),
        "doc_id bigint, block bigint, ids array<int>",
    )


def decode(
    sequences: DataFrame, tokenizer_path: str, output_column: str = "text"
) -> DataFrame:
    """Decode each row's `ids` to text with a byte-level tokenizer, including special tokens.

    The id-to-piece lookup table is only as large as the vocabulary, so it is broadcast to avoid shuffling tokens.
    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 bytes become
    U+FFFD. If `output_column` already exists, it is replaced.
    """
    limit_arrow_batch_size(sequences.sparkSession)
    broadcast_vocab = sequences.sparkSession.sparkContext.broadcast(
        load_vocab_table(tokenizer_path)
    )

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        chunks = size_bounded_slices(lengths, IDS_PER_CHUNK)
        return pa.concat_arrays(
            [
                _decode_token_ids(
                    broadcast_vocab.value, ids[chunk].flatten(), lengths[chunk]
                )
                for chunk in chunks
            ]
        )

    return sequences.withColumn(output_column, decode_udf("ids"))


def load_vocab_table(tokenizer_path: str) -> pa.RecordBatch:
    """Load a byte-level tokenizer's vocabulary as a table mapping each `id` to the bytes of its `piece`."""
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    if (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_path} has no byte-level decoder")
    # A byte-level vocabulary maps printable bytes to themselves and all others to code points from U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }
    pieces = {
        token_id: bytes(map(char_to_byte.__getitem__, token))
        for token, token_id in config["model"]["vocab"].items()
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.record_batch(
        {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
    )


def get_token_id_dtype(tokenizer_path: str) -> str:
    """Return the smallest little-endian unsigned NumPy dtype (16 or 32 bits) that fits the tokenizer's ids."""
    return (
        "<u2"
        if max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) < 0xFFFF
        else "<u4"
    )


def _classify_bytes(tokenizer: Tokenizer) -> bytes:
    """Return word-boundary flags for each byte. Lead bytes of whitespace or special tokens cannot start a word."""
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    non_start_bytes = _WHITESPACE_LEAD_BYTES + [
        token.encode()[0] for token in special_tokens
    ]
    roles = bytes(
        _BLANK * (byte in b" \n")
        | _LETTER * bytes([byte]).isalpha()
        | _WORD_START * (byte not in non_start_bytes)
        | _STOP * (byte in b".,;:!?")
        for byte in range(256)
    )
    probe = "\n\n".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])
    words, _ = _pretokenize(pa.array([probe]), roles)
    texts = [probe, *words.cast(pa.string()).to_pylist()]
    full_text_ids, *per_word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if full_text_ids != [*chain.from_iterable(per_word_ids)]:
        raise ValueError(
            "the tokenizer does not encode words independently of their neighbours"
        )
    return roles


def _pretokenize(
    texts: pa.Array | pa.ChunkedArray, roles: bytes
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at boundaries no token can span: before a word's leading whitespace or trailing punctuation.

    Returns the words, which concatenate to the original texts, and the offsets that delimit each text's words.
    """
    data, offsets = to_bytes_and_offsets(texts)
    flags = np.frombuffer(data.tobytes().translate(roles), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (flags[:-1] & _BLANK > 0) & (flags[1:] & _WORD_START > 0)
    # Whitespace at the end of a text never starts a word, regardless of how the next text begins.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (flags[:-1] & _LETTER > 0) & (flags[1:] & _STOP > 0)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array_from_offsets(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def _dictionary_encode_block(
    rows: pa.Table, roles: bytes
) -> tuple[pa.BinaryArray, list[tuple[pa.Array, np.ndarray]]]:
    """Return a block's distinct words, plus the dictionary indices and text offsets of each chunk."""
    words, offsets = zip(
        *(_pretokenize(chunk["text"], roles) for chunk in text_chunks(rows))
    )
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    starts = lengths_to_offsets([*map(len, words)])
    return encoded.dictionary, [
        (encoded.indices.slice(start, ends[-1]), ends)
        for start, ends in zip(starts, offsets)
    ]


def _partition_by_shard(
    words: pa.BinaryArray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition words, returning the indices that sort them by shard and the shard offsets in that order."""
    shards = (hash_binary_values(words) % n_shards).astype(np.int32)
    return np.argsort(shards, kind="stable"), lengths_to_offsets(
        np.bincount(shards, minlength=n_shards)
    )


def _build_encode_requests(
    roles: bytes, n_shards: int, rows: pa.Table
) -> pa.BinaryArray:
    words, _ = _dictionary_encode_block(rows, roles)
    order, shard_offsets = _partition_by_shard(words, n_shards)
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words.take(order), b"", _WORD_TERMINATOR)
    )
    return binary_array_from_offsets(data, offsets[shard_offsets])


def _handle_encode_requests(
    tokenizer: Broadcast, kind: str, requests: pa.ChunkedArray
) -> pa.BinaryArray:
    """Encode one shard's distinct words and return the token ids for each request, in word order."""
    data, request_offsets = to_bytes_and_offsets(requests)
    word_offsets = np.r_[0, np.flatnonzero(data == _WORD_TERMINATOR[0]) + 1]
    words = binary_array_from_offsets(data, word_offsets).dictionary_encode()
    batches = (
        words.dictionary.slice(start, WORDS_PER_CALL)
        for start in range(0, len(words.dictionary), WORDS_PER_CALL)
    )
    ids_by_word = pa.concat_arrays(
        [_encode_words(tokenizer.value, kind, batch) for batch in batches]
    )
    ids, offsets = to_bytes_and_offsets(ids_by_word.take(words.indices))
    return binary_array_from_offsets(
        ids, offsets[np.searchsorted(word_offsets, request_offsets)]
    )


def _encode_words(
    tokenizer: Tokenizer, kind: str, words: pa.BinaryArray
) -> pa.BinaryArray:
    """Encode each word as its token ids, terminated by the dtype's maximum value as a sentinel."""
    sentinel = [np.iinfo(kind).max]
    texts = (
        pc.binary_slice(words, 0, -1).cast(pa.string()).to_numpy(zero_copy_only=False)
    )
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + sentinel
        for text in texts
    ]
    return binary_array_from_offsets(
        np.fromiter(chain.from_iterable(ids), kind),
        lengths_to_offsets([*map(len, ids)]),
    )


def _assemble_token_sequences(
    roles: bytes,
    n_shards: int,
    kind: str,
    block: int,
    rows: pa.Table,
    replies: pa.ChunkedArray,
) -> Iterator[pa.RecordBatch]:
    words, chunks = _dictionary_encode_block(rows, roles)
    reply_ids = to_bytes_and_offsets(replies)[0].view(kind)
    is_sentinel = reply_ids == np.iinfo(kind).max
    ids_by_word = binary_array_from_offsets(
        reply_ids[~is_sentinel].astype(np.int32),
        np.r_[0, np.flatnonzero(is_sentinel) - np.arange(len(words))],
    )
    ids_by_word = ids_by_word.take(np.argsort(_partition_by_shard(words, n_shards)[0]))
    for chunk, (word_indices, text_offsets) in zip(text_chunks(rows), chunks):
        ids, offsets = to_bytes_and_offsets(ids_by_word.take(word_indices))
        sequences = pa.ListArray.from_arrays(
            (offsets[text_offsets] // 4).astype(np.int32), ids.view(np.int32)
        )
        block_ids = np.full(len(chunk), block)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].combine_chunks(),
                "block": block_ids,
                "ids": sequences,
            }
        )


def _decode_token_ids(
    vocab: pa.RecordBatch, ids: pa.Array, lengths: np.ndarray
) -> pa.StringArray:
    data, offsets = to_bytes_and_offsets(
        vocab["piece"].take(pc.index_in(ids, vocab["id"])).fill_null(b"")
    )
    texts = binary_array_from_offsets(
        data, offsets[lengths_to_offsets(lengths)]
    ).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
