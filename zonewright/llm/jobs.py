"""Jobs that run the corpus operators on the tables in a data directory, with production settings."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, crc32, sha2, size

from zonewright.functions.expressions import with_sql_columns
from zonewright.llm import bpe
from zonewright.llm.batches import pack_ids
from zonewright.llm.domains import DomainClassifier
from zonewright.llm.exact_dedup import exact_duplicates
from zonewright.llm.fuzzy_lines import remove_repeated_lines
from zonewright.llm.jaccard_join import jaccard_components
from zonewright.llm.mixing import MixTargets, Mixture
from zonewright.llm.records import read_records, write_records
from zonewright.llm.repeated_spans import remove_repeated_spans
from zonewright.llm.toxicity import ToxicityModel
from zonewright.llm.vector_search import quantize, top_k
from zonewright.scratch import resolve_output_dir
from zonewright.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Deterministic 20% holdout set, whose toxicity labels are excluded from training.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
# Target token share of each language in the training mix.
LANGUAGE_MIX = MixTargets({"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15})


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at a 0.5 threshold, matched terms and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(spark, data_dir).score(docs.select("doc_id", "text"))
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "matches",
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def plan_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, and the sampling rate and copy count that target `LANGUAGE_MIX`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return (
        Mixture(docs, train_language_classifier(spark, data_dir), LANGUAGE_MIX)
        .rates()
        .drop("text")
    )


def search_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top `k` other embeddings by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize('embedding', 256)} AS vector"
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one to keep among those with identical text, ignoring whitespace."""
    dedup_results = exact_duplicates(read_table(spark, data_dir, "documents"))
    return with_sql_columns(dedup_results, text_sha256="lower(hex(digest))").drop(
        "digest"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component, at 80% Jaccard similarity on 5-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return its token count and digests of the ids and text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return with_digests(
        bpe.encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).drop("ids")


def export_token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's tokens and an end-of-document id as binary records in id order, then read them back.

    The files and their index are written to `token_records`. Returns each document's global token offset, token
    count and checksum, as read from the files.
    """
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/token_records"
    sequences = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    sequences = with_sql_columns(
        sequences, ids=f"concat(ids, array({END_OF_DOCUMENT_ID}))"
    )
    records = read_records(
        write_records(
            sequences, path, bpe.get_token_id_dtype(tokenizer), shard="block"
        ),
        path,
    )
    return records.select(
        "doc_id", "start", _token_count(), crc32(_id_bytes()).alias("ids_crc32")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a language classifier on the labelled documents, using `lang` as the target."""
    docs = read_table(spark, data_dir, "documents")
    labelled = docs.join(
        read_table(spark, data_dir, "labels").select("doc_id"), "doc_id", "semi"
    )
    return DomainClassifier(docs, labelled.selectExpr("doc_id", "lang AS domain"))


def with_digests(sequences: DataFrame, tokenizer: str) -> DataFrame:
    """Return each row's `ids`, token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.decode(sequences, tokenizer).select(
        "doc_id",
        _token_count(),
        sha2(_id_bytes(), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _token_count() -> Column:
    return size("ids").cast("bigint").alias("n_tokens")


def _id_bytes() -> Column:
    """Pack the `ids` column as little-endian unsigned 32-bit integers."""

    @arrow_udf("binary")
    def id_bytes(ids: pa.Array) -> pa.Array:
        return pack_ids(ids)

    return id_bytes("ids")
