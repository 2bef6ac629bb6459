"""Exact deduplication using a tree merge of sorted digest runs. Runs entirely in the JVM."""

from functools import partial

from pyspark.sql import DataFrame

from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from zonewright.operators.skew import Lookup, salted_join
from zonewright.session import get_partition_count

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
DIGEST = "unhex(sha2(normal_text, 256))"

# Entries from two runs are merged only if they match on all of these columns.
_DEDUP_KEY = ("digest", "n_bytes")
_DIGEST_QUANTILE_EXPR = f"bigint(conv(hex(substring(digest, 1, 4)), 16, 10)) / {2**32}D"


def exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and pick a canonical document per group.

    The document with the most characters is kept, with ties broken by smallest id. Returns each row's `doc_id`,
    the `keep_id` of its canonical document, the `group_size` in rows, a `kept` flag, and the SHA-256 `digest` of
    its text with whitespace removed.

    Null, empty and blank texts form one group. Rows with a null id are dropped. Identical rows are each counted
    and share the same `kept` flag. Different texts with the same id are evaluated separately.

    Args:
        fan_in: Number of runs merged into one per shuffle: 2 gives a binomial tree, and 8 covers three levels at once.
        compare_texts: Also compare each document's text with that of its canonical document, to guard against hash
            collisions. This shuffles the texts of documents that have duplicates.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    return _deduplicate(select_keyed_texts(docs), fan_in, compare_texts)


def merge_runs(entries: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Merge the `run`s numbered below `n_runs` into one entry per text, with its `best` row and its `n_rows`.

    Each partition's entries are first deduplicated into a run. Each round then merges the runs with the same
    `run DIV fan_in`, reducing adjacent duplicates in digest order to their best row. A merged run is partitioned
    into at least as many digest ranges as the original runs it covers, so task size does not grow towards the root,
    and a text reaches a range at most `fan_in` times no matter how many duplicates it has.
    """
    merge_entries = partial(summarize, best="min(best)", n_rows="sum(n_rows)")
    runs = merge_entries(entries, ["run", *_DEDUP_KEY])
    n_merged = 1
    sort_keys = ["run", "range", *_DEDUP_KEY]
    while n_merged < n_runs:
        n_merged *= fan_in
        n_ranges = max(n_merged, get_partition_count(runs))
        runs = with_sql_columns(
            runs,
            run=f"run DIV {fan_in}",
            range=f"floor({_DIGEST_QUANTILE_EXPR} * {n_ranges})",
        )
        runs = merge_entries(
            runs.repartition("run", "range").sortWithinPartitions(*sort_keys), sort_keys
        )
    return runs.select(*_DEDUP_KEY, "best", "n_rows")


def _deduplicate(texts: DataFrame, fan_in: int, compare_texts: bool) -> DataFrame:
    entries = _with_normalised_text(texts).selectExpr(
        *DOCUMENT_KEY,
        f"{DIGEST} AS digest",
        "octet_length(normal_text) AS n_bytes",
        "struct(-char_length(text) AS shortness, doc_id, version) AS best",
        "spark_partition_id() AS run",
    )
    entries = Lookup(entries, DOCUMENT_KEY, n_runs="coalesce(max(run), 0) + 1")
    merged = merge_runs(
        with_sql_columns(entries.table, n_rows="1L"), entries.figures["n_runs"], fan_in
    )
    groups = Lookup(
        merged.filter("n_rows > 1").withColumnRenamed("best", "keeper"), _DEDUP_KEY
    )
    members = groups.join(entries.table, "left")
    if compare_texts and groups.rows:
        collisions = Lookup(
            _find_hash_collisions(texts, members, groups.table), DOCUMENT_KEY
        )
        if collisions.rows:
            # Both subsets are smaller than the input, and every text in the first matches its canonical document.
            verified = _deduplicate(
                collisions.join(texts, "anti"), fan_in, compare_texts=False
            )
            return verified.unionByName(
                _deduplicate(collisions.join(texts, "semi"), fan_in, compare_texts=True)
            )
    return members.selectExpr(
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) AS keep_id",
        "coalesce(n_rows, 1L) AS group_size",
        "coalesce(best = keeper, true) AS kept",
        "digest",
    )


def _with_normalised_text(texts: DataFrame) -> DataFrame:
    text_expr = "text"
    for code_point in WHITE_SPACE:
        text_expr = f"replace({text_expr}, chr({code_point}))"
    return with_sql_columns(texts, normal_text=text_expr)


def _find_hash_collisions(
    texts: DataFrame, members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the documents that match their canonical document's digest but not its normalised text."""
    grouped = members.filter("keeper IS NOT NULL").selectExpr(
        *DOCUMENT_KEY, *_DEDUP_KEY, "best = keeper AS kept"
    )
    grouped = grouped.distinct()

    def join_texts(df: DataFrame, output_column: str) -> DataFrame:
        return _with_normalised_text(
            Lookup(df, DOCUMENT_KEY).join(texts)
        ).withColumnRenamed("normal_text", output_column)

    canonical_docs = join_texts(grouped.filter("kept"), "kept_text").select(
        *_DEDUP_KEY, "kept_text"
    )
    duplicates = join_texts(grouped.filter("NOT kept"), "own_text").drop("text")
    pairs = salted_join(duplicates, canonical_docs, _DEDUP_KEY, sizes=groups)
    return pairs.filter("own_text != kept_text").select(*DOCUMENT_KEY).distinct()
