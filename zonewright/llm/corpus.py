"""Helpers for selecting texts from a corpus and joining results back to it."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from zonewright.functions.draws import uniform
from zonewright.functions.expressions import with_sql_columns, literal, quoted
from zonewright.operators.skew import Lookup

CORPUS_COLUMNS = {"doc_id": "BIGINT", "text": "STRING"}
# Results are keyed by document id and `version`, a hash that distinguishes different texts with the same id.
DOCUMENT_KEY = ("doc_id", "version")
_VERSION_EXPR = "hash(coalesce(text, ''))"
_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(CAST(text AS STRING), '') AS text"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and `version` for rows with a non-null id."""
    return with_sql_columns(
        select_texts(docs).filter("doc_id IS NOT NULL"), version=_VERSION_EXPR
    )


def extract_words(text_expr: str) -> str:
    """Build SQL that extracts a text's lowercase words, defined as runs of letters and digits."""
    return f"regexp_extract_all(lower({text_expr}), {literal(_WORD_PATTERN)}, 0)"


def with_computed_columns(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    input_schema: Mapping[str, str] = CORPUS_COLUMNS,
    /,
    **columns: str,
) -> DataFrame:
    """Add or replace `columns`, given as SQL expressions over the `input_schema` columns and any `transform` adds.

    The original columns are given positional aliases while `transform` runs, to avoid name collisions.
    """
    aliases = [f"_column_{i}" for i in range(len(df.columns))]
    alias_by_name = dict(zip(map(str.lower, df.columns), aliases))
    if missing := sorted(input_schema.keys() - alias_by_name.keys()):
        raise ValueError(f"the table lacks the columns {', '.join(missing)}")
    input_df = with_sql_columns(
        df.toDF(*aliases),
        **{
            name: f"CAST({alias_by_name[name]} AS {dtype})"
            for name, dtype in input_schema.items()
        },
    )
    select_exprs = [
        f"{columns.get(name.lower(), alias)} AS {quoted(name)}"
        for name, alias in zip(df.columns, aliases)
    ]
    return transform(input_df).selectExpr(
        *select_exprs,
        *(
            f"{sql} AS {name}"
            for name, sql in columns.items()
            if name not in alias_by_name
        ),
    )


def make_results_joiner(results: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that left-joins documents to `results`, which must be unique on `DOCUMENT_KEY`."""
    lookup = Lookup(results, DOCUMENT_KEY)
    return lambda df: lookup.join(with_sql_columns(df, version=_VERSION_EXPR), "left")


def join_document_results(
    docs: DataFrame, results: DataFrame, /, **columns: str
) -> DataFrame:
    """Add or replace `columns`, given as SQL expressions over `doc_id`, `text` and the joined `results`."""
    return with_computed_columns(docs, make_results_joiner(results), **columns)


def sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Return all labelled rows, or a deterministic sample of about `max_examples` if there are more."""
    return labels.filter(
        f"{uniform(0, 'examples', 'doc_id')} * {labels.count()} < {max_examples}"
    )
