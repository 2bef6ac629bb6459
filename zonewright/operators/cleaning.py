"""Detect uninformative columns and impute missing values with medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from zonewright.functions.expressions import (
    array_of,
    with_sql_columns,
    literal,
    nan_to_null,
    number,
    quoted,
    summarize,
)
from zonewright.operators.quantiles import exact_medians
from zonewright.operators.skew import Lookup
from zonewright.schema import IDENTIFIERS, LABEL
from zonewright.scratch import checkpoint


def get_numeric_columns(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the numeric column names not in `exclude`, limited to and ordered by `include` if given."""
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in (numeric if include is None else include)
        if name in numeric and name not in exclude
    ]


def verdict(identifiers: Sequence[str] = IDENTIFIERS) -> str:
    """Return SQL that classifies a column from its `column_name`, `n_rows`, `n_missing` and `one_value` flag."""
    return f"""CASE
        WHEN n_missing = n_rows THEN 'empty'
        WHEN n_missing = 0 AND one_value THEN 'constant'
        WHEN array_contains({array_of(map(literal, identifiers))}, column_name) THEN 'id'
        ELSE 'kept' END"""


def audit_columns(
    df: DataFrame, by: Sequence[str] = (), identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Classify every column of every dataset as 'empty', 'constant', 'id' or 'kept', in one pass.

    A column with one distinct value plus missing values is not constant. Returns `column_name`, `n_rows`,
    `n_missing`, `verdict` and, for a constant column, its `constant_value` as a string.
    """
    stats_expr = array_of(
        f"""struct({literal(name)} AS column_name, count({quoted(name)}) AS n_present,
            min({quoted(name)}) = max({quoted(name)}) AS one_value, string(min({quoted(name)})) AS least)"""
        for name in df.columns
        if name not in by
    )
    column_stats = summarize(
        nan_to_null(df), by, n_rows="count(*)", facts=stats_expr
    ).selectExpr("*", "inline(facts)")
    audit = with_sql_columns(
        with_sql_columns(column_stats, n_missing="n_rows - n_present"),
        verdict=verdict(identifiers),
    )
    audit = with_sql_columns(
        audit, constant_value="IF(verdict = 'constant', least, NULL)"
    )
    return audit.select(
        *by, "column_name", "n_rows", "n_missing", "verdict", "constant_value"
    )


def drop_uninformative_columns(
    df: DataFrame, audit: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop the columns that a whole-table audit does not mark as 'kept', except those in `keep`."""
    flagged = audit.filter("verdict != 'kept'").select("column_name").collect()
    return df.drop(*(name for (name,) in flagged if name not in keep))


def fill_from_lookup(
    df: DataFrame, fill_values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Fill missing values from a lookup with one row per group. Its non-key columns name those to fill, as doubles."""
    aliases = {
        name: f"_fill_{i}"
        for i, name in enumerate(fill_values.columns)
        if name not in by
    }
    joined = Lookup(fill_values.withColumnsRenamed(aliases), by).join(df, "left")
    filled = with_sql_columns(
        joined,
        **{
            name: f"coalesce({number(name)}, {alias})"
            for name, alias in aliases.items()
        },
    )
    return filled.selectExpr(*map(quoted, df.columns))


def fill_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with the exact median of the row's group.

    Rows with a null in `by` belong to no group and are not imputed, nor are groups whose values are all missing.
    """
    if not columns:
        return df
    keyed_df = df.dropna(subset=list(by)) if by else df
    return fill_from_lookup(df, exact_medians(keyed_df, columns, by), by)


def fill_by_label(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Impute each dataset with per-label medians, or with its overall medians if none of its rows has a label."""
    label_flags = Lookup(summarize(df, by, _labelled=f"count({quoted(label)}) > 0"), by)
    keyed_df = with_sql_columns(
        label_flags.join(df), _pool=f"IF(_labelled, string({quoted(label)}), '')"
    )
    return fill_medians(keyed_df, columns, [*by, "_pool"]).selectExpr(
        *map(quoted, df.columns)
    )


def clean(
    df: DataFrame,
    label: str = LABEL,
    identifiers: Sequence[str] = IDENTIFIERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop uninformative columns, then median-impute numeric ones: per label if it is retained, else globally."""
    pruned = drop_uninformative_columns(
        df, audit_columns(df, identifiers=identifiers), keep
    )
    by = [label] if label in pruned.columns else []
    return fill_medians(pruned, get_numeric_columns(pruned, exclude=[label, *keep]), by)


def clean_with_report(
    df: DataFrame, keep: Sequence[str] = (), zone_column: str = LABEL
) -> tuple[DataFrame, DataFrame]:
    """Clean as in `clean`, returning checkpointed rows and a column report. Columns in `keep` are skipped by both.

    The report has a 1-based `column_no`, `column_name`, `data_type`, `verdict`, `missing_before` and `missing_after`,
    which is null for a dropped column. If the label is retained, imputation is grouped by `zone_column`.
    """
    audit = checkpoint(audit_columns(df.drop(*keep)))
    pruned = drop_uninformative_columns(df, audit)
    by = [zone_column] if LABEL in pruned.columns else []
    cleaned = checkpoint(
        fill_medians(pruned, get_numeric_columns(pruned, exclude=[LABEL, *keep]), by)
    )
    stats_expr = array_of(
        f"""struct({position} AS column_no, {literal(name)} AS column_name, {literal(dtype)} AS data_type,
            {f"count_if({quoted(name)} IS NULL)" if name in cleaned.columns else "bigint(NULL)"} AS missing_after)"""
        for position, (name, dtype) in enumerate(df.drop(*keep).dtypes, start=1)
    )
    column_stats = summarize(
        cleaned, [], n_rows="count(*)", layout=stats_expr
    ).selectExpr("inline(layout)")
    report = column_stats.join(audit, "column_name").withColumnRenamed(
        "n_missing", "missing_before"
    )
    return cleaned, report.select(
        "column_no",
        "column_name",
        "data_type",
        "verdict",
        "missing_before",
        "missing_after",
    )
