"""Summary statistics for columns and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from zonewright.functions.expressions import (
    array_of,
    literal,
    melt,
    nan_to_null,
    quoted,
    summarize,
    append_null_row,
)
from zonewright.operators.quantiles import approx_quantiles_sql

# A HyperLogLog sketch with 2^15 registers estimates distinct counts with a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of non-missing values per group and `column_name`."""
    return summarize(
        melt(df if by else append_null_row(df), columns, by),
        [*by, "column_name"],
        n_values="count(value)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
    )


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact `n_values` and approximate `n_distinct` and quartiles per `column_name` in a single pass."""
    hll_sketch_sql = f"hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS}) FILTER (WHERE value IS NOT NULL)"
    stats = summarize(
        melt(append_null_row(df), columns),
        ["column_name"],
        n_values="count(value)",
        n_distinct=f"least(hll_sketch_estimate({hll_sketch_sql}), count(value))",
        q=approx_quantiles_sql("value", [0.25, 0.5, 0.75]),
    )
    return stats.selectExpr("*", "q[0] AS q1", "q[1] AS q2", "q[2] AS q3").drop("q")


def group_means(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return the row count (`n_areas`) and `mean_value` for each column (`indicator`) and non-null label."""
    values = melt(df.dropna(subset=[label]), columns, [label]).withColumnRenamed(
        "column_name", "indicator"
    )
    return summarize(
        values, ["indicator", label], n_areas="count(*)", mean_value="avg(value)"
    )


def value_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each non-null label's row count (`n_areas`), percentage of labelled rows (`pct`) and 1-based `size_rank`."""
    counts = summarize(df.dropna(subset=[label]), [*by, label], n_areas="count(*)")
    group_window = Window.partitionBy(*by)
    return counts.withColumns(
        {
            "pct": expr("100 * n_areas") / F.sum("n_areas").over(group_window),
            "size_rank": row_number().over(
                group_window.orderBy(desc("n_areas"), label)
            ),
        }
    )


def distinct_labels(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null labels with a 1-based `label_no` assigned in code point order."""
    labels = df.select(*by, label).dropna(subset=[label]).distinct()
    return labels.withColumn(
        "label_no", row_number().over(Window.partitionBy(*by).orderBy(label))
    )


def count_missing_values(
    df: DataFrame, imputable_columns: Sequence[str], label: str
) -> DataFrame:
    """Count missing values before and after median imputation by label.

    Returns `missing_before`, `missing_pct` and `missing_after` for each `column_name` with missing values.
    No median is computed: a value in `imputable_columns` stays missing only if its label is null or the
    column has no values for that label.
    """
    counts_sql = array_of(
        f"struct({literal(name)} AS column_name, {name in imputable_columns} AS fillable, count({quoted(name)}) AS n_present)"
        for name in df.columns
    )
    counts_by_label = summarize(
        nan_to_null(df), [label], n_rows="count(*)", counts=counts_sql
    )
    can_impute = f"fillable AND n_present > 0 AND {quoted(label)} IS NOT NULL"
    return summarize(
        counts_by_label.selectExpr("*", "inline(counts)"),
        ["column_name"],
        missing_before="sum(n_rows - n_present)",
        missing_pct="100 * sum(n_rows - n_present) / sum(n_rows)",
        missing_after=f"sum(IF({can_impute}, 0, n_rows - n_present))",
    ).filter("missing_before > 0")
