"""Exact quantiles for groups of any size.

Spark's `percentile` collects a group's values in a single task, so only small groups are sorted that way.
For large groups, a histogram locates the bin containing each target rank, and that bin is repeatedly refined
until it holds one distinct value. Only bin counts are shuffled. Values with a few decimal places need two
passes, and arbitrary doubles need at most five.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zonewright.functions.expressions import (
    array_of,
    with_sql_columns,
    literal,
    melt,
    number,
    quoted,
    summarize,
)
from zonewright.operators.skew import Lookup, find_large_groups

# Maximum group size to sort in a single task.
MAX_SORT_ROWS = 50_000
COARSE_BINS_PER_LOG_UNIT = 32
FINE_BINS = 1 << 16
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def exact_quantiles(
    df: DataFrame,
    probs_by_column: Mapping[str, Sequence[float]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles, ignoring missing values.

    Args:
        df: The input rows. Values in the requested columns must be finite.
        probs_by_column: The quantile probabilities to compute for each column.
        by: The grouping columns.

    Returns:
        At most one row per group, with an array of quantiles in each requested column. The quantiles of a
        column without values are null.
    """
    if not by:
        return _quantiles_by_histogram(df, probs_by_column, by)
    large_groups = find_large_groups(df, by, MAX_SORT_ROWS)
    small_group_results = _quantiles_by_sorting(
        large_groups.join(df, "anti"), probs_by_column, by
    )
    return (
        small_group_results.unionByName(
            _quantiles_by_histogram(large_groups.join(df, "semi"), probs_by_column, by)
        )
        if large_groups.rows
        else small_group_results
    )


def exact_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's median per group, averaging the two middle values when the count is even."""
    quantiles = exact_quantiles(df, dict.fromkeys(columns, (0.5,)), by)
    return with_sql_columns(
        quantiles, **{name: f"{quoted(name)}[0]" for name in columns}
    )


def approx_quantiles_sql(value_sql: str, probabilities: Sequence[float]) -> str:
    """Build a single-pass, low-memory SQL aggregate for approximate quantiles."""
    return f"percentile_approx({value_sql}, {array_of(f'{p}D' for p in probabilities)}, {SKETCH_ACCURACY})"


def _interpolate_sql(lower: str, upper: str, position: str) -> str:
    fraction = f"({position} - floor({position}))"
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def _quantiles_by_sorting(
    df: DataFrame, probs_by_column: Mapping[str, Sequence[float]], by: Sequence[str]
) -> DataFrame:
    """Compute quantiles by indexing into each group's sorted values, which is about twice as fast as `percentile`."""

    def build_quantile_sql(values: str, probability: float) -> str:
        position = f"({probability}D * (size({values}) - 1))"
        return _interpolate_sql(
            f"get({values}, int({position}))",
            f"get({values}, int(ceil({position})))",
            position,
        )

    sorted_values = summarize(
        df,
        by,
        **{
            name: f"sort_array(collect_list({number(name)}))"
            for name in probs_by_column
        },
    )
    return with_sql_columns(
        sorted_values,
        **{
            name: array_of(build_quantile_sql(quoted(name), p) for p in probs)
            for name, probs in probs_by_column.items()
        },
    )


def _quantiles_by_histogram(
    df: DataFrame, probs_by_column: Mapping[str, Sequence[float]], by: Sequence[str]
) -> DataFrame:
    series_keys = [*by, "column_name"]
    values = melt(df, list(probs_by_column), by).filter("value IS NOT NULL")
    target_bins = _find_coarse_bins(values, probs_by_column, series_keys)
    while (
        lookup := Lookup(target_bins, series_keys, n_open="count_if(low < high)")
    ).figures["n_open"]:
        candidates = lookup.join(values).filter(
            "low < high AND value >= low AND value <= high"
        )
        binned = with_sql_columns(
            candidates, bin=f"floor((value - low) / (high - low) * {FINE_BINS})"
        )
        bins = _build_histogram(
            binned, [*series_keys, "quantile_no", "position", "rank"], ["bin"]
        )
        target_bins = lookup.table.filter("low = high").unionByName(
            _find_bin_for_rank(bins, series_keys)
        )

    bounds = summarize(
        lookup.table,
        [*series_keys, "quantile_no", "position"],
        lower="min(low)",
        upper="max(low)",
    )
    aggregations = {
        name: array_of(
            f"max(quantile) FILTER (WHERE column_name = {literal(name)} AND quantile_no = {i})"
            for i in range(len(probabilities))
        )
        for name, probabilities in probs_by_column.items()
    }
    return summarize(
        with_sql_columns(
            bounds, quantile=_interpolate_sql("lower", "upper", "position")
        ),
        by,
        **aggregations,
    )


def _find_coarse_bins(
    values: DataFrame,
    probs_by_column: Mapping[str, Sequence[float]],
    series_keys: list[str],
) -> DataFrame:
    """Find the log-scale bins that contain the floor and ceiling ranks of each quantile position."""
    binned = with_sql_columns(
        values,
        sign="signum(value)",
        bin=f"floor(ln(abs(value)) * {COARSE_BINS_PER_LOG_UNIT})",
    )
    bins = _build_histogram(
        with_sql_columns(binned, below="0L"), series_keys, ["sign", "bin"]
    )
    bins = bins.withColumn("total", F.sum("n").over(Window.partitionBy(*series_keys)))
    map_entries = ", ".join(
        f"{literal(name)}, {array_of(f'{p}D' for p in probs)}"
        for name, probs in probs_by_column.items()
    )
    bins = bins.selectExpr(
        "*",
        f"posexplode(map({map_entries})[column_name]) AS (quantile_no, probability)",
    )
    bins = with_sql_columns(bins, position="probability * (total - 1)")
    return _find_bin_for_rank(
        with_sql_columns(
            bins, rank="explode(sequence(floor(position), ceil(position)))"
        ),
        series_keys,
    )


def _build_histogram(
    binned: DataFrame, keys: list[str], bin_columns: list[str]
) -> DataFrame:
    """Return each bin's count (`n`), min (`low`), max (`high`) and the number of smaller values in its series (`below`)."""
    bins = summarize(
        binned,
        [*keys, "below", *bin_columns],
        n="count(*)",
        low="min(value)",
        high="max(value)",
    )
    cumulative_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("low"))
    return bins.withColumn("below", cumulative_count + expr("below - n"))


def _find_bin_for_rank(bins: DataFrame, series_keys: list[str]) -> DataFrame:
    matching_bins = bins.filter("below <= rank AND rank < below + n")
    return matching_bins.select(
        *series_keys, "quantile_no", "position", "rank", "below", "low", "high"
    )
