"""Jobs that profile the areas and compute chart data."""

from pyspark.sql import DataFrame, SparkSession

from zonewright.functions.expressions import literal, melt
from zonewright.operators import charts, profiling
from zonewright.operators.cleaning import audit_columns
from zonewright.operators.correlation import correlation_matrix
from zonewright.plans.preparation import fill_zone_medians
from zonewright.schema import (
    BOX_PLOT_MEASURES,
    CITY_KEYS,
    INDICATORS,
    LABEL,
    MEASURES,
    NUMERIC_COLUMNS,
    PAIR_PLOT_MEASURES,
)
from zonewright.sources.tables import read_table


def profile_area_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's position, data type and missing value count, and whether it should be kept."""
    areas = read_table(spark, data_dir, "areas")
    schema_entries = ", ".join(
        f"{literal(name)}, struct({position} AS column_no, {literal(dtype)} AS data_type)"
        for position, (name, dtype) in enumerate(areas.dtypes, start=1)
    )
    audit = audit_columns(areas).selectExpr(
        "*", f"map({schema_entries})[column_name] AS layout"
    )
    return audit.select(
        "layout.column_no",
        "column_name",
        "layout.data_type",
        "n_rows",
        "n_missing",
        "verdict",
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values before and after zone median imputation."""
    return profiling.count_missing_values(
        read_table(spark, data_dir, "areas"), MEASURES, LABEL
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and quartiles of every numeric column in one pass."""
    return profiling.sketch_columns(
        read_table(spark, data_dir, "areas", spread=True), NUMERIC_COLUMNS
    )


def describe_city_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column, per city."""
    return profiling.describe(
        read_table(spark, data_dir, "areas"), NUMERIC_COLUMNS, CITY_KEYS
    )


def zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area count, percentage and rank of each recorded zone."""
    return profiling.value_counts(read_table(spark, data_dir, "areas"), LABEL)


def city_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct zone labels in each city."""
    return profiling.distinct_labels(
        read_table(spark, data_dir, "areas"), LABEL, CITY_KEYS
    )


def zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each zone's infrastructure and social indicators after median imputation."""
    cleaned = fill_zone_medians(read_table(spark, data_dir, "areas"), INDICATORS)
    return profiling.group_means(cleaned, INDICATORS, LABEL)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure with 25 equal-width bins."""
    return charts.histograms(melt(read_table(spark, data_dir, "areas"), MEASURES))


def zone_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of the box plot measures per zone."""
    return charts.box_stats(read_table(spark, data_dir, "areas"), BOX_PLOT_MEASURES)


def zone_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the areas that are outliers within their zone on any box plot measure."""
    return charts.outliers(
        read_table(spark, data_dir, "areas"), BOX_PLOT_MEASURES, "area_id"
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures, using the areas where both values are present."""
    return correlation_matrix(read_table(spark, data_dir, "areas"), MEASURES)


def zone_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate per zone for each of the four pair plot measures."""
    return charts.density_curves(
        read_table(spark, data_dir, "areas"), PAIR_PLOT_MEASURES
    )


def pair_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram per zone for each pair of the four pair plot measures."""
    return charts.pair_grids(read_table(spark, data_dir, "areas"), PAIR_PLOT_MEASURES)


def zone_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas of each recorded zone per map grid cell."""
    return charts.zone_map(read_table(spark, data_dir, "areas"))
