"""Reproducible synthetic areas and missing values, for testing jobs and sharing data without real measurements."""

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from zonewright.functions.draws import random_bits, standard_normal, uniform
from zonewright.functions.expressions import (
    array_of,
    with_sql_columns,
    literal,
    nan_to_null,
    number,
    quoted,
    summarize,
)
from zonewright.functions.scalar import (
    area_code,
    clip,
    round_half_even,
    truncated_ratio,
)
from zonewright.operators.quantiles import exact_quantiles
from zonewright.operators.skew import Lookup
from zonewright.schema import (
    COORDINATES,
    LABEL,
    MEASURE_DECIMALS,
    MEASURES,
    NUMERIC_COLUMNS,
)

# Household count is derived from population and household size rather than sampled.
SAMPLED_MEASURES = tuple(name for name in MEASURES if name != "household_count")
DISTRICT_SPREAD_DEGREES = 0.015
COORDINATE_DECIMALS = 6
# Grid cell size. A zone's areas in the same cell share a centroid, so an elongated district gets several.
SITE_DEGREES = 2 * DISTRICT_SPREAD_DEGREES


def compute_zone_statistics(areas: DataFrame) -> DataFrame:
    """Compute a struct of `mean`, `std`, `low` and `high` for each sampled measure, per zone."""
    aggregates = {
        name: "struct(avg({0}) AS mean, stddev_pop({0}) AS std, min({0}) AS low, max({0}) AS high)".format(
            number(name)
        )
        for name in SAMPLED_MEASURES
    }
    return summarize(areas.dropna(subset=[LABEL]), [LABEL], **aggregates)


def compute_site_centres(areas: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each labelled area's `area_id`, `by`, zone and the centroid of that zone's areas in its grid cell.

    Coordinates of (0, 0) indicate a failed GPS fix. Such areas fall back to the centroid with the most areas in
    their zone, or else in their dataset.
    """
    cell_keys = [*by, LABEL, "square"]
    areas = areas.dropna(subset=[LABEL]).selectExpr(
        "area_id",
        *by,
        LABEL,
        *COORDINATES,
        f"""IF(latitude = 0 AND longitude = 0, array(),
            {array_of(f"floor({name} / {SITE_DEGREES}D)" for name in COORDINATES)}) AS square""",
    )
    centroid_sql = (
        f"struct({', '.join(f'avg({name}) AS {name}' for name in COORDINATES)})"
    )
    centroids = Lookup(
        summarize(areas, cell_keys, centre=centroid_sql, n_areas="count(*)"), cell_keys
    )
    sites = centroids.join(areas.drop(*COORDINATES))
    for name, keys in (("zone_centre", [*by, LABEL]), ("main_centre", by)):
        fallback_agg = {name: "max_by(centre, struct(n_areas, centre))"}
        sites = Lookup(
            summarize(centroids.table.filter("size(square) > 0"), keys, **fallback_agg),
            keys,
        ).join(sites, "left")
    sites = with_sql_columns(
        sites,
        centre="IF(size(square) > 0, centre, coalesce(zone_centre, main_centre, centre))",
    )
    return sites.select("area_id", *by, LABEL, "centre.*")


def generate_areas(
    sites: DataFrame, zone_stats: DataFrame, seed: int = 42
) -> DataFrame:
    """Generate one raw area per site, sampling measures from clipped normal distributions given by `zone_stats`.

    Args:
        sites: `area_id`, `zone_type`, and the `latitude` and `longitude` of the centroid to sample around.
            Additional columns are passed through.
        zone_stats: Per-zone statistics, from `compute_zone_statistics` or specified manually.
        seed: Random seed. The same seed and IDs produce the same areas.
    """

    def standard_normal_sql(name: str) -> str:
        return standard_normal(seed, name, "area_id")

    sampled_columns = {
        name: expr(f"{name} + {DISTRICT_SPREAD_DEGREES}D * {standard_normal_sql(name)}")
        for name in COORDINATES
    }
    for name in SAMPLED_MEASURES:
        value = expr(f"{name}.mean + {name}.std * {standard_normal_sql(name)}")
        sampled_columns[name] = clip(value, col(f"{name}.low"), col(f"{name}.high"))

    output_columns = {
        name: round_half_even(col(name), COORDINATE_DECIMALS) for name in COORDINATES
    }
    for name in SAMPLED_MEASURES:
        decimals = MEASURE_DECIMALS[name]
        output_columns[name] = (
            round_half_even(col(name), decimals)
            if decimals
            else col(name).cast("bigint")
        )
    output_columns["household_count"] = truncated_ratio(
        col("population"), col("avg_household_size")
    )
    output_columns["area_name"] = area_code(col(LABEL), col("area_id"))

    areas = (
        Lookup(zone_stats, [LABEL])
        .join(sites)
        .withColumns(sampled_columns)
        .withColumns(output_columns)
    )
    return areas.selectExpr(
        *(quoted(name) for name in sites.columns if name not in (*COORDINATES, LABEL)),
        "area_name",
        *NUMERIC_COLUMNS,
        LABEL,
        f"concat('SC-', 10000 + pmod({random_bits(seed, 'form', 'area_id')}, 89999)) AS survey_code",
        "'synthetic' AS data_source",
        "string(NULL) AS remarks",
    )


def inject_missing_values(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    low: float = 0.05,
    high: float = 0.10,
    seed: int = 7,
) -> DataFrame:
    """Set a random fraction of each column to null, between `low` and `high` and rounded down to whole rows.

    Each row gets a random number per column, and is masked where that number is below the column's quantile
    threshold. Adds `masked`, a comma-separated list of the columns masked in the row.
    """
    if not 0 <= low <= high < 1:
        raise ValueError(
            f"shares must satisfy 0 <= low <= high < 1, not {low} and {high}"
        )
    n_rows = df.count()
    rng = random.Random(seed)
    random_exprs = {
        name: uniform(seed, f"gap {name}", quoted(id_column)) for name in columns
    }
    # Place each threshold halfway between the random numbers of the last masked row and the first unmasked row.
    quantiles = {
        f"_cut_{i}": [
            max(math.floor(n_rows * rng.uniform(low, high)) - 0.5, 0)
            / max(n_rows - 1, 1)
        ]
        for i in range(len(columns))
    }
    thresholds = Lookup(
        exact_quantiles(
            with_sql_columns(df, **dict(zip(quantiles, random_exprs.values()))),
            quantiles,
        ),
        [],
    )
    mask_conditions = {
        name: f"{random_exprs[name]} < {threshold_column}[0]"
        for name, threshold_column in zip(columns, quantiles)
    }
    masked_names_sql = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in mask_conditions.items()
    )
    masked_values = {
        name: f"IF({condition}, NULL, {quoted(name)})"
        for name, condition in mask_conditions.items()
    }
    return with_sql_columns(
        thresholds.join(nan_to_null(df)),
        **masked_values,
        masked=f"concat_ws(',', {masked_names_sql})",
    ).drop(*quantiles)
