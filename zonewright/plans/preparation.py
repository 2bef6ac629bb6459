"""Jobs that audit, clean, scale and perturb the area tables."""

from pyspark.sql import DataFrame, SparkSession

from zonewright.functions.expressions import with_sql_columns, literal, melt, summarize
from zonewright.operators.cleaning import (
    audit_columns,
    drop_uninformative_columns,
    fill_by_label,
    fill_from_lookup,
    fill_medians,
    get_numeric_columns,
)
from zonewright.operators.quantiles import exact_medians, approx_quantiles_sql
from zonewright.operators.ranking import shuffle_rows
from zonewright.operators.scaling import Scaler
from zonewright.operators.skew import Lookup
from zonewright.operators.synthesis import (
    generate_areas,
    inject_missing_values,
    compute_site_centres,
    compute_zone_statistics,
)
from zonewright.schema import (
    CITY_KEYS,
    COORDINATES,
    MASKED_COLUMNS,
    LABEL,
    MEASURES,
    MODEL_FEATURES,
    NUMERIC_COLUMNS,
    require_columns,
)
from zonewright.scratch import checkpoint, resolve_output_dir
from zonewright.session import run_concurrently
from zonewright.sources.csv_files import write_csv
from zonewright.sources.tables import read_table, write_table

AREA_KEYS = ("area_id", "city_id")
CLEANED_COLUMNS = (*AREA_KEYS, "area_name", *NUMERIC_COLUMNS, LABEL)
FILL_METHODS = {"overall": (), "zone": (LABEL,), "city_zone": (*CITY_KEYS, LABEL)}


def fill_zone_medians(
    areas: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Impute missing values with zone medians computed across all cities, skipping measures not in the table."""
    require_columns(areas, [*AREA_KEYS, *COORDINATES, LABEL], "Cleaning areas")
    return fill_medians(
        areas, get_numeric_columns(areas, measures, exclude=COORDINATES), [LABEL]
    )


def clean_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop uninformative columns and impute missing values with exact zone medians.

    Writes `cleaned_areas` and `dropped_columns`. The returned schema is fixed, regardless of which columns were dropped.
    """
    output_path = resolve_output_dir(spark, output_dir)
    areas = read_table(spark, data_dir, "areas")
    cleaned, audit = run_concurrently(
        spark,
        lambda: fill_zone_medians(areas),
        lambda: checkpoint(audit_columns(areas)),
    )
    dropped_columns = audit.filter(
        f"verdict != 'kept' AND column_name NOT IN ({', '.join(map(literal, AREA_KEYS))})"
    )
    run_concurrently(
        spark,
        lambda: write_table(
            drop_uninformative_columns(cleaned, dropped_columns),
            f"{output_path}/cleaned_areas",
        ),
        lambda: write_table(dropped_columns, f"{output_path}/dropped_columns"),
    )
    return cleaned.select(*CLEANED_COLUMNS)


def audit_city_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the empty, constant and identifier columns in each city."""
    return audit_columns(
        read_table(spark, data_dir, "areas", spread=True), CITY_KEYS
    ).drop("constant_value")


def impute_global_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in unlabelled areas with global medians, as there is no zone to group by."""
    areas = read_table(spark, data_dir, "unlabelled_areas")
    measures = get_numeric_columns(areas, MEASURES)
    return fill_medians(areas.select(*AREA_KEYS, *measures), measures)


def impute_city_zone_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each city's zone medians, or with city-wide medians if the city has no labels."""
    return fill_by_label(
        read_table(spark, data_dir, "areas").select(*AREA_KEYS, LABEL, *MEASURES),
        MEASURES,
        CITY_KEYS,
    )


def approx_median_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values with approximate zone medians and return those medians.

    The medians are computed in one pass with a rank error of at most 0.1%. Writes `filled_areas`.
    """
    areas = read_table(spark, data_dir, "areas", spread=True)
    # Quantile sketches depend on merge order, so checkpoint the medians to give both uses the same values.
    medians = checkpoint(
        summarize(
            melt(areas.dropna(subset=[LABEL]), MEASURES, [LABEL]),
            [LABEL, "column_name"],
            n_present="count(value)",
            n_missing="count(*) - count(value)",
            fill_value=f"{approx_quantiles_sql('value', [0.5])}[0]",
        )
    )
    fill_values = (
        medians.groupBy(LABEL).pivot("column_name", list(MEASURES)).max("fill_value")
    )
    write_table(
        fill_from_lookup(areas, fill_values, [LABEL]),
        f"{resolve_output_dir(spark, output_dir)}/filled_areas",
    )
    return medians


def compare_fill_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the imputation error of global, zone and city-zone medians on known values.

    Uses two-fold cross-validation, split by even and odd area ids, so no value leaks into
    its own estimate.
    """
    areas = read_table(spark, data_dir, "areas").selectExpr(
        "area_id & 1 AS half", *CITY_KEYS, LABEL, *MASKED_COLUMNS
    )

    def build_median_lookup(method: str) -> Lookup:
        group_keys = ["half", *FILL_METHODS[method]]
        medians = with_sql_columns(
            exact_medians(areas.dropna(subset=group_keys), MASKED_COLUMNS, group_keys),
            half="1 - half",
        )
        return Lookup(
            medians.selectExpr(
                *group_keys, f"struct({', '.join(MASKED_COLUMNS)}) AS {method}"
            ),
            group_keys,
        )

    with_estimates = areas
    for lookup in run_concurrently(
        spark,
        *(lambda method=method: build_median_lookup(method) for method in FILL_METHODS),
    ):
        with_estimates = lookup.join(with_estimates, "left")
    metric_structs = ", ".join(
        f"""struct({literal(name)} AS column_name, {literal(method)} AS fill_method,
            count(nanvl({name}, NULL) - {method}.{name}) AS n_estimated,
            count(IF({method}.{name} IS NULL, nanvl({name}, NULL), NULL)) AS n_unfilled,
            avg(abs(nanvl({name}, NULL) - {method}.{name})) AS mean_abs_error)"""
        for name in MASKED_COLUMNS
        for method in FILL_METHODS
    )
    return summarize(with_estimates, [], results=f"array({metric_structs})").selectExpr(
        "inline(results)"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the model features over all areas, preserving missing values."""
    areas = read_table(spark, data_dir, "areas")
    return Scaler.fit(areas, MODEL_FEATURES).z_scores(areas, "area_id")


def mask_measures(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Deterministically null out 5 to 10% of each of `MASKED_COLUMNS`, to test downstream handling of missing values."""
    areas = read_table(spark, data_dir, "areas").select(*AREA_KEYS, *MASKED_COLUMNS)
    return inject_missing_values(areas, MASKED_COLUMNS, "area_id", seed=seed)


def shuffle_areas(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign all areas a reproducible random order, so that they are not grouped by zone or city."""
    return shuffle_rows(
        read_table(spark, data_dir, "areas").select(*AREA_KEYS),
        "area_id",
        seed,
        name="new_position",
    )


def synthesize_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate a synthetic record for every labelled area, so the data can be shared without real measurements.

    Each record lies in its source area's district, with measures typical of the zone and realistic missing values.
    Writes the CSV directory `synthetic_areas`.
    """
    areas = read_table(spark, data_dir, "areas", spread=True).dropna(subset=[LABEL])
    synthetic_areas = checkpoint(
        generate_areas(
            compute_site_centres(areas, CITY_KEYS), compute_zone_statistics(areas), seed
        )
    )
    synthetic_areas = inject_missing_values(
        synthetic_areas, MASKED_COLUMNS, "area_id", seed=seed
    ).drop("masked")
    write_csv(
        synthetic_areas, f"{resolve_output_dir(spark, output_dir)}/synthetic_areas"
    )
    return synthetic_areas
