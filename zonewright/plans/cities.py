"""Zone classification jobs and result views for all cities, treating each city as a separate dataset."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonewright.operators import views
from zonewright.operators.charts import map_layers
from zonewright.operators.classification import vote_tallies
from zonewright.operators.cleaning import (
    audit_columns,
    drop_uninformative_columns,
    fill_medians,
    get_numeric_columns,
)
from zonewright.operators.zoning import ZoneModel
from zonewright.plans.preparation import AREA_KEYS, CLEANED_COLUMNS, fill_zone_medians
from zonewright.schema import (
    CITY_KEYS,
    COORDINATES,
    LABEL,
    MEASURES,
    MODEL_FEATURES,
    RESULT_COLUMNS,
)
from zonewright.scratch import checkpoint, resolve_output_dir
from zonewright.session import run_concurrently
from zonewright.settings import DEFAULT_SETTINGS, ZoneSettings
from zonewright.sources.csv_files import write_csv
from zonewright.sources.tables import read_table, write_table

VIEW_DECIMALS = 3

log = logging.getLogger(__name__)


def fit_city_models(
    areas: DataFrame, settings: ZoneSettings = DEFAULT_SETTINGS
) -> ZoneModel:
    """Impute missing feature values with zone medians and fit one model per city."""
    return ZoneModel(
        fill_zone_medians(areas, MODEL_FEATURES), "area_id", CITY_KEYS, settings
    )


def _join_results(areas: DataFrame, classified_df: DataFrame) -> DataFrame:
    return areas.join(classified_df.select("area_id", *RESULT_COLUMNS), "area_id")


def _load_and_classify_areas(
    spark: SparkSession, data_dir: str, settings: ZoneSettings
) -> DataFrame:
    cleaned_df = fill_zone_medians(read_table(spark, data_dir, "areas")).select(
        *CLEANED_COLUMNS
    )
    return _join_results(
        cleaned_df, ZoneModel(cleaned_df, "area_id", CITY_KEYS, settings).classified()
    )


def _report_cities_without_voters(model: ZoneModel, output_root: str) -> None:
    path = f"{output_root}/cities_without_voters"
    if n_cities := write_table(model.without_voters(), path).count():
        log.warning(
            "%d cities have too few clustered areas to vote and get no zone_knn; see %s",
            n_cities,
            path,
        )


def classify_city_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ZoneSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster each city's areas with DBSCAN, label the clusters, and classify noise points with k-NN.

    Writes `classified_areas` (the cleaned columns plus the three result columns) and `cities_without_voters`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    areas = read_table(spark, data_dir, "areas")
    cleaned_df, audit_df = run_concurrently(
        spark,
        lambda: fill_zone_medians(areas),
        lambda: checkpoint(audit_columns(areas)),
    )
    model = ZoneModel(cleaned_df, "area_id", CITY_KEYS, settings)
    classified_df = model.classified()
    output_df = _join_results(
        drop_uninformative_columns(cleaned_df, audit_df, keep=AREA_KEYS), classified_df
    )
    run_concurrently(
        spark,
        lambda: write_table(output_df, f"{output_root}/classified_areas"),
        lambda: _report_cities_without_voters(model, output_root),
    )
    return classified_df.select(*AREA_KEYS, LABEL, *RESULT_COLUMNS)


def discover_city_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ZoneSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Discover zones, named 'Zone_<number>', in unlabelled cities that have only a subset of the features.

    Missing values are imputed with the city median. Writes `discovered_areas` and `cities_without_voters`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    areas = read_table(spark, data_dir, "unlabelled_areas")
    cleaned_df = fill_medians(areas, get_numeric_columns(areas, MEASURES), CITY_KEYS)
    model = ZoneModel(cleaned_df, "area_id", CITY_KEYS, settings)
    output_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            _join_results(cleaned_df, model.classified()),
            f"{output_root}/discovered_areas",
        ),
        lambda: _report_cities_without_voters(model, output_root),
    )
    return output_df.select(*AREA_KEYS, *RESULT_COLUMNS)


def export_classified_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zones: Sequence[str] = ("Commercial", "Industrial"),
    settings: ZoneSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the areas whose predicted zone is in `zones`, and return them rounded for display.

    Writes the CSV directory `exported_zones` with unrounded values and all three result columns.
    """
    export_df = checkpoint(
        views.filter_zones(_load_and_classify_areas(spark, data_dir, settings), zones)
    )
    write_csv(export_df, f"{resolve_output_dir(spark, output_dir)}/exported_zones")
    return views.rounded(export_df.drop("dbscan_cluster", "zone_dbscan"), VIEW_DECIMALS)


def zone_sample_areas(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the first ten areas of each predicted zone in each city, as examples."""
    return views.zone_samples(
        _load_and_classify_areas(spark, data_dir, settings), "area_id", CITY_KEYS
    )


def classified_map_layers(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build map layers for each city's recorded zones, clusters, cluster labels and predictions on a shared grid."""
    areas = read_table(spark, data_dir, "areas")
    locations_df = areas.select(*AREA_KEYS, *COORDINATES, LABEL)
    return map_layers(
        _join_results(locations_df, fit_city_models(areas, settings).classified()),
        CITY_KEYS,
    )


def boundary_area_votes(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the k-NN vote breakdown for each noise area, so that planners can review borderline predictions."""
    model = fit_city_models(read_table(spark, data_dir, "areas"), settings)
    votes_df = vote_tallies(
        model.with_voters(model.undecided.select(*CITY_KEYS, "id", "vector")),
        settings.k,
    )
    return votes_df.selectExpr(
        "id AS area_id",
        "voted AS voted_zone",
        *CITY_KEYS,
        "n_voters",
        "vote_share",
        "is_winner",
    )
