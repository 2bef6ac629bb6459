"""Jobs that cluster areas into districts with DBSCAN, then profile, label and score the clusters."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from zonewright.functions.expressions import (
    array_of,
    with_sql_columns,
    literal,
    number,
    summarize,
)
from zonewright.operators import districts
from zonewright.operators.cleaning import get_numeric_columns
from zonewright.operators.dbscan import dbscan
from zonewright.operators.ranking import get_latest_rows
from zonewright.operators.scaling import Scaler, to_geo_points, to_scaled_points
from zonewright.operators.silhouette import silhouettes
from zonewright.operators.skew import Lookup
from zonewright.schema import (
    CITY_KEYS,
    COORDINATES,
    LABEL,
    MAIN_ZONES,
    MEASURES,
    REVIEW_RECENCY_COLUMNS,
    UNCLASSIFIED,
)
from zonewright.scratch import checkpoint
from zonewright.settings import (
    DEFAULT_SETTINGS,
    GEO_RADIUS_MICRODEGREES,
    MAX_SETTINGS,
    MIN_SETTINGS,
    ZoneSettings,
)
from zonewright.sources.tables import read_table

DISTRICT_KEYS = (*CITY_KEYS, "dbscan_cluster")
MEMBERSHIP_COLUMNS = ("id AS area_id", *DISTRICT_KEYS, "point_kind")
SILHOUETTE_COLUMNS = (*CITY_KEYS, "n_clusters", "n_clustered", "silhouette")


def _find_city_districts(
    spark: SparkSession, data_dir: str, settings: ZoneSettings, keep: Sequence[str] = ()
) -> DataFrame:
    return districts.find_districts(
        read_table(spark, data_dir, "areas"), "area_id", CITY_KEYS, settings, keep
    )


def cluster_city_areas(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster each city's areas into districts and mark every area as core, border or noise."""
    return _find_city_districts(spark, data_dir, settings).selectExpr(
        *MEMBERSHIP_COLUMNS
    )


def cluster_across_cities(
    spark: SparkSession,
    data_dir: str,
    radius: int = GEO_RADIUS_MICRODEGREES,
    settings: ZoneSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster areas into contiguous districts across city boundaries, using a single radius in microdegrees."""
    points = to_geo_points(read_table(spark, data_dir, "areas"), "area_id", CITY_KEYS)
    return dbscan(points, radius, settings.min_samples).selectExpr(*MEMBERSHIP_COLUMNS)


def cluster_summary(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the clusters and noise points in each city."""
    return districts.count_clusters(
        _find_city_districts(spark, data_dir, settings), CITY_KEYS
    )


def cluster_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster every city with each combination of the minimum, default and maximum `eps` and `min_samples`."""
    sweep_keys = [*CITY_KEYS, "eps", "min_samples"]
    param_grid = array_of(
        f"struct({eps_settings.eps}D AS eps, {min_samples_settings.min_samples} AS min_samples)"
        for eps_settings, min_samples_settings in product(
            (MIN_SETTINGS, DEFAULT_SETTINGS, MAX_SETTINGS), repeat=2
        )
    )
    points = checkpoint(
        to_scaled_points(
            read_table(spark, data_dir, "areas", spread=True),
            "area_id",
            COORDINATES,
            CITY_KEYS,
        )
    )
    clustered = dbscan(
        points.selectExpr("*", f"inline({param_grid})"),
        "eps",
        "min_samples",
        sweep_keys,
    )
    count_exprs = {
        f"n_{kind}": f"count_if(point_kind = '{kind}')"
        for kind in ("core", "border", "noise")
    }
    return summarize(
        clustered, sweep_keys, n_clusters="max(dbscan_cluster) + 1", **count_exprs
    )


def district_profiles(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each district's majority zone, purity, centroid, bounding box and population."""
    clustered = _find_city_districts(
        spark, data_dir, settings, [LABEL, *COORDINATES, "population"]
    )
    agg_exprs = {
        "centre_latitude": "avg(latitude)",
        "centre_longitude": "avg(longitude)",
        "south": "min(latitude)",
        "north": "max(latitude)",
        "west": "min(longitude)",
        "east": "max(longitude)",
        "total_population": "sum(population)",
    }
    cluster_labels = districts.label_clusters_by_majority(clustered, LABEL, CITY_KEYS)
    profiles = cluster_labels.join(
        summarize(districts.filter_clustered(clustered), DISTRICT_KEYS, **agg_exprs),
        list(DISTRICT_KEYS),
    )
    return profiles.select(
        *DISTRICT_KEYS, "n_areas", "zone_dbscan", "purity", *agg_exprs
    )


def name_clusters_by_reviews(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each district by majority vote of its areas' latest expert reviews, and join the label to every area."""
    reviews = read_table(spark, data_dir, "zone_reviews").filter(
        f"reviewed_zone != {literal(UNCLASSIFIED)}"
    )
    latest_reviews = get_latest_rows(
        reviews, ["area_id"], REVIEW_RECENCY_COLUMNS
    ).select("area_id", "reviewed_zone")
    clustered = cluster_city_areas(spark, data_dir, settings)
    cluster_labels = districts.label_clusters_by_majority(
        clustered.join(latest_reviews, "area_id", "left"), "reviewed_zone", CITY_KEYS
    )
    labelled = Lookup(cluster_labels, DISTRICT_KEYS).join(clustered)
    return labelled.selectExpr(
        "area_id", *DISTRICT_KEYS, "zone_dbscan AS zone_expert", "n_votes"
    )


def name_clusters_by_traits(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each district in unlabelled cities with the main zone whose feature centroid is nearest."""
    unlabelled = read_table(spark, data_dir, "unlabelled_areas")
    measures = get_numeric_columns(unlabelled, MEASURES)
    clustered = districts.find_districts(
        unlabelled, "area_id", CITY_KEYS, settings, measures
    )
    reference_areas = read_table(spark, data_dir, "areas")
    return districts.label_clusters_by_nearest_centroid(
        clustered, reference_areas, measures, LABEL, MAIN_ZONES, CITY_KEYS
    )


def place_surveys_in_clusters(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign new surveys to the clusters fitted on existing areas, without changing those clusters.

    The cluster is -1 if no core point is within `eps`, and null if coordinates are missing or the city is unknown.
    """
    areas = read_table(spark, data_dir, "areas")
    scaler = Scaler.fit(areas, COORDINATES, CITY_KEYS)
    points = checkpoint(scaler.vectors(areas, *CITY_KEYS, "area_id AS id"))
    clustered = dbscan(points, settings.eps, settings.min_samples, CITY_KEYS)

    survey_keys = ["survey_id", *CITY_KEYS]
    surveys = checkpoint(
        read_table(spark, data_dir, "survey_feed")
        .select(*survey_keys, *COORDINATES)
        .distinct()
    )
    valid_surveys = with_sql_columns(
        surveys, **{name: number(name) for name in COORDINATES}
    ).dropna()
    assignments = districts.assign_to_clusters(
        scaler.vectors(valid_surveys, *survey_keys), clustered, settings.eps, CITY_KEYS
    )
    return surveys.select(*survey_keys).join(assignments, survey_keys, "left")


def city_silhouettes(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact silhouette score of each city's districts."""
    return silhouettes(
        _find_city_districts(spark, data_dir, settings), CITY_KEYS
    ).select(*SILHOUETTE_COLUMNS)


def approx_city_silhouettes(
    spark: SparkSession, data_dir: str, settings: ZoneSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate each city's silhouette score from cluster summaries, which is much cheaper than the exact score."""
    return silhouettes(
        _find_city_districts(spark, data_dir, settings), CITY_KEYS, exact=False
    ).select(*SILHOUETTE_COLUMNS)
