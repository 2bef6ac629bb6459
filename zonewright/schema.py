"""Column names and labels for land-use tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

CITY_KEYS = ("city_id",)
UPLOAD_KEYS = ("upload_id",)
COORDINATES = ("latitude", "longitude")
LABEL = "zone_type"
IDENTIFIERS = ("area_id", "survey_code")

# Sort keys for an area's surveys or reviews. The record with the highest key is the latest.
SURVEY_RECENCY_COLUMNS = ("surveyed_at", "survey_id")
REVIEW_RECENCY_COLUMNS = ("reviewed_at", "review_id")

MAIN_ZONES = ("Residential", "Commercial", "Industrial")
NOISE = -1
UNCLASSIFIED = "Unclassified"
RESULT_COLUMNS = ("dbscan_cluster", "zone_dbscan", "zone_knn")

# Stored decimal places for each measure, in table column order.
MEASURE_DECIMALS = {
    "population": 0,
    "household_count": 0,
    "avg_household_size": 2,
    "building_density_per_sqkm": 1,
    "avg_building_height_floors": 1,
    "road_density_km_per_sqkm": 2,
    "land_price_per_sqft": 1,
    "literacy_rate": 3,
    "avg_monthly_income": 1,
    "num_shops": 0,
    "num_factories": 0,
    "num_schools": 0,
    "num_hospitals": 0,
    "green_space_pct": 2,
    "pollution_index": 2,
    "traffic_density_index": 2,
    "water_supply_pct": 2,
    "electricity_access_pct": 2,
    "public_transport_access": 2,
}
MEASURES = tuple(MEASURE_DECIMALS)
NUMERIC_COLUMNS = (*COORDINATES, *MEASURES)

# Inclusive upper bounds for rates, percentages and scores. All measures must be non-negative.
MEASURE_UPPER_BOUNDS = {
    "literacy_rate": 1,
    "green_space_pct": 100,
    "pollution_index": 100,
    "traffic_density_index": 100,
    "water_supply_pct": 100,
    "electricity_access_pct": 100,
    "public_transport_access": 100,
}

# Features used to compute k-NN distances. The coordinates come first.
MODEL_FEATURES = (
    *COORDINATES,
    "population",
    "building_density_per_sqkm",
    "avg_building_height_floors",
    "road_density_km_per_sqkm",
    "land_price_per_sqft",
    "literacy_rate",
    "avg_monthly_income",
    "num_shops",
    "num_factories",
    "green_space_pct",
    "pollution_index",
    "traffic_density_index",
    "public_transport_access",
)

# Measures that are often missing from field surveys.
MASKED_COLUMNS = (
    "land_price_per_sqft",
    "literacy_rate",
    "avg_monthly_income",
    "num_hospitals",
    "green_space_pct",
    "pollution_index",
    "water_supply_pct",
    "public_transport_access",
)

# The columns shown in box plots, pair plots, zone profiles and example listings.
BOX_PLOT_MEASURES = (
    "population",
    "land_price_per_sqft",
    "pollution_index",
    "num_factories",
    "num_shops",
    "green_space_pct",
    "building_density_per_sqkm",
    "literacy_rate",
)
PAIR_PLOT_MEASURES = (
    "land_price_per_sqft",
    "num_factories",
    "num_shops",
    "pollution_index",
)
INDICATORS = (
    "literacy_rate",
    "green_space_pct",
    "public_transport_access",
    "water_supply_pct",
    "electricity_access_pct",
)
SAMPLE_COLUMNS = (
    "area_name",
    *COORDINATES,
    "population",
    "land_price_per_sqft",
    "num_factories",
    "num_shops",
    "pollution_index",
)


def require_columns(df: DataFrame, required: Iterable[str], operation: str) -> None:
    """Raise a ValueError listing any `required` columns missing from the DataFrame."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(
            f"{operation} needs the column(s) {', '.join(missing)}, which the input lacks"
        )
