"""DuckDB reference queries for the preparation jobs."""

from zonewright.plans.common_sql import (
    FILLED_AREAS_CTE,
    NAN_TO_NULL_TEMPLATE,
    expand_template,
    median_fill_sql,
    median_sql,
    unpivot_sql,
)
from zonewright.schema import MASKED_COLUMNS, MEASURES, MODEL_FEATURES, NUMERIC_COLUMNS

UNLABELLED_MEASURES = (
    "population",
    "building_density_per_sqkm",
    "road_density_km_per_sqkm",
    "land_price_per_sqft",
    "num_shops",
    "num_factories",
    "num_hospitals",
    "green_space_pct",
    "pollution_index",
    "traffic_density_index",
)
_TEXT_COLUMNS = (
    "area_id",
    "area_name",
    "zone_type",
    "survey_code",
    "data_source",
    "remarks",
)
_UNPIVOT_TEMPLATE = "SELECT city_id, zone_type AS zone, '$' AS column_name, ({})::VARCHAR AS value FROM areas"

# Unpivot every column except city_id, casting the values to strings.
UNPIVOTED_AREAS = f"""({expand_template(_UNPIVOT_TEMPLATE.format(f"{NAN_TO_NULL_TEMPLATE} + 0"), NUMERIC_COLUMNS, " UNION ALL ")}
    UNION ALL {expand_template(_UNPIVOT_TEMPLATE.format("$"), _TEXT_COLUMNS, " UNION ALL ")})"""

CLEANED_AREAS = f"""WITH {FILLED_AREAS_CTE}
SELECT area_id, city_id, area_name, {expand_template("$", NUMERIC_COLUMNS)}, zone_type FROM filled"""

CITY_COLUMN_AUDIT = f"""
SELECT city_id, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    CASE WHEN count(value) = 0 THEN 'empty'
         WHEN n_missing = 0 AND count(DISTINCT value) = 1 THEN 'constant'
         WHEN column_name IN ('area_id', 'survey_code') THEN 'id' ELSE 'kept' END AS verdict
FROM {UNPIVOTED_AREAS} GROUP BY city_id, column_name"""

GLOBAL_MEDIAN_FILL = f"""SELECT area_id, city_id, {expand_template("$", UNLABELLED_MEASURES)}
FROM ({median_fill_sql("unlabelled_areas", UNLABELLED_MEASURES, "true")})"""

_HAS_FILL_GROUP = (
    "zone_type IS NOT NULL OR count(zone_type) OVER (PARTITION BY city_id) = 0"
)
CITY_ZONE_MEDIAN_FILL = f"""SELECT area_id, city_id, zone_type, {expand_template("$", MEASURES)}
FROM ({median_fill_sql("areas", MEASURES, "city_id, zone_type", _HAS_FILL_GROUP)})"""

FILL_METHOD_ERRORS = f"""WITH
cells AS MATERIALIZED (
    SELECT column_name, value, abs(area_id % 2) AS half, unnest(['overall', 'zone', 'city_zone']) AS fill_method,
        unnest(['', zone_type, city_id || ' ' || zone_type]) AS pool
    FROM {unpivot_sql("areas", MASKED_COLUMNS)}),
estimates AS (
    SELECT column_name, fill_method, pool, 1 - half AS half, {median_sql("value")} AS estimate
    FROM cells GROUP BY 1, 2, 3, 4)
SELECT column_name, fill_method, count(value - estimate) AS n_estimated,
    count(value) - count(value - estimate) AS n_unfilled, avg(abs(value - estimate)) AS mean_abs_error
FROM cells LEFT JOIN estimates USING (column_name, fill_method, pool, half) GROUP BY ALL"""

_Z_SCORE_TEMPLATE = f"""CASE WHEN min({NAN_TO_NULL_TEMPLATE}) OVER () = max({NAN_TO_NULL_TEMPLATE}) OVER () THEN 0 * {NAN_TO_NULL_TEMPLATE}
    ELSE ({NAN_TO_NULL_TEMPLATE} - avg({NAN_TO_NULL_TEMPLATE}) OVER ()) / stddev_pop({NAN_TO_NULL_TEMPLATE}) OVER () END AS z_$"""
Z_SCORES = (
    f"SELECT area_id, {expand_template(_Z_SCORE_TEMPLATE, MODEL_FEATURES)} FROM areas"
)
