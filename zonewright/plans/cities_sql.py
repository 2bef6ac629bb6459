"""DuckDB reference queries for the city classification jobs."""

from zonewright.plans.common_sql import (
    CLASSIFICATION_CTES,
    FILLED_AREAS_CTE,
    expand_template,
    median_fill_sql,
    build_scaled_cte,
)
from zonewright.plans.preparation_sql import UNLABELLED_MEASURES
from zonewright.schema import (
    COORDINATES,
    MODEL_FEATURES,
    NUMERIC_COLUMNS,
    SAMPLE_COLUMNS,
)

CITY_MODEL_CTES = f"WITH RECURSIVE {FILLED_AREAS_CTE}, {build_scaled_cte('filled', MODEL_FEATURES)}, {CLASSIFICATION_CTES}"

CITY_ZONES = f"""{CITY_MODEL_CTES}
SELECT id AS area_id, g AS city_id, zone_type, dbscan_cluster, zone_dbscan, zone_knn FROM classified"""

_UNLABELLED_FEATURES = [
    name for name in MODEL_FEATURES if name in (*COORDINATES, *UNLABELLED_MEASURES)
]
DISCOVERED_ZONES = f"""WITH RECURSIVE
filled AS (
    SELECT *, NULL::VARCHAR AS zone_type FROM ({median_fill_sql("unlabelled_areas", UNLABELLED_MEASURES, "city_id")})),
{build_scaled_cte("filled", _UNLABELLED_FEATURES)}, {CLASSIFICATION_CTES}
SELECT id AS area_id, g AS city_id, dbscan_cluster, zone_dbscan, zone_knn FROM classified"""

EXPORT_VIEW = f"""{CITY_MODEL_CTES}
SELECT area_id, city_id, area_name, {expand_template("round_even($ * 1000, 0) / 1000 AS $", NUMERIC_COLUMNS)},
    filled.zone_type, zone_knn
FROM filled JOIN classified ON id = area_id WHERE zone_knn IN ('Commercial', 'Industrial')"""

ZONE_SAMPLES = f"""{CITY_MODEL_CTES}
SELECT city_id, zone_knn, (row_number() OVER (PARTITION BY city_id, zone_knn ORDER BY id))::INTEGER AS sample_no,
    area_id, {expand_template("$", SAMPLE_COLUMNS)}
FROM filled JOIN classified ON id = area_id WHERE zone_knn IS NOT NULL QUALIFY sample_no <= 10"""

MAP_LAYERS = f"""{CITY_MODEL_CTES}
SELECT *, count(*) AS n_areas FROM (
    SELECT city_id, unnest(['zone_type', 'dbscan_cluster', 'zone_dbscan', 'zone_knn']) AS layer,
        floor(latitude * 64)::BIGINT AS cell_y, floor(longitude * 64)::BIGINT AS cell_x,
        unnest([areas.zone_type, dbscan_cluster::VARCHAR, zone_dbscan, zone_knn]) AS layer_value
    FROM areas JOIN classified ON id = area_id)
WHERE layer_value IS NOT NULL GROUP BY ALL"""

BOUNDARY_VOTES = f"""{CITY_MODEL_CTES}
SELECT id AS area_id, label AS voted_zone, g AS city_id, n_voters, vote_share, wins AS is_winner
FROM votes WHERE k = 7"""
