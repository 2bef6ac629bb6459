"""DuckDB reference queries for the proximity jobs."""

from zonewright.plans.common_sql import (
    FILLED_AREAS_CTE,
    ranked_neighbours_sql,
    build_scaled_cte,
)
from zonewright.schema import COORDINATES, MODEL_FEATURES

_GEO_PAIR_CTES = """
ground AS MATERIALIZED (
    SELECT area_id, city_id, zone_type, round(latitude * 1e6) AS y, round(longitude * 1e6) AS x FROM areas),
pairs AS (
    SELECT a, b, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance
    FROM ground a JOIN ground b ON b.x BETWEEN a.x - 2500 AND a.x + 2500
    WHERE distance <= 2500 AND a.area_id != b.area_id)"""

RADIUS_PAIRS = f"""WITH {_GEO_PAIR_CTES}
SELECT a.area_id AS area_a, b.area_id AS area_b, distance, a.city_id = b.city_id AS same_city
FROM pairs WHERE a.area_id < b.area_id"""

OUTNUMBERED_AREAS = f"""WITH {_GEO_PAIR_CTES},
counts AS (
    SELECT a.area_id AS area_id, a.zone_type AS zone_type, b.zone_type AS label, count(*) AS n
    FROM pairs WHERE a.zone_type || b.zone_type IS NOT NULL GROUP BY ALL)
SELECT area_id, zone_type, first(label ORDER BY n DESC, label) AS local_zone, sum(n)::BIGINT AS n_neighbours,
    max(n) AS n_local, coalesce(max(n) FILTER (label = zone_type), 0) AS n_same
FROM counts GROUP BY area_id, zone_type HAVING n_local > n_same"""

NEIGHBOUR_COUNTS = f"""WITH {build_scaled_cte("areas", COORDINATES)}
SELECT a.id AS area_id, g AS city_id, count(*) AS n_neighbours
FROM scaled a JOIN scaled b USING (g) WHERE list_distance(a.v, b.v) <= a.eps GROUP BY ALL"""

_POSITION_COLUMNS = "0 AS g, [round(latitude * 1e6), round(longitude * 1e6)] AS v"
NEAREST_AREAS = f"""WITH
surveys AS (SELECT DISTINCT survey_id AS id, {_POSITION_COLUMNS} FROM survey_feed WHERE isfinite(latitude + longitude)),
known AS (SELECT area_id AS id, 0 AS label, {_POSITION_COLUMNS} FROM areas)
SELECT id AS survey_id, place::INTEGER AS neighbour_no, other AS neighbour_id, d AS distance
FROM ({ranked_neighbours_sql("surveys", "known", 4)})"""

SIMILAR_AREAS = f"""WITH {FILLED_AREAS_CTE}, {build_scaled_cte("filled", MODEL_FEATURES, extra="0 AS label")}
SELECT id AS area_id, place::INTEGER AS neighbour_no, other AS neighbour_id, d AS distance
FROM ({ranked_neighbours_sql("scaled", "scaled", 7, "q.id != p.id")})"""

DISTANCE_CURVES = f"""WITH {build_scaled_cte("areas", COORDINATES, extra="0 AS label")}
SELECT g AS city_id, row_number() OVER (PARTITION BY g ORDER BY d DESC) - 1 AS point_no, d AS distance
FROM ({ranked_neighbours_sql("scaled", "scaled", 4)}) WHERE place = 4"""

CURVE_ELBOWS = f"""
SELECT city_id, count(*) AS n_areas, first(distance ORDER BY x + y, point_no) AS suggested_eps,
    avg((distance > 0.18)::INTEGER) AS share_above_default
FROM (
    SELECT *, point_no / (count(*) OVER city - 1) AS x, distance - min(distance) OVER city AS rise,
        CASE WHEN rise > 0 THEN rise / (max(distance) OVER city - min(distance) OVER city) ELSE 0 END AS y
    FROM ({DISTANCE_CURVES}) WINDOW city AS (PARTITION BY city_id))
GROUP BY city_id"""
