"""DuckDB reference queries for the clustering jobs."""

from zonewright.plans.common_sql import (
    CLASSIFICATION_CTES,
    CLUSTERING_CTES,
    MAIN_ZONES_SQL,
    build_scaled_cte,
    unpivot_sql,
)
from zonewright.plans.preparation_sql import UNLABELLED_MEASURES
from zonewright.schema import COORDINATES

_DISTRICT_CTES = (
    f"WITH RECURSIVE {build_scaled_cte('areas', COORDINATES)}, {CLUSTERING_CTES}"
)

CITY_CLUSTERS = f"{_DISTRICT_CTES} SELECT id AS area_id, g AS city_id, dbscan_cluster, point_kind FROM clustered"

CROSS_CITY_CLUSTERS = f"""WITH RECURSIVE
scaled AS (
    SELECT 0 AS g, area_id AS id, city_id, 2500::DOUBLE AS eps, 6 AS min_samples,
        [round(latitude * 1e6), round(longitude * 1e6)] AS v
    FROM areas),
{CLUSTERING_CTES}
SELECT id AS area_id, city_id, dbscan_cluster, point_kind FROM clustered"""

_CLUSTER_COUNT = "count(DISTINCT nullif(dbscan_cluster, -1)) AS n_clusters"

CLUSTER_COUNTS = f"""{_DISTRICT_CTES}
SELECT g AS city_id, count(*) AS n_areas, {_CLUSTER_COUNT}, count(*) FILTER (point_kind = 'noise') AS n_noise,
    n_areas - n_noise AS n_clustered, 100 * n_noise / n_areas AS noise_pct
FROM clustered GROUP BY g"""

_PARAMETER_GRID = """(SELECT *, unnest([2, 6, 15]) AS min_samples
    FROM (SELECT *, unnest([0.05, 0.18, 0.4]::DOUBLE[]) AS eps FROM areas))"""
PARAMETER_SWEEP = f"""WITH RECURSIVE
{build_scaled_cte(_PARAMETER_GRID, COORDINATES, "hash(concat_ws(' ', city_id, eps, min_samples))", extra="city_id, eps, min_samples")},
{CLUSTERING_CTES}
SELECT city_id, eps, min_samples, {_CLUSTER_COUNT}, count(*) FILTER (point_kind = 'core') AS n_core,
    count(*) FILTER (point_kind = 'border') AS n_border, count(*) FILTER (point_kind = 'noise') AS n_noise
FROM clustered GROUP BY ALL"""

DISTRICT_PROFILES = f"""WITH RECURSIVE {build_scaled_cte("areas", COORDINATES)}, {CLASSIFICATION_CTES}
SELECT city_id, dbscan_cluster, count(*) AS n_areas, zone_dbscan,
    avg((named.zone_type = zone_dbscan)::INTEGER) AS purity,
    avg(latitude) AS centre_latitude, avg(longitude) AS centre_longitude,
    min(latitude) AS south, max(latitude) AS north, min(longitude) AS west, max(longitude) AS east,
    sum(population)::BIGINT AS total_population
FROM named JOIN areas ON area_id = id WHERE dbscan_cluster >= 0 GROUP BY city_id, dbscan_cluster, zone_dbscan"""

CLUSTER_LABELS_BY_REVIEWS = f"""{_DISTRICT_CTES},
verdicts AS (
    SELECT area_id AS id, last(reviewed_zone ORDER BY reviewed_at, review_id) AS verdict
    FROM zone_reviews WHERE reviewed_zone != 'Unclassified' GROUP BY area_id),
names AS (
    SELECT g, dbscan_cluster, first(verdict ORDER BY n DESC, verdict) AS name, sum(n)::BIGINT AS n_votes
    FROM (SELECT g, dbscan_cluster, verdict, count(*) AS n FROM clustered JOIN verdicts USING (id) GROUP BY ALL)
    WHERE dbscan_cluster >= 0 GROUP BY ALL)
SELECT id AS area_id, g AS city_id, dbscan_cluster,
    CASE WHEN dbscan_cluster < 0 THEN 'Unclassified' ELSE coalesce(name, 'Zone_' || dbscan_cluster) END
        AS zone_expert,
    coalesce(n_votes, 0) AS n_votes
FROM clustered LEFT JOIN names USING (g, dbscan_cluster)"""

CLUSTER_LABELS_BY_CENTROID = f"""WITH RECURSIVE
{build_scaled_cte("unlabelled_areas", COORDINATES, extra="0.18::DOUBLE AS eps, 6 AS min_samples")}, {CLUSTERING_CTES},
known AS MATERIALIZED (SELECT zone_type, column_name, value FROM {unpivot_sql("areas", UNLABELLED_MEASURES)}),
zones AS (SELECT zone_type, column_name, avg(value) AS mean FROM known WHERE zone_type IN {MAIN_ZONES_SQL} GROUP BY ALL),
scales AS (
    SELECT column_name, stddev_pop(value) AS scale FROM known GROUP BY column_name
    HAVING min(value) < max(value) AND column_name NOT IN (SELECT column_name FROM zones WHERE mean IS NULL)),
profiles AS (
    SELECT g, dbscan_cluster, column_name, avg(value) AS mean
    FROM clustered JOIN {unpivot_sql("unlabelled_areas", UNLABELLED_MEASURES)} ON area_id = id
    WHERE value IS NOT NULL GROUP BY ALL),
nearest_zones AS (
    SELECT g, dbscan_cluster, zone_type, sqrt(sum(pow((p.mean - z.mean) / scale, 2))) AS gap
    FROM profiles p JOIN zones z USING (column_name) JOIN scales USING (column_name) GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY g, dbscan_cluster ORDER BY gap, zone_type) = 1)
SELECT g AS city_id, dbscan_cluster, count(*) AS n_areas, zone_type AS zone_name, gap AS distance
FROM clustered LEFT JOIN nearest_zones USING (g, dbscan_cluster) WHERE dbscan_cluster >= 0 GROUP BY ALL"""

SURVEY_CLUSTERS = f"""{_DISTRICT_CTES},
moments AS (
    SELECT city_id, avg(latitude) AS y0, avg(longitude) AS x0,
        CASE WHEN min(latitude) < max(latitude) THEN stddev_pop(latitude) END AS dy,
        CASE WHEN min(longitude) < max(longitude) THEN stddev_pop(longitude) END AS dx
    FROM areas GROUP BY city_id),
surveys AS MATERIALIZED (
    SELECT DISTINCT survey_id, city_id, isfinite(latitude + longitude + y0) AS usable,
        [coalesce((latitude - y0) / dy, 0), coalesce((longitude - x0) / dx, 0)] AS spot
    FROM survey_feed LEFT JOIN moments USING (city_id)),
hits AS (
    SELECT survey_id, min(dbscan_cluster) AS no FROM surveys JOIN clustered ON g = city_id
    WHERE point_kind = 'core' AND list_distance(spot, v) <= eps GROUP BY survey_id)
SELECT survey_id, city_id, CASE WHEN usable THEN coalesce(no, -1) END AS dbscan_cluster
FROM surveys LEFT JOIN hits USING (survey_id)"""

SILHOUETTES = f"""{_DISTRICT_CTES},
means AS (
    SELECT g, p.id, p.dbscan_cluster = q.dbscan_cluster AS own, avg(list_distance(p.v, q.v)) AS mean
    FROM clustered p JOIN clustered q USING (g)
    WHERE p.dbscan_cluster >= 0 AND q.dbscan_cluster >= 0 AND p.id != q.id
    GROUP BY g, p.id, p.dbscan_cluster, q.dbscan_cluster),
sides AS (SELECT g, id, min(mean) FILTER (own) AS a, min(mean) FILTER (NOT own) AS b FROM means GROUP BY g, id)
SELECT g AS city_id, {_CLUSTER_COUNT}, count(*) FILTER (dbscan_cluster >= 0) AS n_clustered,
    coalesce(sum((b - a) / nullif(greatest(a, b), 0)) / n_clustered, 0) AS silhouette
FROM clustered LEFT JOIN sides USING (g, id) GROUP BY g"""
