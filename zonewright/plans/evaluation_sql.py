"""DuckDB reference queries for the evaluation jobs."""

from zonewright.plans.cities_sql import CITY_MODEL_CTES
from zonewright.plans.common_sql import (
    MAIN_ZONES_SQL,
    build_comparison_cte,
    build_score_ctes,
)

_COMPARISON_CTES = f"{CITY_MODEL_CTES}, {build_comparison_cte()}"

CITY_SCORES = f"{_COMPARISON_CTES}, {build_score_ctes('g, model')} SELECT g AS city_id, * EXCLUDE (g) FROM scores"

METRIC_DELTAS = f"""{_COMPARISON_CTES}, {build_score_ctes("g, model")},
stacked AS MATERIALIZED (
    SELECT g, model, unnest(['accuracy', 'precision_macro', 'recall_macro', 'f1_macro']) AS metric,
        unnest([accuracy, precision_macro, recall_macro, f1_macro]) AS score
    FROM scores)
SELECT g AS city_id, metric, a.score AS dbscan_score, b.score AS knn_score, 100 * (b.score - a.score) AS delta_points
FROM stacked a JOIN stacked b USING (g, metric) WHERE a.model = 'zone_dbscan' AND b.model = 'zone_knn'"""

CONFUSION_MATRICES = f"""{_COMPARISON_CTES}
SELECT model, truth AS actual_zone, predicted AS predicted_zone, count(g) AS n_areas
FROM (FROM (VALUES ('zone_dbscan'), ('zone_knn')) m(model), {MAIN_ZONES_SQL} a(truth), {MAIN_ZONES_SQL} p(predicted))
LEFT JOIN compared USING (model, truth, predicted) GROUP BY ALL"""

CLASS_REPORTS = f"""{_COMPARISON_CTES}, {build_score_ctes("model")}
SELECT model, 'class' AS row_kind, label AS zone_label, p AS class_precision, r AS class_recall, f AS class_f1,
    support
FROM classes
UNION ALL SELECT model, 'accuracy', '', accuracy, accuracy, accuracy, n_samples FROM scores
UNION ALL SELECT model, 'macro avg', '', precision_macro, recall_macro, f1_macro, n_samples FROM scores
UNION ALL SELECT model, 'weighted avg', '', precision_weighted, recall_weighted, f1_weighted, n_samples
FROM scores"""

ZONE_COUNTS = f"""{CITY_MODEL_CTES}
SELECT g AS city_id, zone_label, nullif(count(*) FILTER (zone_type = zone_label), 0) AS n_recorded,
    nullif(count(*) FILTER (zone_knn = zone_label), 0) AS n_predicted
FROM classified, {MAIN_ZONES_SQL} zones(zone_label) GROUP BY g, zone_label"""

K_SWEEP = f"""{CITY_MODEL_CTES},
compared AS (
    SELECT g, k, zone_type AS truth, coalesce(label, zone_dbscan) AS predicted
    FROM (SELECT * REPLACE (unnest(range(1, 16)) AS k) FROM named WHERE n_clustered >= 15)
    LEFT JOIN (FROM votes WHERE wins) USING (g, id, k) WHERE zone_type IS NOT NULL),
{build_score_ctes("g, k")}
SELECT g AS city_id, k::INTEGER AS k, n_samples, accuracy, f1_macro FROM scores"""

REVIEW_SCORES = f"""WITH
compared AS (
    SELECT review_kind, zone_type AS truth, last(reviewed_zone ORDER BY reviewed_at, review_id) AS predicted
    FROM zone_reviews JOIN areas USING (area_id) WHERE review_kind || reviewed_zone || zone_type IS NOT NULL
    GROUP BY review_kind, area_id, zone_type),
{build_score_ctes("review_kind")}
SELECT * FROM scores"""
