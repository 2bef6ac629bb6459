"""DuckDB reference queries for the exact prediction jobs."""

from zonewright.plans.common_sql import (
    ranked_neighbours_sql,
    build_scaled_cte,
    build_score_ctes,
    vote_totals_sql,
)
from zonewright.schema import MODEL_FEATURES

_LABELLED_CTE = "labelled AS MATERIALIZED (FROM scaled WHERE label IS NOT NULL)"
_CITY_POINT_CTES = f"{build_scaled_cte('areas', MODEL_FEATURES, extra='zone_type AS label')}, {_LABELLED_CTE}"

# The winning KNN label for each point with k = 7, computed from the ranked neighbours in `found`.
VOTE_WINNERS_CTE = f"""winners AS (
    SELECT g, id, label AS winner, vote_share FROM ({vote_totals_sql("(SELECT *, 7 AS k FROM found)")}) WHERE wins)"""

FILLED_ZONES = f"""WITH {_CITY_POINT_CTES},
found AS ({ranked_neighbours_sql("(FROM scaled WHERE label IS NULL)", "labelled", 7)}), {VOTE_WINNERS_CTE}
SELECT id AS area_id, g AS city_id, winner AS predicted_zone, vote_share
FROM scaled LEFT JOIN winners USING (g, id) WHERE label IS NULL"""

LEAVE_ONE_OUT_SCORES = f"""WITH {_CITY_POINT_CTES},
eligible AS MATERIALIZED (FROM labelled QUALIFY count(*) OVER (PARTITION BY g) >= 16),
found AS ({ranked_neighbours_sql("eligible", "eligible", 15, "q.id != p.id")}),
votes AS ({vote_totals_sql("(SELECT *, unnest(range(1, 16)) AS k FROM found)")}),
compared AS (
    SELECT k, eligible.label AS truth, votes.label AS predicted FROM votes JOIN eligible USING (g, id) WHERE wins),
{build_score_ctes("k")}
SELECT k::INTEGER AS k, n_samples, accuracy, f1_macro FROM scores"""

EMBEDDING_LABELS = f"""WITH
scaled AS MATERIALIZED (
    SELECT 0 AS g, vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(v) = 64 AND list_count(v) = 64 AND isfinite(list_sum(v))),
{_LABELLED_CTE}, found AS ({ranked_neighbours_sql("scaled", "labelled", 7, "q.id != p.id")}), {VOTE_WINNERS_CTE}
SELECT id AS vec_id, label, winner AS predicted_label, vote_share FROM scaled LEFT JOIN winners USING (g, id)"""
