"""Shared DuckDB SQL fragments for the reference queries in the `*_sql` modules.

They use brute-force pairwise comparisons and are meant for test-sized data.
"""

from collections.abc import Sequence

from zonewright.schema import MAIN_ZONES, MEASURES


def text(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every `$` with the name, and join the results."""
    return separator.join(template.replace("$", name) for name in names)


NAN_TO_NULL_TEMPLATE = "(CASE WHEN NOT isnan($) THEN $::DOUBLE END)"
MAIN_ZONES_SQL = (
    f"(VALUES {expand_template('($)', [text(zone) for zone in MAIN_ZONES])})"
)


def unpivot_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots `columns` into `column_name` and `value`, keeping the original columns."""
    return (
        "("
        + expand_template(
            f"SELECT *, '$' AS column_name, {NAN_TO_NULL_TEMPLATE} AS value FROM {table}",
            columns,
            " UNION ALL ",
        )
        + ")"
    )


def median_fill_sql(
    table: str, columns: Sequence[str], group_by: str, condition: str = "true"
) -> str:
    """Build a query that imputes missing values with the group median in rows matching `condition`."""
    fill_template = f"coalesce({NAN_TO_NULL_TEMPLATE}, CASE WHEN {condition} THEN {median_sql(NAN_TO_NULL_TEMPLATE, f'OVER (PARTITION BY {group_by})')} END) AS $"
    return f"SELECT * REPLACE ({expand_template(fill_template, columns)}) FROM {table}"


def median_sql(value: str, window: str = "") -> str:
    """Build a median expression that is bit-for-bit equal to the mean of the two middle values."""
    return f"(quantile_disc({value}, 0.5) {window} - quantile_disc(-{value}, 0.5) {window}) / 2"


FILLED_AREAS_CTE = f"filled AS MATERIALIZED ({median_fill_sql('areas', MEASURES, 'zone_type', 'zone_type IS NOT NULL')})"


def build_scaled_cte(
    table: str,
    features: Sequence[str],
    group_by: str = "city_id",
    id_column: str = "area_id",
    extra: str = "zone_type, 0.18::DOUBLE AS eps, 6 AS min_samples, 7 AS k",
) -> str:
    """Build the `scaled` CTE with the group key `g`, `id`, the `extra` columns and the z-score vector `v`."""
    z_score_template = f"""coalesce(CASE WHEN min({NAN_TO_NULL_TEMPLATE}) OVER w < max({NAN_TO_NULL_TEMPLATE}) OVER w
        THEN ({NAN_TO_NULL_TEMPLATE} - avg({NAN_TO_NULL_TEMPLATE}) OVER w) / stddev_pop({NAN_TO_NULL_TEMPLATE}) OVER w END, 0)"""
    return f"""scaled AS MATERIALIZED (
        SELECT {group_by} AS g, {id_column} AS id, {extra}, [{expand_template(z_score_template, features)}] AS v
        FROM {table} WINDOW w AS (PARTITION BY {group_by}))"""


# Run DBSCAN on `scaled` to produce `clustered`, which adds `dbscan_cluster` and `point_kind`.
CLUSTERING_CTES = """
plane AS MATERIALIZED (SELECT g, id, eps, min_samples, v[1] AS x, v[2] AS y FROM scaled),
near AS MATERIALIZED (
    SELECT g, a.id, b.id AS other, a.min_samples FROM plane a JOIN plane b USING (g)
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= a.eps * a.eps),
cores AS MATERIALIZED (SELECT g, id FROM near GROUP BY g, id HAVING count(*) >= max(min_samples)),
near_core AS MATERIALIZED (SELECT n.g, n.id, other FROM near n JOIN cores c ON c.g = n.g AND c.id = other),
links AS MATERIALIZED (SELECT * FROM near_core JOIN cores USING (g, id)),
reach(g, id, origin) AS (
    SELECT g, id, id FROM links GROUP BY g, id HAVING min(other) = id
    UNION SELECT g, other, origin FROM reach JOIN links USING (g, id)),
core_numbers AS (
    SELECT g, id AS other, dense_rank() OVER (PARTITION BY g ORDER BY min(origin)) - 1 AS no
    FROM reach GROUP BY g, id),
members AS (
    SELECT g, id, min(no) AS no, bool_or(id = other) AS core
    FROM near_core JOIN core_numbers USING (g, other) GROUP BY g, id),
clustered AS MATERIALIZED (
    SELECT scaled.*, coalesce(no, -1) AS dbscan_cluster,
        CASE WHEN core THEN 'core' WHEN NOT core THEN 'border' ELSE 'noise' END AS point_kind
    FROM scaled LEFT JOIN members USING (g, id))"""


def ranked_neighbours_sql(
    query_table: str, reference_table: str, limit: int, condition: str = "true"
) -> str:
    """Build a nearest-neighbour query returning `g`, `id`, rank `place`, neighbour `other`, its `label` and distance `d`."""
    return f"""SELECT g, id, generate_subscripts(best, 1) AS place, unnest(best, recursive := true) FROM (
        SELECT g, q.id, min({{'d': list_distance(q.v, p.v), 'other': p.id, 'label': p.label}}, {limit}) AS best
        FROM {query_table} q JOIN {reference_table} p USING (g) WHERE {condition} GROUP BY g, q.id)"""


def vote_totals_sql(neighbours_table: str) -> str:
    """Build a query of distance-weighted vote totals per point, `k` and `label`.

    The input holds ranked neighbours with a `k` column. Votes with fewer than `k` neighbours are excluded.
    """
    return f"""SELECT g, id, k, label, count(*)::INTEGER AS n_voters,
            sum(w) / sum(sum(w)) OVER (PARTITION BY g, id, k) AS vote_share,
            row_number() OVER (PARTITION BY g, id, k ORDER BY sum(w) DESC, label) = 1 AS wins
        FROM (SELECT *, CASE WHEN min(d) OVER vote = 0 THEN (d = 0)::DOUBLE ELSE 1 / d END AS w FROM {neighbours_table}
              WHERE place <= k WINDOW vote AS (PARTITION BY g, id, k) QUALIFY count(*) OVER vote = k)
        GROUP BY g, id, k, label"""


# Build `classified` from `scaled`. The intermediate `votes` CTE holds the KNN votes for noise points, for k = 1 to 15.
CLASSIFICATION_CTES = f"""{CLUSTERING_CTES},
names AS (
    SELECT g, dbscan_cluster, zone_type AS name FROM clustered WHERE zone_type IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY g, dbscan_cluster ORDER BY count(*) DESC, zone_type) = 1),
named AS MATERIALIZED (
    SELECT clustered.*, count(*) FILTER (dbscan_cluster >= 0) OVER (PARTITION BY g) AS n_clustered,
        CASE WHEN dbscan_cluster < 0 THEN 'Unclassified' ELSE coalesce(name, 'Zone_' || dbscan_cluster) END
            AS zone_dbscan
    FROM clustered LEFT JOIN names USING (g, dbscan_cluster)),
voters AS MATERIALIZED (SELECT g, id, v, zone_dbscan AS label FROM named WHERE dbscan_cluster >= 0),
ballots AS ({ranked_neighbours_sql("(FROM named WHERE dbscan_cluster < 0)", "voters", 15)}),
votes AS MATERIALIZED ({vote_totals_sql("(SELECT *, unnest(range(1, 16)) AS k FROM ballots)")}),
classified AS MATERIALIZED (
    SELECT named.*, CASE WHEN n_clustered >= k THEN coalesce(label, zone_dbscan) END AS zone_knn
    FROM named LEFT JOIN (FROM votes WHERE wins) USING (g, id, k))"""


def build_comparison_cte(
    dbscan_model_name: str = "zone_dbscan", knn_model_name: str = "zone_knn"
) -> str:
    """Build the `compared` CTE from `classified`, with `g`, `model`, `truth` and `predicted` for both models."""
    return f"""compared AS (
        FROM (SELECT g, {text(dbscan_model_name)} AS model, zone_type AS truth, zone_dbscan AS predicted
              FROM classified WHERE dbscan_cluster >= 0
              UNION ALL SELECT g, {text(knn_model_name)}, zone_type, zone_knn FROM classified)
        WHERE truth IS NOT NULL AND predicted IS NOT NULL)"""


def build_score_ctes(group_by: str) -> str:
    """Build the `classes` (per-class metrics) and `scores` (summary metrics) CTEs for each group in `compared`."""
    return f"""
    classes AS MATERIALIZED (
        SELECT {group_by}, label, count(*) FILTER (truth = label) AS support,
            count(*) FILTER (truth = predicted) AS hits,
            hits / greatest(count(*) FILTER (predicted = label), 1) AS p, hits / greatest(support, 1) AS r,
            CASE WHEN hits > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f
        FROM (SELECT *, unnest(list_distinct([truth, predicted])) AS label FROM compared)
        GROUP BY {group_by}, label),
    scores AS (
        SELECT {group_by}, sum(hits) / sum(support) AS accuracy,
            avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f) AS f1_macro,
            sum(p * support) / sum(support) AS precision_weighted,
            sum(r * support) / sum(support) AS recall_weighted,
            sum(f * support) / sum(support) AS f1_weighted, sum(support)::BIGINT AS n_samples
        FROM classes GROUP BY {group_by})"""
