"""DuckDB reference queries for the survey jobs."""

from zonewright.plans.census_sql import MISSING_MARKERS_SQL
from zonewright.plans.cities_sql import CITY_MODEL_CTES
from zonewright.plans.common_sql import (
    CLASSIFICATION_CTES,
    expand_template,
    median_fill_sql,
    ranked_neighbours_sql,
    build_scaled_cte,
)
from zonewright.plans.prediction_sql import VOTE_WINNERS_CTE
from zonewright.schema import (
    MEASURE_UPPER_BOUNDS,
    MEASURE_DECIMALS,
    MEASURES,
    MODEL_FEATURES,
    NUMERIC_COLUMNS,
)

_COUNT_COLUMNS = (
    "population",
    "household_count",
    "num_shops",
    "num_factories",
    "num_schools",
)
_NAN_TO_NULL_COLUMNS = expand_template(
    "CASE WHEN NOT isnan($) THEN $ END AS $", NUMERIC_COLUMNS
)

SURVEYS_CTE = f"surveys AS MATERIALIZED (SELECT DISTINCT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM survey_feed)"


def _conform_measure_sql(name: str) -> str:
    clipped = f"CASE WHEN {name} IS NOT NULL THEN least(greatest({name}, 0), {MEASURE_UPPER_BOUNDS.get(name, 'NULL')}) END"
    scale = 10 ** MEASURE_DECIMALS[name]
    return f"{clipped if name in _COUNT_COLUMNS else f'round_even({clipped} * {scale}, 0) / {scale}'} AS {name}"


_OUT_OF_RANGE_CONDITIONS = [
    f"surveys.{name} < 0 OR surveys.{name} > {MEASURE_UPPER_BOUNDS.get(name, 'NULL')}"
    for name in MEASURES
]
CONFORMED_MEASURES = f"""WITH {SURVEYS_CTE}
SELECT survey_id, {", ".join(map(_conform_measure_sql, MEASURES))},
    {expand_template("CASE WHEN $ THEN 1 ELSE 0 END", _OUT_OF_RANGE_CONDITIONS, " + ")} AS n_clipped
FROM surveys"""

DERIVED_FIELDS = f"""WITH {SURVEYS_CTE}
SELECT survey_id, upper(left(zone_type, 3)) || '-' || area_id AS area_code,
    try_cast(trunc(population / nullif(avg_household_size, 0)) AS BIGINT) AS implied_households, household_count
FROM surveys"""

FEED_AFTER_CSV = f"""
SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}, {expand_template(f"CASE WHEN $ NOT IN {MISSING_MARKERS_SQL} THEN $ END AS $", ["zone_type", "remarks"])})
FROM survey_feed"""

_MOMENTS_TEMPLATE = (
    "avg($) AS mean_$, CASE WHEN min($) < max($) THEN stddev_pop($) END AS std_$"
)
SCORED_SURVEYS = f"""{CITY_MODEL_CTES}, {SURVEYS_CTE},
moments AS (SELECT city_id, {expand_template(_MOMENTS_TEMPLATE, MODEL_FEATURES)} FROM filled GROUP BY city_id),
asked AS (
    SELECT city_id AS g, survey_id AS id, [{expand_template("coalesce(($ - mean_$) / std_$, 0)", MODEL_FEATURES)}] AS v
    FROM surveys JOIN moments USING (city_id)),
found AS ({ranked_neighbours_sql("asked", "voters", 7)}), {VOTE_WINNERS_CTE}
SELECT survey_id, area_id, city_id, winner AS zone_knn, vote_share FROM surveys LEFT JOIN winners ON id = survey_id"""

MERGED_AREAS = f"""WITH {SURVEYS_CTE},
latest AS (
    FROM surveys WHERE latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY surveyed_at DESC, survey_id DESC) = 1)
SELECT area_id, coalesce(a.city_id, s.city_id) AS city_id,
    {expand_template("coalesce(s.$, a.$) AS $", [*NUMERIC_COLUMNS, "zone_type"])}, survey_id,
    CASE WHEN a.city_id IS NULL THEN 'inserted' WHEN survey_id IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM (SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM areas) a FULL JOIN latest s USING (area_id)"""

ZONE_CHANGES = f"""WITH RECURSIVE
versions AS (SELECT 0 AS merged, * FROM areas UNION ALL BY NAME SELECT 1 AS merged, * FROM ({MERGED_AREAS})),
filled AS MATERIALIZED ({median_fill_sql("versions", MEASURES, "merged, zone_type", "zone_type IS NOT NULL")}),
{build_scaled_cte("filled", MODEL_FEATURES, "2 * city_id + merged")}, {CLASSIFICATION_CTES}
SELECT id AS area_id, b.g >> 1 AS city_id, a.zone_knn AS zone_before, b.zone_knn AS zone_after, a.g IS NULL AS is_new
FROM (FROM classified WHERE g & 1 = 1) b LEFT JOIN (FROM classified WHERE g & 1 = 0) a USING (id)
WHERE is_new OR zone_before IS DISTINCT FROM zone_after"""
