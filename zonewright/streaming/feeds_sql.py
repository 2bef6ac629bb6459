"""DuckDB SQL for the expected output of the survey and review streams after all input is processed."""

from zonewright.plans.common_sql import MAIN_ZONES_SQL, expand_template, unpivot_sql
from zonewright.plans.surveys_sql import SURVEYS_CTE
from zonewright.schema import MASKED_COLUMNS, MEASURES, NUMERIC_COLUMNS

LATEST_SURVEYS = f"""WITH {SURVEYS_CTE}
SELECT area_id, survey_id, city_id, surveyed_at, {expand_template("$", NUMERIC_COLUMNS)}, zone_type,
    count(*) OVER (PARTITION BY area_id) AS n_surveys
FROM surveys QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY surveyed_at DESC, survey_id DESC) = 1"""

ZONE_STATISTICS = f"""WITH {SURVEYS_CTE}
SELECT zone_type, column_name, count(value) AS n_values, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("surveys", MEASURES)} WHERE zone_type IS NOT NULL GROUP BY ALL"""

DAILY_MISSING_VALUES = f"""WITH {SURVEYS_CTE}
SELECT make_timestamp(epoch_us(surveyed_at))::DATE AS survey_day, column_name, count(*) AS n_surveys,
    count(*) - count(value) AS n_missing, 100 * n_missing / n_surveys AS missing_pct
FROM {unpivot_sql("surveys", MASKED_COLUMNS)} GROUP BY 1, 2"""

REVIEW_CONFUSION = f"""WITH
verdicts AS (
    SELECT area_id, zone_type AS actual_zone, last(reviewed_zone ORDER BY reviewed_at, review_id) AS reviewed_zone
    FROM zone_reviews JOIN areas USING (area_id) WHERE reviewed_zone IS NOT NULL GROUP BY 1, 2)
SELECT actual_zone, reviewed_zone, count(area_id) AS n_areas
FROM (FROM {MAIN_ZONES_SQL} a(actual_zone), {MAIN_ZONES_SQL} r(reviewed_zone)) LEFT JOIN verdicts USING (actual_zone, reviewed_zone)
GROUP BY ALL"""
