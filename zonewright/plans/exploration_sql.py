"""DuckDB reference queries for the exploration jobs."""

from zonewright.plans.common_sql import FILLED_AREAS_CTE, expand_template, unpivot_sql
from zonewright.plans.preparation_sql import UNPIVOTED_AREAS
from zonewright.schema import (
    BOX_PLOT_MEASURES,
    INDICATORS,
    MEASURES,
    NUMERIC_COLUMNS,
    PAIR_PLOT_MEASURES,
)

_MEASURE_NAMES = "[" + expand_template("'$'", MEASURES) + "]"
_PAIR_NAMES = "[" + expand_template("'$'", PAIR_PLOT_MEASURES) + "]"

MISSING_COUNTS = f"""
SELECT column_name, count(*) - count(value) AS missing_before, 100 * missing_before / count(*) AS missing_pct,
    count(*) FILTER (value IS NULL AND NOT (column_name IN {_MEASURE_NAMES} AND zone_has_value)) AS missing_after
FROM (SELECT *, zone IS NOT NULL AND count(value) OVER (PARTITION BY column_name, zone) > 0 AS zone_has_value
      FROM {UNPIVOTED_AREAS})
GROUP BY column_name HAVING missing_before > 0"""

CITY_STATISTICS = f"""
SELECT city_id, column_name, count(value) AS n_values, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("areas", NUMERIC_COLUMNS)} GROUP BY ALL"""

ZONE_SHARES = """
SELECT zone_type, count(*) AS n_areas, 100 * count(*) / sum(count(*)) OVER () AS pct,
    (row_number() OVER (ORDER BY count(*) DESC, zone_type))::INTEGER AS size_rank
FROM areas WHERE zone_type IS NOT NULL GROUP BY zone_type"""

CITY_LABELS = """
SELECT city_id, zone_type, (row_number() OVER (PARTITION BY city_id ORDER BY zone_type))::INTEGER AS label_no
FROM areas WHERE zone_type IS NOT NULL GROUP BY city_id, zone_type"""

ZONE_INDICATORS = f"""WITH {FILLED_AREAS_CTE}
SELECT column_name AS indicator, zone_type, count(*) AS n_areas, avg(value) AS mean_value
FROM {unpivot_sql("filled", INDICATORS)} WHERE zone_type IS NOT NULL GROUP BY ALL"""

_BINNING_CTES = f"""
cells AS MATERIALIZED (SELECT area_id, zone_type, column_name, value FROM {unpivot_sql("areas", MEASURES)}),
ranges AS (
    SELECT column_name, (min(value) = max(value))::INTEGER / 2 AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM cells WHERE value IS NOT NULL GROUP BY column_name),
bins AS MATERIALIZED (
    SELECT column_name, i::INTEGER AS bin_no, lo + i * ((hi - lo) / 25) AS bin_low,
        CASE WHEN i = 24 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 25) END AS bin_high
    FROM (SELECT *, unnest(range(25)) AS i FROM ranges)),
binned AS MATERIALIZED (
    SELECT area_id, zone_type, column_name, bin_no FROM cells JOIN bins USING (column_name)
    WHERE value >= bin_low AND (value < bin_high OR bin_no = 24))"""

HISTOGRAMS = f"""WITH {_BINNING_CTES}
SELECT bins.*, count(area_id) AS n_values FROM bins LEFT JOIN binned USING (column_name, bin_no) GROUP BY ALL"""

PAIR_GRIDS = f"""WITH {_BINNING_CTES}
SELECT x.column_name AS column_x, y.column_name AS column_y, zone_type, x.bin_no AS bin_x, y.bin_no AS bin_y,
    count(*) AS n_areas
FROM binned x JOIN binned y USING (area_id, zone_type)
WHERE list_position({_PAIR_NAMES}, x.column_name) < list_position({_PAIR_NAMES}, y.column_name) GROUP BY ALL"""

_OUTLIER_FENCE_CTES = f"""fenced AS (
    SELECT area_id, column_name, zone_type, value, quantile_cont(value, [0.25, 0.5, 0.75]) OVER box AS q,
        CASE WHEN value < q[1] - 1.5 * (q[3] - q[1]) - 1e-9 THEN 'low'
             WHEN value > q[3] + 1.5 * (q[3] - q[1]) + 1e-9 THEN 'high' END AS side
    FROM {unpivot_sql("areas", BOX_PLOT_MEASURES)} WHERE value IS NOT NULL AND zone_type IS NOT NULL
    WINDOW box AS (PARTITION BY column_name, zone_type))"""

BOX_STATISTICS = f"""WITH {_OUTLIER_FENCE_CTES}
SELECT column_name, zone_type, count(*) AS n_values, q[1] AS q1, q[2] AS q2, q[3] AS q3,
    least(min(value) FILTER (side IS NULL), q1) AS whisker_low,
    greatest(max(value) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS n_outliers
FROM fenced GROUP BY column_name, zone_type, q"""

OUTLIERS = f"""WITH {_OUTLIER_FENCE_CTES}
SELECT area_id, column_name, zone_type, value AS measure_value, side FROM fenced WHERE side IS NOT NULL"""

CORRELATIONS = f"""WITH
cells AS MATERIALIZED (
    SELECT area_id, column_name, value, list_position({_MEASURE_NAMES}, column_name) AS no
    FROM {unpivot_sql("areas", MEASURES)})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
    CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
          AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value) THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (area_id) WHERE a.no > b.no GROUP BY 1, 2"""

DENSITY_CURVES = f"""WITH
cells AS MATERIALIZED (
    SELECT column_name, zone_type, value, count(*) OVER (PARTITION BY column_name) AS total
    FROM {unpivot_sql("areas", PAIR_PLOT_MEASURES)} WHERE value IS NOT NULL AND zone_type IS NOT NULL),
curves AS (
    SELECT column_name, zone_type, stddev_samp(value) * pow(count(*), -0.2) AS h,
        min(value) - 3 * h AS lo, max(value) + 3 * h AS hi
    FROM cells GROUP BY 1, 2 HAVING min(value) < max(value)),
grid AS (SELECT *, lo + i * ((hi - lo) / 199) AS x FROM (SELECT *, unnest(range(200)) AS i FROM curves))
SELECT column_name, zone_type, i::INTEGER AS point_no, x,
    sum(exp(-pow((x - value) / h, 2) / 2)) / (max(total) * max(h) * sqrt(2 * pi())) AS density
FROM grid JOIN cells USING (column_name, zone_type) GROUP BY ALL"""

ZONE_MAP = """
SELECT *, n_areas / sum(n_areas) OVER (PARTITION BY cell_y, cell_x) AS cell_share FROM (
    SELECT floor(latitude * 64)::BIGINT AS cell_y, floor(longitude * 64)::BIGINT AS cell_x, zone_type,
        count(*) AS n_areas
    FROM areas WHERE zone_type IS NOT NULL GROUP BY ALL)"""
