"""DuckDB reference queries for the census jobs."""

from zonewright.functions.csv_text import NULL_MARKERS
from zonewright.plans.common_sql import (
    CLASSIFICATION_CTES,
    build_comparison_cte,
    expand_template,
    median_fill_sql,
    build_scaled_cte,
    build_score_ctes,
    unpivot_sql,
    text,
)
from zonewright.plans.reports import MODEL_NAMES
from zonewright.schema import MODEL_FEATURES, NUMERIC_COLUMNS
from zonewright.sources.census import CENSUS_FIELDS, HEADER

MISSING_MARKERS_SQL = f"({', '.join(map(text, NULL_MARKERS))})"
UNQUOTE_TEMPLATE = (
    """CASE WHEN $ LIKE '"%' THEN replace($[2:-2], '""', '"') ELSE $ END"""
)
PARSE_INTEGER_TEMPLATE = (
    "CASE WHEN regexp_full_match($, ' *[+-]?[0-9]+ *') THEN try_cast($ AS BIGINT) END"
)
PARSE_NUMBER_TEMPLATE = r"""CASE WHEN regexp_full_match($, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast($ AS DOUBLE)) THEN try_cast($ AS DOUBLE) END"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_NAMED_FIELDS = ", ".join(
    f"CASE WHEN f[{i}] NOT IN {MISSING_MARKERS_SQL} THEN f[{i}] END AS {name}"
    for i, name in enumerate(CENSUS_FIELDS, start=1)
)
_LINE_CTES = f"""
split AS (
    SELECT *, [{expand_template(UNQUOTE_TEMPLATE, ["raw"])} FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] AS f
    FROM census_lines WHERE line_text NOT IN ('', '{HEADER}')),
texts AS MATERIALIZED (
    SELECT line_id, line_text, {_NAMED_FIELDS},
        regexp_full_match(line_text || ',', '({_FIELD_PATTERN})*') AND len(f) = 27 AS well_formed
    FROM split),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN NOT well_formed THEN NULL
        {expand_template(f"WHEN $ IS NOT NULL AND {PARSE_INTEGER_TEMPLATE} IS NULL THEN '$'", ["area_id"])}
        {expand_template(f"WHEN $ IS NOT NULL AND {PARSE_NUMBER_TEMPLATE} IS NULL THEN '$'", NUMERIC_COLUMNS, " ")} END AS bad_column
    FROM texts),
accepted AS MATERIALIZED (
    SELECT * EXCLUDE (line_text, well_formed, bad_column)
        REPLACE (area_id::BIGINT AS area_id, {expand_template("$::DOUBLE AS $", NUMERIC_COLUMNS)})
    FROM judged WHERE well_formed AND bad_column IS NULL),
rejected AS (
    SELECT line_id, CASE WHEN well_formed THEN 'bad_number' ELSE 'malformed' END AS reason, bad_column, line_text
    FROM judged WHERE NOT well_formed OR bad_column IS NOT NULL),
filled AS MATERIALIZED ({median_fill_sql("accepted", NUMERIC_COLUMNS, "zone_type", "zone_type IS NOT NULL")})"""
_MODEL_CTES = f"WITH RECURSIVE {_LINE_CTES}, {build_scaled_cte('filled', MODEL_FEATURES, 'true', 'line_id')}, {CLASSIFICATION_CTES}"

ACCEPTED_LINES = f"WITH {_LINE_CTES} SELECT * FROM accepted"

REJECTED_LINES = f"WITH {_LINE_CTES} SELECT * FROM rejected"

CLEANED_CENSUS = f"WITH {_LINE_CTES} SELECT line_id, area_name, {expand_template('$', NUMERIC_COLUMNS)}, zone_type FROM filled"

CENSUS_SUMMARY = f"""WITH {_LINE_CTES},
gaps AS (
    SELECT column_name, count(*) - count(value) AS missing_before
    FROM {unpivot_sql("accepted", NUMERIC_COLUMNS)} GROUP BY ALL)
SELECT column_name, missing_before, count(*) - count(value) AS missing_after, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("filled", NUMERIC_COLUMNS)} JOIN gaps USING (column_name) GROUP BY ALL"""

CENSUS_ZONES = f"{_MODEL_CTES} SELECT id AS line_id, zone_type, dbscan_cluster, zone_dbscan, zone_knn FROM classified"

CENSUS_SCORES = f"{_MODEL_CTES}, {build_comparison_cte(*MODEL_NAMES)}, {build_score_ctes('model')} SELECT * FROM scores"

CENSUS_ZONE_COUNTS = f"""{_MODEL_CTES}
SELECT zone_type, zone_dbscan, zone_knn, count(*) AS n_rows FROM classified GROUP BY ALL"""
