"""DuckDB reference queries for the upload jobs."""

from zonewright.plans.census_sql import (
    MISSING_MARKERS_SQL,
    PARSE_NUMBER_TEMPLATE,
    UNQUOTE_TEMPLATE,
    PARSE_INTEGER_TEMPLATE,
)
from zonewright.plans.common_sql import (
    CLASSIFICATION_CTES,
    build_comparison_cte,
    expand_template,
    median_sql,
    build_scaled_cte,
    build_score_ctes,
)
from zonewright.plans.uploads import MODEL_NAMES
from zonewright.schema import MODEL_FEATURES

_FEATURE_NAMES = "[" + expand_template("'$'", MODEL_FEATURES) + "]"
# Matches one field and its trailing comma or newline. A file is well-formed if it consists entirely of these tokens.
_TOKEN_PATTERN = r'("(?:[^"]|"")*"|(?:[^",\n][^,\n]*?)??)(,|\r?\n)'

_UPLOAD_CTES = f"""
bodies AS (
    SELECT upload_id, regexp_replace(csv_text, '^' || chr(65279), '') || chr(13) || chr(10) AS body,
        regexp_extract_all(body, '{_TOKEN_PATTERN}') AS tokens
    FROM upload_files),
tokens AS (
    SELECT upload_id, generate_subscripts(tokens, 1) AS i, unnest(tokens) AS token,
        unnest(regexp_extract_all(body, '{_TOKEN_PATTERN}', 1)) AS raw
    FROM bodies WHERE array_to_string(tokens, '') = body),
lines AS (
    SELECT *, count(*) FILTER (token NOT LIKE '%,') OVER (PARTITION BY upload_id ORDER BY i DESC) AS from_end
    FROM tokens),
fields AS MATERIALIZED (
    SELECT upload_id, dense_rank() OVER (PARTITION BY upload_id ORDER BY from_end DESC) - 1 AS record_no,
        (row_number() OVER (PARTITION BY upload_id, from_end ORDER BY i))::INTEGER AS column_no,
        {expand_template(UNQUOTE_TEMPLATE, ["raw"])} AS field
    FROM (FROM lines QUALIFY raw != '' OR count(*) OVER (PARTITION BY upload_id, from_end) > 1)),
readable AS MATERIALIZED (
    SELECT upload_id, max(record_no) AS n_records FROM fields GROUP BY upload_id
    HAVING n_records > 0 AND count(*) = (n_records + 1) * max(column_no)
        AND count(DISTINCT field) FILTER (record_no = 0 AND field != '') = max(column_no)),
cells AS MATERIALIZED (
    SELECT upload_id, d.record_no, column_no, h.field AS column_name,
        CASE WHEN d.field NOT IN {MISSING_MARKERS_SQL} THEN d.field END AS content,
        {expand_template(PARSE_INTEGER_TEMPLATE, ["d.field"])} AS whole, {expand_template(PARSE_NUMBER_TEMPLATE, ["d.field"])} AS value
    FROM fields d JOIN fields h USING (upload_id, column_no) JOIN readable USING (upload_id)
    WHERE d.record_no > 0 AND h.record_no = 0),
profile AS MATERIALIZED (
    SELECT upload_id, column_no, column_name,
        CASE WHEN count(whole) = count(*) THEN 'bigint'
             WHEN count(value) = count(content) THEN 'double' ELSE 'string' END AS data_type,
        count(*) - count(content) AS n_missing,
        CASE WHEN count(content) = 0 THEN 'empty'
             WHEN n_missing = 0 AND 1 = CASE data_type WHEN 'bigint' THEN count(DISTINCT whole)
                 WHEN 'double' THEN count(DISTINCT value) ELSE count(DISTINCT content) END THEN 'constant'
             WHEN column_name IN ('area_id', 'survey_code') THEN 'id' ELSE 'kept' END AS verdict
    FROM cells GROUP BY upload_id, column_no, column_name),
shapes AS (
    SELECT upload_id, count(*)::INTEGER AS raw_columns,
        coalesce(list(column_name) FILTER (verdict = 'kept'), []) AS kept,
        bool_or(verdict = 'kept' AND data_type = 'string' AND column_name IN {_FEATURE_NAMES}) AS text_feature
    FROM profile GROUP BY upload_id),
checks AS MATERIALIZED (
    SELECT upload_id,
        CASE WHEN kept IS NULL THEN 'unreadable'
             WHEN NOT list_has_all(kept, ['latitude', 'longitude']) THEN 'no_coordinates'
             WHEN text_feature THEN 'text_feature'
             WHEN eps NOT BETWEEN 0.05 AND 0.40 OR min_samples NOT BETWEEN 2 AND 15
                 OR k_neighbours NOT BETWEEN 3 AND 15 THEN 'bad_setting' ELSE 'ok' END AS status,
        n_records, raw_columns, (raw_columns - len(kept))::INTEGER AS dropped_columns,
        len(kept)::INTEGER AS final_columns,
        CASE WHEN kept IS NOT NULL THEN
            coalesce(array_to_string([f FOR f IN {_FEATURE_NAMES} IF list_contains(kept, f)], ','), '') END AS features,
        list_contains(kept, 'zone_type') AS has_label
    FROM upload_files LEFT JOIN readable USING (upload_id) LEFT JOIN shapes USING (upload_id)),
pooled AS (
    SELECT cells.*, data_type != 'string' AND column_name != 'zone_type' AS fillable,
        CASE WHEN has_label
            THEN max(content) FILTER (column_name = 'zone_type') OVER (PARTITION BY upload_id, record_no)
            ELSE '' END AS pool
    FROM cells JOIN profile USING (upload_id, column_no, column_name) JOIN checks USING (upload_id)
    WHERE verdict = 'kept'),
cleaned AS MATERIALIZED (
    SELECT *, CASE WHEN pool IS NOT NULL
        THEN {median_sql("value", "OVER (PARTITION BY upload_id, column_no, pool)")} END AS fill_value
    FROM pooled)"""

_SETTINGS_COLUMNS = "coalesce(eps, 0.18) AS eps, coalesce(min_samples, 6) AS min_samples, coalesce(k_neighbours, 7) AS k"
_MODEL_CTES = f"""WITH RECURSIVE {_UPLOAD_CTES},
records AS MATERIALIZED (
    SELECT upload_id, record_no, {_SETTINGS_COLUMNS},
        {expand_template("max(content) FILTER (column_name = '$') AS $", ["area_name", "zone_type"])},
        {expand_template("max(coalesce(value, fill_value)) FILTER (column_name = '$') AS $", MODEL_FEATURES)}
    FROM cleaned JOIN checks USING (upload_id) JOIN upload_files USING (upload_id)
    WHERE status = 'ok' GROUP BY ALL),
{build_scaled_cte("records", MODEL_FEATURES, "upload_id", "record_no", "zone_type, eps, min_samples, k")}, {CLASSIFICATION_CTES}"""

UPLOAD_COLUMNS = f"WITH {_UPLOAD_CTES} SELECT * FROM profile"

UPLOAD_CHECKS = f"WITH {_UPLOAD_CTES} SELECT * FROM checks"

UPLOAD_FILLS = f"""WITH {_UPLOAD_CTES}
SELECT upload_id, record_no, column_name, fill_value FROM cleaned WHERE fillable AND content IS NULL"""

UPLOAD_ZONES = f"""{_MODEL_CTES}
SELECT g AS upload_id, id AS record_no, dbscan_cluster, zone_dbscan, zone_knn FROM classified"""

UPLOAD_SCORES = f"""{_MODEL_CTES}, {build_comparison_cte(*MODEL_NAMES)}, {build_score_ctes("g, model")}
SELECT g AS upload_id, * EXCLUDE (g) FROM scores"""

UPLOAD_EXPORTS = f"""{_MODEL_CTES}
SELECT upload_id, record_no, area_name, latitude, longitude, zone_knn
FROM records JOIN upload_files USING (upload_id) JOIN classified ON g = upload_id AND id = record_no
WHERE zone_knn IS NOT NULL AND (zone_filter IS NULL OR list_contains(zone_filter, zone_knn))"""
