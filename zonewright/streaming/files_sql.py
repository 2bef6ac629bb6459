"""DuckDB SQL for the expected output of the census and upload streams after all input is processed."""

from zonewright.plans.census_sql import ACCEPTED_LINES, REJECTED_LINES
from zonewright.plans.uploads_sql import UPLOAD_ZONES

LINE_OUTCOMES = f"""
SELECT line_id, 'accepted' AS outcome, area_id, latitude, longitude, zone_type FROM ({ACCEPTED_LINES})
UNION ALL BY NAME SELECT line_id, reason AS outcome FROM ({REJECTED_LINES})"""

UPLOAD_ZONE_COUNTS = f"""
SELECT upload_id, zone_knn, count(*) AS n_records, 100 * count(*) / sum(count(*)) OVER (PARTITION BY upload_id) AS pct
FROM ({UPLOAD_ZONES}) GROUP BY upload_id, zone_knn QUALIFY zone_knn IS NOT NULL"""
