"""DuckDB SQL reference queries for the daily-file checks."""

from wardcast.plans.shared_sql import (
    DEDUPED_HISTORY_CTE,
    LATEST_VALID_CTE,
    PARSED_CTE,
    render_per_metric,
)
from wardcast.schema import REPORT_FIELDS

_PARSED_FILES_CTE = f"""
texts AS (SELECT fetch_id AS id, 0 AS part, body AS text FROM daily_files WHERE http_status = 200), {PARSED_CTE}"""

CSV_HEADER_DRIFT = f"""
WITH {_PARSED_FILES_CTE}
SELECT feed, min(id) AS first_fetch_id, max(id) AS last_fetch_id, header,
       [name FOR name IN header IF name NOT IN {REPORT_FIELDS}] AS extra_columns,
       count(DISTINCT id) AS n_files, count(line_no) AS n_lines
FROM headers JOIN daily_files ON id = fetch_id LEFT JOIN data_lines USING (id) GROUP BY feed, header"""

CSV_COLUMN_TYPES = rf"""
WITH {_PARSED_FILES_CTE},
names AS (SELECT id, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no FROM headers),
cells AS (
    SELECT names.*, trim(fields[column_no], ' ') AS cell
    FROM names LEFT JOIN (FROM data_lines WHERE NOT ragged) USING (id))
SELECT id AS fetch_id, column_no, column_name,
       CASE WHEN count(*) FILTER (cell != '') = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '(-?[0-9]+)?')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(*) FILTER (cell != '') AS n_values, count(*) FILTER (cell = '') AS n_empty
FROM cells GROUP BY id, column_no, column_name"""

RECONCILE_FILES_WITH_STORE = f"""
WITH {_PARSED_FILES_CTE}, {LATEST_VALID_CTE}, {DEDUPED_HISTORY_CTE}
SELECT region, report_date,
       CASE WHEN row_id IS NULL THEN 'missing_in_store' WHEN id IS NULL THEN 'missing_in_files'
            WHEN {render_per_metric("f.{m} IS DISTINCT FROM s.{m}", " OR ")} THEN 'different' END AS finding,
       {render_per_metric("f.{m} AS file_{m}")}, {render_per_metric("s.{m} AS stored_{m}")}
FROM last_valid f FULL JOIN kept s USING (region, report_date)
WHERE finding IS NOT NULL
  AND report_date IN (SELECT report_date FROM last_valid INTERSECT SELECT report_date FROM kept)"""
