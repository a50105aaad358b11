"""DuckDB reference SQL for the ingestion jobs."""

from wardcast.plans.shared_sql import (
    DECODED_CTE,
    LANDED_CTE,
    REPORT_SELECT_LIST,
    TOPIC_LINES_CTE,
    cast_and_validate,
)
from wardcast.schema import REPORT_FIELDS

DECODE_TOPIC_RECORDS = f"""
WITH {DECODED_CTE}
SELECT record_offset,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty' WHEN utf8 IS NULL THEN 'bad_utf8'
            WHEN document IS NULL THEN 'bad_json' WHEN message IS NULL THEN 'no_message' ELSE 'ok' END AS status,
       uuid, message, octet_length(record_value) AS value_bytes
FROM decoded"""

PARSE_TOPIC_MESSAGES = f"""
WITH {TOPIC_LINES_CTE}
SELECT id AS record_offset, line_no, {", ".join(REPORT_FIELDS)}, ragged FROM data_lines"""

QUARANTINE_TOPIC_INPUT = f"""
WITH {TOPIC_LINES_CTE}
SELECT id AS record_offset, 0 AS line_no, CASE WHEN text IS NULL THEN 'envelope' ELSE 'text' END AS reason
FROM texts ANTI JOIN headers USING (id, part)
UNION ALL SELECT id, line_no, reason FROM judged WHERE reason IS NOT NULL"""

NORMALIZE_REPORT_LINES = f"""
WITH {LANDED_CTE}
SELECT DISTINCT line_id, fault AS reason FROM {cast_and_validate("report_lines")} WHERE fault IS NOT NULL
UNION ALL BY NAME SELECT line_id, {REPORT_SELECT_LIST} FROM landed"""
