"""DuckDB SQL queries for the messages that the publishing streams extract from their input."""

from wardcast.plans.files_sql import BACKFILL_TEXTS_CTE
from wardcast.plans.shared_sql import DECODED_CTE, json_object, json_string

# The next three queries return ``id``, ``part`` and ``text``; ``text`` is null for malformed input.
FILE_MESSAGES = f"WITH {BACKFILL_TEXTS_CTE} FROM texts"

EVENT_MESSAGES = f"""
SELECT event_seq AS id, 0 AS part, {json_string("document", "$.message")} AS text
FROM (SELECT event_seq, {json_object("payload")} AS document FROM shipper_events)"""

POLL_MESSAGES = f"""
WITH answers AS (
    SELECT poll_id AS id,
           CASE WHEN json_type(document, '$.message') = 'ARRAY'
                THEN json_extract(document, '$.message[*]') END AS elements
    FROM (SELECT poll_id, {json_object("body")} AS document FROM weekly_polls))
SELECT id, part, {json_string("element", "$")} AS text
FROM (SELECT id, generate_subscripts(elements, 1)::INT AS part, unnest(elements) AS element FROM answers)
UNION ALL SELECT id, 0, NULL FROM answers WHERE elements IS NULL"""

WITHIN_RECORD_SIZE_LIMIT = (
    "strlen(json_object('message', text, 'uuid', repeat('0', 36))) <= 10485880"
)

STREAM_DEDUP_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT min(record_offset) AS record_offset, message FROM decoded WHERE message IS NOT NULL GROUP BY message"""
