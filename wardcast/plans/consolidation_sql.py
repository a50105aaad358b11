"""DuckDB reference query for the consolidated history of all sources."""

from wardcast.plans.consolidation import SOURCES
from wardcast.plans.shared_sql import (
    COUNT_COLUMNS,
    DECODED_CTE,
    LANDED_CTE,
    PARSED_CTE,
    HISTORY_CTE,
    TREND_COLUMNS,
    with_predictions,
    latest_per_day,
)
from wardcast.streaming.publishing_sql import EVENT_MESSAGES, POLL_MESSAGES

_FACT_COLUMNS = f"region, report_date, region_name, {COUNT_COLUMNS}"

# Each text's ID is a struct of its source number, source row ID and arrival time.
CONSOLIDATE_ALL_SOURCES = f"""
WITH {HISTORY_CTE}, {LANDED_CTE}, {DECODED_CTE},
received(number, source_id, came, part, text) AS (
    SELECT 3, fetch_id, fetched_at, 0, body FROM daily_files WHERE http_status = 200
    UNION ALL SELECT 4, record_offset, produced_at, 0, message FROM decoded
    UNION ALL SELECT 5, id, received_at, part, text FROM ({EVENT_MESSAGES}) JOIN shipper_events ON id = event_seq
    UNION ALL SELECT 6, id, polled_at, part, text FROM ({POLL_MESSAGES}) JOIN weekly_polls ON id = poll_id),
texts AS MATERIALIZED (SELECT struct_pack(number, source_id, came) AS id, part, text FROM received),
{PARSED_CTE},
reports AS (
    SELECT id.number, id.source_id, id.came, part, line_no, {_FACT_COLUMNS} FROM valid
    UNION ALL SELECT 1, row_id, stored_at, 0, 0, {_FACT_COLUMNS} FROM stored
    UNION ALL SELECT 2, line_id, received_at, 0, 0, {_FACT_COLUMNS} FROM landed),
offers AS (
    SELECT *, count(*) OVER (PARTITION BY region, report_date)::INT AS n_sources
    FROM (FROM reports QUALIFY row_number() OVER (
              PARTITION BY region, report_date, number ORDER BY source_id DESC, part DESC, line_no DESC) = 1)),
winners AS MATERIALIZED {latest_per_day("offers", "came DESC, number DESC")}
SELECT region, report_date, {list(SOURCES)}[number] AS source, source_id, n_sources, region_name, {COUNT_COLUMNS}, {TREND_COLUMNS}
FROM {with_predictions("winners")}"""
