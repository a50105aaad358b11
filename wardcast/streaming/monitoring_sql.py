"""DuckDB SQL queries for the final results of the monitoring streams."""

from wardcast.plans.shared_sql import (
    COUNT_SUMS,
    DEDUPED_HISTORY_CTE,
    TOPIC_LINES_CTE,
    render_per_metric,
)

STREAM_DASHBOARD_SUMS = f"""
WITH {DEDUPED_HISTORY_CTE}, received AS (SELECT report_date, count(*) AS n_rows FROM stored GROUP BY ALL)
SELECT report_date, count(*) AS n_regions, n_rows, {COUNT_SUMS}
FROM kept JOIN received USING (report_date) GROUP BY ALL"""

STREAM_LATE_ROWS = f"""
SELECT a.row_id, a.region, a.report_date, max(b.report_date) AS newest_date,
       (newest_date - a.report_date)::INT AS days_behind,
       CASE arg_max({render_per_metric("a.{m} IS NOT DISTINCT FROM b.{m}", " AND ")}, b.row_id)
            FILTER (b.report_date = a.report_date)
            WHEN true THEN 'repeat' WHEN false THEN 'correction' ELSE 'gap_fill' END AS kind
FROM stats_history a JOIN stats_history b ON a.region = b.region AND b.message_seq < a.message_seq
GROUP BY a.row_id, a.region, a.report_date HAVING a.report_date < newest_date"""

STREAM_SILENT_REGIONS = """
WITH pauses AS (
    SELECT region, stored_at AS silent_from,
           lead(stored_at) OVER (PARTITION BY region ORDER BY stored_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(stored_at) OVER ())) - epoch_us(stored_at) AS micros
    FROM (SELECT DISTINCT region, stored_at FROM stats_history))
SELECT region, silent_from, resumed_at, micros // 1000000 AS silent_seconds FROM pauses WHERE micros > 48 * 3600e6"""

STREAM_INGEST_COUNTERS = f"""
WITH {TOPIC_LINES_CTE},
tallies AS (SELECT id, count(*) - count(reason) AS n_valid, count(reason) AS n_invalid FROM judged GROUP BY id)
SELECT date_trunc('hour', produced_at) AS hour_start, count(*) AS n_records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS n_bytes, count(*) - count(header) AS n_rejected_records,
       coalesce(sum(n_valid), 0)::BIGINT AS n_valid_lines, coalesce(sum(n_invalid), 0)::BIGINT AS n_invalid_lines
FROM topic_records LEFT JOIN headers ON record_offset = headers.id LEFT JOIN tallies ON record_offset = tallies.id
GROUP BY ALL"""
