"""DuckDB SQL equivalents of the fact table jobs."""

from wardcast.plans.shared_sql import (
    COUNT_COLUMNS,
    DEDUPED_HISTORY_CTE,
    LANDED_CTE,
    REPORT_SELECT_LIST,
    HISTORY_CTE,
    TREND_COLUMNS,
    render_per_metric,
    with_predictions,
    latest_per_day,
)

MERGED_CTE = f"""{DEDUPED_HISTORY_CTE}, {LANDED_CTE}, last_landed AS {latest_per_day("landed", "line_id DESC")},
merged AS (
    SELECT {REPORT_SELECT_LIST} FROM last_landed
    UNION ALL SELECT {REPORT_SELECT_LIST} FROM kept ANTI JOIN last_landed USING (region, report_date))"""
_VALUES_DIFFER = "a.region_name != b.region_name OR " + render_per_metric(
    "a.{m} IS DISTINCT FROM b.{m}", " OR "
)

TREND_FIT_DAILY = f"WITH {DEDUPED_HISTORY_CTE} SELECT {REPORT_SELECT_LIST}, {TREND_COLUMNS} FROM {with_predictions('kept')}"

APPEND_REPORT_LINES = f"""
WITH {HISTORY_CTE}, {LANDED_CTE}
SELECT 'history' AS origin, row_id AS origin_id, {REPORT_SELECT_LIST} FROM stored
UNION ALL SELECT 'new', line_id, {REPORT_SELECT_LIST} FROM landed"""

MERGE_REPORT_LINES = f"""
WITH {MERGED_CTE}
SELECT a.*, CASE WHEN row_id IS NULL THEN 'inserted' WHEN {_VALUES_DIFFER} THEN 'updated'
                 ELSE 'unchanged' END AS change
FROM merged a LEFT JOIN kept b USING (region, report_date)"""

LATE_ROW_REPAIR = f"""
WITH {MERGED_CTE}
SELECT region, report_date,
       CASE WHEN row_id IS NULL THEN 'inserted' WHEN {_VALUES_DIFFER} THEN 'corrected'
            WHEN {render_per_metric("a.predicted_{m} IS DISTINCT FROM b.predicted_{m}", " OR ")} THEN 'refitted'
       END AS change,
       a.region_name, {render_per_metric("a.{m}")}, {render_per_metric("a.predicted_{m}")}
FROM {with_predictions("merged")} a LEFT JOIN {with_predictions("kept")} b USING (region, report_date)
WHERE change IS NOT NULL"""

COMPACT_HISTORY = f"""
WITH {DEDUPED_HISTORY_CTE}, tallies AS (
    SELECT region, report_date, count(*) AS n_rows, count(DISTINCT [{COUNT_COLUMNS}]) AS n_variants,
           min(row_id) AS first_row_id
    FROM stored GROUP BY ALL)
SELECT region, report_date, row_id, region_name, {COUNT_COLUMNS}, n_rows, n_variants, first_row_id
FROM kept JOIN tallies USING (region, report_date)"""

MATCHES_INDEX_MAPPING = f"list_count([try_cast(number AS INT) FOR number IN [timestamp, {COUNT_COLUMNS}, {TREND_COLUMNS}]]) = 7"

EXPORT_INDEX_DOCUMENTS = f"""
WITH {DEDUPED_HISTORY_CTE}, documents AS (
    SELECT report_date AS date, epoch(report_date)::BIGINT AS timestamp, region, region_name, {COUNT_COLUMNS}, {TREND_COLUMNS}
    FROM {with_predictions("kept")})
SELECT region, date AS report_date,
       CASE WHEN {MATCHES_INDEX_MAPPING} THEN 'exported' ELSE 'rejected' END AS outcome,
       CASE WHEN outcome = 'exported' THEN to_json(documents)::VARCHAR END AS document
FROM documents"""
