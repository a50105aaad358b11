"""DuckDB reference SQL for the search index sync."""

from wardcast.plans.shared_sql import COUNT_COLUMNS, TREND_COLUMNS, with_predictions
from wardcast.plans.store_sql import MATCHES_INDEX_MAPPING, MERGED_CTE


def _documents_sql(table: str) -> str:
    fields = "report_date::VARCHAR AS date, epoch(report_date)::BIGINT AS timestamp, region, region_name"
    return f"""(
        SELECT *, CASE WHEN {MATCHES_INDEX_MAPPING} THEN to_json(fields)::VARCHAR END AS document
        FROM (SELECT {fields}, {COUNT_COLUMNS}, {TREND_COLUMNS} FROM {with_predictions(table)}) fields)"""


SYNC_INDEX_CORRECTIONS = f"""
WITH {MERGED_CTE}
SELECT region || '/' || date AS doc_id,
       CASE WHEN b.document IS NULL THEN 'create' WHEN a.document IS NULL THEN 'delete' ELSE 'replace' END AS action,
       a.* EXCLUDE (document)
FROM {_documents_sql("merged")} a LEFT JOIN {_documents_sql("kept")} b USING (region, date)
WHERE a.document IS DISTINCT FROM b.document"""
