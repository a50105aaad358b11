"""DuckDB SQL reference queries for the daily-file jobs, with a run date of 2024-01-24."""

from wardcast.plans.shared_sql import (
    DATED_FILES_CTE,
    LATEST_VALID_CTE,
    PARSED_CTE,
    REPORT_SELECT_LIST,
    TREND_COLUMNS,
    with_predictions,
)

_FILE_NAME = "strftime(file_date, 'regions-%Y%m%d.csv')"
_LATEST_FILES_CTE = f"""{DATED_FILES_CTE}, newest_files AS (
    SELECT * FROM dated WHERE fetched QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY feed, file_date))"""
BACKFILL_TEXTS_CTE = f"""{_LATEST_FILES_CTE}, texts AS (
    SELECT fetch_id AS id, 0 AS part, body AS text FROM newest_files
    WHERE file_date BETWEEN '2023-12-27' AND '2024-01-15')"""
_PARSED_BACKFILL_CTE = f"{BACKFILL_TEXTS_CTE}, {PARSED_CTE}"
_RUN_RESPONSES_QUERY = """
SELECT feed, run_date,
       coalesce(list(body ORDER BY file_date) FILTER (body IS NOT NULL), []) AS messages,
       coalesce(list(file_date ORDER BY file_date) FILTER (body IS NULL), []) AS skipped_days
FROM (SELECT feed, run_date, run_date - unnest(range(1, 8))::INT AS file_date FROM runs)
LEFT JOIN newest_files USING (feed, file_date) GROUP BY ALL"""

ASSEMBLE_WEEKLY_BATCHES = f"""
WITH {_LATEST_FILES_CTE},
runs AS (SELECT DISTINCT feed, file_date + (7 - (isodow(file_date) + 1) % 7)::INT AS run_date FROM dated)
{_RUN_RESPONSES_QUERY}"""

TRAILING_WEEK_ANSWERS = f"""
WITH {_LATEST_FILES_CTE},
runs AS (SELECT DISTINCT feed, DATE '2024-01-24' AS run_date FROM daily_files)
{_RUN_RESPONSES_QUERY}"""

BACKFILL_DAILY_FILES = f"WITH {_PARSED_BACKFILL_CTE}, {LATEST_VALID_CTE} SELECT {REPORT_SELECT_LIST}, {TREND_COLUMNS} FROM {with_predictions('last_valid')}"

BACKFILL_SKIPPED_DAYS = f"""
WITH {_PARSED_BACKFILL_CTE},
expected AS (SELECT feed, DATE '2023-12-27' + unnest(range(20))::INT AS file_date FROM daily_files GROUP BY feed)
SELECT feed, file_date, fetch_id, CASE WHEN fetch_id IS NULL THEN 'not_fetched' ELSE 'unusable' END AS reason,
       {_FILE_NAME} AS file_name
FROM expected LEFT JOIN newest_files USING (feed, file_date) ANTI JOIN headers ON fetch_id = id"""

MISSING_DAILY_FILES = f"""
WITH {DATED_FILES_CTE},
calendar AS (SELECT generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)::DATE[] FROM dated),
expected AS (SELECT feed, unnest((FROM calendar)) AS file_date FROM daily_files GROUP BY feed)
SELECT feed, file_date, {_FILE_NAME} AS file_name, count(fetch_id) AS n_attempts,
       arg_max_null(http_status, fetch_id) AS last_status
FROM expected LEFT JOIN dated USING (feed, file_date)
GROUP BY feed, file_date HAVING count(*) FILTER (fetched) = 0"""
