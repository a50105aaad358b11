"""DuckDB SQL reference queries for the history jobs."""

from wardcast.plans.shared_sql import (
    COUNT_COLUMNS,
    DEDUPED_HISTORY_CTE,
    LANDED_CTE,
    REPORT_SELECT_LIST,
    WEEK_START,
    HISTORY_CTE,
    render_per_metric,
    unpivot_sql,
)

HISTORY_POINT_LOOKUP = f"""
WITH {DEDUPED_HISTORY_CTE}
SELECT row_number() OVER (ORDER BY report_date DESC)::INT AS recency, {REPORT_SELECT_LIST}
FROM kept WHERE region = '07' AND report_date < '2023-12-01' ORDER BY recency LIMIT 14"""

_LATEST_14_TEMPLATE = "coalesce((list(k.{m} ORDER BY k.report_date DESC) FILTER (row_id IS NOT NULL))[:14], [])"

HISTORY_ASOF_TOP14 = f"""
WITH {DEDUPED_HISTORY_CTE}, {LANDED_CTE}
SELECT a.region, a.report_date, least(count(row_id), 14)::INT AS n_history,
       {_LATEST_14_TEMPLATE.format(m="report_date")} AS history_dates, {render_per_metric(_LATEST_14_TEMPLATE + " AS history_{m}")}
FROM (SELECT DISTINCT region, report_date FROM landed) a
LEFT JOIN kept k ON k.region = a.region AND k.report_date < a.report_date
GROUP BY a.region, a.report_date"""

AUDIT_HISTORY = f"""
SELECT region, count(*) AS n_rows, count(DISTINCT report_date) AS n_days,
       count(*) FILTER (list_count([{COUNT_COLUMNS}]) < 3) AS n_null, count(*) FILTER (least({COUNT_COLUMNS}) < 0) AS n_negative,
       count(*) FILTER (epoch_seconds != epoch(report_date)) AS n_bad_epoch,
       count(DISTINCT report_date) FILTER (n_variants > 1) AS n_conflict_days, count(DISTINCT region_name) AS n_names
FROM (SELECT *, count(DISTINCT [{COUNT_COLUMNS}]) OVER (PARTITION BY region, report_date) AS n_variants FROM stats_history)
GROUP BY region"""

REVISION_HISTORY = f"""
WITH {HISTORY_CTE},
marked AS (
    SELECT *, lag([{COUNT_COLUMNS}]) OVER (PARTITION BY region, report_date ORDER BY row_id)
              IS DISTINCT FROM [{COUNT_COLUMNS}] AS starts
    FROM stored),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY region, report_date ORDER BY row_id)::INT AS version_no FROM marked)
SELECT region, report_date, version_no, {COUNT_COLUMNS}, min(row_id) AS from_row_id,
       lead(min(row_id)) OVER (PARTITION BY region, report_date ORDER BY version_no) AS to_row_id, count(*) AS n_rows
FROM numbered GROUP BY region, report_date, version_no, {COUNT_COLUMNS}"""

REGION_REPORTING_GAPS = """
WITH calendars AS (
    SELECT region, unnest(generate_series(min(report_date), (SELECT max(report_date) FROM stats_history),
                                          INTERVAL 1 DAY))::DATE AS report_date
    FROM stats_history GROUP BY region),
unreported AS (
    SELECT *, report_date - row_number() OVER (PARTITION BY region ORDER BY report_date)::INT AS gap
    FROM calendars ANTI JOIN stats_history USING (region, report_date))
SELECT region, min(report_date) AS gap_start, max(report_date) AS gap_end, count(*)::INT AS n_days,
       gap_end = (SELECT max(report_date) FROM stats_history) AS ongoing
FROM unreported GROUP BY region, gap"""

WEEKLY_REGION_SUMMARY = f"""
WITH {DEDUPED_HISTORY_CTE}, weeks AS (
    SELECT region, {WEEK_START} AS week_start, metric, count(*)::INT AS n_days, avg(actual) AS mean_count,
           max(actual) AS peak, arg_max(actual, report_date) AS last_count
    FROM {unpivot_sql("kept")} WHERE actual IS NOT NULL GROUP BY ALL)
SELECT a.*, a.last_count - b.last_count AS weekly_change
FROM weeks a LEFT JOIN weeks b ON a.region = b.region AND a.metric = b.metric AND a.week_start = b.week_start + 7"""
