"""DuckDB SQL reference queries for the dashboard line-chart jobs."""

from wardcast.plans.shared_sql import (
    CHART_SUMS,
    COUNT_SUMS,
    DEDUPED_HISTORY_CTE,
    HISTORY_CTE,
    with_predictions,
    unpivot_sql,
)
from wardcast.plans.trends_sql import LIVE_TRENDS_CTE
from wardcast.schema import METRICS

VIEW_PREDICATE = """(coalesce(len(region_filter), 0) = 0 OR list_contains(region_filter, region))
    AND report_date BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity')"""

DASHBOARD_DAILY_SUMS = f"WITH {DEDUPED_HISTORY_CTE} SELECT report_date, {CHART_SUMS} FROM {with_predictions('kept')} GROUP BY ALL"

DASHBOARD_LIVE_SUMS = (
    f"WITH {LIVE_TRENDS_CTE} SELECT report_date, {CHART_SUMS} FROM live GROUP BY ALL"
)

DASHBOARD_FILTERED_SUMS = f"""
WITH {DEDUPED_HISTORY_CTE}
SELECT view_id, report_date, {CHART_SUMS} FROM dashboard_views JOIN {with_predictions("kept")} ON {VIEW_PREDICATE} GROUP BY ALL"""

DASHBOARD_WEEKLY_VINTAGES = f"""
WITH {HISTORY_CTE},
noons AS (
    SELECT min(stored_at) AS earliest,
           unnest(generate_series(date_trunc('day', earliest) + INTERVAL 12 HOUR, max(stored_at),
                                  INTERVAL 1 DAY)) AS noon
    FROM stored),
known AS (
    SELECT * FROM noons JOIN stored ON stored_at <= noon WHERE isodow(noon) = 6 AND noon >= earliest
    QUALIFY row_id = max(row_id) OVER (PARTITION BY noon, region, report_date))
SELECT noon::DATE AS run_date, report_date, count(*) AS n_regions, {COUNT_SUMS} FROM known GROUP BY ALL"""

DASHBOARD_DUPLICATE_INFLATION = f"""
WITH {DEDUPED_HISTORY_CTE}
SELECT report_date, metric, count(*) AS n_rows, count(DISTINCT region) AS n_regions, sum(actual)::BIGINT AS stored_sum,
       (sum(actual) FILTER (row_id IN (SELECT row_id FROM kept)))::BIGINT AS clean_sum,
       coalesce(sum(CASE WHEN row_id IN (SELECT row_id FROM kept) THEN 0 ELSE actual END), 0)::BIGINT AS excess
FROM {unpivot_sql("stored")} GROUP BY report_date, metric"""

DASHBOARD_CARRY_FORWARD_SUMS = f"""
WITH {DEDUPED_HISTORY_CTE},
days AS (SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS day FROM kept),
calendar AS (SELECT day, unnest({list(METRICS)}) AS metric FROM days),
standing AS (
    SELECT day, c.metric, report_date, actual
    FROM calendar c LEFT JOIN (FROM {unpivot_sql("kept")} WHERE actual IS NOT NULL) k
      ON k.metric = c.metric AND report_date BETWEEN day - 14 AND day
    QUALIFY row_number() OVER (PARTITION BY day, c.metric, region ORDER BY report_date DESC) = 1)
SELECT day AS report_date, metric, sum(actual)::BIGINT AS total,
       count(*) FILTER (standing.report_date = day) AS n_reported,
       count(*) FILTER (standing.report_date < day) AS n_carried
FROM standing GROUP BY day, metric"""
