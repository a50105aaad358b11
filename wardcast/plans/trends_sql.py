"""DuckDB SQL equivalents of the trend jobs."""

from wardcast.plans.shared_sql import (
    COUNT_SUMS,
    COUNT_COLUMNS,
    DEDUPED_HISTORY_CTE,
    INTERCEPT,
    SCALED_COVARIANCE,
    SCALED_X_VARIANCE,
    SCALED_Y_VARIANCE,
    SLOPE,
    TREND_COLUMNS,
    render_per_metric,
    with_arrival_predictions,
    regression_sums_sql,
    rolling_regression_sums,
    unpivot_sql,
    predict_at,
)

LIVE_TRENDS_CTE = f"""{DEDUPED_HISTORY_CTE}, arrivals AS (SELECT *, message_seq AS arrival, row_id AS serial FROM stored),
live AS {with_arrival_predictions("arrivals")}"""

ARRIVAL_ORDER_FIT = f"WITH {LIVE_TRENDS_CTE} SELECT row_id, region, report_date, {COUNT_COLUMNS}, {TREND_COLUMNS} FROM live"

ARRIVAL_ORDER_DRIFT = f"""
WITH {LIVE_TRENDS_CTE}, drifts AS (
    SELECT region, metric, CASE WHEN actual IS NOT NULL THEN
           abs({predict_at(0)} - CASE metric {render_per_metric("WHEN '{m}' THEN predicted_{m}", " ")} END) END AS drift
    FROM {rolling_regression_sums("kept")} JOIN (FROM live SEMI JOIN kept USING (row_id)) USING (region, report_date))
SELECT region, metric, count(drift) AS n_rows, count(*) FILTER (drift > 0) AS n_different,
       coalesce(sum(drift), 0)::BIGINT AS total_drift, coalesce(max(drift), 0) AS max_drift
FROM drifts GROUP BY ALL"""

METRIC_SERIES_LONG = f"""
WITH {DEDUPED_HISTORY_CTE}
SELECT region, report_date, metric, actual, {predict_at(0)} AS predicted, actual - predicted AS residual
FROM {rolling_regression_sums("kept")}"""

FIT_PER_REGION = f"""
WITH {DEDUPED_HISTORY_CTE}, points AS (
    SELECT *, min(report_date) FILTER (actual IS NOT NULL) OVER (PARTITION BY region, metric) AS first_date
    FROM {unpivot_sql("kept")}),
sums AS (
    SELECT region, metric, first_date, max(report_date) FILTER (actual IS NOT NULL) AS last_date,
           {regression_sums_sql("report_date - first_date", "actual")}
    FROM points GROUP BY ALL)
SELECT region, metric, n AS n_points, first_date, last_date, {SLOPE} AS slope, {INTERCEPT} AS intercept,
       CASE WHEN {SCALED_Y_VARIANCE} > 0 THEN pow({SCALED_COVARIANCE}::DOUBLE, 2) / {SCALED_X_VARIANCE}::DOUBLE / {SCALED_Y_VARIANCE}::DOUBLE END AS r2
FROM sums"""

ROLLING_TREND_COEFFICIENTS = f"""
WITH {DEDUPED_HISTORY_CTE}
SELECT region, report_date, metric, n::INT AS n_points, {SLOPE} AS slope, {INTERCEPT} AS level,
       CASE WHEN n > 2 THEN sqrt(({SCALED_Y_VARIANCE} * {SCALED_X_VARIANCE} - {SCALED_COVARIANCE} * {SCALED_COVARIANCE})::DOUBLE / ((n - 2) * {SCALED_X_VARIANCE} * {SCALED_X_VARIANCE})::DOUBLE)
       END AS slope_error
FROM {rolling_regression_sums("kept")}"""

OVERALL_TREND_FIT = f"""
WITH {DEDUPED_HISTORY_CTE}, totals AS (SELECT 'all' AS region, report_date, {COUNT_SUMS} FROM kept GROUP BY ALL),
reporting AS (SELECT report_date, metric, count(actual) AS n_regions FROM {unpivot_sql("kept")} GROUP BY ALL)
SELECT report_date, metric, n_regions, actual AS total, {predict_at(0)} AS predicted, {predict_at(7)} AS forecast_7
FROM {rolling_regression_sums("totals")} JOIN reporting USING (report_date, metric)"""

TREND_OUTLIERS = f"""
WITH {DEDUPED_HISTORY_CTE}, tested AS (SELECT *, {predict_at(0)} AS expected FROM {rolling_regression_sums("kept", nearest=1)} WHERE n >= 7)
SELECT region, report_date, metric, actual, expected, n::INT AS n_points,
       CASE WHEN actual > expected THEN 'high' ELSE 'low' END AS direction
FROM tested
WHERE (actual - expected)::HUGEINT * (actual - expected)
      > greatest(16, 16 * ({SCALED_Y_VARIANCE} * {SCALED_X_VARIANCE} - {SCALED_COVARIANCE} * {SCALED_COVARIANCE}) // (n * (n - 2) * {SCALED_X_VARIANCE}))"""

TREND_PHASES = f"""
WITH {DEDUPED_HISTORY_CTE}, directed AS (
    SELECT *, CASE WHEN {SCALED_COVARIANCE} > 0 THEN 'rising' WHEN {SCALED_COVARIANCE} < 0 THEN 'falling' ELSE 'flat' END AS direction
    FROM {rolling_regression_sums("kept")}),
phased AS (
    SELECT *, row_number() OVER (PARTITION BY region, metric ORDER BY report_date)
            - row_number() OVER (PARTITION BY region, metric, direction ORDER BY report_date) AS phase
    FROM directed)
SELECT region, metric, min(report_date) AS start_date, max(report_date) AS end_date, direction,
       count(*) AS n_rows, max(actual) AS peak
FROM phased GROUP BY region, metric, direction, phase"""

FASTEST_RISING_REGIONS = f"""
WITH {DEDUPED_HISTORY_CTE}
SELECT report_date, metric,
       row_number() OVER (PARTITION BY report_date, metric
                          ORDER BY {SCALED_COVARIANCE} * {10**18} // {SCALED_X_VARIANCE} DESC,
                                   {SCALED_COVARIANCE} * {10**18} % {SCALED_X_VARIANCE} * {10**18} // {SCALED_X_VARIANCE} DESC, region)::INT AS place,
       region, {SLOPE} AS slope, actual
FROM {rolling_regression_sums("kept")} WHERE {SCALED_COVARIANCE} > 0 QUALIFY place <= 10"""
