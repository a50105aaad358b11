"""DuckDB SQL reference queries for the forecast jobs."""

from wardcast.plans.shared_sql import (
    DEDUPED_HISTORY_CTE,
    LATEST_TRENDS_CTE,
    TREND_COLUMNS,
    render_per_metric,
    with_predictions,
    regression_sums_sql,
    pivoted_predictions,
    rolling_regression_sums,
    unpivot_sql,
    predict_at,
)

_OUTCOMES_CTE = f"""outcomes AS (
    SELECT region, metric, report_date AS target_date, actual AS outcome
    FROM {unpivot_sql("kept")} WHERE actual IS NOT NULL)"""

TREND_FORECAST_H7 = f"""
WITH {DEDUPED_HISTORY_CTE} SELECT region, report_date, report_date + 7 AS target_date, {TREND_COLUMNS} FROM {with_predictions("kept", horizon=7)}"""

FORECAST_NEXT_14_DAYS = f"""
WITH {DEDUPED_HISTORY_CTE}, {LATEST_TRENDS_CTE},
ahead AS (SELECT *, unnest(range(1, 15))::INT AS horizon, (SELECT max(report_date) FROM kept) AS as_of FROM newest)
SELECT region, horizon, as_of + horizon AS target_date, report_date AS last_date,
       {pivoted_predictions("as_of + horizon - report_date")}
FROM ahead GROUP BY ALL"""

FORECAST_BACKTEST = f"""
WITH {DEDUPED_HISTORY_CTE}, {_OUTCOMES_CTE},
starts AS (SELECT *, unnest([0, 1, 7, 14]) AS horizon FROM {rolling_regression_sums("kept")} WHERE actual IS NOT NULL)
SELECT region, metric, horizon, count(*) AS n_cases, avg(abs({predict_at("horizon")} - outcome)) AS mae,
       avg({predict_at("horizon")} - outcome) AS bias, avg(abs(actual - outcome)) AS naive_mae
FROM (SELECT *, report_date + horizon AS target_date FROM starts) JOIN outcomes USING (region, metric, target_date)
GROUP BY ALL"""

_FORECASTS_PER_LOOKBACK = " UNION ALL ".join(
    f"""SELECT region, metric, report_date + 7 AS target_date, {lookback} AS lookback, {predict_at(7)} AS forecast
        FROM {rolling_regression_sums("kept", lookback)} WHERE actual IS NOT NULL"""
    for lookback in (3, 7, 14, 28)
)

LOOKBACK_SELECTION = f"""
WITH {DEDUPED_HISTORY_CTE}, {_OUTCOMES_CTE}, errors AS (
    SELECT region, metric, lookback, count(*) AS n_cases, sum(abs(forecast - outcome))::BIGINT AS total
    FROM ({_FORECASTS_PER_LOOKBACK}) JOIN outcomes USING (region, metric, target_date) GROUP BY ALL)
SELECT region, metric, n_cases, first(lookback ORDER BY total, lookback) AS best_lookback, min(total) AS best_error,
       max(total) FILTER (lookback = 14) AS default_error
FROM errors GROUP BY ALL"""

_FORECAST_STEPS_CTE = ", ".join(f"""after_{step} AS MATERIALIZED (
        FROM after_{step - 1}
        UNION ALL SELECT region, metric, last_date + 1, {predict_at(1)}, {step} FROM (
            SELECT region, metric, last_date, {regression_sums_sql("report_date - last_date", "actual")}
            FROM (SELECT *, max(report_date) OVER (PARTITION BY region) AS last_date FROM after_{step - 1}
                  QUALIFY row_number() OVER (PARTITION BY region, metric ORDER BY report_date DESC) <= 15)
            GROUP BY ALL))""" for step in range(1, 8))

RECURSIVE_FORECAST = f"""
WITH {DEDUPED_HISTORY_CTE}, after_0 AS (SELECT region, metric, report_date, actual, 0 AS step_no FROM {unpivot_sql("kept")}), {_FORECAST_STEPS_CTE}
SELECT region, step_no, report_date AS target_date,
       {render_per_metric("max(actual) FILTER (metric = '{m}') AS predicted_{m}")}
FROM after_7 WHERE step_no > 0 GROUP BY ALL"""
