"""DuckDB SQL equivalents of the final output of the trend-fitting streams."""

from wardcast.plans.shared_sql import (
    CHART_SUMS,
    LATEST_VALID_CTE,
    PARSED_CTE,
    REPORT_SELECT_LIST,
    HISTORY_CTE,
    TOPIC_LINES_CTE,
    TREND_COLUMNS,
    with_predictions,
    with_arrival_predictions,
    regression_sums_sql,
    pivoted_predictions,
    unpivot_sql,
)
from wardcast.streaming.publishing_sql import (
    EVENT_MESSAGES,
    WITHIN_RECORD_SIZE_LIMIT,
    POLL_MESSAGES,
)

_ARRIVALS = f"""
SELECT id, line_no, {REPORT_SELECT_LIST}, id::HUGEINT AS arrival, row_number() OVER (ORDER BY id, line_no) AS serial FROM valid"""
_APPENDED_FACTS = f"SELECT id AS record_offset, line_no, {REPORT_SELECT_LIST}, {TREND_COLUMNS} FROM {with_arrival_predictions('arrivals')}"
_REBUILT_FACTS = f"SELECT {REPORT_SELECT_LIST}, {TREND_COLUMNS} FROM {with_predictions('last_valid')}"

STREAM_TREND_APPEND = (
    f"WITH {TOPIC_LINES_CTE}, arrivals AS ({_ARRIVALS}) {_APPENDED_FACTS}"
)

RESUME_TREND_APPEND = f"""
WITH {TOPIC_LINES_CTE}, {HISTORY_CTE}, arrivals AS (
    {_ARRIVALS}
    UNION ALL BY NAME
    SELECT {REPORT_SELECT_LIST}, {-(2**64)} AS arrival, -row_number() OVER (ORDER BY row_id DESC) AS serial FROM stored)
{_APPENDED_FACTS} WHERE id IS NOT NULL"""

EVENTS_TO_DASHBOARD = f"""
WITH texts AS MATERIALIZED (FROM ({EVENT_MESSAGES}) WHERE {WITHIN_RECORD_SIZE_LIMIT}), {PARSED_CTE}, arrivals AS ({_ARRIVALS})
SELECT report_date, {CHART_SUMS} FROM {with_arrival_predictions("arrivals")} GROUP BY ALL"""

STREAM_EVENT_TIME_FIT = f"WITH {TOPIC_LINES_CTE}, {LATEST_VALID_CTE} {_REBUILT_FACTS}"

WEEKLY_INCREMENTAL_RUN = f"WITH texts AS ({POLL_MESSAGES}), {PARSED_CTE}, {LATEST_VALID_CTE} {_REBUILT_FACTS}"

STREAM_STATEFUL_FIT = f"""
WITH {HISTORY_CTE},
states AS (
    SELECT m.message_seq, m.region, max(s.row_id) AS row_id,
           max(s.report_date) OVER (PARTITION BY m.message_seq, m.region) AS latest_date
    FROM (SELECT DISTINCT message_seq, region FROM stored) m
    JOIN stored s ON s.region = m.region AND s.message_seq <= m.message_seq
    GROUP BY m.message_seq, m.region, s.report_date
    QUALIFY row_number() OVER (PARTITION BY m.message_seq, m.region ORDER BY s.report_date DESC) <= 15),
sums AS (
    SELECT states.message_seq, states.region, latest_date, metric, count(*)::INT AS n_days,
           {regression_sums_sql("report_date - latest_date", "actual")}
    FROM states JOIN {unpivot_sql("stored")} USING (row_id) GROUP BY ALL)
SELECT message_seq, region, latest_date, n_days, {pivoted_predictions(0)} FROM sums GROUP BY ALL"""
