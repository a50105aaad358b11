"""DuckDB SQL equivalents of the final output of the landing streams."""

from wardcast.plans.shared_sql import (
    DATED_FILES_CTE,
    FEATURES_CTE,
    LANDED_CTE,
    PARSED_CTE,
    REPORT_SELECT_LIST,
)

STREAM_FILE_INGEST = f"""
WITH {DATED_FILES_CTE}, texts AS (SELECT fetch_id AS id, 0 AS part, body AS text FROM dated WHERE fetched), {PARSED_CTE}
SELECT fetch_id, line_no, feed, file_date, {REPORT_SELECT_LIST} FROM valid JOIN dated ON id = fetch_id"""

STREAM_LABEL_REPORTS = f"""
WITH {FEATURES_CTE}, {LANDED_CTE}
SELECT line_id, region, report_date, region_name, istat_id IS NOT NULL AS has_feature, iso_3166_2, label_en, label_it
FROM landed LEFT JOIN features ON region = istat_id"""
