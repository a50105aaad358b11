"""DuckDB reference SQL for the map jobs."""

from wardcast.plans.shared_sql import (
    COUNT_COLUMNS,
    FEATURES_CTE,
    DEDUPED_HISTORY_CTE,
    LATEST_TRENDS_CTE,
    SCALED_COVARIANCE,
    TREND_COLUMNS,
    with_predictions,
)

ROW_COUNTS_CTE = "row_counts AS (SELECT region AS istat_id, count(*) AS n FROM stats_history GROUP BY ALL)"

LOAD_REGION_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT istat_id, feature_id, iso_3166_2, label_en, label_it, geometry_type, polygons, len(polygons)::INT AS n_polygons,
       len(positions)::INT AS n_positions, min_lon, min_lat, max_lon, max_lat
FROM features"""

DASHBOARD_REGION_MAP = f"""
WITH {FEATURES_CTE}, {ROW_COUNTS_CTE}
SELECT istat_id, label_it, coalesce(n, 0) AS n_rows FROM features LEFT JOIN row_counts USING (istat_id)
WHERE min_lon <= 45 AND max_lon >= -22.5 AND min_lat <= 55.77657::DOUBLE AND max_lat >= 21.94305::DOUBLE"""

MAP_LATEST_TREND = f"""
WITH {FEATURES_CTE}, {DEDUPED_HISTORY_CTE}
SELECT istat_id, label_it, report_date, {COUNT_COLUMNS}, {TREND_COLUMNS} FROM features JOIN {with_predictions("kept")} ON istat_id = region
QUALIFY report_date = max(report_date) OVER (PARTITION BY region)"""

UNMATCHED_REGIONS = f"""
WITH {FEATURES_CTE}, {ROW_COUNTS_CTE},
upload_counts AS (SELECT istat_id, count(*) AS n_uploads FROM region_features WHERE istat_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT istat_id AS code,
           CASE WHEN n_uploads IS NULL THEN 'no_feature' WHEN n IS NULL THEN 'no_rows'
                WHEN istat_id NOT IN (SELECT istat_id FROM features) THEN 'no_valid_geometry' END AS finding,
           coalesce(n, 0) AS n_rows, coalesce(n_uploads, 0) AS n_features
    FROM row_counts FULL JOIN upload_counts USING (istat_id))
WHERE finding IS NOT NULL"""

RISING_REGION_CLUSTERS = f"""
WITH RECURSIVE {FEATURES_CTE}, {DEDUPED_HISTORY_CTE}, {LATEST_TRENDS_CTE},
corners AS (
    SELECT DISTINCT region, unnest(positions) AS corner FROM features JOIN newest ON istat_id = region
    WHERE metric = 'hospitalized' AND {SCALED_COVARIANCE} > 0),
neighbours AS MATERIALIZED (SELECT DISTINCT a.region, b.region AS other FROM corners a JOIN corners b USING (corner)),
reached(region, other) AS (
    FROM neighbours UNION SELECT r.region, n.other FROM reached r JOIN neighbours n ON r.other = n.region)
SELECT region, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL"""
