"""DuckDB SQL equivalents of the tile index and on-demand tile jobs."""

from wardcast.plans.maps_sql import ROW_COUNTS_CTE
from wardcast.plans.shared_sql import FEATURES_CTE


def _tile_coordinate(world_coord: str) -> str:
    return f"least(greatest(floor({world_coord} * pow(2, zoom)), 0), pow(2, zoom) - 1)::INT"


def _row(lat: str) -> str:
    return _tile_coordinate(
        f"(0.5 - ln(tan(pi() / 4 + radians(least(greatest({lat}, -89), 89)) / 2)) / (2 * pi()))"
    )


MAP_TILE_INDEX = f"""
WITH {FEATURES_CTE}, {ROW_COUNTS_CTE},
zoomed AS (SELECT istat_id, min_lon, min_lat, max_lon, max_lat, unnest([4, 7, 10]) AS zoom FROM features),
strips AS (
    SELECT *, unnest(generate_series({_tile_coordinate("(min_lon + 180) / 360")}, {_tile_coordinate("(max_lon + 180) / 360")}))::INT AS tile_x
    FROM zoomed),
covered AS (SELECT *, unnest(generate_series({_row("max_lat")}, {_row("min_lat")}))::INT AS tile_y FROM strips)
SELECT zoom, tile_x, tile_y, list(istat_id ORDER BY istat_id) AS istat_ids, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM covered LEFT JOIN row_counts USING (istat_id) GROUP BY ALL"""


_TILE_BOUNDS = f"""{_tile_coordinate("(min_lon + 180) / 360")} AS west, {_tile_coordinate("(max_lon + 180) / 360")} AS east,
               {_row("max_lat")} AS north, {_row("min_lat")} AS south"""

MAP_TILES_ON_DEMAND = f"""
WITH {FEATURES_CTE},
extents AS MATERIALIZED (
    SELECT *, unnest(range(25))::INT AS zoom FROM (SELECT view_id, unnest(map_buffer) FROM dashboard_views)
    WHERE min_lon <= max_lon AND min_lat <= max_lat AND NOT isnan(max_lon) AND NOT isnan(max_lat)),
chosen AS (
    FROM (SELECT view_id, zoom, {_TILE_BOUNDS} FROM extents) WHERE east - west < 4 AND south - north < 4
    QUALIFY zoom = max(zoom) OVER (PARTITION BY view_id)),
strips AS (SELECT *, unnest(generate_series(west, east))::INT AS tile_x FROM chosen),
requested AS (
    SELECT zoom, tile_x, tile_y, count(*) AS n_views
    FROM (SELECT *, unnest(generate_series(north, south))::INT AS tile_y FROM strips) GROUP BY ALL),
zoomed AS (SELECT istat_id, label_it, min_lon, min_lat, max_lon, max_lat, unnest(range(25))::INT AS zoom FROM features)
SELECT zoom, tile_x, tile_y, istat_id, label_it, n_views
FROM requested JOIN (SELECT istat_id, label_it, zoom, {_TILE_BOUNDS} FROM zoomed) USING (zoom)
WHERE tile_x BETWEEN west AND east AND tile_y BETWEEN north AND south"""
