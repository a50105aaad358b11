"""DuckDB SQL equivalents of the viewport jobs."""

from wardcast.plans.dashboard_sql import VIEW_PREDICATE
from wardcast.plans.shared_sql import FEATURES_CTE

_IN_VIEW_CTE = f"""{FEATURES_CTE},
extents AS (
    SELECT *, map_buffer.min_lon AS west, map_buffer.min_lat AS south,
           map_buffer.max_lon AS east, map_buffer.max_lat AS north
    FROM dashboard_views WHERE west <= east AND south <= north AND NOT isnan(east) AND NOT isnan(north)),
in_view AS (
    SELECT extents.*, istat_id, label_it,
           west <= min_lon AND max_lon <= east AND south <= min_lat AND max_lat <= north AS fully_visible
    FROM extents JOIN features ON min_lon <= east AND west <= max_lon AND min_lat <= north AND south <= max_lat)"""

VIEWPORT_REGION_COUNTS = f"""
WITH {_IN_VIEW_CTE}
SELECT view_id, istat_id, label_it, count(row_id) FILTER ({VIEW_PREDICATE}) AS n_rows
FROM in_view LEFT JOIN stats_history ON istat_id = region GROUP BY ALL"""


def _edge_span(start: str, end: str, low: str, high: str) -> tuple[str, str]:
    """Build SQL for where an edge, parameterized from 0 to 1, enters and exits ``[low, high]`` on one axis."""
    crossings = (
        f"({low} - {start}) / ({end} - {start}), ({high} - {start}) / ({end} - {start})"
    )
    t_enter = f"""CASE WHEN {start} != {end} THEN least({crossings})
                      WHEN {start} BETWEEN {low} AND {high} THEN 0 ELSE 2 END"""
    return t_enter, f"CASE WHEN {start} != {end} THEN greatest({crossings}) ELSE 1 END"


_ENTERS, _LEAVES = zip(
    _edge_span("a[1]", "b[1]", "west", "east"),
    _edge_span("a[2]", "b[2]", "south", "north"),
)

VIEWPORT_SHAPE_HITS = f"""
WITH {_IN_VIEW_CTE},
parts AS (SELECT istat_id, unnest(polygons) AS polygon, generate_subscripts(polygons, 1) AS polygon_no FROM features),
rings AS (SELECT istat_id, polygon_no, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no FROM parts),
edges AS (SELECT istat_id, polygon_no, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
ring_tests AS (
    SELECT view_id, istat_id, fully_visible, polygon_no, ring_no,
           bool_or(greatest(0, {", ".join(_ENTERS)}) <= least(1, {", ".join(_LEAVES)})) AS touches,
           count(*) FILTER ((a[2] > north) != (b[2] > north)
                            AND a[1] + (north - a[2]) / (b[2] - a[2]) * (b[1] - a[1]) < east) % 2 = 1 AS encloses
    FROM in_view JOIN edges USING (istat_id) GROUP BY ALL)
SELECT DISTINCT view_id, istat_id, fully_visible FROM ring_tests GROUP BY view_id, istat_id, fully_visible, polygon_no
HAVING bool_or(touches) OR bool_and(encloses = (ring_no = 1))"""
