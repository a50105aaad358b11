"""Planar geometry on nested array columns.

A *polygon* is an array of rings: the exterior ring followed by any holes. A ring is a closed array of
``[longitude, latitude]`` positions. A *box* is a struct of ``min_lon``, ``min_lat``, ``max_lon``
and ``max_lat``. Boundaries are inclusive, so geometries that touch also intersect.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    element_at,
    exists,
    flatten,
    forall,
    get,
    greatest,
    isnan,
    least,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from wardcast.functions.conditions import first_match
from wardcast.functions.strict_json import parse_object

BOX_SIDES = ("min_lon", "min_lat", "max_lon", "max_lat")

_POLYGON_TYPE = "array<array<array<double>>>"


def parse_polygons(geojson: Column, geometry_type: Column) -> Column:
    """Parse a GeoJSON ``Polygon`` or ``MultiPolygon`` into an array of polygons. Return null for other types."""
    polygon = parse_object(geojson, f"coordinates {_POLYGON_TYPE}").coordinates
    multipolygon = parse_object(
        geojson, f"coordinates array<{_POLYGON_TYPE}>"
    ).coordinates
    return when(geometry_type == "Polygon", array(polygon)).when(
        geometry_type == "MultiPolygon", multipolygon
    )


def get_polygon_error(polygons: Column, bbox: Column) -> Column:
    """Return the validation error (``structure``, ``open_ring`` or ``out_of_range``), or null if valid."""

    def is_position(position: Column) -> Column:
        return (
            (array_size(position) == 2)
            & get(position, 0).isNotNull()
            & get(position, 1).isNotNull()
        )

    def is_ring(ring: Column) -> Column:
        return (array_size(ring) >= 4) & forall(ring, is_position)

    def is_polygon(polygon: Column) -> Column:
        return (array_size(polygon) > 0) & forall(polygon, is_ring)

    has_valid_structure = (array_size(polygons) > 0) & forall(polygons, is_polygon)
    return first_match(
        {
            "structure": ~has_valid_structure.eqNullSafe(True),
            "open_ring": exists(
                flatten(polygons), lambda ring: ring[0] != element_at(ring, -1)
            ),
            "out_of_range": ~box_within(bbox, make_box(-180, -90, 180, 90)),
        }
    )


def positions(polygons: Column) -> Column:
    return flatten(flatten(polygons))


def coordinates(polygons: Column, axis: int) -> Column:
    """Return the longitudes (axis 0) or latitudes (axis 1) of all positions."""
    return transform(positions(polygons), lambda position: get(position, axis))


def transform_rings(polygons: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every ring of the polygons."""
    return transform(
        polygons, lambda polygon: transform(polygon, lambda ring: func(ring))
    )


def transform_edges(ring: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, end)`` to every edge of the ring and return the results as an array."""
    n_edges = greatest(array_size(ring) - 1, lit(0))
    return zip_with(F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges), func)


def make_box(*bounds: Column | float) -> Column:
    """Build a box struct from west, south, east and north bounds."""
    return struct(
        *(
            lit(bound).cast("double").alias(name)
            for name, bound in zip(BOX_SIDES, bounds, strict=True)
        )
    )


def envelope(lons: Column, lats: Column) -> Column:
    """Return the minimum bounding box of the coordinates."""
    return make_box(array_min(lons), array_min(lats), array_max(lons), array_max(lats))


def is_valid_box(bbox: Column) -> Column:
    """Check that no bound is null or NaN and no minimum exceeds its maximum. Relies on Spark sorting NaN last."""
    is_ordered = (bbox.min_lon <= bbox.max_lon) & (bbox.min_lat <= bbox.max_lat)
    return is_ordered & ~isnan(bbox.max_lon) & ~isnan(bbox.max_lat)


def boxes_intersect(a: Column, b: Column) -> Column:
    return (
        (a.min_lon <= b.max_lon)
        & (b.min_lon <= a.max_lon)
        & (a.min_lat <= b.max_lat)
        & (b.min_lat <= a.max_lat)
    )


def box_within(inner: Column, outer: Column) -> Column:
    within_lon_range = (outer.min_lon <= inner.min_lon) & (
        inner.max_lon <= outer.max_lon
    )
    return (
        within_lon_range
        & (outer.min_lat <= inner.min_lat)
        & (inner.max_lat <= outer.max_lat)
    )


def edge_overlaps_range(
    start: Column, end: Column, axis: int, low: Column, high: Column
) -> Column:
    """Check whether an edge overlaps the range ``[low, high]`` on the given axis."""
    return (least(start[axis], end[axis]) <= high) & (
        greatest(start[axis], end[axis]) >= low
    )


def edge_intersects_box(start: Column, end: Column, bbox: Column) -> Column:
    """Check whether an edge intersects a box: their extents overlap and the corners are not all on one side."""
    lons = (bbox.min_lon, bbox.max_lon)
    lats = (bbox.min_lat, bbox.max_lat)
    orientations = [_side_of_edge(start, end, lon, lat) for lon in lons for lat in lats]
    extents_overlap = edge_overlaps_range(start, end, 0, *lons) & edge_overlaps_range(
        start, end, 1, *lats
    )
    return (
        extents_overlap & (least(*orientations) <= 0) & (greatest(*orientations) >= 0)
    )


def edge_crosses_ray(start: Column, end: Column, lon: Column, lat: Column) -> Column:
    """Check whether a ray cast east from the point crosses the edge. Points inside a ring have an odd crossing count."""
    spans_latitude = (start[1] > lat) != (end[1] > lat)
    return spans_latitude & (
        (_side_of_edge(start, end, lon, lat) > 0) == (end[1] > start[1])
    )


def clip_to_world_bounds(bbox: Column) -> Column:
    """Clip a box, which may have infinite bounds, to the valid longitude and latitude ranges."""
    west = greatest(bbox.min_lon, lit(-180))
    south = greatest(bbox.min_lat, lit(-90))
    return make_box(
        west, south, least(bbox.max_lon, lit(180)), least(bbox.max_lat, lit(90))
    )


def _side_of_edge(start: Column, end: Column, lon: Column, lat: Column) -> Column:
    """Return the cross product: positive if the point is left of the edge, negative if right, 0 if collinear."""
    return (start[0] - lon) * (end[1] - lat) - (start[1] - lat) * (end[0] - lon)
