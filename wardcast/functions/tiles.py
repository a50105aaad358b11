"""Web Mercator tiling and ring operations in tile coordinates, where x increases eastward and y southward."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    asinh,
    atan,
    concat,
    degrees,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sinh,
    tan,
    transform,
    when,
)

from wardcast.functions.geometry import make_box, transform_edges

# Tolerance in degrees: much larger than projection rounding error, but much smaller than the smallest tile.
_MARGIN = 1e-9


def world_x(lon: Column) -> Column:
    """Project a longitude to x in [0, 1], measured east from -180. Out-of-range values are clamped."""
    return _clamp((lon + 180) / 360, 0, 1)


def world_y(lat: Column) -> Column:
    """Project a latitude to y in [0, 1], measured south from the top of the map. Polar latitudes are clamped."""
    projected = (1 - asinh(tan(radians(_clamp(lat, -89, 89)))) / math.pi) / 2
    return _clamp(projected, 0, 1)


def tiles_per_side(zoom: Column) -> Column:
    return F.pow(2.0, zoom)


def tile_index(world_coord: Column, zoom: Column) -> Column:
    n_tiles = tiles_per_side(zoom)
    return least(floor(world_coord * n_tiles), n_tiles - 1).cast("int")


def covered_tile_range(
    bbox: Column, zoom: Column
) -> tuple[Column, Column, Column, Column]:
    """Return the inclusive range of tiles covered by a box as ``(min_x, max_x, min_y, max_y)``."""
    bounds = (
        world_x(bbox.min_lon),
        world_x(bbox.max_lon),
        world_y(bbox.max_lat),
        world_y(bbox.min_lat),
    )
    return tuple(tile_index(bound, zoom) for bound in bounds)


def tile_box(zoom: Column, x: Column, y: Column) -> Column:
    """Return a bounding box of all positions that map to a tile. The top and bottom rows extend to the poles."""
    n_tiles = tiles_per_side(zoom)

    def to_lon(tile_x: Column) -> Column:
        return tile_x / n_tiles * 360 - 180

    def to_lat(tile_y: Column) -> Column:
        boundary_lat = degrees(atan(sinh(math.pi * (1 - 2 * tile_y / n_tiles))))
        return (
            when(tile_y == 0, 90).when(tile_y == n_tiles, -90).otherwise(boundary_lat)
        )

    return make_box(
        to_lon(x) - _MARGIN,
        to_lat(y + 1) - _MARGIN,
        to_lon(x + 1) + _MARGIN,
        to_lat(y) + _MARGIN,
    )


def doubled_area(ring: Column) -> Column:
    """Return twice the ring's signed area, which is positive for clockwise winding in screen coordinates."""
    trapezoids = transform_edges(ring, lambda a, b: (a[0] - b[0]) * (a[1] + b[1]))
    return aggregate(trapezoids, lit(0.0), lambda acc, area: acc + area)


def without_repeats(ring: Column) -> Column:
    """Remove consecutive duplicate positions from a ring."""
    return F.filter(
        ring, lambda position, index: (index == 0) | (position != ring[index - 1])
    )


def without_straight_corners(ring: Column) -> Column:
    """Remove positions that are collinear with both neighbours. The ring must have no consecutive duplicates."""
    last_index = array_size(ring) - 1

    def is_corner(pos: Column, index: Column) -> Column:
        prev_pos = ring[pmod(index - 1, last_index)]
        next_pos = ring[index + 1]
        is_turn = (pos[0] - prev_pos[0]) * (next_pos[1] - pos[1]) != (
            pos[1] - prev_pos[1]
        ) * (next_pos[0] - pos[0])
        return (index < last_index) & is_turn

    return _close_ring(F.filter(ring, is_corner))


def clip(ring: Column, axis: int, boundary: Column, keep_below: bool) -> Column:
    """Clip a ring to one side of an axis-aligned line (Sutherland and Hodgman, 1974)."""

    def is_inside(position: Column) -> Column:
        return position[axis] <= boundary if keep_below else position[axis] >= boundary

    def clip_edge(a: Column, b: Column) -> Column:
        interpolated = a[1 - axis] + (b[1 - axis] - a[1 - axis]) * (
            (boundary - a[axis]) / (b[axis] - a[axis])
        )
        intersection = (
            array(interpolated, boundary) if axis else array(boundary, interpolated)
        )
        return (
            when(is_inside(a) & is_inside(b), array(b))
            .when(is_inside(b), array(intersection, b))
            .when(is_inside(a), array(intersection))
            .otherwise(array())
        )

    return _close_ring(flatten(transform_edges(ring, clip_edge)))


def _close_ring(path: Column) -> Column:
    return transform(array(path), lambda points: concat(points, F.slice(points, 1, 1)))[
        0
    ]


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(lit(high), value))
