"""Clip region geometries to vector map tiles."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    struct,
    when,
)

from wardcast.functions import tiles
from wardcast.functions.geometry import coordinates, transform_rings
from wardcast.operators.shaping import evaluate_once
from wardcast.operators.skew import get_shuffle_parallelism

# Tile side length in tile units, and units per screen pixel when a tile is rendered 512 pixels wide.
TILE_EXTENT = 4096
UNITS_PER_PIXEL = 8


def clip_to_tiles(features: DataFrame, zoom_levels: Sequence[int]) -> DataFrame:
    """Clip features to tiles, returning one row per feature and overlapping tile.

    ``polygons`` becomes the clipped geometry in integer tile coordinates, with exterior rings clockwise
    and holes counterclockwise, as the vector tile format requires. Geometries are first clipped to tile
    columns and then repartitioned, so a very large geometry is not processed by a single task.
    """
    # These steps are CPU-intensive, so set the partition count explicitly instead of relying on data size.
    n_partitions = get_shuffle_parallelism(features.sparkSession)
    features_by_zoom = features.repartition(n_partitions, "istat_id").withColumn(
        "zoom", explode(lit(list(zoom_levels)))
    )
    strips = _clip_along_axis(
        _simplify(features_by_zoom), "tile_x", axis=0
    ).repartition(n_partitions, "istat_id", "zoom", "tile_x")
    clipped_df = _drop_degenerate_geometry(
        _transform_rings(
            _clip_along_axis(strips, "tile_y", axis=1), _to_tile_coordinates
        )
    )

    def orient_ring(ring: Column, ring_index: Column) -> Column:
        return when(
            (tiles.doubled_area(ring) > 0) == (ring_index == 0), ring
        ).otherwise(reverse(ring))

    non_empty_df = clipped_df.filter(array_size("polygons") > 0)
    return non_empty_df.withColumn(
        "polygons",
        F.transform("polygons", lambda polygon: F.transform(polygon, orient_ring)),
    )


def _simplify(features: DataFrame) -> DataFrame:
    """Snap vertices to the zoom level's pixel grid and drop those that become redundant.

    Shared vertices of adjacent features snap identically, so no gaps open between them. A geometry that
    would collapse entirely is replaced with a one-pixel square.
    """
    n_pixels = col("n_pixels")
    pixel_origin = col("dot")
    polygons = col("polygons")

    def snap_to_grid(vertex: Column) -> Column:
        world_coords = tiles.world_x(vertex[0]), tiles.world_y(vertex[1])
        return array(
            *(
                floor(coord * n_pixels + 0.5) * float(UNITS_PER_PIXEL)
                for coord in world_coords
            )
        )

    grid_df = features.withColumn(
        "n_pixels", tiles.tiles_per_side(col("zoom")) * (TILE_EXTENT // UNITS_PER_PIXEL)
    )
    snapped_df = _transform_rings(grid_df, lambda ring: F.transform(ring, snap_to_grid))
    first_vertex = F.transform(
        polygons[0][0][0], lambda coord: least(coord, (n_pixels - 1) * UNITS_PER_PIXEL)
    )
    corners = (
        (0, 0),
        (UNITS_PER_PIXEL, 0),
        (UNITS_PER_PIXEL, UNITS_PER_PIXEL),
        (0, UNITS_PER_PIXEL),
        (0, 0),
    )
    fallback_ring = array(
        *(array(pixel_origin[0] + dx, pixel_origin[1] + dy) for dx, dy in corners)
    )
    return (
        _drop_degenerate_geometry(snapped_df.withColumn("dot", first_vertex))
        .withColumn(
            "polygons",
            when(array_size(polygons) > 0, polygons).otherwise(
                array(array(fallback_ring))
            ),
        )
        .drop("n_pixels", "dot")
    )


def _clip_along_axis(features: DataFrame, tile_col: str, axis: int) -> DataFrame:
    """Return one row per feature and tile index along ``axis``, with the geometry clipped to that strip."""
    first_tile = col("first")
    last_tile = col("last")
    tile = col(tile_col)
    strips = (
        features.withColumn("along", coordinates(col("polygons"), axis))
        .withColumn("first", floor(array_min("along") / TILE_EXTENT).cast("int"))
        .withColumn(
            "last",
            greatest(
                first_tile, ceil(array_max("along") / TILE_EXTENT).cast("int") - 1
            ),
        )
        .withColumn(tile_col, explode(sequence(first_tile, last_tile)))
    )
    tile_start = tile * float(TILE_EXTENT)

    def clip_lower_bound(ring: Column) -> Column:
        return when(
            tile > first_tile, tiles.clip(ring, axis, tile_start, keep_below=False)
        ).otherwise(ring)

    def clip_upper_bound(ring: Column) -> Column:
        return when(
            tile < last_tile,
            tiles.clip(ring, axis, tile_start + TILE_EXTENT, keep_below=True),
        ).otherwise(ring)

    return _transform_rings(strips, clip_lower_bound, clip_upper_bound).drop(
        "along", "first", "last"
    )


def _to_tile_coordinates(ring: Column) -> Column:
    """Convert a ring to integer coordinates relative to its tile's origin."""

    def translate_vertex(vertex: Column) -> Column:
        offsets = (
            vertex[axis] - col(tile_col) * float(TILE_EXTENT)
            for axis, tile_col in enumerate(("tile_x", "tile_y"))
        )
        return array(*(floor(offset + 0.5).cast("int") for offset in offsets))

    return F.transform(ring, translate_vertex)


def _drop_degenerate_geometry(features: DataFrame) -> DataFrame:
    """Drop redundant vertices, then polygons with no area outside their holes, then zero-area holes."""

    def with_area(ring: Column) -> Column:
        return struct(ring.alias("ring"), F.abs(tiles.doubled_area(ring)).alias("area"))

    def has_positive_area(rings: Column) -> Column:
        return 2 * rings[0].area > aggregate(
            rings.area, lit(0.0), lambda total, area: total + area
        )

    simplified_df = _transform_rings(
        features,
        tiles.without_repeats,
        tiles.without_straight_corners,
        tiles.without_repeats,
    )
    valid_polygons = F.filter(
        F.transform("polygons", lambda polygon: F.transform(polygon, with_area)),
        has_positive_area,
    )
    return evaluate_once(
        simplified_df,
        polygons=F.transform(
            valid_polygons, lambda rings: F.filter(rings, lambda r: r.area > 0).ring
        ),
    )


def _transform_rings(
    features: DataFrame, *transforms: Callable[[Column], Column]
) -> DataFrame:
    for transform in transforms:
        features = features.withColumn(
            "polygons", transform_rings(col("polygons"), transform)
        )
    return features
