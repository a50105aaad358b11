"""Jobs that build the tiled map layer. ``features`` has one valid feature per region code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    xxhash64,
)

from wardcast.functions.geometry import is_valid_box, positions
from wardcast.functions.tiles import covered_tile_range, tile_box
from wardcast.operators.box_join import join_overlapping
from wardcast.operators.shaping import evaluate_once
from wardcast.operators.vector_tiles import TILE_EXTENT, clip_to_tiles
from wardcast.plans.datasets import load_current_features, load_history
from wardcast.plans.maps import TOOLTIP, count_rows_per_code
from wardcast.sources.inputs import read_input
from wardcast.sources.scratch import Scratch
from wardcast.sources.tables import Table

ZOOMS = (4, 7, 10)
MAX_ZOOM = 24
# Maximum number of tiles per axis used to render a view.
TILES_ACROSS = 4

_TILE = ("zoom", "tile_x", "tile_y")
_TILE_DDL = "zoom int, tile_x int, tile_y int"


def tile_index_table(spark: SparkSession, path: str) -> Table:
    """Return the index table, partitioned by zoom: one row per tile and feature, with the feature's row count."""
    return Table(spark, path, f"{_TILE_DDL}, istat_id string, n_rows bigint", "zoom")


def build_tile_index(
    features: DataFrame, stored: DataFrame, index: Table, zooms: Sequence[int] = ZOOMS
) -> None:
    """Index each feature and its stored row count under every tile that its envelope covers."""
    west, east, north, south = covered_tile_range(col("envelope"), col("zoom"))
    index.create().replace(
        features.join(count_rows_per_code(stored), "istat_id", "left")
        .withColumn("zoom", explode(lit(list(zooms))))
        .withColumn("tile_x", explode(sequence(west, east)))
        .withColumn("tile_y", explode(sequence(north, south)))
        .fillna({"n_rows": 0})
    )


def aggregate_tile_entries(entries: DataFrame) -> DataFrame:
    """Aggregate index entries into sorted region codes and a total row count per tile."""
    codes = sort_array(collect_list("istat_id")).alias("istat_ids")
    return entries.groupBy(*_TILE).agg(codes, F.sum("n_rows").alias("n_rows"))


def map_tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and total row count for each map tile."""
    index = tile_index_table(spark, Scratch(spark, "tiles").path("index"))
    build_tile_index(
        load_current_features(spark, data_dir), load_history(spark, data_dir), index
    )
    return aggregate_tile_entries(index.read())


def requested_tiles(views: DataFrame) -> DataFrame:
    """Return each tile requested by dashboard views, with its request count in ``n_views``.

    A view with a valid extent requests its covering tiles at the highest zoom that stays within ``TILES_ACROSS``.
    """

    def is_within_tile_limit(zoom: Column) -> Column:
        west, east, north, south = (
            floor(bound / F.pow(2, MAX_ZOOM - zoom))
            for bound in map(col, max_zoom_bounds)
        )
        return (east - west < TILES_ACROSS) & (south - north < TILES_ACROSS)

    extent = col("map_buffer")
    max_zoom_bounds = dict(
        zip(
            ("west", "east", "north", "south"),
            covered_tile_range(extent, lit(MAX_ZOOM)),
        )
    )
    west, east, north, south = covered_tile_range(extent, col("zoom"))
    return (
        views.filter(is_valid_box(extent))
        .transform(evaluate_once, **max_zoom_bounds)
        .withColumn(
            "zoom",
            array_max(F.filter(lit(list(range(MAX_ZOOM + 1))), is_within_tile_limit)),
        )
        .withColumn("tile_x", explode(sequence(west, east)))
        .withColumn("tile_y", explode(sequence(north, south)))
        .groupBy(*_TILE)
        .agg(count("*").alias("n_views"))
    )


def served_tile_table(spark: SparkSession, path: str) -> Table:
    """Return the table with one row per requested tile and feature on it, partitioned by zoom."""
    return Table(
        spark,
        path,
        f"{_TILE_DDL}, istat_id string, label_it string, n_views bigint",
        "zoom",
    )


def serve_tiles(views: DataFrame, features: DataFrame, served: Table) -> None:
    """Write each requested tile with the features whose envelope covers it.

    At high zoom levels one feature covers billions of tiles, so these are never enumerated. Requested tiles
    are joined to envelopes on bounding box overlap, then tile coordinates resolve the pairs that only touch.
    """
    zoom, x, y = map(col, _TILE)
    west, east, north, south = covered_tile_range(col("envelope"), zoom)
    tiles = requested_tiles(views).select(
        xxhash64(*_TILE).alias("tile"), "*", tile_box(zoom, x, y).alias("bounds")
    )
    with Scratch(views.sparkSession, "requests") as scratch:
        envelopes = scratch.materialize(features.select(*TOOLTIP, "envelope"))
        candidates = join_overlapping(
            scratch.materialize(tiles), "bounds", envelopes, "envelope"
        )
        served.create().replace(
            candidates.filter(x.between(west, east) & y.between(north, south))
        )


def map_tiles_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles requested by dashboard views, at any zoom from 0 to 24, with the regions on each."""
    served = served_tile_table(spark, Scratch(spark, "tiles").path("served"))
    serve_tiles(
        read_input(spark, data_dir, "dashboard_views"),
        load_current_features(spark, data_dir),
        served,
    )
    return served.read()


def vector_tile_table(spark: SparkSession, path: str) -> Table:
    """Return the table of features clipped to tiles, in units from 0 to ``extent``, partitioned by zoom."""
    ddl = f"""{_TILE_DDL}, istat_id string, label_it string, extent int,
              polygons array<array<array<array<int>>>>, n_positions int"""
    return Table(spark, path, ddl, "zoom")


def build_vector_tiles(
    features: DataFrame, table: Table, zooms: Sequence[int] = ZOOMS
) -> None:
    """Write each feature's clipped and simplified geometry for every tile that it overlaps."""
    clipped = clip_to_tiles(features.select(*TOOLTIP, "polygons"), zooms)
    size_columns = {
        "extent": lit(TILE_EXTENT),
        "n_positions": array_size(positions(col("polygons"))),
    }
    table.create().replace(clipped.withColumns(size_columns))


def map_vector_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vector tile layer, ready to be encoded and served."""
    table = vector_tile_table(spark, Scratch(spark, "tiles").path("layer"))
    build_vector_tiles(load_current_features(spark, data_dir), table)
    return table.read()
