"""Spatial join on intersecting bounding boxes, for two large tables with widely varying box sizes.

Boxes are indexed on a hierarchical grid whose cell width shrinks fourfold per level. Each box is assigned
to the finest level at which it spans at most three cells per axis. Two boxes are compared at the coarser
of their two levels, where the larger box *owns* the cell and the smaller only *probes* it, so small
boxes that happen to share a large cell are never paired with each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    struct,
    transform,
)

from wardcast.functions.geometry import make_box, boxes_intersect, clip_to_world_bounds
from wardcast.operators.skew import salted_join

# Cells of about 40 metres; points and boxes smaller than a cell use this level.
_MAX_GRID_LEVEL = 10
_CELL_JOIN_KEY = ("level", "left_owns", "cell_x", "cell_y")


def join_overlapping(
    left: DataFrame, left_box: str, right: DataFrame, right_box: str
) -> DataFrame:
    """Return one row per pair of boxes that intersect within the world bounds, clipped to those bounds.

    The two sides must have no column names in common, and the first column of each must identify its
    rows. Both are read three times.
    """
    left = _with_grid_level(left, left_box)
    right = _with_grid_level(right, right_box)
    left_cells_df = _cells(
        left, col(left_box), _collect_grid_levels(right), is_left=True
    )
    right_cells_df = _cells(
        right, col(right_box), _collect_grid_levels(left), is_left=False
    )

    # Deduplicate pairs that share several cells: keep the cell containing the intersection's south-west corner.
    a, b = col(left_box), col(right_box)
    corner_x = _cell(greatest(a.min_lon, b.min_lon))
    corner_y = _cell(greatest(a.min_lat, b.min_lat))
    is_match = (
        boxes_intersect(a, b)
        & (col("cell_x") == corner_x)
        & (col("cell_y") == corner_y)
    )
    pairs_df = salted_join(
        left_cells_df,
        right_cells_df,
        _CELL_JOIN_KEY,
        left_id=left.columns[0],
        right_id=right.columns[0],
        condition=is_match,
    )
    return pairs_df.drop(*_CELL_JOIN_KEY)


def _with_grid_level(df: DataFrame, box_col: str) -> DataFrame:
    box = col(box_col)
    size = greatest(box.max_lon - box.min_lon, box.max_lat - box.min_lat, lit(1e-9))
    level = least(floor(log(4.0, 720 / size)), lit(_MAX_GRID_LEVEL)).cast("int")
    clipped_df = df.filter(
        boxes_intersect(box, make_box(-180, -90, 180, 90))
    ).withColumn(box_col, clip_to_world_bounds(box))
    return clipped_df.withColumn("own_level", level)


def _collect_grid_levels(df: DataFrame) -> list[int]:
    """Collect the distinct grid levels in use (at most eleven)."""
    return df.select(collect_set("own_level")).first()[0]


def _cells(
    df: DataFrame, box: Column, other_levels: list[int], is_left: bool
) -> DataFrame:
    """Explode each box into one row per cell it owns or probes. At equal levels, the left side is the owner."""

    def make_role(level: Column, is_owner: bool) -> Column:
        return struct(level.alias("level"), lit(is_owner == is_left).alias("left_owns"))

    own_level = col("own_level")
    probe_levels = F.filter(
        lit(other_levels).cast("array<int>"),
        lambda level: level < own_level if is_left else level <= own_level,
    )
    roles = array_append(
        transform(probe_levels, lambda level: make_role(level, is_owner=False)),
        make_role(own_level, is_owner=True),
    )
    return (
        df.select("*", inline(roles))
        .withColumn("cell_x", explode(sequence(_cell(box.min_lon), _cell(box.max_lon))))
        .withColumn("cell_y", explode(sequence(_cell(box.min_lat), _cell(box.max_lat))))
        .drop("own_level")
    )


def _cell(degrees: Column) -> Column:
    return floor(degrees / 360 * F.pow(4.0, "level"))
