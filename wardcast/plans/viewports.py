"""Viewport queries for dashboard views. ``features`` has one valid feature per region code."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wardcast.functions import geometry
from wardcast.functions.views import matches_region_filter
from wardcast.operators.box_join import join_overlapping
from wardcast.operators.skew import salted_join
from wardcast.plans.datasets import load_current_features, load_history
from wardcast.plans.maps import TOOLTIP
from wardcast.sources.inputs import read_input
from wardcast.sources.scratch import materialize

_PAIR = ("view_id", "istat_id")
_BOUNDS = ("date_from", "date_to")


def features_in_view(views: DataFrame, features: DataFrame) -> DataFrame:
    """Join each view with a valid extent to the features whose envelope intersects that extent."""
    valid_views = views.filter(geometry.is_valid_box(col("map_buffer")))
    return join_overlapping(valid_views, "map_buffer", features, "envelope")


def count_rows_per_view(
    views: DataFrame, features: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count the stored rows that match each view's filters, per feature in its extent.

    Running counts are collected into one row per region, so a date range takes two lookups: the count
    through ``date_to`` minus the count before ``date_from``.
    """
    daily = stored.groupBy(col("region").alias("istat_id"), "report_date").count()
    running_count = (
        F.sum("count")
        .over(Window.partitionBy("istat_id").orderBy("report_date"))
        .alias("so_far")
    )
    counts_by_date = sort_array(collect_list(struct("report_date", "so_far"))).alias(
        "steps"
    )
    region_counts = materialize(
        daily.select("*", running_count)
        .groupBy("istat_id")
        .agg(counts_by_date, F.max("so_far").alias("total"))
    )

    envelopes = features.select(*TOOLTIP, "envelope").join(
        region_counts.drop("steps"), "istat_id", "left"
    )
    total = (
        when(matches_region_filter(col("istat_id")), zeroifnull("total"))
        .otherwise(0)
        .alias("total")
    )
    pairs = materialize(
        features_in_view(views, materialize(envelopes)).select(
            "view_id", *TOOLTIP, *_BOUNDS, total
        )
    )

    needs_date_filter = (col("total") > 0) & coalesce(*_BOUNDS).isNotNull()
    n_through_end = _lookup_running_count(lambda day: day <= coalesce("date_to", day))
    n_in_range = greatest(
        n_through_end - _lookup_running_count(lambda day: day < col("date_from")),
        lit(0),
    )
    bounded = salted_join(
        pairs.filter(needs_date_filter),
        region_counts.drop("total"),
        ["istat_id"],
        left_id="view_id",
    )
    unbounded = pairs.filter(~needs_date_filter).select(
        "view_id", *TOOLTIP, col("total").alias("n_rows")
    )
    return unbounded.union(bounded.select("view_id", *TOOLTIP, n_in_range))


def viewport_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features in each dashboard view, with counts of the stored rows that match its filters."""
    views = read_input(spark, data_dir, "dashboard_views")
    return count_rows_per_view(
        views, load_current_features(spark, data_dir), load_history(spark, data_dir)
    )


def find_shapes_in_view(views: DataFrame, features: DataFrame) -> DataFrame:
    """Find the features whose geometry intersects each view's extent.

    An envelope check is enough for fully visible features. Only the others are joined to their rings.
    """
    shapes = materialize(features.select("istat_id", "envelope", "polygons"))
    fully_visible = geometry.box_within(col("envelope"), col("map_buffer")).alias(
        "fully_visible"
    )
    candidates = features_in_view(
        views.select("view_id", "map_buffer"), shapes.drop("polygons")
    )
    candidates = materialize(candidates.select(*_PAIR, "map_buffer", fully_visible))
    partly_visible = _filter_intersecting_shapes(
        candidates.filter(~col("fully_visible")), shapes
    )
    contained = candidates.filter("fully_visible").drop("map_buffer")
    return contained.unionByName(partly_visible.withColumn("fully_visible", lit(False)))


def viewport_shape_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions visible in each view, based on exact geometry rather than envelopes alone."""
    return find_shapes_in_view(
        read_input(spark, data_dir, "dashboard_views"),
        load_current_features(spark, data_dir),
    )


def _lookup_running_count(is_within_cutoff: Callable[[Column], Column]) -> Column:
    """Binary search a region's ``steps`` for the running count at the last date satisfying ``is_within_cutoff``."""
    counts_by_date = col("steps")

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            is_within_cutoff(get(counts_by_date, offset + stride - 1).report_date),
            offset + stride,
        ).otherwise(offset)

    # The strides sum to more than the number of days in years 1 to 9999.
    n_matching = aggregate(
        lit([2**power for power in reversed(range(22))]), lit(0), advance
    )
    return zeroifnull(get(counts_by_date, n_matching - 1).so_far)


def _filter_intersecting_shapes(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Keep the view-feature pairs whose geometry intersects the extent.

    Either an edge intersects the extent, or the extent lies entirely inside or outside each ring. In the
    latter case, ray casting from any corner determines whether it is inside an exterior ring and outside its holes.
    """
    polygons = shapes.select(
        "istat_id", posexplode("polygons").alias("polygon_no", "polygon")
    )
    rings = polygons.select(
        "istat_id", "polygon_no", posexplode("polygon").alias("ring_no", "ring")
    )

    extent = col("map_buffer")
    start = col("start")
    end = col("end")
    n_crossings = count_if(
        geometry.edge_crosses_ray(start, end, extent.min_lon, extent.min_lat)
    )
    is_exterior = col("ring_no") == 0
    contains_corner = col("n_crossings") % 2 == 1
    is_inside = bool_or(contains_corner & is_exterior) & ~bool_or(
        contains_corner & ~is_exterior
    )
    return (
        salted_join(pairs, rings, ["istat_id"], left_id="view_id")
        .select("*", posexplode("ring").alias("index", "start"))
        .withColumn("end", get("ring", col("index") + 1))
        .filter(
            end.isNotNull()
            & geometry.edge_overlaps_range(
                start, end, 1, extent.min_lat, extent.max_lat
            )
        )
        .groupBy(*_PAIR, "polygon_no", "ring_no")
        .agg(
            bool_or(geometry.edge_intersects_box(start, end, extent)).alias("touches"),
            n_crossings.alias("n_crossings"),
        )
        .groupBy(*_PAIR, "polygon_no")
        .agg((bool_or("touches") | is_inside).alias("meets"))
        .filter("meets")
        .select(*_PAIR)
        .distinct()
    )
