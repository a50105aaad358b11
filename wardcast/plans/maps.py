"""Datasets for the dashboard map. ``features`` has one valid feature per region code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from wardcast.functions import geometry
from wardcast.functions.conditions import first_match
from wardcast.functions.least_squares import LinearFit
from wardcast.operators.components import connected_components
from wardcast.operators.features import validate_features, select_latest_valid_features
from wardcast.operators.rolling import get_latest_trend_lines, evaluate_trend_lines
from wardcast.operators.skew import salted_join
from wardcast.plans.datasets import (
    load_current_facts,
    load_current_features,
    load_history,
)
from wardcast.schema import INPUT_SCHEMAS, LABELS_DDL, METRICS, PREDICTIONS
from wardcast.sources.inputs import read_input
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch, materialize
from wardcast.sources.tables import Table

# The map's initial extent: west, south, east and north, in degrees.
SAVED_EXTENT = (-22.5, 21.94305, 45.0, 55.77657)
TOOLTIP = ("istat_id", "label_it")


def feature_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each code's current valid feature, stored as a list of polygons with its envelope."""
    ddl = f"""istat_id string, feature_id bigint, {LABELS_DDL},
              geometry_type string, polygons array<array<array<array<double>>>>, n_polygons int, n_positions int,
              min_lon double, min_lat double, max_lon double, max_lat double"""
    return Table(spark, path, ddl, cluster_by="istat_id")


def feature_quarantine_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the quarantine log of raw uploads with a missing code or an invalid geometry."""
    return AppendLog(spark, path, f"{INPUT_SCHEMAS['region_features']}, reason string")


def load_features(uploads: DataFrame, store: Table, quarantine: AppendLog) -> None:
    """Upsert each code's latest valid upload unless a newer one is stored, and quarantine invalid uploads."""
    store.create()
    is_invalid = isnotnull("reason")
    polygons = col("polygons")
    size_columns = {
        "n_polygons": array_size(polygons),
        "n_positions": array_size(geometry.positions(polygons)),
    }
    with Scratch(uploads.sparkSession, "uploads") as scratch:
        json_if_invalid = when(is_invalid, col("geometry_json"))
        validated = scratch.materialize(
            validate_features(uploads).withColumn("geometry_json", json_if_invalid)
        )
        quarantine.create().append_missing(validated.filter(is_invalid), ["feature_id"])
        updates = (
            select_latest_valid_features(validated)
            .join(
                store.read().select("istat_id", col("feature_id").alias("stored_id")),
                "istat_id",
                "left",
            )
            .filter(isnull("stored_id") | (col("feature_id") > col("stored_id")))
        )
        store.upsert(
            updates.withColumns(size_columns).select("*", "envelope.*"), ["istat_id"]
        )


def read_stored_features(store: Table) -> DataFrame:
    """Read the feature table and add the ``envelope`` struct that the map jobs expect."""
    return store.open().read().withColumn("envelope", struct(*geometry.BOX_SIDES))


def load_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid map features in a normalized schema, with their attributes and envelopes."""
    scratch = Scratch(spark, "features")
    store = feature_table(spark, scratch.path("store"))
    quarantine = feature_quarantine_log(spark, scratch.path("quarantine"))
    load_features(read_input(spark, data_dir, "region_features"), store, quarantine)
    return store.read()


def count_rows_per_code(stored: DataFrame) -> DataFrame:
    """Count the stored rows per region, keyed by ``istat_id`` for joining to the features."""
    return stored.groupBy(col("region").alias("istat_id")).agg(
        count("*").alias("n_rows")
    )


def region_map(
    features: DataFrame, stored: DataFrame, extent: Sequence[float] = SAVED_EXTENT
) -> DataFrame:
    """Return the features whose envelope intersects the extent, each with its stored row count."""
    visible = features.filter(
        geometry.boxes_intersect(col("envelope"), geometry.make_box(*extent))
    )
    return (
        visible.select(*TOOLTIP)
        .join(count_rows_per_code(stored), "istat_id", "left")
        .fillna({"n_rows": 0})
    )


def dashboard_region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map data for the saved extent."""
    return region_map(
        load_current_features(spark, data_dir), load_history(spark, data_dir)
    )


def join_latest_trends(features: DataFrame, facts: DataFrame) -> DataFrame:
    """Inner-join each feature to its region's latest counts and trend values."""
    latest_trends = evaluate_trend_lines(
        get_latest_trend_lines(facts)
    ).withColumnRenamed("region", "istat_id")
    return features.join(latest_trends, "istat_id").select(
        *TOOLTIP, "report_date", *METRICS, *PREDICTIONS
    )


def map_latest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest counts and trend values used to colour the map."""
    return join_latest_trends(
        load_current_features(spark, data_dir), load_current_facts(spark, data_dir)
    )


def find_unmatched_codes(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """Return codes with stored rows but no valid feature, and codes with features but no rows."""
    upload_stats = (
        validate_features(uploads.filter(isnotnull("istat_id")))
        .groupBy("istat_id")
        .agg(
            count("*").alias("n_features"), bool_or(isnull("reason")).alias("drawable")
        )
    )
    finding = first_match(
        {
            "no_feature": isnull("n_features"),
            "no_rows": isnull("n_rows"),
            "no_valid_geometry": ~col("drawable"),
        }
    )
    return (
        count_rows_per_code(stored)
        .join(upload_stats, "istat_id", "full")
        .select(
            col("istat_id").alias("code"),
            finding.alias("finding"),
            "n_rows",
            "n_features",
        )
        .filter(isnotnull("finding"))
        .fillna(0)
    )


def unmatched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions that the map cannot render, and features that no stored row references."""
    return find_unmatched_codes(
        read_input(spark, data_dir, "region_features"), load_history(spark, data_dir)
    )


def build_adjacency_edges(boundaries: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting all regions that share a vertex in ``positions``.

    Regions at a vertex are each linked to the one with the lowest code rather than pairwise, so the edge
    count is bounded by the number of positions. ``boundaries`` is scanned twice.
    """
    position = col("position")
    vertices = boundaries.select(
        "region", explode("positions").alias("position")
    ).select(
        col("region").alias("b"), position[0].alias("lon"), position[1].alias("lat")
    )
    shared_vertices = (
        vertices.groupBy("lon", "lat")
        .agg(F.min("b").alias("a"), F.max("b").alias("last"))
        .filter(col("a") != col("last"))
    )
    # With a shuffle directly below each side of the join, AQE can split partitions skewed by a widely shared vertex.
    return vertices.join(materialize(shared_vertices), ["lon", "lat"]).select("a", "b")


def cluster_rising_regions(features: DataFrame, facts: DataFrame) -> DataFrame:
    """Group the regions with a rising hospitalization trend into geographically contiguous clusters."""
    rising = (
        get_latest_trend_lines(facts)
        .filter(LinearFit("hospitalized_line").rise > 0)
        .select("region")
    )
    boundaries = features.select("istat_id", geometry.positions(col("polygons"))).toDF(
        "region", "positions"
    )
    rising_boundaries = materialize(boundaries.join(rising, "region"))

    components = connected_components(
        build_adjacency_edges(rising_boundaries)
    ).withColumnRenamed("node", "region")
    clusters = components.groupBy("component").agg(
        F.min("region").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return (
        rising_boundaries.join(
            salted_join(components, clusters, ["component"], left_id="region"),
            "region",
            "left",
        )
        .select(
            "region",
            coalesce("cluster_id", "region").alias("cluster_id"),
            "cluster_size",
        )
        .fillna({"cluster_size": 1})
    )


def rising_region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of adjacent regions where hospitalizations are rising."""
    return cluster_rising_regions(
        load_current_features(spark, data_dir), load_current_facts(spark, data_dir)
    )
