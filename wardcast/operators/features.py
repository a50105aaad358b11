"""Validate map feature geometries and select one feature per region code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get_json_object, isnull

from wardcast.functions import geometry
from wardcast.functions.conditions import first_match
from wardcast.operators.shaping import evaluate_once, latest, ensure_min_partitions
from wardcast.schema import LABEL_COLUMNS


def validate_features(uploads_df: DataFrame) -> DataFrame:
    """Add each upload's ``geometry_type``, ``polygons`` and ``envelope``, and a ``reason`` if it is invalid."""
    geometry_json, geometry_type, polygons, envelope = map(
        col, ("geometry_json", "geometry_type", "polygons", "envelope")
    )
    parsed_df = (
        ensure_min_partitions(uploads_df)
        .withColumn("geometry_type", get_json_object(geometry_json, "$.type"))
        .withColumn("polygons", geometry.parse_polygons(geometry_json, geometry_type))
        .withColumns(
            {
                "lons": geometry.coordinates(polygons, 0),
                "lats": geometry.coordinates(polygons, 1),
            }
        )
        .withColumn("envelope", geometry.envelope(col("lons"), col("lats")))
        .drop("lons", "lats")
    )
    error_conditions = {
        "no_code": isnull("istat_id"),
        "no_geometry": geometry_type.isNull(),
        "not_a_polygon": ~geometry_type.isin("Polygon", "MultiPolygon"),
    }
    reason = first_match(error_conditions).otherwise(
        geometry.get_polygon_error(polygons, envelope)
    )
    return evaluate_once(parsed_df, polygons=polygons, envelope=envelope, reason=reason)


def select_latest_valid_features(validated_df: DataFrame) -> DataFrame:
    """Return the most recently loaded valid upload for each region code."""
    valid_df = validated_df.filter(isnull("reason"))
    columns = (
        "istat_id",
        "feature_id",
        *LABEL_COLUMNS,
        "geometry_type",
        "polygons",
        "envelope",
    )
    return latest(valid_df.select(*columns), ["istat_id"], ["feature_id"])


def get_current_features(uploads_df: DataFrame) -> DataFrame:
    """Validate the uploads and return the features to render on the map."""
    return select_latest_valid_features(validate_features(uploads_df))
