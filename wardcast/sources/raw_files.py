"""Readers that convert raw input files into the rows that the jobs expect.

Raw files have no ids. The readers leave the id null and add a ``source`` column, which
``assign_row_ids`` uses to generate the ids.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    element_at,
    from_json,
    get_json_object,
    inline_outer,
    lit,
    monotonically_increasing_id,
    rtrim,
    spark_partition_id,
    split,
    struct,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from wardcast.functions.days import to_utc_date
from wardcast.schema import LABEL_COLUMNS
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch

Reader = DataFrameReader | DataStreamReader

_FILE_KEY = ["landed_at", "path", "n_rows"]
_REGISTRY_DDL = (
    "landed_at timestamp, landed_on date, path string, n_rows bigint, first_id bigint"
)


def daily_files(reader: Reader, path: str) -> DataFrame:
    """Read CSV reports at ``FEED/regions-yyyyMMdd.csv``, treating each file as one successful fetch."""
    path_parts = split("path", "/")
    return _read_whole_files(reader, path).select(
        _null_id("fetch_id"),
        element_at(path_parts, -2).alias("feed"),
        element_at(path_parts, -1).alias("file_name"),
        col("source.landed_at").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("text").alias("body"),
        "source",
    )


def weekly_polls(reader: Reader, path: str) -> DataFrame:
    """Read JSON Lines files with one weekly poll response per line. The ``feed`` field is optional."""
    return _read_nonempty_lines(reader, path).select(
        _null_id("poll_id"),
        coalesce(get_json_object("text", "$.feed"), lit("")).alias("feed"),
        col("source.landed_at").alias("polled_at"),
        col("text").alias("body"),
        "source",
    )


def shipper_events(reader: Reader, path: str) -> DataFrame:
    """Read JSON Lines files with one log event per line."""
    events_df = _read_nonempty_lines(reader, path).select(
        _null_id("event_seq"), "source.landed_at", "text", "source"
    )
    return events_df.toDF("event_seq", "received_at", "payload", "source")


def region_features(reader: Reader, path: str) -> DataFrame:
    """Read GeoJSON feature collections whose feature properties contain the region code and labels.

    A file that is not a valid collection yields one row with a null code, which the loader rejects.
    """
    properties_ddl = ", ".join(
        f"{name} string" for name in ("istat_id", *LABEL_COLUMNS)
    )
    collection = from_json(
        "text",
        f"features array<struct<properties struct<{properties_ddl}>, geometry string>>",
    )
    features_df = _read_whole_files(reader, path).select(
        "source", inline_outer(collection.features)
    )
    return features_df.select(
        _null_id("feature_id"),
        "properties.*",
        col("geometry").alias("geometry_json"),
        "source",
    )


READERS = {
    reader.__name__: reader
    for reader in (daily_files, weekly_polls, shipper_events, region_features)
}


def assign_row_ids(
    df: DataFrame, id_column: str, registry_path: str, scratch: Scratch
) -> DataFrame:
    """Assign unique ids to raw file rows, ordered by landing time, path and position in the file.

    The registry stores each file's first id. An unchanged file keeps its ids when it is read again, and
    new files get higher ids than all registered files.
    """
    df = scratch.materialize(df.withColumn("sequence", monotonically_increasing_id()))
    # Large files are read in splits; sequence numbers are consecutive within each split.
    splits_df = df.groupBy("source").agg(
        F.min("sequence").alias("first_sequence"), count("*").alias("size")
    )
    file_window = Window.partitionBy("landed_at", "path")
    counts = {
        "n_rows": F.sum("size").over(file_window),
        "n_up_to": F.sum("size").over(file_window.orderBy("split")),
    }
    splits_df = scratch.materialize(
        splits_df.select("*", "source.*").withColumns(counts)
    )

    registry = AppendLog(
        df.sparkSession, registry_path, _REGISTRY_DDL, day="landed_on"
    ).create()
    files_df = _register_files(
        splits_df.select(*_FILE_KEY).distinct(), registry, scratch
    )
    id_offset = col("first_id") + col("n_up_to") - col("size") - col("first_sequence")
    joined_df = df.join(
        splits_df.join(files_df, _FILE_KEY).select("source", id_offset.alias("shift")),
        "source",
    )
    return joined_df.withColumn(id_column, col("sequence") + col("shift")).drop(
        "source", "sequence", "shift"
    )


def _register_files(
    files_df: DataFrame, registry: AppendLog, scratch: Scratch
) -> DataFrame:
    """Register new files and return the registry entries from the earliest landing date in ``files_df`` onward."""
    min_landed_at = F.min("landed_at")
    min_day, min_micros = files_df.agg(
        unix_date(to_utc_date(min_landed_at)), unix_micros(min_landed_at)
    ).first()
    new_df = files_df.join(
        registry.read_since(min_day or 0), _FILE_KEY, "left_anti"
    ).repartitionByRange(*_FILE_KEY)
    new_df = scratch.materialize(new_df.withColumn("part", spark_partition_id()))

    # Seed ids with the landing time in nanoseconds so later files get higher ids even with a new registry.
    (first_unused_id,) = (
        registry.last_load().agg(F.max(col("first_id") + col("n_rows"))).first()
    )
    next_id = max(first_unused_id or 0, 1000 * (min_micros or 0))
    start_ids = []
    for partition_id, n_rows in sorted(new_df.groupBy("part").sum("n_rows").collect()):
        start_ids += lit(partition_id), lit(next_id).cast("long")
        next_id += n_rows
    if start_ids:
        offset = F.sum("n_rows").over(
            Window.partitionBy("part").orderBy(*_FILE_KEY)
        ) - col("n_rows")
        columns = {
            "first_id": create_map(*start_ids)[col("part")] + offset,
            "landed_on": to_utc_date("landed_at"),
        }
        registry.append(new_df.withColumns(columns), uuid.uuid4().hex)
    return registry.read_since(min_day or 0)


def _read_nonempty_lines(reader: Reader, path: str) -> DataFrame:
    lines_df = reader.text(path, lineSep="\n").select(
        rtrim("value", lit("\r")).alias("text"), _source_metadata()
    )
    return lines_df.filter(col("text") != "")


def _read_whole_files(reader: Reader, path: str) -> DataFrame:
    """Read each file as a single document. Spark reads a whole file in one task, with a 2 GiB limit."""
    ddl = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = reader.format("binaryFile").schema(ddl).load(path)
    return files_df.select(
        "path", col("content").cast("string").alias("text"), _source_metadata()
    )


def _source_metadata() -> Column:
    fields = {
        "landed_at": "file_modification_time",
        "path": "file_path",
        "split": "file_block_start",
    }
    return struct(
        *(col(f"_metadata.{field}").alias(name) for name, field in fields.items())
    ).alias("source")


def _null_id(name: str) -> Column:
    return lit(None).cast("long").alias(name)
