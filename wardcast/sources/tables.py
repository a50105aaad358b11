"""Parquet tables with idempotent writes that can be retried after a failure.

A table is a directory with its definition in ``_schema.json`` and a plain Parquet dataset in
``data/``. Spark's writer only replaces files under ``data/``, and a directory that contains
anything other than the declared table is rejected. Concurrent writers are not supported.
"""

import json
import zlib
from collections.abc import Collection, Sequence
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from wardcast.operators.sieve import BloomFilter
from wardcast.operators.skew import get_broadcast_threshold
from wardcast.schema import SchemaMismatch
from wardcast.session import changed_settings
from wardcast.sources.folders import StagingFolder, Folder
from wardcast.sources.scratch import Scratch

BUCKETS_CONF_KEY = "spark.wardcast.buckets"

_SCHEMA_FILE = "_schema.json"
_BUCKET_COUNT_FILE = "_buckets"
_READY = "_READY"
_APPLIED = "_APPLIED"
_SPARK_STAGING_GLOB = ".spark-staging-*"

# Parquet v2 delta-encodes sorted codes and increasing IDs.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# Write tasks sort their input, which is ten times larger in memory than on disk. Small splits avoid spills.
_COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "24m"}
_MAX_BROADCAST_KEYS = 100_000
# A large upsert adds a file to each affected directory. Directories with this many files are compacted.
_SCATTERED_FILES = 4


class DeclaredTable:
    """Base class for tables stored in a directory and validated against a declared schema."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, partition_by: str | None = None
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(ddl)
        self.columns = self.schema.fieldNames()
        self.partition_by = partition_by
        self._root = Folder(spark, path)
        self._data = self._root / "data"

    def create(self) -> Self:
        """Create the table if it does not exist, otherwise open it unchanged."""
        if not self.exists() and self._root.is_empty():
            self._root.write_text(
                _SCHEMA_FILE, json.dumps(self._declaration(), indent=2)
            )
        self.open()
        self._data.make()
        return self

    def exists(self) -> bool:
        return (self._root / _SCHEMA_FILE).exists()

    def open(self) -> Self:
        """Validate that the stored schema and partitioning match this table's definition."""
        schema_json = self._root.read_text(_SCHEMA_FILE)
        if schema_json is None:
            raise SchemaMismatch(f"{self._root.path} is not a wardcast table")
        if json.loads(schema_json) != self._declaration():
            raise SchemaMismatch(
                f"{self._root.path} holds {json.loads(schema_json)}, expected {self._declaration()}"
            )
        return self

    def is_new(self) -> bool:
        """Return True if no data files have been written yet. Does not trigger a Spark job."""
        return self._data.is_empty()

    def literal_rows(self, rows: Sequence[tuple]) -> DataFrame:
        """Create a DataFrame with this table's schema from a few local rows, such as model weights."""
        records = [dict(zip(self.columns, row, strict=True)) for row in rows]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(self.schema))
        )

    def _before_adding(self, df: DataFrame) -> None:
        """Hook called with new rows before they become visible in the table."""

    def _declaration(self) -> dict:
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        return {"columns": column_types, "partition_by": self.partition_by}

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema, rejecting missing columns that ``DataFrame.to`` would fill with nulls."""
        if missing_columns := set(self.columns) - set(df.columns):
            raise SchemaMismatch(
                f"the rows for {self._root.path} lack {sorted(missing_columns)}"
            )
        return df.to(self.schema)

    def _read_files(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


class _ReplaceableTable(DeclaredTable):
    """A table that stages new rows before modifying existing data.

    New rows can therefore be derived from the table itself, and a failure while computing them leaves
    the table unchanged. If the job fails after staging, the next ``create`` completes the commit.
    """

    def create(self) -> Self:
        """Create or open the table for writing, and recover any interrupted commits."""
        super().create()
        for name in self._root.names("_change-*"):
            staging_dir = self._root / name
            if (staging_dir / _READY).exists() and not (
                staging_dir / _APPLIED
            ).exists():
                self._finish(staging_dir)
        return self

    def replace(self, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        self._change(df, {})

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table without staging. Unlike ``replace``, a failed write may lose existing data."""
        raise NotImplementedError

    def _change(self, df: DataFrame, plan: dict) -> None:
        if self.open().is_new():
            self._before_adding(df)
            self.overwrite(df)
            return
        staging_dir = StagingFolder(self._root, "_change")
        try:
            self._typed(df).write.options(**_PARQUET_OPTIONS).parquet(
                f"{staging_dir.path}/rows"
            )
        except Exception:
            staging_dir.discard()
            raise
        staging_dir.write_text(_READY, json.dumps(plan))
        self._finish(staging_dir)
        staging_dir.discard()

    def _finish(self, staging_dir: Folder) -> None:
        staged_df = self._read_files(f"{staging_dir.path}/rows")
        self._before_adding(staged_df)
        self._apply(staged_df, **json.loads(staging_dir.read_text(_READY)))
        staging_dir.write_text(_APPLIED, "")

    def _apply(self, df: DataFrame) -> None:
        self.overwrite(df)


class JsonLines(_ReplaceableTable):
    """A directory of text files with one JSON document per line. ``compression`` only affects writes."""

    def __init__(self, spark: SparkSession, path: str, compression: str = "none"):
        super().__init__(spark, path, "document string")
        self._compression = compression

    def read(self) -> DataFrame:
        return self.spark.read.text(self._data.path, lineSep="\n").toDF(*self.columns)

    def overwrite(self, df: DataFrame) -> None:
        self.open()._typed(df).write.mode("overwrite").text(
            self._data.path, self._compression
        )


class Table(_ReplaceableTable):
    """A table that supports full or per-partition replacement and upserts.

    With ``cluster_by``, files are sorted by that string column and each partition is hash-bucketed on it,
    so updating a few keys rewrites only their buckets. The bucket count is fixed when the table is
    created: ``spark.wardcast.buckets``, or one bucket per 200 shuffle partitions by default.
    """

    file_format = "parquet"
    file_options = _PARQUET_OPTIONS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ):
        super().__init__(spark, path, ddl, partition_by)
        self.cluster_by = cluster_by

    def create(self) -> Self:
        is_new_table = not self.exists()
        super().create()
        get_conf = self.spark.conf.get
        n_buckets = int(
            get_conf(BUCKETS_CONF_KEY, None)
            or int(get_conf("spark.sql.shuffle.partitions")) // 200
        )
        if is_new_table and self.cluster_by and n_buckets > 1:
            self._root.write_text(_BUCKET_COUNT_FILE, str(n_buckets))
        return self

    def read(self, keys: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pushing down a ``cluster_by`` filter for a small set of ``keys``."""
        df = self._scan()
        if keys is not None:
            df = df.where(col(self.cluster_by).isin(*keys))
            if n_buckets := self._n_buckets():
                df = df.where(
                    col("bucket").isin(
                        *{zlib.crc32(key.encode()) % n_buckets for key in keys}
                    )
                )
        return df.to(self.schema)

    def read_stream(self) -> DataFrame:
        """Stream a partitioned table: all existing rows first, then the rows of each rewritten directory."""
        file_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": True,
            "maxFileAge": "36500d",
        }
        df = (
            self.spark.readStream.schema(file_schema)
            .options(**options)
            .parquet(self._data.path)
        )
        partition = regexp_extract(
            "_metadata.file_path", f".*/{self.partition_by}=([^/]*)/", 1
        )
        return df.withColumn(
            self.partition_by, partition.cast(self.schema[self.partition_by].dataType)
        )

    def partition_versions(self) -> dict[str, int]:
        """Map each partition value to a hash that changes when its files are rewritten. No files are opened."""
        files_df = self.spark.read.load(
            self._data.path, "binaryFile", recursiveFileLookup=True
        )
        partition, file = (
            regexp_extract("path", f".*/{self.partition_by}=([^/]*)/(.*)", group)
            for group in (1, 2)
        )
        return dict(files_df.groupBy(partition).agg(bit_xor(xxhash64(file))).collect())

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partition directories that ``df`` maps to. Their names are collected to the driver."""
        can_prune = self.partition_by or self._n_buckets() > 1
        return self._read_folders(self._folders_of(df)) if can_prune else self.read()

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        replacing: Sequence[object] = (),
        required: Sequence[str] = (),
    ) -> None:
        """Upsert ``df`` by key, rewriting only the affected partition directories.

        Partitions whose values are listed in ``replacing`` are fully overwritten. A row with a null in a
        ``required`` column is a tombstone: it deletes the existing row with the same key and is not written.
        """
        if self.is_new():
            self._change(_drop_incomplete_rows(df, required), {})
            return
        if self._folder_columns():
            plan = {
                "key": list(key),
                "replacing": list(map(str, replacing)),
                "required": list(required),
            }
            self._change(
                df, plan | {"leftovers": self._data.names(_SPARK_STAGING_GLOB)}
            )
            return
        with Scratch(self.spark, "upsert") as scratch:
            df = scratch.materialize(self._typed(df))
            if not df.isEmpty():
                self.replace(
                    self.read()
                    .join(df, list(key), "left_anti")
                    .unionByName(_drop_incomplete_rows(df, required))
                )

    def overwrite(self, df: DataFrame) -> None:
        self.open()._write(self._gathered(df), "static")

    def copy_from(self, df: DataFrame) -> None:
        """Overwrite without a shuffle. Intended for rows read from a table with the same partitioning."""
        with changed_settings(self.spark, _COPY_SETTINGS):
            self.open()._write(df, "static")

    def _apply(
        self,
        df: DataFrame,
        key: Sequence[str] = (),
        replacing: Sequence[str] = (),
        required: Sequence[str] = (),
        leftovers: Sequence[str] = (),
    ) -> None:
        if not key:
            self.overwrite(df)
            return
        dir_glob = "/".join(f"{name}=*" for name in self._folder_columns())
        # Restore missing partitions: a job can fail between Spark deleting the old directory and renaming the new one.
        for staging_dir in set(self._data.names(_SPARK_STAGING_GLOB)) - set(leftovers):
            for path in (self._data / staging_dir).names(dir_glob):
                if not (self._data / path).exists():
                    (self._data / staging_dir / path).publish_as(self._data / path)

        row_counts = self._rows_by_folder(df)
        keys_df = df.select(*key)
        affected_dirs = set(row_counts)
        df = _drop_incomplete_rows(df, required)
        replaced_dirs = {
            path
            for value in replacing
            for path in self._data.names(dir_glob.replace("*", value, 1))
        }
        dirs_to_truncate = replaced_dirs - affected_dirs
        if required and (delete_only_dirs := affected_dirs - self._folders_of(df)):
            remaining_df = self._read_folders(delete_only_dirs - replaced_dirs).join(
                keys_df, list(key), "left_anti"
            )
            dirs_to_truncate |= delete_only_dirs - self._folders_of(remaining_df)
        if sum(row_counts.values()) > min(
            get_broadcast_threshold(self.spark), _MAX_BROADCAST_KEYS
        ):
            self._merge_many(df, keys_df, affected_dirs - replaced_dirs)
        elif affected_dirs:
            unchanged_df = self._read_folders(affected_dirs - replaced_dirs).join(
                broadcast(keys_df), list(key), "left_anti"
            )
            self._write(self._gathered(unchanged_df.unionByName(df)), "dynamic")
        for path in dirs_to_truncate:
            df.drop(self.partition_by).limit(0).write.save(
                (self._data / path).path, self.file_format, "overwrite"
            )

    def _merge_many(self, df: DataFrame, keys_df: DataFrame, dirs: set[str]) -> None:
        """Replace the rows in ``dirs`` that match ``keys_df`` with ``df``.

        Rows ruled out by the Bloom filter are copied without a shuffle unless their directory needs compaction.
        """
        bloom_filter = BloomFilter(keys_df)
        fragmented_dirs = {
            path
            for path in dirs
            if (self._data / path).count("[!_.]*") >= _SCATTERED_FILES
        }
        false_positives_df = bloom_filter.passing(self._read_folders(dirs)).join(
            keys_df, keys_df.columns, "left_anti"
        )
        copy_df, compact_df = (
            bloom_filter.split(self._read_folders(paths))[1]
            for paths in (dirs - fragmented_dirs, fragmented_dirs)
        )
        with changed_settings(self.spark, _COPY_SETTINGS):
            self._write(
                self._gathered(
                    false_positives_df.unionByName(compact_df).unionByName(df)
                ).unionByName(copy_df),
                "dynamic",
            )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition directory to reduce the number of output files."""
        df = self._typed(df)
        partition_cols = self._folder_columns()
        # Unlike repartition, rebalance splits a large partition across several write tasks.
        return (
            self._with_bucket(df)
            .hint("rebalance", *partition_cols)
            .select(self.columns)
            if partition_cols
            else df
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        df = self._with_bucket(self._typed(df))
        partition_cols = self._folder_columns()
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, self.cluster_by)
        writer = df.write.options(
            partitionOverwriteMode=overwrite_mode, **self.file_options
        )
        writer.save(self._data.path, self.file_format, "overwrite", partition_cols)

    def _folders_of(self, df: DataFrame) -> set[str]:
        return set(self._rows_by_folder(df))

    def _rows_by_folder(self, df: DataFrame) -> dict[str, int]:
        return dict(self._with_bucket(df).groupBy(self._folder()).count().collect())

    def _read_folders(self, dirs: Collection[str]) -> DataFrame:
        return self._scan().where(self._folder().isin(*dirs)).to(self.schema)

    def _folder(self) -> Column:
        """Return an expression for each row's partition directory, relative to ``data/``."""
        return concat_ws(
            "/", *(concat_ws("=", lit(name), name) for name in self._folder_columns())
        )

    def _scan(self) -> DataFrame:
        bucket_fields = (
            [StructField("bucket", IntegerType())] if self._n_buckets() else []
        )
        return self.spark.read.load(
            self._data.path,
            self.file_format,
            StructType([*self.schema, *bucket_fields]),
        )

    def _folder_columns(self) -> list[str]:
        return [
            name for name in (self.partition_by, self._n_buckets() and "bucket") if name
        ]

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        n_buckets = self._n_buckets()
        return (
            df.withColumn("bucket", (crc32(self.cluster_by) % n_buckets).cast("int"))
            if n_buckets
            else df
        )

    def _n_buckets(self) -> int:
        """Return the bucket count, or 0 if unbucketed. A clustered, unpartitioned table has at least one bucket."""
        return (
            int(self._root.read_text(_BUCKET_COUNT_FILE) or not self.partition_by)
            if self.cluster_by
            else 0
        )


def _drop_incomplete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(required)) if required else df
