"""Append-only tables with idempotent appends that are safe to retry after a failure."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, struct, unix_date
from pyspark.sql.types import IntegerType, StructField, StructType

from wardcast.schema import SchemaMismatch
from wardcast.sources.folders import StagingFolder, Folder
from wardcast.sources.tables import DeclaredTable

_LOAD_METADATA_FILE = "_load.json"


class _LoadMetadata(NamedTuple):
    """A load's idempotency token, its latest day, and the id of the last prior load with a later day (or -1)."""

    token: str
    newest_day: int
    last_newer: int


class AppendLog(DeclaredTable):
    """An append-only table made of sequentially numbered loads, each committed atomically.

    A load is written to a staging directory and renamed into place. Reads expose its id as the ``load`` column.
    ``append`` and ``read_since``, which filters on the date column named by ``day``, look up loads by id
    instead of listing them all, so they do not slow down as the log grows.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, day: str | None = None
    ):
        super().__init__(spark, path, ddl, "load number")
        self._day = day
        self._notes: dict[int, _LoadMetadata] = {}

    def read(self) -> DataFrame:
        return self._read_folders([self._data])

    def read_since(self, day: int) -> DataFrame:
        """Return the rows dated on or after ``day`` (days since 1970-01-01)."""
        load_dirs, load_id = [], self._n_loads() - 1
        while load_id >= 0:
            if self._note(load_id).newest_day < day:
                load_id = self._note(load_id).last_newer
            else:
                load_dirs.append(self._load(load_id))
                load_id -= 1
        return self._read_folders(load_dirs).filter(
            col(self._day) >= date_from_unix_date(lit(day))
        )

    def read_stream(self) -> DataFrame:
        """Read the table as a stream, starting from its first load."""
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return reader.parquet(self._data.path)

    def last_load(self) -> DataFrame:
        """Return the rows of the latest load."""
        return self._read_folders(
            [] if self.is_new() else [self._load(self._n_loads() - 1)]
        )

    def is_new(self) -> bool:
        return not self._load(0).exists()

    def holds(self, token: str) -> bool:
        """Return whether a load was already committed with the idempotency token ``token``."""
        claimed_ids = map(int, self._claims(token).names("[0-9]*"))
        return any(
            self._load(load_id).exists() and self._note(load_id).token == token
            for load_id in claimed_ids
        )

    def append(self, df: DataFrame, token: str) -> None:
        """Append ``df`` as one load, unless it is empty or ``token`` was already committed."""
        if self.holds(token):
            return
        staging_dir = StagingFolder(self._root / "_drafts", "load")
        self._typed(df).write.parquet(staging_dir.path)
        staged_df = self._read_files(staging_dir.path)
        # An empty DataFrame writes at most one file, so skip the emptiness check when there are several.
        if staging_dir.count("*.parquet") <= 1 and staged_df.isEmpty():
            staging_dir.discard()
            return
        self._before_adding(staged_df)
        load_id = self._n_loads()
        staging_dir.write_text(
            _LOAD_METADATA_FILE, json.dumps(self._new_note(staged_df, token, load_id))
        )
        if not (self._claims(token) / str(load_id)).exists():
            self._claims(token).write_text(str(load_id), "")
        staging_dir.publish_as(self._load(load_id))

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows of ``df`` whose key is not stored yet. Keys must be unique and non-null.

        Existing rows are scanned only within the range of the new keys, so Parquet statistics
        skip older loads when ids grow over time. This evaluates ``df`` twice.
        """
        if not self.is_new():
            key_ranges = df.agg(
                *(struct(F.min(column), F.max(column)) for column in key)
            ).first()
            existing_df = self.read()
            for column, (low, high) in zip(key, key_ranges):
                existing_df = existing_df.filter(col(column).between(low, high))
            df = df.join(existing_df, list(key), "left_anti")
        self.append(df, uuid.uuid4().hex)

    def consolidate_into(self, target: Self, cluster_by: Sequence[str]) -> None:
        """Compact all rows into a single load in a new table, range-partitioned and sorted by ``cluster_by``.

        The load reuses the latest token, so a stream migrated to the new table still recognises its last batch.
        """
        if not target.create().is_new():
            raise SchemaMismatch(f"{target._root.path} already holds rows")
        if not self.open().is_new():
            clustered_df = (
                self.read()
                .repartitionByRange(*cluster_by)
                .sortWithinPartitions(*cluster_by)
            )
            target.append(clustered_df, self._note(self._n_loads() - 1).token)

    def _new_note(self, df: DataFrame, token: str, load_id: int) -> _LoadMetadata:
        newest_day = (
            df.agg(unix_date(F.max(self._day))).first()[0] or 0 if self._day else 0
        )
        last_newer_id = load_id - 1
        while last_newer_id >= 0 and self._note(last_newer_id).newest_day <= newest_day:
            last_newer_id = self._note(last_newer_id).last_newer
        return _LoadMetadata(token, newest_day, last_newer_id)

    def _note(self, load_id: int) -> _LoadMetadata:
        if load_id not in self._notes:
            self._notes[load_id] = _LoadMetadata(
                *json.loads(self._load(load_id).read_text(_LOAD_METADATA_FILE))
            )
        return self._notes[load_id]

    def _n_loads(self) -> int:
        upper_bound = 1
        while self._load(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda i: not self._load(i).exists(),
        )

    def _load(self, load_id: int) -> Folder:
        return self._data / f"load={load_id:09d}"

    def _claims(self, token: str) -> Folder:
        """Return the directory of marker files for the load ids that ``token`` claimed before committing."""
        return self._root / f"_tokens/{token}"

    def _read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("load", IntegerType())])
        )
        return reader.option("basePath", self._data.path).parquet(
            *(folder.path for folder in folders)
        )
