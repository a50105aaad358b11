"""Fact stores that let small batches look up rows by region and day without a full scan."""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit

from wardcast.sources.logs import AppendLog
from wardcast.sources.tables import DeclaredTable, Table

_FIRST_DAYS_DIR = "_first_days"
_FIRST_DAYS_MARKER = "_first_days_known"
_SIZE_CHECK_MARKER = "_weighed"


class FactStore(DeclaredTable):
    """A store that can index each region's earliest date, to avoid scanning history for new regions.

    The index is built on first use. From then on it is updated before any rows are added,
    so after a failure an indexed date may be too early, but never too late.
    """

    def look_up(
        self, regions: Collection[str] | None = None, since_day: int | None = None
    ) -> DataFrame:
        """Return rows, optionally filtered to ``regions`` and to dates from ``since_day`` (days since 1970-01-01)."""
        raise NotImplementedError

    def knows_first_days(self) -> bool:
        return (self._root / _FIRST_DAYS_MARKER).exists()

    def first_days(self) -> Table:
        """Return a table of each stored ``region`` and ``stored_since``, a lower bound on its report dates."""
        ddl = "region string, stored_since date"
        table = Table(
            self.spark, (self._root / _FIRST_DAYS_DIR).path, ddl, cluster_by="region"
        ).create()
        if not self.knows_first_days() and not self.is_new():
            table.overwrite(_first_day_per_region(self.look_up()))
            self._root.write_text(_FIRST_DAYS_MARKER, "")
        return table

    def _before_adding(self, df: DataFrame) -> None:
        if not self.knows_first_days():
            return
        table = self.first_days()
        incoming_df = _first_day_per_region(df)
        known_df = table.partitions_of(incoming_df).toDF("known_region", "known_day")
        is_known = (col("region") == col("known_region")) & (
            col("known_day") <= col("stored_since")
        )
        table.upsert(incoming_df.join(known_df, is_known, "left_anti"), ["region"])


class FactTable(FactStore, Table):
    """A table with one row per region and day, partitioned by day and sorted by region."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        super().__init__(spark, path, ddl, "report_date", cluster_by="region")

    def look_up(
        self, regions: Collection[str] | None = None, since_day: int | None = None
    ) -> DataFrame:
        df = self.read(regions)
        return (
            df
            if since_day is None
            else df.filter(col("report_date") >= date_from_unix_date(lit(since_day)))
        )

    def replace(self, df: DataFrame, weighed: Mapping[str, int] | None = None) -> None:
        """Replace the table's contents with ``df``.

        If the rows were reconciled across several origins, pass each origin's high-water mark id in ``weighed``.
        """
        super().replace(df)
        marker_dir = self._root / _SIZE_CHECK_MARKER
        if (weighed or {}) != self.weighed():
            marker_dir.write_text(
                str(marker_dir.count("[0-9]*")), json.dumps(weighed or {})
            )

    def weighed(self) -> dict[str, int]:
        """Return each origin's high-water mark: the id up to which its reports were reconciled with other origins."""
        marker_dir = self._root / _SIZE_CHECK_MARKER
        return json.loads(
            marker_dir.read_text(str(marker_dir.count("[0-9]*") - 1)) or "{}"
        )


class FactLog(FactStore, AppendLog):
    """An append-only log in arrival order, with any number of rows per region and day."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        super().__init__(spark, path, ddl, day="report_date")

    def look_up(
        self, regions: Collection[str] | None = None, since_day: int | None = None
    ) -> DataFrame:
        df = self.read() if since_day is None else self.read_since(since_day)
        return df if regions is None else df.filter(col("region").isin(*regions))


def _first_day_per_region(df: DataFrame) -> DataFrame:
    return df.groupBy("region").agg(F.min("report_date").alias("stored_since"))
