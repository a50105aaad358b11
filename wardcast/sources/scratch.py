"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.folders import StagingFolder, Folder


class Scratch:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    It is removed when the application ends, or sooner at the end of a ``with`` block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = StagingFolder(
            Folder(spark, _get_checkpoint_root(spark)), f"wardcast-{label}"
        )
        self._folder.make()
        self._folder.discard_on_exit()
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back.

        The result is computed once, has a truncated lineage and a known size, and survives executor loss.
        """
        path = self.path(f"rows-{next(self._numbers)}")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a ``Scratch`` that is kept until the application ends."""
    return Scratch(df.sparkSession, "rows").materialize(df)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardcast-"))
    return sc.getCheckpointDir()
