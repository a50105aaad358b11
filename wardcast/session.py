"""Spark session setup for the CLI. Jobs can also run on a user-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Message deduplication state grows with the topic, so keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A micro-batch overflows the default codegen cache, and isolated sessions do not share generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes planning a micro-batch much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, with ``settings`` overriding the defaults."""
    return (
        SparkSession.builder.appName("wardcast")
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for small tables and cheap directory listings."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            **(settings or {}),
        }
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
