"""Dataset loaders shared by the ``(spark, data_dir)`` job functions."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators.current import get_current_facts
from wardcast.operators.features import get_current_features
from wardcast.sources.inputs import read_input


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history, including duplicates and corrections."""
    return read_input(spark, data_dir, "stats_history")


def load_current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest report for each region and day."""
    return get_current_facts(load_history(spark, data_dir))


def load_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current valid map feature for each region code."""
    return get_current_features(read_input(spark, data_dir, "region_features"))
