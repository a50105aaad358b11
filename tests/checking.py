"""Helpers for comparing results and running reference SQL."""

import importlib
import math
import uuid
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardcast.schema import INPUT_SCHEMAS, METRICS


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def get_reference_sql(job) -> str | None:
    """Return the job's reference SQL, if any, looked up by its uppercased name in the sibling ``_sql`` module."""
    try:
        module = importlib.import_module(f"{job.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, job.__name__.upper(), None)


def get_current_counts(data_dir) -> dict[str, dict]:
    """Return the latest counts by ``row_id``, keyed by region, report date and metric."""
    counts = defaultdict(dict)
    for row in (
        pq.read_table(f"{data_dir}/stats_history.parquet").sort_by("row_id").to_pylist()
    ):
        counts[row["region"]][row["report_date"]] = {
            metric: row[metric] for metric in METRICS
        }
    return counts


def list_data_files(directory: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every Parquet file under a directory."""
    return {(file, file.stat().st_mtime_ns) for file in directory.rglob("*.parquet")}


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, skipped stages are quickly evicted from the status store.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    expected = connect_duckdb(data_dir).sql(sql).arrow().read_all()
    actual = result_df.toArrow()
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11)
    return found == wanted


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def describe_type(datatype: pa.DataType) -> str:
        return (
            f"list of {describe_type(datatype.value_type)}"
            if pa.types.is_list(datatype)
            else str(datatype)
        )

    return [(field.name, describe_type(field.type)) for field in schema]
