"""Builders for small test inputs. All data is synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.schema import INPUT_SCHEMAS, REPORT_FIELDS

HEADER = ",".join(REPORT_FIELDS)
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(number)


def to_epoch_seconds(value: date) -> int:
    return (value - date(1970, 1, 1)).days * 86_400


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``ddl`` is either a DDL schema or the name of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS.get(ddl, ddl)))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(ddl, rows))


def evaluate_expression(expression: Column, ddl: str, values: Iterable) -> list:
    """Evaluate an expression on each value of a single column and return the results in input order."""
    result_df = (
        make_df(f"number int, {ddl}", enumerate(values))
        .repartition(2)
        .select("number", expression.alias("result"))
    )
    return result_df.toArrow().sort_by("number")["result"].to_pylist()


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make the first attempt of every task that reads them fail after one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost")

    return df.repartition(3).mapInArrow(inject_failure, df.schema)


def write_table(data_dir: Path, name: str, rows: Iterable[tuple]) -> str:
    """Write an input table to a data directory and return the directory path."""
    pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_landing_file(landing_dir: Path, name: str, rows: Iterable[tuple]) -> Path:
    """Atomically add a Parquet file of input rows to a landing directory."""
    landing_dir.mkdir(exist_ok=True)
    target_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(name, rows), landing_dir / "_landing")
    return (landing_dir / "_landing").rename(target_path)


def make_history_row(
    row_id: int,
    region: str,
    day_number: int,
    count: int | None,
    message_seq: int | None = None,
) -> tuple:
    """Build a history row with ``count`` as the value of all three metrics."""
    sequence = row_id if message_seq is None else message_seq
    return (
        row_id,
        sequence,
        NOON + timedelta(hours=sequence),
        day(day_number),
        to_epoch_seconds(day(day_number)),
        region,
        "Name",
        *[count] * 3,
    )


def make_report_line(
    line_id: int, code: str, day_number: int, count: int | str
) -> tuple:
    return line_id, NOON, str(day(day_number)), code, "Name", *[str(count)] * 3, None


def make_report(*lines: tuple[str, int, int | str]) -> str:
    """Build a CSV report from ``(code, day_number, count)`` tuples."""
    return "\n".join(
        [
            HEADER,
            *(
                f"{day(day_number)},{code},Name,{count},{count},{count}"
                for code, day_number, count in lines
            ),
        ]
    )


def make_topic_record(offset: int, text: str) -> tuple:
    return offset, b"key", json.dumps({"message": text, "uuid": "key"}).encode(), NOON


def event(sequence: int, text: str) -> tuple:
    return sequence, NOON, json.dumps({"host": "feeder", "message": text})


def poll(poll_id: int, *texts: str) -> tuple:
    return poll_id, "north", NOON, json.dumps({"message": texts})


def make_daily_file_row(
    fetch_id: int,
    day_number: int,
    body: str | None,
    status: int | None = 200,
    feed: str = "north",
) -> tuple:
    return fetch_id, feed, f"regions-{day(day_number):%Y%m%d}.csv", NOON, status, body


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def make_feature_row(feature_id: int, code: str | None, geometry: str | None) -> tuple:
    return feature_id, code, f"XX-{code}", f"Region {code}", f"Regione {code}", geometry
