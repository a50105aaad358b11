"""Batch and streaming readers that apply the declared input schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardcast.schema import INPUT_SCHEMAS, SchemaMismatch
from wardcast.sources import raw_files
from wardcast.sources.folders import Folder
from wardcast.sources.scratch import Scratch


def read_parquet_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of the named input.

    Raises ``SchemaMismatch`` on missing columns, which Spark would otherwise read as nulls.
    """
    df = _load(spark.read, path, name, raw=False)
    if missing_columns := set(df.columns) - set(spark.read.parquet(path).columns):
        raise SchemaMismatch(
            f"{path} is not a {name} table: it lacks {', '.join(sorted(missing_columns))}"
        )
    return df


def read_raw_files(
    spark: SparkSession,
    path: str,
    name: str,
    registry_path: str | None = None,
    file_names: Sequence[str] = (),
) -> DataFrame:
    """Read the raw files under ``path`` with the ``raw_files`` reader for the named input.

    Row ids are stable across runs if ``registry_path`` is set. If ``file_names`` is given, only
    those files are opened.
    """
    reader = (
        spark.read.option("pathGlobFilter", f"{{{','.join(file_names)}}}")
        if file_names
        else spark.read
    )
    df = _load(reader, path, name, raw=True)
    scratch = Scratch(spark, "files")
    return raw_files.assign_row_ids(
        df, df.columns[0], registry_path or scratch.path("register"), scratch
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    raw: bool = False,
) -> DataFrame:
    """Stream the files that land under ``path``, oldest first, as Parquet or, if ``raw`` is set, as raw files.

    For raw files, the consuming job assigns row ids in each micro-batch.
    """
    # By default Spark skips a new file whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(reader, path, name, raw)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return _load(spark.read, input_path(data_dir, name), name, raw=False)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` as a stream."""
    if not Folder(spark, input_path(data_dir, name)).exists():
        raise SchemaMismatch(f"{data_dir} has no {name} table")
    # File streams require a directory or a glob, but the table may be a single file; braces make the path a glob.
    return stream_folder(spark, input_path(data_dir, f"{{{name}}}"), name)


def check_input_schema(spark: SparkSession, path: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the files have exactly the declared column names and types."""
    actual = dict(spark.read.parquet(path).dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(INPUT_SCHEMAS[name])
    }
    mismatches = [
        f"{column} is {actual.get(column, 'missing')}, expected {expected.get(column, 'no such column')}"
        for column in expected | actual
        if actual.get(column) != expected.get(column)
    ]
    if mismatches:
        raise SchemaMismatch(f"{path} is not a {name} table: {'; '.join(mismatches)}")


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, name: str, raw: bool
) -> DataFrame:
    if not raw:
        return reader.schema(INPUT_SCHEMAS[name]).parquet(path)
    return raw_files.READERS[name](reader.option("recursiveFileLookup", True), path)
