"""Weekly response and backfill jobs over the fetch log of each feed's daily files."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from wardcast.functions.days import (
    date_sequence,
    catch_up_range,
    parse_file_date,
    file_name,
    trailing_week,
    week_start,
)
from wardcast.operators.current import get_latest_reports
from wardcast.operators.envelopes import extract_file_texts
from wardcast.operators.reports import (
    parse_report_lines,
    received_time_columns,
    get_rejected_lines,
    get_valid_lines,
)
from wardcast.operators.rolling import with_predictions
from wardcast.operators.shaping import evaluate_once, latest
from wardcast.schema import FACT_KEY, FITTED_COLUMNS, PROVENANCE_COLUMNS
from wardcast.sources import stores
from wardcast.sources.inputs import read_input
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch
from wardcast.sources.tables import JsonLines, Table

log = logging.getLogger(__name__)

DEFAULT_AS_OF = date(2024, 1, 24)
FILE_KEY = ["feed", "file_date"]


def is_fetch_successful() -> Column:
    """Return a predicate for fetches with HTTP status 200 and a non-null body."""
    return col("http_status").eqNullSafe(200) & isnotnull("body")


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Parse ``file_date`` from the file name and drop fetch attempts without a valid date."""
    return files.withColumn("file_date", parse_file_date(col("file_name"))).filter(
        isnotnull("file_date")
    )


def filter_files_between(files: DataFrame, first: date, last: date) -> DataFrame:
    """Filter fetch attempts to an inclusive date range. File names sort by date, which enables predicate pushdown."""
    return filter_dated_files(
        files.filter(
            col("file_name").between(file_name(lit(first)), file_name(lit(last)))
        )
    )


def get_backfill_days(as_of: date) -> list[date]:
    """Return the dates covered by a backfill run on ``as_of``."""
    first, last = catch_up_range(as_of)
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def get_backfill_files(files: DataFrame, as_of: date) -> DataFrame:
    """Return the latest successful fetch per feed and day in the backfill range for ``as_of``."""
    return latest(
        filter_files_between(files, *catch_up_range(as_of)).filter(
            is_fetch_successful()
        ),
        FILE_KEY,
        ["fetch_id"],
    )


def group_files_by_run(dated_files: DataFrame, run_date: Column) -> DataFrame:
    """Per feed and run, collect the latest fetched body for each of the prior seven days and list the missing days."""
    latest_body = max_by("body", when(is_fetch_successful(), col("fetch_id")))
    fetched_files = sort_array(
        collect_list(when(isnotnull("body"), struct("file_date", "body")))
    )
    expected_dates = array(
        *(date_sub("run_date", offset) for offset in range(7, 0, -1))
    )
    return (
        dated_files.groupBy(FILE_KEY)
        .agg(latest_body.alias("body"))
        .groupBy("feed", run_date.alias("run_date"))
        .agg(fetched_files.alias("found"))
        .withColumns(
            {
                "messages": col("found.body"),
                "skipped_days": array_except(expected_dates, "found.file_date"),
            }
        )
        .drop("found")
    )


def write_weekly_responses(files: DataFrame, sink: JsonLines) -> DataFrame:
    """Write one JSON response per feed and Saturday, then read the responses back.

    Each document holds the file bodies in its ``message`` list, along with ``feed``, ``run_date`` and
    ``skipped_days``, so it can be used as input to the jobs that consume weekly polls.
    """
    next_saturday = date_add(week_start("file_date"), 7)
    weekly_batches = group_files_by_run(
        filter_dated_files(files), next_saturday
    ).withColumnRenamed("messages", "message")
    sink.create().replace(weekly_batches.select(to_json(struct("*")).alias("document")))
    responses = evaluate_once(
        sink.read(), answer=from_json("document", weekly_batches.schema)
    )
    return responses.select("answer.*").withColumnRenamed("message", "messages")


def assemble_weekly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each feed's Saturday responses, with the files of the prior seven days and any skipped days."""
    sink = JsonLines(spark, Scratch(spark, "weekly").path("answers"))
    return write_weekly_responses(read_input(spark, data_dir, "daily_files"), sink)


def trailing_week_answers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the response each feed would return if polled on ``as_of``, which can be any day of the week."""
    files, (first, last) = read_input(spark, data_dir, "daily_files"), trailing_week(
        as_of
    )
    # Add a placeholder row per feed so that feeds with no fetches that week still get a response.
    placeholders = files.select("feed").distinct().withColumn("file_date", lit(first))
    return group_files_by_run(
        filter_files_between(files, first, last).unionByName(
            placeholders, allowMissingColumns=True
        ),
        lit(as_of),
    )


def skipped_days_table(spark: SparkSession, path: str) -> Table:
    """Return the table of feeds and days for which the last backfill found no usable file."""
    return Table(
        spark,
        path,
        "feed string, file_date date, fetch_id bigint, reason string, file_name string",
    )


def backfill(
    files: DataFrame,
    as_of: date,
    store: Table,
    quarantine: AppendLog,
    skipped: Table,
    freeform_dates: bool = False,
) -> None:
    """Load and fit the backfill range for ``as_of``, overwriting every day in that range.

    The trend is fitted without previously stored history. Lines dated outside the range are upserted
    by key. Days without a usable file are recorded in ``skipped`` and do not fail the run.
    """
    days = get_backfill_days(as_of)
    store.create()
    with Scratch(files.sparkSession, "catch-up") as scratch:
        lines = scratch.materialize(_parse_backfill_lines(files, as_of, freeform_dates))
        quarantine.create().append_missing(
            get_rejected_lines(lines), PROVENANCE_COLUMNS
        )
        skipped.create().replace(_find_skipped_days(files, lines, as_of))
        fitted = with_predictions(get_latest_reports(get_valid_lines(lines)))
        store.upsert(fitted, FACT_KEY, replacing=days)
    log.info(
        "loaded %s to %s and skipped %d daily files",
        days[0],
        days[-1],
        skipped.read().count(),
    )


def backfill_daily_files(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run a backfill for ``as_of`` and return the fitted facts it stores."""
    scratch = Scratch(spark, "backfill")
    store = stores.fitted_table(spark, scratch.path("store"))
    quarantine = stores.text_quarantine(spark, scratch.path("quarantine"))
    skipped = skipped_days_table(spark, scratch.path("skipped"))
    backfill(
        read_input(spark, data_dir, "daily_files"), as_of, store, quarantine, skipped
    )
    return store.read().select(*FITTED_COLUMNS)


def backfill_skipped_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Dry-run the backfill and return the feeds and days whose file is missing or unusable."""
    files = read_input(spark, data_dir, "daily_files")
    return _find_skipped_days(files, _parse_backfill_lines(files, as_of), as_of)


def find_missing_files(files: DataFrame) -> DataFrame:
    """Find each feed's days without a successful fetch, within the overall date range of all feeds."""
    dated_files = filter_dated_files(files)
    attempts = dated_files.groupBy(FILE_KEY).agg(
        count("*").alias("n_attempts"),
        max_by("http_status", "fetch_id").alias("last_status"),
        bool_or(is_fetch_successful()).alias("fetched"),
    )
    days = dated_files.select(
        date_sequence(F.min("file_date"), F.max("file_date"))
    ).scalar()
    return (
        _build_expected_files(files, days)
        .join(attempts, FILE_KEY, "left")
        .fillna({"n_attempts": 0, "fetched": False})
        .filter(~col("fetched"))
        .drop("fetched")
    )


def missing_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files to refetch, with their attempt count and last HTTP status."""
    return find_missing_files(read_input(spark, data_dir, "daily_files"))


def _parse_backfill_lines(
    files: DataFrame, as_of: date, freeform_dates: bool = False
) -> DataFrame:
    passthrough_columns = [
        *FILE_KEY,
        *received_time_columns("fetched_at", freeform_dates),
    ]
    return parse_report_lines(
        extract_file_texts(get_backfill_files(files, as_of), passthrough_columns),
        freeform_dates,
    )


def _build_expected_files(files: DataFrame, days: Column) -> DataFrame:
    """Build one row per feed and date in ``days``, with the expected file name."""
    feeds = files.select("feed").distinct().withColumn("days", days)
    feed_dates = feeds.select("feed", explode("days").alias("file_date"))
    return feed_dates.withColumn("file_name", file_name(col("file_date")))


def _find_skipped_days(files: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    expected_files = _build_expected_files(
        files, date_sequence(*map(lit, catch_up_range(as_of)))
    )
    fetched_files = lines.filter(col("line_no") == 0).select(
        *FILE_KEY, col("origin_id").alias("fetch_id"), "reason"
    )
    reason = when(isnull("fetch_id"), "not_fetched").when(
        isnotnull("reason"), "unusable"
    )
    file_statuses = expected_files.join(fetched_files, FILE_KEY, "left").select(
        *FILE_KEY, "fetch_id", reason.alias("reason"), "file_name"
    )
    return file_statuses.filter(isnotnull("reason"))
