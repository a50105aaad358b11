"""Command-line interface: ``python -m wardcast COMMAND``.

Each command is a function below. Its keyword arguments are the command's options, and those without
a default are required.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wardcast.catalog import discover_dataset_jobs
from wardcast.functions.days import FILE_NAME_FORMAT
from wardcast.operators.current import get_current_facts
from wardcast.plans import (
    consolidation,
    dashboard,
    files,
    forecasts,
    index_sync,
    ingest,
    maps,
    models,
    tiling,
)
from wardcast.plans import store as store_jobs
from wardcast.schema import SchemaMismatch
from wardcast.session import build_session
from wardcast.sources import search_index, stores
from wardcast.sources.inputs import read_raw_files, read_parquet_input, stream_folder
from wardcast.sources.tables import JsonLines
from wardcast.sources.topics import open_topic
from wardcast.streaming import fitting, indexing, landing, monitoring, publishing

_OPTIONS = {
    "source": {
        "help": "Parquet file or folder of input rows; streams watch it for new files"
    },
    **{
        name: {"help": f"Parquet file or folder of {name} rows"}
        for name in consolidation.SOURCES
    },
    "raw": {
        "action": "store_true",
        "help": "the source holds plain CSV, JSON lines or GeoJSON files instead",
    },
    "topic": {"help": "kafka://HOST:PORT/NAME[?partitions=N], or a folder"},
    "store": {"help": "folder of the fact table"},
    "target": {"help": "where the result goes"},
    "quarantine": {"help": "folder of the table for rejected input"},
    "checkpoint": {
        "help": "folder in which the stream records its progress; one per job"
    },
    "features": {"help": "folder of the feature table"},
    "skipped": {"help": "folder of the table of days without a usable file"},
    "centres": {"help": "folder of the table of cluster centres"},
    "every": {
        "help": "keep running with this trigger interval, such as '1 minute'; else take what is new and stop"
    },
    "batch_limit": {
        "type": int,
        "help": "handle about this many records at a time, in their order",
    },
    "freeform_dates": {
        "action": "store_true",
        "help": "also accept days such as 'Tue, Dec 5 2023 5pm'",
    },
    "as_of": {"type": date.fromisoformat, "help": "the run day, as YYYY-MM-DD"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "train on the days before this one and score the rest",
    },
    "zooms": {
        "type": int,
        "nargs": "+",
        "choices": range(25),
        "metavar": "ZOOM",
        "help": "zoom levels, 0 to 24",
    },
    "where": {"help": "SQL condition on the stored rows"},
    "connector": {"help": "Spark data source that writes to the search index"},
    "options": {
        "type": json.loads,
        "help": "the connector's options, as a JSON object",
    },
    "name": {
        "choices": sorted(discover_dataset_jobs()),
        "metavar": "NAME",
        "help": "a name that the jobs command shows",
    },
    "data_dir": {"help": "folder with one NAME.parquet per input table"},
}
_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def append_trend(
    spark,
    *,
    topic,
    store,
    quarantine,
    checkpoint,
    every=None,
    batch_limit=None,
    freeform_dates=False,
):
    """Run the main job: fit each report on the topic against the stored rows, and append it."""
    records = open_topic(spark, topic).read_stream()
    options = {"freeform_dates": freeform_dates, "batch_limit": batch_limit}
    tables = stores.fitted_log(spark, store), stores.text_quarantine(spark, quarantine)
    fitting.start_trend_append(
        records, *tables, checkpoint, every, **options
    ).awaitTermination()


@_command
def upsert_trend(
    spark,
    *,
    topic,
    store,
    quarantine,
    checkpoint,
    every=None,
    batch_limit=None,
    freeform_dates=False,
):
    """Upsert reports from the topic, refitting subsequent days after late arrivals and corrections."""
    records = open_topic(spark, topic).read_stream()
    options = {"freeform_dates": freeform_dates, "batch_limit": batch_limit}
    tables = stores.fitted_table(spark, store), stores.text_quarantine(
        spark, quarantine
    )
    fitting.start_event_time_fit(
        records, *tables, checkpoint, every, **options
    ).awaitTermination()


@_command
def weekly_run(
    spark, *, source, store, quarantine, checkpoint, raw=False, freeform_dates=False
):
    """Load the weekly poll responses received since the last run into the fitted table, then stop."""
    polls = stream_folder(spark, source, "weekly_polls", raw=raw)
    tables = stores.fitted_table(spark, store), stores.text_quarantine(
        spark, quarantine
    )
    fitting.start_weekly_run(
        polls, *tables, checkpoint, freeform_dates=freeform_dates
    ).awaitTermination()


@_command
def events_to_store(
    spark,
    *,
    source,
    topic,
    store,
    checkpoint,
    every=None,
    raw=False,
    freeform_dates=False,
    target=None,
):
    """Publish log events, run the main job on the topic, and show the resulting daily totals."""
    events = stream_folder(spark, source, "shipper_events", raw=raw)
    facts = stores.fitted_log(spark, store)
    queries = fitting.start_events_to_store(
        events, open_topic(spark, topic), facts, checkpoint, every, freeform_dates
    )
    if every:
        spark.streams.awaitAnyTermination()
    else:
        queries[-1].awaitTermination()
    _deliver(
        dashboard.compute_daily_sums(facts.read()).orderBy(
            "report_date", ascending=False
        ),
        target,
    )


@_command
def publish_events(
    spark,
    *,
    source,
    topic,
    quarantine,
    checkpoint,
    every=None,
    batch_limit=None,
    raw=False,
):
    """Publish the message of each log event to the topic."""
    events = stream_folder(spark, source, "shipper_events", raw=raw)
    sinks = open_topic(spark, topic), stores.text_quarantine(spark, quarantine)
    publishing.start_event_publisher(
        events, *sinks, checkpoint, every, batch_limit
    ).awaitTermination()


@_command
def publish_polls(spark, *, source, topic, quarantine, checkpoint, raw=False):
    """Publish each message in the weekly poll responses received since the last run, then stop."""
    polls = stream_folder(spark, source, "weekly_polls", raw=raw)
    sinks = open_topic(spark, topic), stores.text_quarantine(spark, quarantine)
    publishing.start_poll_publisher(polls, *sinks, checkpoint).awaitTermination()


@_command
def publish_files(spark, *, source, as_of, topic, quarantine, raw=False):
    """Publish the daily files in the backfill window for the given run date, in date order."""
    sinks = open_topic(spark, topic), stores.text_quarantine(spark, quarantine)
    publishing.publish_catch_up(
        _read_input(spark, source, "daily_files", raw, quarantine, as_of), as_of, *sinks
    )


@_command
def deduplicate(spark, *, topic, target, checkpoint, every=None):
    """Deduplicate messages into the target topic and write counts under the checkpoint directory."""
    sinks = open_topic(spark, target), publishing.dedup_count_log(
        spark, f"{checkpoint}/counts"
    )
    publishing.start_deduplication(
        open_topic(spark, topic).read_stream(), *sinks, checkpoint, every
    ).awaitTermination()


@_command
def ingest_files(
    spark,
    *,
    source,
    target,
    quarantine,
    checkpoint,
    every=None,
    batch_limit=None,
    raw=False,
    freeform_dates=False,
):
    """Parse each incoming daily file into typed rows."""
    fetches = stream_folder(spark, source, "daily_files", raw=raw)
    options = {"freeform_dates": freeform_dates, "batch_limit": batch_limit}
    tables = landing.file_row_log(spark, target), stores.text_quarantine(
        spark, quarantine
    )
    landing.start_file_ingest(
        fetches, *tables, checkpoint, every, **options
    ).awaitTermination()


@_command
def label_lines(spark, *, source, features, target, checkpoint, every=None):
    """Enrich incoming report lines with map attributes."""
    lines = stream_folder(spark, source, "report_lines")
    sink = landing.labelled_line_log(spark, target)
    landing.start_labelling(
        lines, _load_map_features(spark, features), sink, checkpoint, every
    ).awaitTermination()


@_command
def index_store(
    spark,
    *,
    store,
    options,
    quarantine,
    checkpoint,
    connector=search_index.CONNECTOR,
    every=None,
):
    """Stream new and corrected rows from a fitted store (append-only or upsert) to the search index."""
    sinks = search_index.open_index(spark, options, connector), stores.index_quarantine(
        spark, quarantine
    )
    indexing.start_indexing(
        stores.open_fitted(spark, store), *sinks, checkpoint, every
    ).awaitTermination()


@_command
def sync_index(
    spark, *, store, options, quarantine, checkpoint, connector=search_index.CONNECTOR
):
    """Apply the fitted table's inserts, updates and deletes since the last sync to the search index."""
    if connector == "json":
        index = search_index.DocumentTable(spark, options["path"])
    else:
        index = search_index.SearchIndex(options, connector)
    facts = stores.fitted_table(spark, store)
    quarantine_table = stores.index_quarantine(spark, quarantine)
    _deliver(
        index_sync.IndexSync(facts, index, quarantine_table, checkpoint)
        .run()
        .groupBy("action")
        .count()
    )


@_command
def current_trends(spark, *, source, target, checkpoint, every=None):
    """Stream history rows and emit a region's trend after every message."""
    history = stream_folder(spark, source, "stats_history")
    trends = fitting.current_trend_log(spark, target)
    fitting.start_stateful_fit(history, trends, checkpoint, every).awaitTermination()


@_command
def daily_totals(spark, *, source, target, checkpoint, every=None):
    """Stream history rows and incrementally update the daily totals."""
    history = stream_folder(spark, source, "stats_history")
    totals = monitoring.daily_total_table(spark, target)
    monitoring.start_daily_totals(history, totals, checkpoint, every).awaitTermination()


@_command
def late_notices(spark, *, source, target, checkpoint, every=None):
    """Stream history rows and emit a notice for each late-arriving row."""
    history = stream_folder(spark, source, "stats_history")
    notices = monitoring.late_notice_log(spark, target)
    monitoring.start_late_notices(
        history, notices, checkpoint, every
    ).awaitTermination()


@_command
def silence_alerts(spark, *, source, target, checkpoint, every=None):
    """Stream history rows and maintain alerts for regions that stop reporting."""
    history = stream_folder(spark, source, "stats_history")
    alerts = monitoring.silence_table(spark, target)
    monitoring.start_silence_alerts(
        history, alerts, checkpoint, every
    ).awaitTermination()


@_command
def ingest_counters(spark, *, topic, target, checkpoint, every=None):
    """Consume the topic and maintain hourly counters of records, lines and rejects."""
    records = open_topic(spark, topic).read_stream()
    counters = monitoring.counter_table(spark, target)
    monitoring.start_ingest_counters(
        records, counters, checkpoint, every
    ).awaitTermination()


@_command
def rebuild(spark, *, source, store):
    """Rebuild the fitted table from the full history."""
    store_jobs.rebuild(
        read_parquet_input(spark, source, "stats_history"),
        stores.fitted_table(spark, store),
    )


@_command
def join_sources(
    spark,
    *,
    store,
    quarantine,
    stats_history=None,
    report_lines=None,
    daily_files=None,
    topic_records=None,
    shipper_events=None,
    weekly_polls=None,
    freeform_dates=False,
):
    """Rebuild the fitted table from any of the six sources, keeping the latest-arriving report on conflict."""
    paths = (
        stats_history,
        report_lines,
        daily_files,
        topic_records,
        shipper_events,
        weekly_polls,
    )
    inputs = {
        name: read_parquet_input(spark, path, name)
        for name, path in zip(consolidation.SOURCES, paths)
        if path
    }
    if not inputs:
        raise SystemExit("wardcast: join-sources needs at least one source")
    tables = stores.fitted_table(spark, store), stores.text_quarantine(
        spark, quarantine
    )
    _deliver(
        consolidation.consolidate_sources(inputs, *tables, freeform_dates)
        .groupBy("origin")
        .count()
    )


@_command
def import_history(spark, *, source, store):
    """Fit existing history and load it into the main job's store, so that new reports are fitted against it."""
    store_jobs.import_history(
        read_parquet_input(spark, source, "stats_history"),
        stores.fitted_log(spark, store),
    )


@_command
def consolidate(spark, *, store, target):
    """Write a compacted copy of the main job's store, sorted by date. Stop the job first, and resume it on the copy."""
    sort_columns = ["report_date", "region", "origin_id"]
    stores.fitted_log(spark, store).consolidate_into(
        stores.fitted_log(spark, target), sort_columns
    )


@_command
def backfill(
    spark, *, source, as_of, store, quarantine, skipped, raw=False, freeform_dates=False
):
    """Load and fit the daily files in the backfill window for the given run date."""
    fetches = _read_input(spark, source, "daily_files", raw, quarantine, as_of)
    tables = stores.fitted_table(spark, store), stores.text_quarantine(
        spark, quarantine
    )
    files.backfill(
        fetches,
        as_of,
        *tables,
        files.skipped_days_table(spark, skipped),
        freeform_dates,
    )


@_command
def weekly_answers(spark, *, source, target, raw=False):
    """Bundle daily files into one JSON document per feed and Saturday."""
    files.write_weekly_responses(
        _read_input(spark, source, "daily_files", raw), JsonLines(spark, target)
    )


@_command
def append_lines(spark, *, source, store, quarantine):
    """Parse raw report lines into typed rows and append those not already in the store."""
    tables = stores.report_log(spark, store), stores.line_quarantine(spark, quarantine)
    ingest.normalize_lines(read_parquet_input(spark, source, "report_lines"), *tables)


@_command
def readmit_lines(spark, *, quarantine, store):
    """Reprocess quarantined lines and append those with a parseable free-form date, such as '5 Dec 2023'."""
    ingest.reprocess_quarantined_lines(
        stores.line_quarantine(spark, quarantine), stores.report_log(spark, store)
    )


@_command
def merge_lines(spark, *, source, store, quarantine):
    """Upsert report lines into a table with one row per region and day."""
    tables = stores.report_table(spark, store), stores.line_quarantine(
        spark, quarantine
    )
    _deliver(
        store_jobs.merge_lines(
            read_parquet_input(spark, source, "report_lines"), *tables
        )
        .groupBy("change")
        .count()
    )


@_command
def repair(spark, *, source, store, quarantine):
    """Upsert report lines into the fitted table and refit the affected rows."""
    tables = stores.fitted_table(spark, store), stores.line_quarantine(
        spark, quarantine
    )
    _deliver(
        store_jobs.repair(read_parquet_input(spark, source, "report_lines"), *tables)
        .groupBy("change")
        .count()
    )


@_command
def compact(spark, *, source, target):
    """Write the history without redelivered and superseded rows."""
    store_jobs.compact(
        read_parquet_input(spark, source, "stats_history"),
        store_jobs.compacted_table(spark, target),
    )


@_command
def export(spark, *, store, target, quarantine):
    """Write fitted facts as JSON lines for a bulk load into the search index."""
    sinks = store_jobs.documents_folder(
        spark, target
    ), store_jobs.rejected_documents_table(spark, quarantine)
    store_jobs.export_documents(stores.open_fitted(spark, store).read(), *sinks)


@_command
def outlook(spark, *, source, target):
    """Overwrite the forecast table with a two-week forecast for each region."""
    forecasts.publish_forecast(
        read_parquet_input(spark, source, "stats_history"),
        forecasts.forecast_table(spark, target),
    )


@_command
def train_pooled(spark, *, source, cutoff, target):
    """Train the week-ahead models; write them and their held-out errors under the target."""
    history = read_parquet_input(spark, source, "stats_history")
    model_table = models.pooled_model_table(spark, f"{target}/models")
    error_table = models.pooled_error_table(spark, f"{target}/errors")
    models.train_pooled_models(history, cutoff, model_table)
    models.score_pooled_models(history, cutoff, model_table, error_table)
    _deliver(error_table.read())


@_command
def train_lead_models(spark, *, source, target):
    """Train a model per region that uses its counts to predict intensive care one week ahead."""
    facts = get_current_facts(read_parquet_input(spark, source, "stats_history"))
    models.train_lead_models(facts, models.lead_model_table(spark, target))


@_command
def cluster_curves(spark, *, source, centres, target):
    """Cluster regions by the shape of their hospitalization curves."""
    facts = get_current_facts(read_parquet_input(spark, source, "stats_history"))
    _deliver(
        models.cluster_curves(facts, models.centroid_table(spark, centres)), target
    )


@_command
def load_features(spark, *, source, features, quarantine, raw=False):
    """Validate uploaded map features and upsert them into the feature table."""
    tables = maps.feature_table(spark, features), maps.feature_quarantine_log(
        spark, quarantine
    )
    maps.load_features(
        _read_input(spark, source, "region_features", raw, quarantine), *tables
    )


@_command
def vector_tiles(spark, *, features, target, zooms=tiling.ZOOMS):
    """Build vector tiles from the stored map features."""
    tiling.build_vector_tiles(
        _load_map_features(spark, features),
        tiling.vector_tile_table(spark, target),
        sorted(set(zooms)),
    )


@_command
def tile_index(spark, *, store, features, target, zooms=tiling.ZOOMS):
    """Build an index of each map tile's features and their stored row counts."""
    facts = stores.open_fitted(spark, store).read()
    tiling.build_tile_index(
        _load_map_features(spark, features),
        facts,
        tiling.tile_index_table(spark, target),
        sorted(set(zooms)),
    )


@_command
def requested_tiles(spark, *, source, features, target):
    """List the features on each tile requested by the dashboard views in the source."""
    views = read_parquet_input(spark, source, "dashboard_views")
    tiling.serve_tiles(
        views,
        _load_map_features(spark, features),
        tiling.served_tile_table(spark, target),
    )


@_command
def line_chart(spark, *, store, where="true", target=None):
    """Compute the daily totals of a fitted store."""
    totals = dashboard.compute_daily_sums(
        stores.open_fitted(spark, store).read(), where
    )
    _deliver(totals.orderBy("report_date", ascending=False), target)


@_command
def region_map(spark, *, store, features, target, where="true"):
    """Write the features in the map's saved extent, each with its stored row count."""
    facts = stores.open_fitted(spark, store).read().where(where)
    _deliver(maps.region_map(_load_map_features(spark, features), facts), target)


@_command
def run(spark, *, name, data_dir, target):
    """Run any listed job on a directory of input tables."""
    _deliver(discover_dataset_jobs()[name](spark, data_dir), target)


@_command
def jobs():
    """List the jobs available to the run command."""
    for name, job in discover_dataset_jobs().items():
        print(f"{name:32}{job.__doc__}")


@_command
def index_mapping():
    """Print the request body for creating the search index."""
    print(json.dumps(search_index.index_definition(), indent=2))


def _read_input(spark, source, name, raw, quarantine=None, as_of=None):
    """Read Parquet or raw input. Raw file IDs are stored with the quarantine table, which references them."""
    if not raw:
        return read_parquet_input(spark, source, name)
    file_names = (
        [day.strftime(FILE_NAME_FORMAT) for day in files.get_backfill_days(as_of)]
        if as_of
        else ()
    )
    return read_raw_files(
        spark, source, name, quarantine and f"{quarantine}/_files", file_names
    )


def _load_map_features(spark, features):
    return maps.read_stored_features(maps.feature_table(spark, features))


def _deliver(df, target=None):
    """Write to a new Parquet directory, or print all rows. Omit the target only for small results."""
    if target:
        df.write.parquet(target)
    else:
        print(df.toPandas().convert_dtypes().to_string(index=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardcast", description="Daily regional patient counts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        defaults = function.__kwdefaults__ or {}
        for option in inspect.getfullargspec(function).kwonlyargs:
            kwargs = (
                {"default": defaults[option]}
                if option in defaults
                else {"required": True}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **kwargs, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = _COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark or build_session()
    try:
        command(**options)
    except (SchemaMismatch, AnalysisException) as exc:
        raise SystemExit(f"wardcast: {exc}") from exc
