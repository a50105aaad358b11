"""Catalog of the jobs that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans import (
    consolidation,
    dashboard,
    estimates,
    file_checks,
    files,
    forecasts,
    history,
    index_sync,
    ingest,
    maps,
    models,
    store,
    tiling,
    trends,
    viewports,
)
from wardcast.streaming import fitting, indexing, landing, monitoring, publishing

_LOADING_MODULES = (ingest, files, file_checks, store, consolidation, index_sync)
_ANALYSIS_MODULES = (history, trends, forecasts, models, estimates)
_DASHBOARD_MODULES = (dashboard, maps, viewports, tiling)
_STREAMING_MODULES = (publishing, landing, fitting, indexing, monitoring)


def discover_dataset_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find every public function that takes ``(spark, data_dir)`` and returns a DataFrame."""
    return {
        name: member
        for module in (
            *_STREAMING_MODULES,
            *_LOADING_MODULES,
            *_ANALYSIS_MODULES,
            *_DASHBOARD_MODULES,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _is_dataset_job(member)
    }


def _is_dataset_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
