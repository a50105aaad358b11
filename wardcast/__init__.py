"""Daily regional patient counts on Spark: ingest, rolling trends, forecasts, charts and maps."""

__version__ = "0.1.0"
