"""Column names and the declared schemas of inputs and stored tables."""

METRICS = ("home_isolation", "hospitalized", "intensive_care")
PREDICTIONS = tuple(f"predicted_{metric}" for metric in METRICS)

# Header names of the six ingested report columns; each count field maps to its metric.
DATE_FIELD = "data"
CODE_FIELD = "codice_regione"
NAME_FIELD = "denominazione_regione"
COUNT_FIELDS = {
    "ricoverati_con_sintomi": "hospitalized",
    "terapia_intensiva": "intensive_care",
    "isolamento_domiciliare": "home_isolation",
}
REPORT_FIELDS = (DATE_FIELD, CODE_FIELD, NAME_FIELD, *COUNT_FIELDS)

FACT_KEY = ("region", "report_date")
# Values reported for a region and day. A report with the same key but different values is a correction.
VALUE_COLUMNS = ("region_name", *METRICS)
REPORT_COLUMNS = ("report_date", "epoch_seconds", "region", "region_name", *METRICS)
FITTED_COLUMNS = (*REPORT_COLUMNS, *PREDICTIONS)

# Every stored row records its provenance: the input type, the input row, the text part within that
# row and the line within that part. Within one origin, POSITION_COLUMNS defines the arrival order.
POSITION_COLUMNS = ("origin_id", "part_no", "line_no")
PROVENANCE_COLUMNS = ("origin", *POSITION_COLUMNS)

# Map feature attributes other than the region code.
LABEL_COLUMNS = ("iso_3166_2", "label_en", "label_it")

COUNTS_DDL = ", ".join(f"{name} bigint" for name in METRICS)
PREDICTIONS_DDL = ", ".join(f"{name} bigint" for name in PREDICTIONS)
LABELS_DDL = ", ".join(f"{name} string" for name in LABEL_COLUMNS)
PROVENANCE_DDL = "origin string, origin_id bigint, part_no int, line_no int"
REPORT_DDL = f"report_date date, epoch_seconds bigint, region string, region_name string, {COUNTS_DDL}"

INPUT_SCHEMAS = {
    "stats_history": (
        "row_id bigint, message_seq bigint, stored_at timestamp, report_date date, epoch_seconds int, "
        "region string, region_name string, home_isolation int, hospitalized int, intensive_care int"
    ),
    "report_lines": (
        "line_id bigint, received_at timestamp, "
        + "".join(f"{name} string, " for name in REPORT_FIELDS)
        + "note string"
    ),
    "topic_records": "record_offset bigint, record_key binary, record_value binary, produced_at timestamp",
    "daily_files": (
        "fetch_id bigint, feed string, file_name string, fetched_at timestamp, http_status int, body string"
    ),
    "weekly_polls": "poll_id bigint, feed string, polled_at timestamp, body string",
    "shipper_events": "event_seq bigint, received_at timestamp, payload string",
    "region_features": f"feature_id bigint, istat_id string, {LABELS_DDL}, geometry_json string",
    "dashboard_views": (
        "view_id bigint, opened_at timestamp, "
        "map_buffer struct<min_lon: double, min_lat: double, max_lon: double, max_lat: double>, "
        "region_filter array<string>, date_from date, date_to date"
    ),
}


class SchemaMismatch(ValueError):
    """Raised when the data at a path does not match the expected table schema."""
