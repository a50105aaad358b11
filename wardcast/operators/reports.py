"""Convert report texts, ingested lines and stored history to typed report rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    when,
)

from wardcast.functions import csv_text
from wardcast.functions.conditions import all_of, any_of, first_match
from wardcast.functions.days import to_epoch_seconds
from wardcast.functions.report_fields import (
    is_non_blank,
    patient_count,
    region_code,
    report_day,
)
from wardcast.operators.date_recovery import normalize_dates
from wardcast.operators.shaping import evaluate_once, with_long_counts
from wardcast.schema import (
    CODE_FIELD,
    COUNT_FIELDS,
    DATE_FIELD,
    NAME_FIELD,
    PROVENANCE_COLUMNS,
    REPORT_COLUMNS,
    REPORT_FIELDS,
)


def with_csv_layout(texts: DataFrame) -> DataFrame:
    """Add the ``lines`` and ``header`` parsed from each ``text``, and a ``usable`` flag.

    A text is usable if its quoting is well formed and its header has all six report fields.
    """
    lines, header = col("lines"), col("header")
    split_df = texts.withColumn(
        "lines", csv_text.lines(csv_text.strip_bom(col("text")))
    )
    header_df = split_df.withColumn("header", csv_text.fields(get(lines, 0)))
    has_required_fields = all_of(array_contains(header, name) for name in REPORT_FIELDS)
    return evaluate_once(
        header_df,
        lines=lines,
        header=header,
        usable=has_required_fields.eqNullSafe(True),
    )


def split_lines(texts: DataFrame) -> DataFrame:
    """Explode texts to one row per line and extract the six report fields by header name.

    Empty fields become null. ``line_no`` numbers data lines from 1. Line 0 represents the text itself:
    it holds the header of a usable text, or the whole text otherwise. ``ragged`` flags lines whose
    field count differs from the header's.
    """
    field_indexes = {
        f"{name}_index": array_position("header", name).cast("int") - 1
        for name in REPORT_FIELDS
    }
    layout_df = with_csv_layout(texts).withColumns(
        {**field_indexes, "width": array_size("header"), "header_line": get("lines", 0)}
    )
    exploded_lines = posexplode(
        when(col("usable"), col("lines")).otherwise(array("text"))
    )
    return (
        layout_df.select("*", exploded_lines.alias("line_no", "line"))
        .withColumn(
            "fields", when(col("line_no") > 0, csv_text.split_raw_fields(col("line")))
        )
        .withColumns({name: get("fields", f"{name}_index") for name in REPORT_FIELDS})
        .withColumns({name: csv_text.value(col(name)) for name in REPORT_FIELDS})
        .withColumn("ragged", array_size("fields") != col("width"))
        .drop("text", "lines", "header", "width", "fields", *field_indexes)
    )


def with_typed_fields(
    lines: DataFrame, prior_checks: Mapping[str | None, Column] | None = None
) -> DataFrame:
    """Add the typed report columns. Invalid lines get nulls in those columns and a rejection ``reason``.

    The reason is the first failed check, in the order ``prior_checks``, ``date``, ``code``, ``name`` and
    ``count``.
    """
    typed_df = lines.withColumns(
        {
            "report_date": report_day(col(DATE_FIELD)),
            "region": region_code(col(CODE_FIELD)),
            "region_name": nullif(NAME_FIELD, lit("")),
            **{
                metric: patient_count(col(field))
                for field, metric in COUNT_FIELDS.items()
            },
        }
    )
    failure_conditions = {
        **(prior_checks or {}),
        "date": isnull("report_date"),
        "code": isnull("region"),
        "name": isnull("region_name"),
        "count": any_of(
            isnull(metric) & is_non_blank(col(field))
            for field, metric in COUNT_FIELDS.items()
        ),
    }
    validated_df = typed_df.withColumns(
        {
            "epoch_seconds": to_epoch_seconds("report_date"),
            "reason": first_match(failure_conditions),
        }
    )
    is_valid = isnull("reason")
    return evaluate_once(
        validated_df,
        reason=col("reason"),
        **{name: when(is_valid, col(name)) for name in REPORT_COLUMNS},
    )


def parse_report_lines(texts: DataFrame, freeform_dates: bool = False) -> DataFrame:
    """Parse and validate the texts returned by the ``envelopes.*_texts`` functions.

    Every text has a line 0, whose ``reason`` is ``envelope`` if the text is missing, ``text`` if it
    is unusable, and null otherwise. A data line is rejected for a wrong field count (``fields``) or an
    invalid field. ``raw`` holds the payload to replay: the input, the text, or the line with its header.

    With ``freeform_dates``, any common date format is accepted and ``texts`` must have ``received_at``.
    """
    lines = (
        normalize_dates(split_lines(texts)) if freeform_dates else split_lines(texts)
    )
    is_text_row = col("line_no") == 0
    checks = {
        "envelope": isnull("line"),
        "text": ~col("usable"),
        None: is_text_row,
        "fields": col("ragged"),
    }
    rejected_text = when(is_text_row, col("line")).otherwise(
        concat_ws("\n", "header_line", "line")
    )
    raw = when(isnotnull("reason"), coalesce("raw", rejected_text.cast("binary")))
    validated_df = with_typed_fields(lines, checks).withColumn("raw", raw)
    return validated_df.drop("usable", "header_line", "line", "ragged", *REPORT_FIELDS)


def received_time_columns(time_col: str, freeform_dates: bool) -> list[Column]:
    """Return ``time_col`` aliased as ``received_at`` if ``parse_report_lines`` needs it, otherwise no columns."""
    return [col(time_col).alias("received_at")] if freeform_dates else []


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid report rows from the output of ``parse_report_lines``."""
    return lines.filter((col("line_no") > 0) & isnull("reason")).drop("reason", "raw")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows to quarantine from the output of ``parse_report_lines``."""
    return lines.filter(isnotnull("reason")).select(
        *PROVENANCE_COLUMNS, "reason", "raw"
    )


def line_count_aggregates() -> list[Column]:
    """Return record and line count aggregates for the output of ``parse_report_lines``."""
    is_text_row = col("line_no") == 0
    is_rejected = isnotnull("reason")
    return [
        count_if(is_text_row).alias("n_records"),
        count_if(is_text_row & is_rejected).alias("n_rejected_records"),
        count_if(~is_text_row & ~is_rejected).alias("n_valid_lines"),
        count_if(~is_text_row & is_rejected).alias("n_invalid_lines"),
    ]


def to_report_rows(
    df: DataFrame, origin: str, id_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert typed rows identified by ``id_col`` to the output schema of ``get_valid_lines``."""
    derived_columns = {
        "epoch_seconds": to_epoch_seconds("report_date"),
        "origin": lit(origin),
        "origin_id": col(id_col),
        "part_no": lit(0),
        "line_no": lit(0),
    }
    return (
        with_long_counts(df)
        .withColumns(derived_columns)
        .select(*REPORT_COLUMNS, *PROVENANCE_COLUMNS, *keep)
    )
