"""Recover dates from report lines that use non-standard date formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when, year

from wardcast.functions.conditions import first_match
from wardcast.functions.days import to_utc_date
from wardcast.functions.freeform_dates import (
    tokenize_date,
    parse_date_tokens,
    classify_date_tokens,
    infer_date_order,
)
from wardcast.functions.report_fields import is_non_blank, report_day
from wardcast.operators.shaping import evaluate_once
from wardcast.schema import DATE_FIELD


def recover_dates(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``report_date``, parsed from any common format, and its parse status.

    The status, ``reading``, is ``standard`` if ingest accepts the date as is, ``recovered`` if only the
    free-form parser does, and otherwise ``empty`` or ``unreadable``. A missing or two-digit year is
    inferred from the year in which the line was received.
    """
    date_text = col(DATE_FIELD)
    recovered_date = parse_date_tokens(col("words"), col("order"), col("this_year"))
    status_conditions = {
        "standard": isnotnull("standard"),
        "recovered": isnotnull("report_date"),
        "unreadable": is_non_blank(date_text),
    }
    return (
        lines_df.withColumns(
            {
                "standard": report_day(date_text),
                "this_year": year(to_utc_date("received_at")),
            }
        )
        .withColumn("words", when(isnull("standard"), tokenize_date(date_text)))
        .withColumn("kinds", classify_date_tokens(col("words")))
        .withColumn("order", infer_date_order(col("kinds")))
        .transform(evaluate_once, report_date=coalesce("standard", recovered_date))
        .select(
            *lines_df.columns,
            "report_date",
            first_match(status_conditions).otherwise("empty").alias("reading")
        )
    )


def normalize_dates(lines_df: DataFrame) -> DataFrame:
    """Rewrite each line's date field in the standard format, or set it to null if it cannot be parsed."""
    return (
        recover_dates(lines_df)
        .withColumn(DATE_FIELD, col("report_date").cast("string"))
        .select(*lines_df.columns)
    )
