"""Parsers for the raw fields of a report line. Each parser returns null for malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, replace, substring, trim, when

from wardcast.functions.days import parse_iso_date

# Accepted date formats; a time may follow after a T or a space.
_YEAR_FIRST_PATTERN = r"\A[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}(?:[T ]|\z)"
_MONTH_FIRST_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}(?:[T ]|\z)"


def report_day(field: Column) -> Column:
    """Parse the report date, ignoring any trailing time or time zone."""
    text = trim(field)
    reordered_date = concat_ws("/", substring(text, 7, 4), substring(text, 1, 5))
    date_text = when(text.rlike(_YEAR_FIRST_PATTERN), substring(text, 1, 10)).when(
        text.rlike(_MONTH_FIRST_PATTERN), reordered_date
    )
    return parse_iso_date(replace(date_text, lit("/"), lit("-")))


def region_code(field: Column) -> Column:
    """Normalize a code of up to nine digits, zero-padding to two: 7 and 007 become 07, 100 is unchanged."""
    number = field.cast("int")
    padded = concat(when(number < 10, "0").otherwise(""), number.cast("string"))
    return when(field.rlike(r"\A *[0-9]{1,9} *\z"), padded)


def patient_count(field: Column) -> Column:
    """Parse a count of up to nine digits with an optional minus sign."""
    return when(field.rlike(r"\A *-?[0-9]{1,9} *\z"), field.cast("long"))


def is_non_blank(field: Column) -> Column:
    """Check whether the field contains anything other than spaces. Return null for null input."""
    return trim(field) != ""
