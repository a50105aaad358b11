"""UTC date arithmetic and daily file name helpers."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    pmod,
    regexp_replace,
    replace,
    sequence,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    when,
)

from wardcast.functions.integers import floor_div

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

FILE_NAME_FORMAT = "regions-%Y%m%d.csv"

# The weekly run takes place on Saturday at 12:00 UTC. 1970-01-03 (epoch day 2) was a Saturday.
_RUN_HOUR = 12
_FIRST_SATURDAY = 2


def to_epoch_days(day: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(day).cast("long")


def to_epoch_seconds(day: Column | str) -> Column:
    """Return the date's UTC midnight in epoch seconds, as a long to avoid overflow in 2038."""
    return to_epoch_days(day) * SECONDS_PER_DAY


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _micros_to_date(unix_micros(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        floor_div(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def week_start(day: Column | str) -> Column:
    """Return the Saturday on or before the date. Production weeks run from Saturday to Friday."""
    return date_sub(day, pmod(unix_date(day) - _FIRST_SATURDAY, lit(7)))


def last_run_date(timestamp: Column | str) -> Column:
    """Return the date of the latest weekly run at or before the timestamp."""
    return week_start(
        _micros_to_date(unix_micros(timestamp) - _RUN_HOUR * MICROS_PER_HOUR)
    )


def next_run_date(timestamp: Column | str) -> Column:
    """Return the date of the first weekly run at or after the timestamp."""
    previous_microsecond = timestamp_micros(unix_micros(timestamp) - 1)
    return date_add(last_run_date(previous_microsecond), 7)


def date_sequence(start_date: Column, end_date: Column, step: int = 1) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive, ``step`` days apart."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date), lit(step))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))


def parse_iso_date(iso_text: Column) -> Column:
    """Parse a year-month-day string, returning null for invalid dates, including year 0."""
    return replace(iso_text, lit("0000-"), lit("?")).try_cast("date")


def is_in_dates(column_name: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` filter on the given dates that supports predicate pushdown.

    Uses a SQL expression because ``Column.isin`` makes several JVM calls per date, which is slow for long lists.
    """
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"{column_name} IN ({literals})") if literals else lit(False)


def parse_file_date(name: Column) -> Column:
    """Extract the date from a file name, or return null unless it exactly matches ``regions-yyyyMMdd.csv``."""
    pattern = r"\Aregions-([0-9]{4})([0-9]{2})([0-9]{2})\.csv\z"
    return when(
        name.rlike(pattern), parse_iso_date(regexp_replace(name, pattern, "$1-$2-$3"))
    )


def file_name(day: Column) -> Column:
    """Return the name of the file that a feed publishes for the date."""
    return concat(lit("regions-"), replace(day.cast("string"), lit("-")), lit(".csv"))


def catch_up_range(as_of: date) -> tuple[date, date]:
    """Return the inclusive date range of a catch-up run: from four weeks to 5-11 days before ``as_of``."""
    return as_of - timedelta(weeks=4), as_of - timedelta(days=11 - as_of.weekday())


def trailing_week(as_of: date) -> tuple[date, date]:
    """Return the inclusive date range of the seven days before ``as_of``."""
    return as_of - timedelta(days=7), as_of - timedelta(days=1)


def _micros_to_date(micros: Column) -> Column:
    return date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))
