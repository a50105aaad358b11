"""Parsing of free-form dates such as ``Tue, Dec 5 2023 5pm``, ``15th of December 2023`` and ``31.12.23``.

The text is first reduced to two or three date tokens, which are then classified by format.
The time and time zone are discarded, so no time zone conversion is applied.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

from wardcast.functions.conditions import first_match
from wardcast.functions.days import parse_iso_date

_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH_NAME_PATTERN = f"^({'|'.join([*_MONTHS, *_SHORT_MONTHS, 'sept'])})$"

_AM_PM_PATTERN = r"\s*[ap]\.?m\b\.?"
_TIMEZONE_PATTERN = r"(?:\s*(?:z|utc|gmt|[a-z]{1,2}[sd]t|[cew]et)\b)?(?:\s*[+-][0-9]{1,2}(?::?[0-9]{2})?\b(?:\s*\([a-z]{3,5}\))?)?"
_MINUTES_PATTERN = r":[0-5][0-9](?::[0-5][0-9](?:[.,][0-9]+)?)?|h(?:[0-5][0-9](?:m(?:[0-5][0-9]s?)?)?)?\b"
_CLOCK_PATTERN = rf"(?:2[0-3]|[01]?[0-9])(?:{_MINUTES_PATTERN})"
# Treat any short uppercase word after a time as a time zone, unless it is a month name.
_TIMEZONE_ABBREVIATION_PATTERN = (
    rf"(?<=:[0-9]{{2}})\s*(?!(?i:{'|'.join(_SHORT_MONTHS)}))[A-Z]{{3,5}}\b"
)
_COMPACT_DATE_PATTERN = (
    r"\b([0-9]{4})([0-9]{2})([0-9]{2})(?:(?:2[0-3]|[01][0-9])(?:[0-5][0-9]){1,2})?\b"
)
_TIME_PATTERN = (
    rf"(?:(?:(?<=[0-9])t|(?<![0-9:])){_CLOCK_PATTERN}(?:{_AM_PM_PATTERN})?"
    rf"|\b(?:1[0-2]|0?[0-9]){_AM_PM_PATTERN}"
    rf"|(?<=[0-9])t(?:[0-9]{{2}}){{1,3}}(?![0-9:])){_TIMEZONE_PATTERN}"
)
_WEEKDAY_PATTERN = r"\b(?:(?:mon|fri|sun)(?:day)?|tue(?:s|sday)?|wed(?:nesday)?|thu(?:rs?|rsday)?|sat(?:urday)?)\b"
_FILLER_PATTERN = r"(?<=[0-9])(?:st|nd|rd|th)\b|\b(?:at|of|on|the)\b"

# The token type sequences from ``classify_date_tokens`` that are valid for each date order.
_DATE_ORDER_PATTERNS = {
    "ymd": "Y[Mn][Dn]",
    "dmy": "[Dn]M[YDn]|Dn[YDn]",
    "mdy": "[Mn][Dn][YDn]",
    "md": "M[Dn]",
    "dm": "[Dn]M",
}


def tokenize_date(text: Column) -> Column:
    """Split text into number and word tokens after removing the time, time zone, weekday and filler words."""
    lowercased = lower(regexp_replace(text, _TIMEZONE_ABBREVIATION_PATTERN, ""))
    cleaned = regexp_replace(
        lowercased, f"{_TIME_PATTERN}|{_WEEKDAY_PATTERN}|{_FILLER_PATTERN}", " "
    )
    normalized = regexp_replace(cleaned, _COMPACT_DATE_PATTERN, "$1 $2 $3")
    return regexp_extract_all(normalized, lit(r"[0-9]+|[^0-9\s,./'-]+"), 0)


def classify_date_tokens(tokens: Column) -> Column:
    """Return one type code per token: M (month name), Y (year), D (day or year), n (any part) or ? (invalid)."""

    def classify_token(token: Column) -> Column:
        number = token.try_cast("int")
        type_conditions = {
            "M": token.rlike(_MONTH_NAME_PATTERN),
            "?": ~token.rlike("^([0-9]{1,2}|[0-9]{4})$"),
            "Y": (length(token) == 4) | (number > 31),
            "D": number > 12,
        }
        return first_match(type_conditions).otherwise("n")

    return array_join(transform(tokens, classify_token), "")


def infer_date_order(token_types: Column) -> Column:
    """Infer the date order, such as ``dmy``, from the token types, or return null if none matches.

    Ambiguous numeric dates are read month first, unless the first number is greater than 12.
    """
    return first_match(
        {
            order: token_types.rlike(f"^({pattern})$")
            for order, pattern in _DATE_ORDER_PATTERNS.items()
        }
    )


def parse_date_tokens(tokens: Column, order: Column, reference_year: Column) -> Column:
    """Parse tokens into a date. A missing year defaults to ``reference_year``; a two-digit year resolves nearest to it."""
    year, month, day = (get(tokens, instr(order, part) - 1) for part in "ymd")
    min_year = reference_year - 50
    nearest_year = coalesce(
        min_year + pmod(year.try_cast("int") - min_year, lit(100)), reference_year
    )
    full_year = when(length(year) == 4, year).otherwise(nearest_year.cast("string"))
    month_position = array_position(lit(_SHORT_MONTHS), substring(month, 1, 3))
    month_number = when(month_position > 0, month_position.cast("string")).otherwise(
        month
    )
    return parse_iso_date(concat(full_year, lit("-"), month_number, lit("-"), day))
