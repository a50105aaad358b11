"""Parse RFC 4180 CSV text stored in a column.

``from_csv`` parses one line against a fixed schema and tolerates malformed quoting. Reports include
their own header, may have line breaks inside quotes and must be rejected when truncated, so they are
split with regular expressions instead. Every quantifier is possessive, so matching takes linear time
and constant stack space regardless of text length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_VALID_QUOTING_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z))*+\z'
)
_LINE_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def strip_bom(text: Column) -> Column:
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def lines(text: Column) -> Column:
    """Split CSV text into non-empty lines, or return null if any quoting is malformed."""
    return when(
        text.rlike(_VALID_QUOTING_PATTERN),
        regexp_extract_all(text, lit(_LINE_PATTERN), 0),
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line with valid quoting into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def fields(line: Column) -> Column:
    """Split a line with valid quoting into unquoted fields."""
    return transform(split_raw_fields(line), unquote)


def value(field: Column) -> Column:
    """Return a raw field's unquoted value, or null if it is empty."""
    return when(~field.isin("", '""'), unquote(field))
