"""Strict JSON parsing that rejects malformed input accepted by ``from_json``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substring,
    transform,
    when,
    xxhash64,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "fault",
}
_END_SENTINEL = "end of text"
# Matches a quoted string, capturing it if it is a key short enough to be one of our field names. The closing
# quote is optional; otherwise a truncated string would be rescanned from each escaped quote it contains.
_KEY_OR_STRING_PATTERN = r'"(?:((?:[^"\\]|\\.){0,64}+)"(?=\s*+:)|(?:[^"\\]++|\\.)*+"?)'
_JSON_START_CHARS = '{["-0123456789tf'


def parse_object(text: Column, schema: str) -> Column:
    """Parse text with the given schema, returning null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array whose second and final element must be a sentinel. The sentinel contains
    the hash of the text, so the input cannot spoof it.
    """
    text_hash = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":'), text_hash, lit("}]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{schema}, `{_END_SENTINEL}` string>>, fault string",
        _OPTIONS,
    )

    def unwrap_if_valid(document: Column) -> Column:
        items = document["items"]
        is_valid = document["fault"].isNull() & (
            get(items, 1)[_END_SENTINEL] == text_hash
        )
        return when(is_valid, items[0])

    # Bind the document to a lambda argument so Spark parses it once rather than once per reference.
    return transform(array(parsed), unwrap_if_valid)[0]


def parse_with_blank_strings(text: Column, schema: str) -> Column:
    """Parse a valid JSON object with the given schema, replacing all string values with empty strings.

    ``from_json`` coerces a number, array or object in a string field to its JSON text, which is never
    empty. Blanking therefore distinguishes actual strings from coerced values.
    """
    return from_json(
        regexp_replace(text, _KEY_OR_STRING_PATTERN, '"$1"'), schema, _OPTIONS
    )


def string_value(value: Column, blanked_value: Column) -> Column:
    """Return a value from ``parse_object`` if it is a JSON string, otherwise null.

    ``blanked_value`` is the same field from ``parse_with_blank_strings``, evaluated only if the type is ambiguous.
    """
    is_ambiguous = lit(_JSON_START_CHARS).contains(substring(value, 1, 1))
    return when(value.isNull() | ~is_ambiguous | (blanked_value == ""), value)
