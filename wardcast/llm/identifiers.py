"""Finding email addresses, IP addresses, card numbers and phone numbers with built-in functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from wardcast.llm.text_columns import match_end_offsets, bind_once


class IdentifierType(NamedTuple):
    """A kind of identifier: its Java pattern, a cheaper one that every text with it has, and a test of a match."""

    name: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column] = lambda match: lit(True)


def extract_digits(match: Column) -> Column:
    return translate(match, " ().+-", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, from_right: Column) -> Column:
        return (
            when(from_right % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(extract_digits(match)), ""), luhn_term)
    passes = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(extract_digits(match)).between(12, 19), passes).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return length(extract_digits(match)).between(9, 15)


# Repeats are possessive, and a match starts only where a run or the match before it ends. That finds what the
# plain patterns find, in linear time and without a stack that grows with the match.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    IdentifierType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address
    ),
    IdentifierType(
        "card", r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){11}", _is_card_number
    ),
    IdentifierType("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)


def find_identifiers(
    text: Column, kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """An array of ``(start, place, end, kind, value)``, by start and then by the kind's place in ``kinds``.

    Each kind's matches are the leftmost that do not overlap; one that fails its test is dropped, not retried.
    Positions are code points from 0, the end excluded.
    """
    return sort_array(
        concat(*(_find_matches(text, kind, place) for place, kind in enumerate(kinds)))
    )


def make_span(
    match: Column, end: Column, kind: str, place: int, value: Column
) -> Column:
    """An item of ``find_identifiers``; its fields are in the order by which spans sort."""
    fields = {
        "start": end - length(match),
        "place": lit(place),
        "end": end,
        "kind": lit(kind),
        "value": value,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _find_matches(text: Column, kind: IdentifierType, place: int) -> Column:
    def span(match: Column, end: Column) -> Column:
        return when(
            kind.is_valid(match), make_span(match, end, kind.name, place, value=match)
        )

    def spans(matches: Column) -> Column:
        return array_compact(
            zip_with(matches, match_end_offsets(text, kind.pattern, matches), span)
        )

    found = bind_once(regexp_extract_all(text, lit(kind.pattern), 0), spans)
    return when(text.rlike(kind.hint), found).otherwise(array())
