"""Built-in expressions for positions in texts. None takes time quadratic in a text's length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    substring,
    transform,
    zeroifnull,
    zip_with,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body reads it."""
    return transform(F.array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of an array of non-negative integers, by doubling the distance looked back."""

    def look_back(so_far: Column, level: Column) -> Column:
        distance = call_function("shiftleft", lit(1), level)
        return transform(
            so_far,
            lambda number, at: combine(number, zeroifnull(get(so_far, at - distance))),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, look_back
        )

    return bind_once(numbers, scan)


def match_end_offsets(text: Column, pattern: str, matches: Column) -> Column:
    """Where each of a pattern's ``matches`` in a text ends, in code points."""
    lengths = zip_with(
        matches, split(text, pattern), lambda match, gap: length(gap) + length(match)
    )
    return prefix_scan(array_compact(lengths), lambda a, b: a + b)


def encode_fixed_width(text: Column) -> Column:
    """A text with four bytes for each code point, from which ``between`` takes any part at once."""
    return encode(make_valid_utf8(text), "UTF-32")


def between(wide_text: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end``, counted from 0; the range may be empty or pass the text's end."""
    # The decoder drops a leading byte order mark, so it is given one that is not part of the text.
    mark = lit("\N{BYTE ORDER MARK}".encode("utf-32-be"))
    return decode(
        concat(mark, substring(wide_text, 4 * start + 1, 4 * (end - start))), "UTF-32"
    )
