"""Brute-force reference implementations of the library's Spark logic, in pure Python with exact fractions."""

import json
import math
from collections.abc import Iterable
from fractions import Fraction

Points = Iterable[tuple[int, int | None]]


def fit_reference_line(points: Points) -> tuple[Fraction, Fraction] | None:
    """Return the least-squares slope and intercept, ignoring points whose y is None."""
    points = [(x, y) for x, y in points if y is not None]
    if not points:
        return None
    mean_x, mean_y = (Fraction(sum(values), len(points)) for values in zip(*points))
    sum_squares_x = sum((x - mean_x) ** 2 for x, _ in points)
    slope = (
        sum((x - mean_x) * (y - mean_y) for x, y in points) / sum_squares_x
        if sum_squares_x
        else Fraction(0)
    )
    return slope, mean_y - slope * mean_x


def predict_trend(points: Points, x: int) -> int | None:
    line = fit_reference_line(points)
    return line and max(0, math.floor(line[0] * x + line[1]))


def csv_rows(text: str) -> list[list[str]] | None:
    """Return the fields of each non-empty CSV line, or None if the quoting is malformed."""
    rows, fields, state, pos = [], [""], "new line", 0
    while pos < len(text):
        char = "\n" if state != "quoted" and text.startswith("\r\n", pos) else text[pos]
        pos += 1 if char == text[pos] else 2
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "new field"
        elif char == "\n":
            rows += [] if state == "new line" else [fields]
            fields, state = [""], "new line"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return {"quoted": None, "new line": rows}.get(state, [*rows, fields])


def json_object(text: str | None) -> dict | None:
    """Parse the entire text as a strict RFC 8259 JSON object, or return None if it is not one."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def ring_area(ring: list[list[float]]) -> float:
    """Return the signed (shoelace) area, positive for a clockwise ring when the y-axis points down."""
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2
