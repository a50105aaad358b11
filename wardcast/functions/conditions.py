"""Helpers for combining boolean Column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_match(cases: Mapping[object, Column]) -> Column:
    """Return the key of the first true condition, or null if none matches."""
    (first_label, first_condition), *remaining_cases = cases.items()
    case_expr = when(first_condition, first_label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr
