"""Filter predicates for dashboard views. The DataFrame being filtered must include the view's columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_size, coalesce, lit


def has_no_region_filter() -> Column:
    return coalesce(array_size("region_filter"), lit(0)) == 0


def matches_region_filter(region: Column) -> Column:
    return has_no_region_filter() | array_contains("region_filter", region).eqNullSafe(
        True
    )


def matches_date_filter(day: Column) -> Column:
    return day.between(coalesce("date_from", day), coalesce("date_to", day))
