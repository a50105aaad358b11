"""Exact least-squares linear regression on integer points.

Trend values are rounded down, so the smallest floating-point error would turn an exact 88 into
87. A fit is therefore stored as integer sums, and division is deferred to the last step.
The sums can be computed by a grouped aggregation, a window function or an array aggregation.
"""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    named_struct,
    shiftleft,
    shiftright,
    sqrt,
    when,
)

from wardcast.functions.integers import Widen, truncating_div, evaluate_without_overflow

_HALF_WORD_BITS = 32


def point_terms(x: Column, y: Column, with_scatter: bool = False) -> dict[str, Column]:
    """Return one point's contribution to each regression sum. A point with a null y contributes zero.

    ``with_scatter`` also includes y squared, which the error metrics require. It is split into high
    and low halves so that their sums fit in 64 bits.
    """
    has_value = isnotnull(y)
    x = when(has_value, x).otherwise(0)
    y = coalesce(y, lit(0))
    terms = {"n": has_value.cast("long"), "x": x, "y": y, "xx": x * x, "xy": x * y}
    if with_scatter:
        y_squared = y * y
        terms |= {
            "yy_high": shiftright(y_squared, _HALF_WORD_BITS),
            "yy_low": y_squared.bitwiseAND(2**_HALF_WORD_BITS - 1),
        }
    return terms


def line_sums(sums: Mapping[str, Column | str]) -> Column:
    """Pack the named sums into the struct that ``LinearFit`` expects."""
    return named_struct(
        *(arg for name, total in sums.items() for arg in (lit(name), total))
    )


def fit_line(
    x: Column,
    y: Column,
    with_scatter: bool = False,
    total: Callable[[Column], Column] = F.sum,
) -> Column:
    """Aggregate a group's points into a struct of regression sums."""
    return line_sums(
        {name: total(term) for name, term in point_terms(x, y, with_scatter).items()}
    )


class LinearFit:
    """Regression statistics from a struct of sums. The slope is ``rise / run``, where ``run`` is positive.

    If all points have the same x, the fit is a horizontal line through their mean. If there are no
    points, every statistic is null.
    """

    def __init__(self, sums: Column | str):
        self._sums = col(sums) if isinstance(sums, str) else sums
        self.n, self._sum_x, self._sum_y = (
            self._sums["n"],
            self._sums["x"],
            self._sums["y"],
        )

    @cached_property
    def rise(self) -> Column:
        return self.n * self._sums["xy"] - self._sum_x * self._sum_y

    @cached_property
    def run(self) -> Column:
        return greatest(self.n * self._sums["xx"] - self._sum_x * self._sum_x, lit(1))

    def slope(self) -> Column:
        """Return the change in y per unit of x."""
        return when(self.n > 0, self.rise.cast("double") / self.run)

    def predict(self, x: Column) -> Column:
        """Return the fitted value at x, clamped to a minimum of 0 and rounded down."""
        return self._value_at(
            x,
            lambda numerator, denominator: truncating_div(
                greatest(numerator, lit(0)), denominator
            ),
        )

    def level(self, x: Column) -> Column:
        """Return the fitted value at x without clamping or rounding."""
        return self._value_at(
            x, lambda numerator, denominator: numerator.cast("double") / denominator
        )

    def slope_order(self) -> list[Column]:
        """Return sort keys that order positive slopes as exact fractions.

        The keys hold the integer part and the first 104 fractional bits, computed by long division in 13-bit steps.
        This is enough precision to distinguish any two fractions with a ``run`` below 2**50.
        """
        keys = [truncating_div(self.rise, self.run)]
        remainder = self.rise
        for _ in range(2):
            fraction_bits = lit(0).cast("long")
            for _ in range(4):
                remainder = shiftleft(remainder % self.run, 13)
                fraction_bits = shiftleft(fraction_bits, 13) + truncating_div(
                    remainder, self.run
                )
            keys.append(fraction_bits)
        return keys

    def slope_error(self) -> Column:
        """Return the slope's standard error, or null for fewer than three points. Requires ``with_scatter``."""
        scaled_rss = evaluate_without_overflow(
            self._residual_bound(), lambda widen: self._residuals(widen).cast("double")
        )
        return when(self.n > 2, sqrt(scaled_rss / (self.n - 2)) / self.run)

    def r_squared(self) -> Column:
        """Return the squared correlation of x and y, or null if y is constant. Requires ``with_scatter``."""
        scaled_tss = evaluate_without_overflow(
            self._residual_bound(), lambda widen: self._scatter(widen).cast("double")
        )
        return when(scaled_tss > 0, self.slope() * self.rise / scaled_tss)

    def exceeds_spreads(self, distance: Column, n_stddevs: int) -> Column:
        """Check whether ``distance`` exceeds ``n_stddevs`` residual standard deviations, using exact arithmetic.

        Requires ``with_scatter`` and at least three points.
        """
        # The residual standard deviation of 32-bit values is below 2**32, so the cap does not affect the result.
        distance = least(distance, lit(n_stddevs * 2**32))
        scale = (self.n - 2) * self.n * self.run
        return evaluate_without_overflow(
            F.pow(distance, 2) * scale + self._residual_bound() * n_stddevs**2,
            lambda widen: widen(distance) * distance * scale
            > self._residuals(widen) * n_stddevs**2,
        )

    def _value_at(
        self, x: Column, divide: Callable[[Column, Column], Column]
    ) -> Column:
        # Guard the divisor instead of the whole formula so Spark can eliminate common subexpressions.
        offset = self.n * x - self._sum_x
        denominator = when(self.n > 0, self.n) * self.run
        magnitude = F.abs(self._sum_y.cast("double") * self.run) + F.abs(
            self.rise.cast("double") * offset
        )
        return evaluate_without_overflow(
            magnitude,
            lambda widen: divide(
                widen(self._sum_y) * self.run + widen(self.rise) * offset, denominator
            ),
        )

    def _scatter(self, widen: Widen) -> Column:
        """Return the total sum of squares (TSS) of y, scaled by ``n``."""
        sum_yy = (
            widen(self._sums["yy_high"]) * 2**_HALF_WORD_BITS + self._sums["yy_low"]
        )
        return self.n * sum_yy - widen(self._sum_y) * self._sum_y

    def _residuals(self, widen: Widen) -> Column:
        """Return the residual sum of squares (RSS), scaled by ``n * run`` so that it is an integer."""
        return self._scatter(widen) * self.run - widen(self.rise) * self.rise

    def _residual_bound(self) -> Column:
        return (self._sums["yy_high"] + 1) * 2.0**_HALF_WORD_BITS * self.n * self.run


def fit_line_to_array(
    items: Column,
    point: Callable[[Column], tuple[Column, Column]],
    result: Callable[[LinearFit], Column],
) -> Column:
    """Fit a line to an array column and apply ``result`` to the fit. ``point`` maps each item to its x and y."""
    zero = lit(0).cast("long")

    def add_point(sums: Column, item: Column) -> Column:
        return line_sums(
            {
                name: sums[name] + term
                for name, term in point_terms(*point(item)).items()
            }
        )

    initial_sums = line_sums(dict.fromkeys(point_terms(zero, zero), zero))
    return aggregate(
        items, initial_sums, add_point, lambda sums: result(LinearFit(sums))
    )
