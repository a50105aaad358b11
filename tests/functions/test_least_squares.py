import math
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.builders import make_df
from tests.plain import fit_reference_line, predict_trend
from wardcast.functions.least_squares import LinearFit, fit_line

# Cover epoch days for years 1 to 9999 and the full 32-bit range of counts.
DAYS = st.one_of(st.integers(19_700, 19_720), st.integers(-719_162, 2_932_896))
COUNTS = st.one_of(st.none(), st.integers(-5, 500), st.integers(-(2**31), 2**31 - 1))


@pytest.fixture(scope="module")
def line() -> LinearFit:
    return LinearFit("line")


def evaluate_fits(series, *expressions) -> list[tuple]:
    """Fit a line to each list of points and evaluate the expressions on each fit."""
    points_df = make_df(
        "series int, x bigint, y bigint",
        [
            (series_id, x, y)
            for series_id, points in enumerate(series)
            for x, y in points
        ],
    )
    fits_df = points_df.groupBy("series").agg(
        fit_line(col("x"), col("y"), with_scatter=True).alias("line")
    )
    return [row[1:] for row in sorted(fits_df.select("series", *expressions).collect())]


def sum_squared_residuals(points) -> Fraction:
    slope, intercept = fit_reference_line(points)
    return sum((y - slope * x - intercept) ** 2 for x, y in points)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(DAYS, COUNTS), min_size=1, max_size=15),
        min_size=20,
        max_size=40,
    ),
    DAYS,
)
def test_predictions_match_exact_rational_reference(line, series, x):
    assert evaluate_fits(series, line.predict(lit(x))) == [
        (predict_trend(points, x),) for points in series
    ]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        pytest.param([(3, 88)], 88, id="one point gives itself"),
        pytest.param([(3, 5), (3, 10)], 7, id="one day gives its mean"),
        pytest.param([(3, None), (4, None)], None, id="no point gives null"),
        pytest.param([(0, 900), (1, 400), (2, 10)], 0, id="a steep fall stops at zero"),
        pytest.param([(0, -7)], 0, id="a negative count stops at zero"),
        pytest.param(
            [(-2, 85), (1, 86), (7, 88)], 89, id="a straight line is never one less"
        ),
    ],
)
def test_predict_handles_degenerate_fits(line, points, expected):
    assert evaluate_fits([points], line.predict(lit(10))) == [(expected,)]


def test_error_metrics_are_accurate_for_large_counts(line):
    random = Random(1)
    series = [
        [
            (19_700 + x, base - random.randint(0, noise))
            for x in random.sample(range(40), 12)
        ]
        for base in (50, 2**31 - 1)
        for noise in (3, 2**31)
    ]
    for points, (slope_error, r2) in zip(
        series, evaluate_fits(series, line.slope_error(), line.r_squared())
    ):
        sum_squares_x, sum_squares_y = (
            sum_squared_residuals([(0, value) for value in values])
            for values in zip(*points)
        )
        assert slope_error == pytest.approx(
            math.sqrt(sum_squared_residuals(points) / 10 / sum_squares_x), rel=1e-12
        )
        assert r2 == pytest.approx(
            float(1 - sum_squared_residuals(points) / sum_squares_y), rel=1e-12
        )


def test_perfect_fit_has_exactly_zero_error(line):
    series = [
        [(x, 2**30 + 7 * x) for x in range(15)],
        [(x, 4) for x in range(3)],
        [(0, 1), (1, 5)],
    ]
    metrics = evaluate_fits(series, line.slope(), line.slope_error(), line.r_squared())
    assert metrics == [(7, 0, 1), (0, 0, None), (4, None, 1)]


def test_residual_stddev_threshold_is_exclusive(line):
    points = [(0, 2), (1, -2), (2, 0), (3, 0), (4, -2), (5, 2)]
    assert sum_squared_residuals(points) / (len(points) - 2) == 2**2
    predicates = (line.exceeds_spreads(lit(distance), 4) for distance in (8, 9, 2**60))
    assert evaluate_fits([points], *predicates) == [(False, True, True)]


def test_slope_order_distinguishes_slopes_equal_at_double_precision(line):
    delta_x = 2**24
    low_points, high_points = (
        [(0, 0), (x, 100 * x + 1)] for x in (delta_x + 1, delta_x)
    )
    (low_slope, *low_keys), (high_slope, *high_keys) = evaluate_fits(
        [low_points, high_points], line.slope(), *line.slope_order()
    )
    assert low_slope == high_slope
    assert low_keys < high_keys
