from random import Random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import desc

from tests.builders import day, make_df, make_history_row
from tests.plain import predict_trend
from wardcast.operators.current import get_current_facts
from wardcast.operators.rolling import with_predictions
from wardcast.plans.trends import compute_trend_coefficients


def make_facts_df(series: dict[str, list[tuple]]):
    points = [
        (region, day_num, count)
        for region, region_points in series.items()
        for day_num, count in region_points
    ]
    return get_current_facts(
        make_df(
            "stats_history",
            [make_history_row(n, *point) for n, point in enumerate(points)],
        )
    )


@pytest.mark.parametrize(("lookback", "horizon"), [(14, 0), (14, 7), (3, 1), (0, 0)])
def test_rolling_fit_uses_preceding_rows_across_gaps_and_nulls(lookback, horizon):
    rng = Random(2)
    series = {
        str(size): [
            (day_num, rng.choice([None, -4, *range(0, 90, 7)]))
            for day_num in sorted(rng.sample(range(99), size))
        ]
        for size in (1, 2, 14, 15, 16, 40)
    }
    expected = {
        (region, day(day_num)): predict_trend(
            points[max(0, index - lookback) : index + 1], day_num + horizon
        )
        for region, points in series.items()
        for index, (day_num, _) in enumerate(points)
    }
    fitted_rows = with_predictions(make_facts_df(series), lookback, horizon).collect()
    assert {
        (row.region, row.report_date): row.predicted_hospitalized for row in fitted_rows
    } == expected


@pytest.mark.parametrize("size", [1, 2, 15])
def test_trend_matches_mllib_linear_regression_on_epoch_seconds(size):
    rng = Random(size)
    facts_df = make_facts_df(
        {"01": [(2 * n, 500 + 9 * n + rng.randint(0, 60)) for n in range(size)]}
    )
    training_df = VectorAssembler(
        inputCols=["epoch_seconds"], outputCol="features"
    ).transform(facts_df)
    model = LinearRegression(labelCol="hospitalized").fit(training_df)
    expected = (
        model.transform(training_df).orderBy(desc("report_date")).first().prediction
    )
    assert compute_trend_coefficients(facts_df).orderBy(
        desc("report_date")
    ).first().level == pytest.approx(expected, abs=1e-2)
