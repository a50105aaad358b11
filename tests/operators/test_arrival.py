from collections import namedtuple
from random import Random

import pytest

from tests.builders import day, make_df, make_history_row
from tests.plain import predict_trend
from wardcast.operators.arrival import fit_after_each_message, fit_on_arrival

Stored = namedtuple("Stored", "row_id region on count message_seq")


@pytest.fixture(params=["whole", "split", "tiny batches"], autouse=True)
def division_of_work(request, setting):
    if request.param == "split":
        request.getfixturevalue("everything_hot")
    if request.param == "tiny batches":
        setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.fixture(scope="module")
def rows() -> list[Stored]:
    """Generate one region per arrival pattern: in order, reversed, random, single message, resent and bursty."""
    rng = Random(3)
    arrivals = [("in order", day_num, day_num) for day_num in range(40)] + [
        ("backwards", day_num, -day_num) for day_num in range(40)
    ]
    arrivals += [
        ("at random", rng.randint(0, 50), rng.randint(0, 60)) for _ in range(300)
    ]
    arrivals += [("at once", rng.randint(0, 20), 5) for _ in range(80)]
    arrivals += [("resent", n // 60 - rng.randint(0, 2), n // 3) for n in range(400)]
    arrivals += [
        ("flooded", rng.randint(0, 20), rng.choice([9, 9, 9, 30, 30, n // 12]))
        for n in range(500)
    ]
    row_ids = rng.sample(range(10_000), len(arrivals))
    return [
        Stored(
            row_id,
            region,
            day_num,
            rng.choice([None, *range(-3, 200, 17)]),
            message_seq,
        )
        for row_id, (region, day_num, message_seq) in zip(row_ids, arrivals)
    ]


def make_history_df(rows: list[Stored]):
    return make_df("stats_history", [make_history_row(*row) for row in rows])


def test_fit_on_arrival_uses_latest_prior_days_from_earlier_messages(rows):
    def compute_expected(row: Stored) -> int | None:
        visible = [
            r
            for r in rows
            if r.region == row.region
            and r.on < row.on
            and r.message_seq < row.message_seq
        ]
        history = sorted(visible, key=lambda r: (r.on, r.row_id))[-14:]
        return predict_trend([(r.on, r.count) for r in (*history, row)], row.on)

    fitted_df = fit_on_arrival(make_history_df(rows), "message_seq", ["row_id"]).select(
        "row_id", "predicted_hospitalized"
    )
    assert sorted(fitted_df.collect()) == sorted(
        (row.row_id, compute_expected(row)) for row in rows
    )


def test_fit_after_each_message_uses_latest_fifteen_known_days(rows):
    expected = []
    for message_seq, region in {(row.message_seq, row.region) for row in rows}:
        counts_by_day = {
            r.on: r.count
            for r in sorted(rows)
            if r.region == region and r.message_seq <= message_seq
        }
        window = sorted(counts_by_day.items())[-15:]
        expected.append(
            (
                message_seq,
                region,
                day(max(counts_by_day)),
                len(window),
                *[predict_trend(window, max(counts_by_day))] * 3,
            )
        )
    assert sorted(
        fit_after_each_message(
            make_history_df(rows), "message_seq", ["row_id"]
        ).collect()
    ) == sorted(expected)
