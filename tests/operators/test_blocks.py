from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import make_df
from tests.checking import sort_rows, to_sorted_rows
from wardcast.operators.blocks import split_hot_keys
from wardcast.operators.runs import run_length_encode

pytestmark = pytest.mark.usefixtures("everything_hot")


@pytest.mark.parametrize(
    "place", ["id", "7", "if(id BETWEEN 9000 AND 80000, 9000, id)"]
)
def test_hot_key_is_split_into_small_ordered_blocks(spark, place):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key", f"{place} AS place"
    )
    agg_exprs = (
        count("*").alias("size"),
        F.min("place").alias("low"),
        F.max("place").alias("high"),
    )
    blocks = sorted(
        split_hot_keys(df, ["key"], "place")
        .rows.groupBy("key", "block")
        .agg(*agg_exprs)
        .collect()
    )
    assert sum(block.size for block in blocks) == 90_000
    assert max(block.size for block in blocks) < 90_000 / 16
    assert all(
        a.high <= b.low
        for a, b in pairwise(block for block in blocks if block.key == -1)
    )
    assert {block.block for block in blocks if block.key != -1} == {0}


def test_run_length_encode_merges_runs_across_blocks():
    rng = Random(4)
    series = {
        "one run": [1] * 600,
        "no repeats": list(range(400)),
        "mixed": [
            value
            for _ in range(40)
            for value in [rng.choice([None, 1, 2])] * rng.choice([1, 2, 150])
        ],
        "cold": [None, None, 5],
    }
    expected = []
    for key, values in series.items():
        start = 0
        for run_number, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    start,
                    value,
                    run_number,
                    end - start,
                    end if end < len(values) else None,
                )
            )
            start = end
    rows = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    runs_df = run_length_encode(
        make_df("key string, at bigint, value int", rows), ["key"], "at", "value"
    )
    assert to_sorted_rows(runs_df) == sort_rows(expected)
