import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.checking import to_sorted_rows
from wardcast.operators.skew import salted_join, preaggregate_hot_regions

pytestmark = pytest.mark.usefixtures("everything_hot")


@pytest.mark.parametrize(("n_hot", "rows_of_cold"), [(0, 2), (3, 2), (1500, 1)])
def test_preaggregates_only_hot_regions_unless_too_many_to_list(n_hot, rows_of_cold):
    hot_regions = [f"hot {n}" for n in range(n_hot)]
    preaggregated_df = preaggregate_hot_regions(
        make_df("region string", zip(hot_regions * 20 + ["cold"] * 2)),
        lambda df: df.distinct(),
    )
    assert dict(preaggregated_df.groupBy("region").count().collect()) == dict.fromkeys(
        hot_regions, 1
    ) | {"cold": rows_of_cold}


@pytest.mark.parametrize(
    ("how", "right_id"), [("inner", None), ("inner", "b"), ("left", "b")]
)
def test_salted_join_matches_unsalted_join(how, right_id):
    left_df = make_df(
        "a int, key string",
        enumerate(["left-heavy"] * 60 + ["right-heavy", "cold", "alone", None] * 2),
    )
    right_df = make_df(
        "b int, key string",
        enumerate(["right-heavy"] * 60 + ["left-heavy", "cold", "other", None] * 3),
    )
    condition = (col("a") + col("b")) % 4 > 1
    salted_df = salted_join(
        left_df,
        right_df,
        ["key"],
        left_id="a",
        right_id=right_id,
        condition=condition,
        how=how,
    )
    expected_df = left_df.join(
        right_df, [left_df.key == right_df.key, condition], how
    ).select("a", left_df.key, "b")
    assert to_sorted_rows(salted_df.select("a", "key", "b")) == to_sorted_rows(
        expected_df
    )
