import pytest

from tests.builders import make_df
from tests.checking import to_sorted_rows
from wardcast.operators.sieve import BloomFilter, sparse_left_join


@pytest.mark.parametrize("n_keys", [0, 1_000, 300_000])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, n_keys
):
    keys_df, absent_keys_df = (
        spark.range(*bounds).selectExpr("string(id) AS term")
        for bounds in [(n_keys,), (-100_000, 0)]
    )
    bloom_filter = BloomFilter(keys_df, keys_per_cell=1)
    assert bloom_filter.passing(keys_df).count() == n_keys
    assert bloom_filter.passing(absent_keys_df).count() < 100


def test_sparse_left_join_matches_left_join_with_null_and_duplicate_keys():
    left_df = make_df(
        "key string, number int",
        [(key, 1) for key in [*map(str, range(200)), "7", None]],
    )
    right_df = make_df(
        "key string, note string",
        [("7", "a"), ("7", "b"), ("8", None), (None, "c"), ("absent", "d")],
    )
    assert to_sorted_rows(
        sparse_left_join(left_df, right_df, ["key"])
    ) == to_sorted_rows(left_df.join(right_df, "key", "left"))
