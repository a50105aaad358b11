import hashlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checking import sort_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardcast.llm import banding
from wardcast.llm.alignment import banded_edit_distance, is_within_edit_distance
from wardcast.llm.near_dedup import (
    EditSimilarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)


@cache
def shingles(text: str) -> list[tuple]:
    words = plain.words(plain.ascii_lower(text))
    return plain.windows(words, 5) or [tuple(words)]


def alike(a: str, b: str) -> bool:
    a, b = sorted((shingles(a), shingles(b)), key=len)
    return (
        2 * len(a) > len(b)
        and not set(a).isdisjoint(b)
        and 5 * plain.edit_distance(a, b) <= len(b)
    )


def brute_force_dedup(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return plain.rank(row[0]), hashlib.md5(row[1].encode()).digest()

    rows = [(doc_id, text or "") for doc_id, text in rows]
    clusters = plain.components({text for _, text in rows}, alike)
    results = []
    for row in rows:
        members = [other for other in rows if other[1] in clusters[row[1]]]
        results.append(
            (
                row[0],
                min(members, key=sort_key)[0],
                len(members),
                row == min(members, key=sort_key),
            )
        )
    return sort_rows(results)


@settings(deadline=None, max_examples=500)
@given(st.text("abc", max_size=16), st.text("abc", max_size=16), st.integers(0, 18))
def test_banded_edit_distance_is_exact_within_band_width(a, b, band_width):
    distance = plain.edit_distance(a, b)
    assert is_within_edit_distance(a, b, band_width) == (distance <= band_width)
    if distance <= band_width:
        assert banded_edit_distance(a, b, band_width) == distance


def test_edit_distance_band_widens_for_long_shift():
    assert is_within_edit_distance(range(5000), range(400, 5400), 800)
    assert not is_within_edit_distance(range(5000), range(400, 5400), 799)


@pytest.mark.parametrize("tile_texts", [128, 3])
def test_clusters_match_brute_force_with_and_without_bucket_splitting(
    spark, tile_texts, request
):
    if tile_texts == 3:
        request.getfixturevalue("everything_hot")
    rows = [
        (n, apply_random_edits(generate_text(n % 2, 70), n % 7, n)) for n in range(60)
    ]
    rows += [
        (70, generate_text(5, 50)),
        (71, generate_text(5, 50, 7).replace("k", "K")),
        (72, "WORD"),
        *make_edge_case_rows(),
    ]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), tile_texts=tile_texts
    )
    assert to_sorted_rows(clusters_df) == brute_force_dedup(rows)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_verify, node_counts = banding._verify, []

    def verify_spy(tiles_df, *args):
        node_counts.append(tiles_df.select("node").distinct().count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(banding, "_verify", verify_spy)
    texts = [f"{generate_text(0, 60)} {generate_text(n + 1, 24)}" for n in range(300)]
    # Each of these texts has 100 shingles, 20 of them unique to it, so it is exactly at the similarity threshold.
    texts += [f"{texts[n]} {generate_text(500 + n, 20)}" for n in range(5)]
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), tile_texts=4
    )
    assert dict(to_sorted_rows(clusters_df.select("doc_id", "class_id"))) == {
        n: n % 300 for n in range(305)
    }
    assert node_counts[0] > 250 and node_counts[1] == 10


def test_sketches_find_pairs_at_threshold_and_are_sensitive_to_order_and_repetition():
    def compare_buckets(pairs):
        left_buckets, right_buckets = (
            EditSimilarity().buckets(pa.array(side)) for side in zip(*pairs)
        )
        return left_buckets == right_buckets

    similar_pairs = [
        (
            generate_text(seed, 104),
            apply_random_edits(generate_text(seed, 104), 4, seed),
        )
        for seed in range(500)
    ]
    assert compare_buckets(similar_pairs).any(axis=0).mean() > 0.99
    reordered_pairs = [
        (text := generate_text(seed, 2000, 200), "\n".join(text.split("\n")[::-1]))
        for seed in range(20)
    ]
    assert compare_buckets(reordered_pairs).mean() < 0.02
    assert (
        compare_buckets(
            [
                (f"{generate_text(seed, 30)} " * 2, f"{generate_text(seed, 30)} " * 9)
                for seed in range(20)
            ]
        ).mean()
        < 0.02
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text, "en"),
        (2, apply_random_edits(text, 2, 0), "fr"),
        (2, apply_random_edits(text, 2, 0), "de"),
        (None, text),
        (3, "other"),
    ]
    assert to_sorted_rows(
        drop_near_duplicates(documents(spark, rows * 2))
    ) == to_sorted_rows(documents(spark, [rows[2], rows[4]]))
