from functools import cache

import pyarrow as pa
import pytest

from tests.checking import sort_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardcast.llm.documents import select_texts
from wardcast.llm.line_dedup import LineSimilarity, dedup_lines, drop_duplicate_lines

WHITESPACE = " \t\v\f\r"


@cache
def shingles(line: str) -> frozenset[str]:
    return frozenset(plain.windows(line, 8) or [line])


def jaccard(a: str, b: str) -> float:
    intersection_size = len(shingles(a) & shingles(b))
    return intersection_size / (len(shingles(a)) + len(shingles(b)) - intersection_size)


def brute_force_dedup(docs_df) -> list[tuple]:
    rows = [
        (row.rank, row.text_hash, row.doc_id, row.text.split("\n"))
        for row in select_texts(docs_df).collect()
    ]
    first_occurrences = {}
    for *key, _, lines in sorted(rows, key=lambda row: row[:2]):
        for index, line in enumerate(lines):
            first_occurrences.setdefault(line.strip(WHITESPACE), (*key, index))
    clusters = plain.components(
        first_occurrences.keys() - {""}, lambda a, b: jaccard(a, b) >= 0.8
    )
    representatives = {
        min(map(first_occurrences.get, cluster)) for cluster in clusters.values()
    }
    results = []
    for *key, doc_id, lines in rows:
        non_blank_indices = [
            index for index, line in enumerate(lines) if line.strip(WHITESPACE)
        ]
        removed_indices = [
            index for index in non_blank_indices if (*key, index) not in representatives
        ]
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(non_blank_indices),
                len(removed_indices),
                removed_indices,
                deduped_text,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("tile_texts", [128, 3])
def test_dedup_lines_matches_brute_force_with_and_without_bucket_splitting(
    spark, tile_texts, request
):
    if tile_texts == 3:
        request.getfixturevalue("everything_hot")
    # Use variants of one line near the similarity threshold so that its LSH buckets contain several clusters.
    rows = [
        (
            n,
            f"{generate_text(n, 12)}\n{apply_random_edits(generate_text(500, 40), n % 4, n)}\n\n  Common footer ",
        )
        for n in range(80)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    assert to_sorted_rows(
        dedup_lines(docs_df, tile_texts=tile_texts)
    ) == brute_force_dedup(docs_df)


def test_lsh_banding_has_high_recall_at_similarity_threshold():
    pairs = [
        (generate_text(seed, 30), apply_random_edits(generate_text(seed, 30), 2, seed))
        for seed in range(3000)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.83]
    left_buckets, right_buckets = (
        LineSimilarity().buckets(pa.array(side)) for side in zip(*pairs)
    )
    assert len(pairs) > 300
    assert (left_buckets == right_buckets).any(axis=0).mean() > 0.99


def test_drops_document_when_all_lines_are_duplicates(spark):
    docs_df = documents(
        spark,
        [
            (2, "first\n\n"),
            (1, "first\nsecond"),
            (3, "second\nthird"),
            (4, None),
            (5, "\n"),
        ],
    )
    expected_df = documents(
        spark, [(1, "first\nsecond"), (3, "third"), (4, None), (5, "\n")]
    )
    assert to_sorted_rows(drop_duplicate_lines(docs_df)) == to_sorted_rows(expected_df)
