import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checking import sort_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardcast.llm.deep_shallow import sort_suffixes
from wardcast.llm.suffix_dedup import remove_repeated_bytes


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 20]), max_size=25),
    st.sampled_from([0, 8, 32]),
)
def test_deep_shallow_sort_orders_all_suffixes(parts, shallow_bytes):
    text = b"".join(parts)
    suffixes = [text[start : start + 90] for start in range(len(text) + 1)]
    order = sort_suffixes(suffixes, shallow_bytes)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[index] for index in order] == sorted(suffixes)


@pytest.mark.parametrize("sort_pieces", [2000, 2])
def test_remove_repeated_bytes_matches_brute_force_with_and_without_skew(
    spark, sort_pieces, request
):
    if sort_pieces == 2:
        request.getfixturevalue("everything_hot")
    rng = random.Random(0)
    passage = generate_text(500, 400)
    hex_text = random.Random(1).randbytes(600).hex()
    rows = [
        (
            n,
            generate_text(n, 20)
            + passage[(start := rng.randrange(1500)) : start + rng.randint(250, 450)],
        )
        for n in range(50)
    ]
    rows += [
        (60, f"<{hex_text[:400]}>{hex_text[500:899]}."),
        (61, f"({hex_text[:400]}){hex_text[500:899]}!"),
        *make_edge_case_rows(),
    ]
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows)), sort_pieces=sort_pieces
    )
    assert to_sorted_rows(deduped_df) == sort_rows(
        plain.without_repeated_bytes(rows, 400)
    )


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_short_windows_match_brute_force_on_two_letter_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(40)] + [
        (40, "z")
    ]
    deduped_df = remove_repeated_bytes(documents(spark, rows), min_bytes, sort_pieces=8)
    assert to_sorted_rows(deduped_df) == sort_rows(
        plain.without_repeated_bytes(rows, min_bytes)
    )
