import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checking import sort_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from wardcast.llm.arrays import lengths_to_offsets
from wardcast.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    match_benchmark,
)
from wardcast.llm.suffix_automaton import ItemAutomaton

SEQUENCES = st.lists(st.lists(st.integers(0, 3), max_size=14), max_size=5)


def ragged(rows):
    return np.array(sum(rows, []), np.uint64), lengths_to_offsets(
        [len(row) for row in rows]
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_automaton_finds_longest_matches_and_all_matching_windows(
    items, texts, window_size
):
    automaton, (tokens, offsets) = ItemAutomaton(*ragged(items), window_size), ragged(
        texts
    )
    states, lengths = automaton.match(tokens, offsets)
    item_ngrams = {
        ngram
        for item in items
        for size in range(len(item) + 1)
        for ngram in plain.windows(item, size)
    } | {()}
    assert lengths.tolist() == [
        max(
            size
            for size in range(end + 1)
            if tuple(text[end - size : end]) in item_ngrams
        )
        for text in texts
        for end in range(1, len(text) + 1)
    ]

    starts, ends, matches = automaton.windows(states, lengths)
    item_indices, counts = automaton.items_with(matches)
    assert set(
        zip(np.repeat(starts, counts), np.repeat(ends, counts), item_indices)
    ) == {
        (offset + start, offset + start + size, item_index)
        for item_index, item in enumerate(items)
        if (size := min(len(item), window_size))
        for offset, text in zip(offsets, texts)
        for start, ngram in enumerate(plain.windows(text, size))
        if ngram in plain.windows(item, size)
    }


@pytest.mark.parametrize("automaton_bytes", [2**20, 500])
def test_hits_match_brute_force_regardless_of_benchmark_sharding(
    spark, automaton_bytes
):
    items = [
        (2, generate_text(1, 40)),
        (10, generate_text(1, 40)),
        (10, generate_text(1, 40)),
        (3, "Short, ITEM!"),
        (None, generate_text(2, 20)),
    ]
    items += [(4, None), (5, "?!"), (6, generate_text(904, 14)), (7, "ab cd " * 10)]
    rows = [
        (
            1,
            f"{generate_text(3, 50)} {generate_text(1, 25).replace(' ', ' - ').replace('k', 'K')} {generate_text(2, 20)}",
        ),
        (2, generate_text(1, 12)),
        (3, "a short item; short\nitem"),
        (4, f"{generate_text(1, 13)} {generate_text(4, 247)}"),
        (5, f"{generate_text(1, 13)} {generate_text(4, 248)}"),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    matches = match_benchmark(
        docs_df, benchmark_df, DecontaminationConfig(automaton_bytes=automaton_bytes)
    ).toArrow()
    assert to_sorted_rows(matches.drop(["longest_match", "clean_text"])) == sort_rows(
        plain.compute_contamination(rows, items)
    )
    assert {(1, 25), (2, 12), (3, 2)} <= set(
        to_sorted_rows(matches.select(["doc_id", "longest_match"]))
    )


def test_drops_contaminated_documents_and_strips_matches_from_the_rest(spark):
    passage = generate_text(1, 15)
    clean = generate_text(2, 400)
    docs_df = documents(
        spark,
        [
            (1, f"So: {passage}."),
            (2, f"{clean} «x» {passage}. Bye"),
            (3, clean),
            (4, None),
        ],
    )
    result_df = decontaminate(docs_df, table(spark, [(1, passage)], BENCHMARK_SCHEMA))
    assert to_sorted_rows(result_df) == to_sorted_rows(
        documents(spark, [(2, f"{clean} «x» . Bye"), (3, clean), (4, None)])
    )
    assert to_sorted_rows(
        decontaminate(docs_df, table(spark, [], BENCHMARK_SCHEMA))
    ) == to_sorted_rows(docs_df)
