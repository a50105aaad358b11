import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from wardcast.llm.arrays import RowSets, SortedHashes, lengths_to_offsets
from wardcast.llm.packing import pack_sorted, unpack_sorted
from wardcast.llm.words import TokenizedTexts, hash_shingles

TEXTS = st.lists(st.text("ab\x00 \n\té日", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(-5, 5)))
def test_sorted_hashes_find_returns_key_index_or_minus_one(keys, extra_keys):
    keys = list(keys)
    indices = SortedHashes(np.array(keys, np.int64)).find(
        np.array(keys + extra_keys, np.int64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + extra_keys
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**62), min_size=1).map(sorted)))
def test_pack_sorted_round_trip(rows):
    values = [value for row in rows for value in row]
    offsets = lengths_to_offsets([len(row) for row in rows])
    actual_values, actual_offsets = unpack_sorted(
        pack_sorted(np.array(values, np.int64), offsets)
    )
    assert (actual_values.tolist(), actual_offsets.tolist()) == (
        values,
        offsets.tolist(),
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_per_text_and_hashed_by_content(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [plain.words(text) for text in texts]
    assert tokenized.joined(np.ones(len(tokenized), bool)).to_pylist() == [
        " ".join(words) for words in expected
    ]
    all_words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@settings(deadline=None)
@given(TEXTS)
def test_short_text_yields_single_shingle(texts):
    tokenized = TokenizedTexts(pa.array(texts))
    hashes, offsets = hash_shingles(tokenized.hashes(), tokenized.offsets, 3)
    expected = [
        plain.windows(plain.words(text), 3) or [tuple(plain.words(text))]
        for text in texts
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    all_shingles = sum(expected, [])
    assert (
        len(set(all_shingles))
        == len(set(hashes.tolist()))
        == len(set(zip(all_shingles, hashes.tolist())))
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 30), min_size=1), min_size=1))
def test_row_set_intersections_match_python_sets(rows):
    row_sets = RowSets(
        np.array(sum(rows, [])), lengths_to_offsets([len(row) for row in rows])
    )
    assert row_sets.sizes == [len(set(row)) for row in rows]
    assert all(
        row_sets.n_common(0, i) == len(set(rows[0]) & set(rows[i]))
        for i in range(1, len(rows))
    )
