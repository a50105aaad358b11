import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.checking import sort_rows, to_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardcast.llm.bpe import ByteBpe, decode_tokens, encode_texts

PIECES = [
    "<|endoftext|>",
    "<|end",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "aaa",
    "the",
    "12",
    "!!",
    "\xa0",
    "\x1c",
    "\x85",
    "=",
]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def ours() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="module")
def library(folder) -> Tokenizer:
    return Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(PIECES) | st.characters(exclude_categories=["Cs"])
        ).map("".join)
    )
)
def test_encoding_matches_reference_tokenizer(ours, library, texts):
    encoded = ours.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ours.decode(encoded).to_pylist() == texts


def test_pre_tokenization_matches_reference_across_unicode_versions(ours, library):
    # A contraction stays intact after a letter or digit, but any other symbol is grouped with the apostrophe.
    texts = [
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x40000)]
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]
    encoded = ours.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, encoded, expected)
        if actual_ids != expected_ids
    ] == []


def test_round_trips_edge_case_rows_and_pre_tokens_of_varying_length(
    spark, ours, library
):
    rows = [
        (n, generate_text(n, 80).replace(" ", "")[:n] + " " + "=" * n)
        for n in range(1, 270)
    ] + make_edge_case_rows()
    rows += [(300, generate_text(300, 5000).replace(" ", ""))]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows)), ours, round_trip=True
    )
    expected = [
        (n, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for n, text in rows
    ]
    assert to_sorted_rows(encoded_df) == sort_rows(expected)


def test_decoding_malformed_sequences_matches_reference_tokenizer(spark, ours, library):
    sequences = [[], [127], [50256, 162, 245], [64, 99_999, 65]]
    rows = [*enumerate(sequences), (4, None), (5, [None, -1, 64])]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), ours
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert to_sorted_rows(decoded_df) == list(enumerate([*expected, "", "a"]))


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(folder / "word_bpe_49k.json")
