"""Encode and decode texts with a byte-level BPE vocabulary."""

import json
import os
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from wardcast.llm.arrays import (
    binary_array,
    bytes_of,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    run_offsets,
)
from wardcast.llm.documents import select_texts
from wardcast.llm.execution import map_texts, share
from wardcast.llm.merge_tree import MergeRules

# Merges apply only within a pre-token: a contraction or a run of letters, digits, other symbols or whitespace.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
# A letter or digit outside the Basic Multilingual Plane (BMP). Texts without one use a much faster pattern.
_NON_BMP_TEMPLATE = r"[\U00010000-\U0010FFFF](?<=[{L}{N}])"

# Merges run once per distinct pre-token in a slice, so larger slices repeat less work.
_SLICE_BYTES = 4 * 2**20


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a JSON file in the ``tokenizers`` library's format.

    The path defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. The file is read only on the driver. Other tokenizer
    types raise ``ValueError``.
    """

    def __init__(self, path: str | Path | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeRules(np.array(rules, np.int64).reshape(-1, 3))
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._basic_piece, self._any_piece, self._rare = (
            _compile_pretokenizer_patterns()
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - self._added.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens = [
            pa.array(self._split(text), pa.string()) for text in texts.to_pylist()
        ]
        dict_encoded = pa.concat_arrays(
            [pa.array(list(self._added), pa.string()), *pretokens]
        ).dictionary_encode()
        data, offsets = bytes_of(dict_encoded.dictionary[len(self._added) :])
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays(
            [added_ids, list_array(*self._merges.apply(self._byte_ids[data], offsets))]
        )
        tokens, pretoken_offsets = flatten_lists(
            encodings.take(dict_encoded.indices[len(self._added) :])
        )
        return list_array(
            tokens,
            pretoken_offsets[lengths_to_offsets([len(row) for row in pretokens])],
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        tokens, offsets = flatten_lists(token_ids)
        tokens = tokens.fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, byte_offsets = bytes_of(
            self._spellings.take(
                np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens)
            )
        )
        byte_strings = binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _split(self, text: str) -> list[str]:
        pretokens = []
        pattern = self._any_piece if self._rare.search(text) else self._basic_piece
        for i, segment in enumerate(self._added_pattern.split(text)):
            pretokens += [segment] if i % 2 else pattern.findall(segment)
        return pretokens


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, plus the ``decoded`` text if ``round_trip`` is set.

    No special tokens are inserted, and there is no truncation or padding. A special token that appears in a text
    maps to its own id. Null or empty texts produce no tokens, duplicate rows are each encoded, and ties in merge
    rank go to the leftmost pair.
    """
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        token_ids = broadcast_tokenizer.value.encode(batch["text"])
        return (
            [token_ids, broadcast_tokenizer.value.decode(token_ids)]
            if round_trip
            else [token_ids]
        )

    added_schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return map_texts(
        select_texts(docs).select("doc_id", "text"),
        encode,
        added_schema,
        slice_bytes=_SLICE_BYTES,
    )


def decode_tokens(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``token_ids``.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_tokenizer = share(encoded.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(token_ids)

    return encoded.select("doc_id", decode("token_ids").alias("text"))


def _compile_pretokenizer_patterns() -> list[re.Pattern]:
    """Compile the BMP-only pre-tokenizer pattern, the full Unicode one, and ``_NON_BMP_TEMPLATE``.

    The letter and digit classes vary between Unicode versions, so they are enumerated from the tables of
    ``tokenizers``, which defines the vocabulary format. The library is used for nothing else.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def get_code_points(char_class: str) -> np.ndarray:
        matched = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            characters
        )
        return np.frombuffer(matched.encode("utf-32-le"), "<i4")

    def format_ranges(codes: np.ndarray) -> str:
        offsets = run_offsets(codes - np.arange(len(codes)))
        return "".join(
            rf"\U{first:08x}-\U{last:08x}"
            for first, last in zip(codes[offsets[:-1]], codes[offsets[1:] - 1])
        )

    classes = {
        name: get_code_points(char_class) for name, char_class in _CHAR_CLASSES.items()
    }
    return [
        re.compile(
            template.format(
                **{
                    name: format_ranges(codes[codes <= max_code])
                    for name, codes in classes.items()
                }
            )
        )
        for template, max_code in [
            (_PRETOKENIZER_TEMPLATE, 0xFFFF),
            (_PRETOKENIZER_TEMPLATE, sys.maxunicode),
            (_NON_BMP_TEMPLATE, sys.maxunicode),
        ]
    ]


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
