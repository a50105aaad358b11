"""Vectorized word tokenization of text batches, without creating a Python object per word."""

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import (
    binary_array,
    bytes_of,
    find_marked_runs,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables marking the byte values that are part of a word. All non-ASCII bytes are included.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The words of non-null texts, stored as UTF-8 byte ranges. ``lower`` lowercases A-Z only."""

    def __init__(
        self,
        texts: pa.Array,
        word_mask: bytes = NON_WHITESPACE_MASK,
        lower: bool = False,
    ):
        data, self.byte_offsets = bytes_of(texts)
        self.data = data.tobytes().lower() if lower else data.tobytes()
        self.starts, self.ends = find_marked_runs(
            self.bytes_in(word_mask), self.byte_offsets
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the text bytes that are flagged in a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), bool)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends, seed)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of each window of ``width`` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        offsets = lengths_to_offsets(keep_mask)[self.offsets]
        starts = self.starts[keep_mask]
        ends = self.ends[keep_mask]
        needs_space = np.ones(len(starts) + 1, bool)
        needs_space[offsets] = False
        lengths = ends - starts + needs_space[1:]
        data = np.frombuffer(self.data, np.uint8)[concat_ranges(starts, lengths)]
        output_offsets = lengths_to_offsets(lengths)
        data[output_offsets[needs_space] - 1] = ord(" ")
        return binary_array(data, output_offsets[offsets], pa.string())


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element ``i`` is the eight bytes starting at offset ``i``, as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def keep_prefix_bytes(chunks: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Mask elements of ``sliding_uint64_view`` to their first ``counts`` bytes."""
    return chunks & _PREFIX_BYTE_MASKS[np.minimum(counts, 8)]


def hash_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte range."""
    chunks = sliding_uint64_view(data)
    lengths = ends - starts
    length_multiplier, offset_multiplier = odd_multipliers(2, seed)
    hashes = mix64(
        keep_prefix_bytes(chunks[starts], lengths)
        + lengths.view(np.uint64) * length_multiplier
    )

    long_ranges = np.flatnonzero(lengths > 8)
    counts = (lengths[long_ranges] - 1) >> 3
    offsets = 8 * concat_ranges(1, counts)
    range_indices = np.repeat(long_ranges, counts)
    tail_chunks = keep_prefix_bytes(
        chunks[starts[range_indices] + offsets], lengths[range_indices] - offsets
    )
    np.add.at(
        hashes,
        range_indices,
        mix64(tail_chunks + offsets.view(np.uint64) * offset_multiplier),
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each full sliding window of ``width`` consecutive hashes."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift, multiplier in enumerate(odd_multipliers(width, seed)):
        windows += hashes[shift : shift + len(windows)] * multiplier
    return mix64(windows)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's shingle hashes as a ragged array. A row shorter than ``width`` yields one shingle."""
    lengths = np.diff(offsets)
    padded = np.insert(
        hashes, np.repeat(offsets[1:], np.maximum(width - lengths, 0)), 0
    )
    lengths = np.maximum(lengths, width)
    is_window_start = np.ones(len(padded), bool)
    is_window_start[np.cumsum(lengths)[:, None] - np.arange(1, width)] = False
    window_hashes = hash_windows(padded, width)
    return window_hashes[is_window_start[: len(window_hashes)]], lengths_to_offsets(
        lengths - width + 1
    )
