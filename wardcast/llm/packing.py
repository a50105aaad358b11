"""Varint and delta encoding, which shrinks sorted integers to two or three bytes each for a shuffle."""

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import binary_array, bytes_of, lengths_to_offsets

PACKED_CODES_SCHEMA = "struct<heads: binary, tails: binary, whole: binary>"

_SHORT_CODE_LIMIT = 2**16 - 2**13
_FULL_WIDTH_MARKER = 2**16 - 1


def pack(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of non-negative integers as varints: seven data bits and one continuation bit per byte."""
    sizes = np.ones(len(numbers), np.int8)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        sizes += numbers >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = numbers | 0x80
        remaining = np.flatnonzero(numbers > 0x7F)
        numbers = numbers[remaining] >> 7
        positions = positions[remaining] + 1
    data[byte_offsets[1:] - 1] &= 0x7F
    return binary_array(data, byte_offsets[offsets])


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytes_of(packed)
    byte_offsets = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    numbers = (data[byte_offsets[:-1]] & 0x7F).astype(np.int64)
    sizes = np.diff(byte_offsets)
    for byte_index in range(1, sizes.max(initial=0)):
        remaining = np.flatnonzero(sizes > byte_index)
        numbers[remaining] |= (
            data[byte_offsets[remaining] + byte_index] & 0x7F
        ).astype(np.int64) << 7 * byte_index
    return numbers, np.searchsorted(byte_offsets, offsets)


def pack_sorted(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each row, then ``pack`` it. Rows must be non-empty and sorted in ascending order."""
    deltas = np.diff(numbers, prepend=0)
    deltas[offsets[:-1]] = numbers[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_sorted(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = unpack(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def pack_codes(codes: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Encode rows of non-negative integers in two, three or ten bytes per value.

    This is more efficient than ``pack`` when some of the values are hashes.
    """
    heads = codes.astype("<u2")
    long_indices = np.flatnonzero(codes >= _SHORT_CODE_LIMIT)
    long_codes = codes[long_indices]
    heads[long_indices] = long_heads = np.minimum(
        _SHORT_CODE_LIMIT + (long_codes >> 8), _FULL_WIDTH_MARKER
    )
    is_full_width = long_heads == _FULL_WIDTH_MARKER
    long_offsets = np.searchsorted(long_indices, offsets)
    tail_indices = np.flatnonzero(~is_full_width)
    full_width_indices = np.flatnonzero(is_full_width)
    streams = [
        binary_array(heads, 2 * offsets),
        binary_array(
            long_codes[tail_indices].astype(np.uint8),
            np.searchsorted(tail_indices, long_offsets),
        ),
        binary_array(
            long_codes[full_width_indices].astype("<i8"),
            8 * np.searchsorted(full_width_indices, long_offsets),
        ),
    ]
    return pa.StructArray.from_arrays(streams, ["heads", "tails", "whole"])


def unpack_codes(packed: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    (heads, offsets), (tails, _), (full_width_bytes, _) = map(
        bytes_of, packed.flatten()
    )
    heads = heads.view("<u2")
    codes = heads.astype(np.int64)
    tail_indices = np.flatnonzero(
        (heads >= _SHORT_CODE_LIMIT) & (heads < _FULL_WIDTH_MARKER)
    )
    codes[tail_indices] = (codes[tail_indices] - _SHORT_CODE_LIMIT) << 8 | tails
    codes[np.flatnonzero(heads == _FULL_WIDTH_MARKER)] = full_width_bytes.view("<i8")
    return codes, offsets // 2
