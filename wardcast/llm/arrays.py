"""NumPy utilities for ragged arrays and hashing, with conversions to and from Arrow.

A ragged array is stored as flat ``values`` and ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across machines."""
    return mix64(np.arange(1, count + 1) + (seed << 32)) | 1


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return offsets that group each run of equal values into a row."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_values(
    values: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their frequencies, weighted by ``counts`` if given."""
    if counts is None:
        return np.unique(values, return_counts=True)
    order = np.argsort(values)
    offsets = run_offsets(values[order])
    return values[order[offsets[:-1]]], row_sums(counts[order], offsets)


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array. The input must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(lists.value_lengths().fill_null(0))


def binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [*pa.array(offsets, pa.int32()).buffers(), pa.py_buffer(data)],
    )


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_array(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the maximal runs of true values in each row of a ragged mask as half-open ``(start, end)`` spans."""
    starts, ends = find_marked_runs(mask, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    row_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    return list_array(
        pa.StructArray.from_arrays(
            [starts - row_starts, ends - row_starts], ["start", "end"]
        ),
        span_offsets,
    )


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of true values, splitting runs at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


class SortedHashes:
    """A lookup index of distinct 64-bit keys, stored as a sorted array of their hashes.

    Hashes are uniformly distributed, so their leading bits give a starting offset from which a lookup takes
    only one or two probes.
    """

    def __init__(self, keys: np.ndarray):
        hashes = mix64(keys)
        order = np.argsort(hashes)
        prefix_bits = len(keys).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        bucket_lower_bounds = np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        self._starts = np.searchsorted(self._hashes, bucket_lower_bounds).astype(
            np.int32
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original key array, or -1 if it is not found."""
        query_hashes = mix64(keys)
        positions = self._starts[(query_hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        probed_hashes = self._hashes[positions]
        pending = np.flatnonzero(probed_hashes < query_hashes)
        while len(pending):
            positions[pending] += 1
            probed_hashes[pending] = self._hashes[positions[pending]]
            pending = pending[probed_hashes[pending] < query_hashes[pending]]
        return np.where(
            probed_hashes == query_hashes, self._places[positions], np.int64(-1)
        )


class RowSets:
    """The rows of a ragged array as bitsets, for computing many pairwise intersections.

    Each bitset is stored as one integer. Values that occur only once are not assigned a bit, to keep it small.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        value_ids = pa.array(values).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(value_ids) > 1
        has_bit = is_repeated.take(value_ids)
        bit_indices = np.cumsum(is_repeated).take(value_ids[has_bit])
        n_bits = row_sums(has_bit, offsets)
        self._rows = []
        for start, end in pairwise(lengths_to_offsets(n_bits).tolist()):
            bitmap = np.zeros(bit_indices[start:end].max(initial=0) + 1, bool)
            bitmap[bit_indices[start:end]] = True
            self._rows.append(
                int.from_bytes(np.packbits(bitmap, bitorder="little"), "little")
            )
        self.sizes = (
            np.diff(offsets) - n_bits + [row.bit_count() for row in self._rows]
        ).tolist()

    def n_common(self, a: int, b: int) -> int:
        """Return the size of the intersection of two different rows."""
        return (self._rows[a] & self._rows[b]).bit_count()
