"""Banded sequence alignment using bit-parallel edit distance (Myers, 1999; Hyyrö, 2003)."""

from collections.abc import Hashable, Sequence

_INITIAL_BAND_WIDTH = 256


def is_within_edit_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts narrow and widens as needed, so runtime scales with the actual distance rather than the maximum.
    """
    if abs(len(a) - len(b)) > max_distance:
        return False
    band_width = min(abs(len(a) - len(b)) + _INITIAL_BAND_WIDTH, max_distance)
    while (
        distance := banded_edit_distance(a, b, band_width)
    ) > max_distance and band_width < max_distance:
        band_width = min(4 * band_width, max_distance)
    return distance <= max_distance


def banded_edit_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], band_width: int
) -> int:
    """Return the edit distance if it is at most ``band_width``, otherwise an upper bound.

    The sequence lengths must differ by at most ``band_width``. Bit ``t`` of each vector represents the cell on
    diagonal ``min_diag + t`` of the current column. ``v_pos`` and ``v_neg`` mark vertical deltas of +1 and -1
    from the cell above; ``h_pos`` and ``h_neg`` mark the corresponding horizontal deltas.
    """
    length_diff = len(a) - len(b)
    padding = (band_width - abs(length_diff)) // 2
    min_diag = min(length_diff, 0) - padding
    max_diag = max(length_diff, 0) + padding
    high_bit = 1 << max_diag - min_diag
    band_mask = 2 * high_bit - 1
    v_neg = (2 << -min_diag) - 1
    v_pos, top_distance = band_mask ^ v_neg, -min_diag

    # Map each item of ``a`` to a bitmask of its positions in the band and the column where it was last updated.
    match_masks, default_entry = {}, (0, -max_diag)
    for column in range(-max_diag, len(b)):
        if column + max_diag < len(a):
            incoming_item = a[column + max_diag]
            position_mask, last_column = match_masks.get(incoming_item, default_entry)
            match_masks[incoming_item] = (
                position_mask >> column - last_column | high_bit,
                column,
            )
        if column < 0:
            continue
        position_mask, last_column = match_masks.get(b[column], default_entry)
        matches = position_mask >> column - last_column
        v_pos = v_pos >> 1 | high_bit
        v_neg = v_neg >> 1
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos | matches | v_neg) & band_mask
        h_pos = (v_neg | band_mask ^ (diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & band_mask
        v_neg = h_pos & diag_zero
        top_distance += ~diag_zero & 1

    delta_mask = (2 << length_diff - min_diag) - 2
    return (
        top_distance
        + (v_pos & delta_mask).bit_count()
        - (v_neg & delta_mask).bit_count()
    )
