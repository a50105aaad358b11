"""Executor-side step of the arrival-order fits: find the rows visible to each row and aggregate them.

"The latest days among the rows that had arrived" orders by one column and filters by another, which
no window frame can express. ``arrival`` uses Spark to split, shuffle and sort the rows; this step then
processes one Arrow batch at a time, so its memory usage does not depend on the size of a region.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUM_NAMES = ("n", "x", "y", "xx", "xy")


class _DaySortedBatch:
    """A batch sorted by block, day and rank. A slot is an index into that sort order."""

    def __init__(self, batch: pa.RecordBatch, rank: Sequence[str]):
        region = pc.dictionary_encode(batch["region"]).indices.to_numpy()
        block = np.cumsum(_changes(region, batch["block"].to_numpy()))
        day = batch["report_date"].cast(pa.int32()).to_numpy().astype(np.int64)
        self.row = np.lexsort(
            [*(batch[name].to_numpy() for name in reversed(rank)), day, block]
        )
        self.day = day[self.row]
        self.arrival = batch["arrival"].to_numpy()[self.row]
        self.block_first, self.block_last = _find_run_bounds(_changes(block))
        self.day_first, _ = _find_run_bounds(_changes(block, self.day))

        # Sparse table: _earliest[k][slot] is the minimum arrival among the 2**k slots ending at slot.
        self._earliest = [self.arrival]
        for k in range(int((self.block_last - self.block_first).max()).bit_length()):
            prev = self._earliest[-1]
            self._earliest.append(
                np.concatenate(
                    [prev[: 2**k], np.minimum(prev[2**k :], prev[: -(2**k)])]
                )
            )

    def last_visible(
        self, start: np.ndarray, min_slot: np.ndarray, max_arrival: np.ndarray
    ) -> np.ndarray:
        """Return, per search, the highest slot in ``[min_slot, start]`` that arrived by ``max_arrival``, or -1.

        This is usually ``start`` itself. Otherwise the search uses binary lifting to skip backwards
        over ranges with no visible rows.
        """
        slot = start.copy()
        unresolved = np.flatnonzero(
            (slot >= min_slot) & (self.arrival[slot] > max_arrival)
        )
        probe = slot[unresolved]
        cutoff = max_arrival[unresolved]
        for k in reversed(range(len(self._earliest))):
            probe -= (self._earliest[k][np.maximum(probe, 0)] > cutoff) * 2**k
        slot[unresolved] = probe
        return np.where(slot >= min_slot, slot, -1)

    def row_and_history(self, query_slots: np.ndarray, depth: int) -> np.ndarray:
        """Return each query slot, followed by the ``depth`` latest rows of earlier days that arrived before it."""
        min_slot = self.block_first[query_slots]
        max_arrival = self.arrival[query_slots] - 1
        selected = [query_slots]
        start = self.day_first[query_slots] - 1
        for _ in range(depth):
            selected.append(self.last_visible(start, min_slot, max_arrival))
            start = np.maximum(selected[-1] - 1, -1)
        return np.stack(selected)

    def newest_days(self, query_slots: np.ndarray, depth: int) -> np.ndarray:
        """Return the top-ranked row of each of the ``depth`` latest days that arrived with or before the query slot."""
        min_slot = self.block_first[query_slots]
        max_arrival = self.arrival[query_slots]
        selected, start = [], self.block_last[query_slots]
        for _ in range(depth):
            selected.append(self.last_visible(start, min_slot, max_arrival))
            start = np.where(selected[-1] < 0, -1, self.day_first[selected[-1]] - 1)
        return np.stack(selected)

    def still_needed(self, depth: int) -> np.ndarray:
        """Return the row indices to carry over to the next batch: the last block's top ``depth`` per day.

        The latest message may continue in the next batch, so its rows must not evict older ones.
        """
        slots = np.arange(self.block_first[-1], len(self.row))
        is_latest = self.arrival[slots] == self.arrival[slots].max()
        retained_slots = []
        for group in (slots[is_latest], slots[~is_latest]):
            _, day_last = _find_run_bounds(_changes(self.day[group]))
            retained_slots.append(group[day_last - np.arange(len(group)) < depth])
        return self.row[np.concatenate(retained_slots)]


def add_sums(
    batches: Iterator[pa.RecordBatch],
    *,
    rank: Sequence[str],
    metrics: Sequence[str],
    depth: int,
    whole_days: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each non-context row with the least-squares sums over the rows selected for it.

    Batches must be sorted by region, block and arrival.
    """
    carryover = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if carryover is None else pa.concat_batches([carryover, batch])
        index = _DaySortedBatch(combined, rank)
        is_context = combined["is_context"].to_numpy(zero_copy_only=False)[index.row]
        query_slots = np.flatnonzero(
            ~is_context & (index.row >= combined.num_rows - batch.num_rows)
        )
        selected = (
            index.newest_days(query_slots, depth)
            if whole_days
            else index.row_and_history(query_slots, depth)
        )

        columns = {
            "n_picked": (selected >= 0).sum(axis=0),
            "newest_day": index.day[selected[0]],
        }
        for metric in metrics:
            sums = _compute_regression_sums(
                selected, index.day, combined[metric].take(index.row)
            )
            columns |= {
                f"{metric}_{name}": total for name, total in zip(SUM_NAMES, sums)
            }

        output = combined.take(index.row[query_slots])
        yield pa.record_batch(
            [*output.columns, *columns.values()], names=[*output.schema.names, *columns]
        )
        carryover = combined.take(index.still_needed(depth))


def _compute_regression_sums(
    selected: np.ndarray, days: np.ndarray, counts: pa.Array
) -> np.ndarray:
    """Return one row per entry of ``SUM_NAMES``, summed over the points in each column of ``selected``."""
    is_valid = counts.is_valid().to_numpy(zero_copy_only=False)
    x = days * is_valid
    y = counts.fill_null(0).to_numpy()
    # Pad with a row of zeros so that the -1 sentinel contributes nothing.
    terms = np.pad(np.column_stack([is_valid, x, y, x * x, x * y]), [(0, 1), (0, 0)])
    return sum(terms.take(slots, axis=0) for slots in selected).T


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column differs from its previous value."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _find_run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each element's run."""
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    return (
        run_starts[run_ids],
        np.append(run_starts[1:], len(is_run_start))[run_ids] - 1,
    )
