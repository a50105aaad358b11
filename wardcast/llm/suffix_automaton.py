"""A generalised suffix automaton over the words of test items (Blumer et al., 1987)."""

from bisect import bisect_left

import numpy as np

from wardcast.llm.arrays import SortedHashes, concat_ranges, count_values


class ItemAutomaton:
    """Matches any contiguous word sequence of any item and maps each window to the items that contain it.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. A state represents
    the word sequences that share the same end positions in the items. Its ``depth`` is the length of the longest
    sequence and its ``link`` is its suffix link. Items are passed as a ragged array of word hashes.
    """

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, window: int):
        self._vocabulary = SortedHashes(count_values(hashes)[0])
        tokens = self._vocabulary.find(hashes)
        edges, links, depths = _build_automaton(
            item.tolist() for item in np.split(tokens, offsets[1:-1])
        )
        self._link = np.array(links, np.int32)
        self._depth = np.array(depths, np.int32)
        self._window = window

        # Transitions are stored sorted by state and token.
        self._first_edge = np.cumsum([0, *map(len, edges)], dtype=np.int32)
        self._edge_token = np.fromiter(
            (token for outgoing in edges for token in sorted(outgoing)), np.int32
        )
        self._edge_target = np.fromiter(
            (outgoing[token] for outgoing in edges for token in sorted(outgoing)),
            np.int32,
        )
        self._from_root = np.append(self._edge_target[: len(edges[0])], np.int32(0))
        self._pairs = SortedHashes(
            count_values(_compute_bigram_keys(tokens, offsets)[1])[0]
        )
        self._index_windows(hashes, offsets)

    def match(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word of a ragged array of texts."""
        tokens = self._vocabulary.find(hashes)
        states = self._from_root[tokens]
        lengths = (tokens >= 0).astype(np.int32)
        # A match can only extend across a bigram that occurs in an item; everywhere else it restarts.
        positions, bigram_keys = _compute_bigram_keys(tokens, offsets)
        positions = positions[self._pairs.find(bigram_keys) >= 0]

        arrays = (
            self._first_edge,
            self._edge_token,
            self._edge_target,
            self._link,
            self._depth,
            states,
            lengths,
        )
        first_edge, edge_token, edge_target, link, depth, state_at, length_at = map(
            memoryview, arrays
        )
        for pos, token in zip(positions.tolist(), tokens[positions].tolist()):
            state = state_at[pos - 1]
            length = length_at[pos - 1]
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(edge_token, token, first_edge[state], end)
                if edge < end and edge_token[edge] == token:
                    break
                state = link[state]
                length = depth[state]
            state_at[pos], length_at[pos] = edge_target[edge], length + 1
        return states, lengths

    def windows(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and state of every window occurrence, given the result of ``match``."""
        occurrences = [np.empty((3, 0), np.int64)]
        positions = np.arange(len(states))
        states = self._nearest_window[states]
        while states.any():
            positions = positions[states > 0]
            states = states[states > 0]
            widths = np.minimum(self._depth[states], self._window)
            occurrences.append(
                np.stack([positions + 1 - widths, positions + 1, states])[
                    :, widths <= lengths[positions]
                ]
            )
            states = self._nearest_window[self._link[states]]
        return tuple(np.concatenate(occurrences, axis=1))

    def items_with(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of the items containing each state's window, and the item count per state."""
        starts = np.searchsorted(self._window_items, states << 32)
        counts = np.searchsorted(self._window_items, states + 1 << 32) - starts
        return self._window_items[concat_ranges(starts, counts)] & 0xFFFFFFFF, counts

    def _index_windows(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        """Index windows by state. A state has at most one, since an entire item is its state's longest sequence."""
        item_lengths = np.diff(offsets)
        widths = np.clip(item_lengths, 1, self._window)
        counts = item_lengths - widths + 1
        item_ids = np.repeat(np.arange(len(item_lengths)), counts)
        states = self.match(hashes, offsets)[0][
            concat_ranges(offsets[:-1] + widths - 1, counts)
        ].astype(np.int64)
        pending = np.arange(len(states))
        while len(
            pending := pending[
                self._depth[self._link[states[pending]]] >= widths[item_ids[pending]]
            ]
        ):
            states[pending] = self._link[states[pending]]
        self._window_items = count_values(states << 32 | item_ids)[0]

        nearest = self._link.copy()
        nearest[states] = states
        while (nearest[nearest] != nearest).any():
            nearest = nearest[nearest]
        self._nearest_window = nearest


def _compute_bigram_keys(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the second token's position and a packed key for each in-vocabulary bigram within a text."""
    is_bigram_end = np.zeros(len(tokens) + 1, bool)
    is_bigram_end[1:-1] = (tokens[1:] >= 0) & (tokens[:-1] >= 0)
    is_bigram_end[offsets] = False
    positions = np.flatnonzero(is_bigram_end)
    return positions, tokens[positions - 1] << 32 | tokens[positions]


def _build_automaton(items) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build transitions, suffix links and depths with the online algorithm. State 0 is the root and links to itself."""
    edges, links, depths = [{}], [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, depth: int) -> int:
        edges.append(outgoing)
        links.append(link)
        depths.append(depth)
        return len(edges) - 1

    def get_or_clone_target(state: int, token: int) -> int:
        """Return a transition's target state, cloning it first if it also represents longer sequences."""
        target = edges[state][token]
        if depths[target] == depths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(edges[target]), links[target], depths[state] + 1
        )
        while state >= 0 and edges[state][token] == target:
            edges[state][token] = clone
            state = links[state]
        return clone

    for item in items:
        last = 0
        for token in item:
            if token in edges[last]:
                last = get_or_clone_target(last, token)
                continue
            state, last = last, add_state({}, 0, depths[last] + 1)
            while state >= 0 and token not in edges[state]:
                edges[state][token] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, token)
    return edges, [0, *links[1:]], depths
