"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes that differ within their first few bytes. The rest tend to share much longer
prefixes, so they are sorted with a blind trie, which needs only one full comparison per suffix.
"""

from collections.abc import Sequence

SHALLOW_BYTES = 32

_KEY_BYTES = 8


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_bytes: int = SHALLOW_BYTES
) -> list[int]:
    """Return the suffix array: the indices that sort the suffixes in ascending order."""
    order = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order += indices
        elif depth >= shallow_bytes:
            order += _blind_sort(suffixes, indices)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in indices]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(indices, keys):
                (less if key < pivot else equal if key == pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    return order


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


class _TrieNode:
    """An internal blind trie node. Its suffixes share ``depth`` leading bytes; children are keyed by the next byte.

    A child is another internal node or a list of indices of equal suffixes. The key ``b""`` marks the end of a suffix.
    """

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict):
        self.depth, self.children = depth, children


def _blind_sort(suffixes: Sequence[bytes], indices: list[int]) -> list[int]:
    root_parent = {b"": [indices[0]]}
    for index in indices[1:]:
        suffix, node = suffixes[index], root_parent[b""]
        # Comparing only the branching bytes is enough to find a suffix with the longest common prefix.
        while isinstance(node, _TrieNode):
            node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
                iter(node.children.values())
            )
        best_match = suffixes[node[0]]
        if best_match == suffix:
            node.append(index)
            continue

        depth, siblings, byte = (
            common_prefix_length(suffix, best_match),
            root_parent,
            b"",
        )
        while isinstance(node := siblings[byte], _TrieNode) and node.depth < depth:
            siblings, byte = node.children, suffix[node.depth : node.depth + 1]
        if not isinstance(node, _TrieNode) or node.depth > depth:
            node = siblings[byte] = _TrieNode(
                depth, {best_match[depth : depth + 1]: node}
            )
        node.children[suffix[depth : depth + 1]] = [index]

    order, stack = [], [root_parent[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += (
                node.children[byte] for byte in sorted(node.children, reverse=True)
            )
        else:
            order += node
    return order
