"""Deep-shallow suffix sorting within a single task.

Follows Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort orders the suffixes that differ early. The remaining ties have long
common prefixes, which a blind trie reads once per suffix rather than once per comparison.
"""

from __future__ import annotations

import numpy as np

from evenstep.llm.arrays import lengths_to_offsets, owners

SHALLOW_BYTES = 64

# A leaf lists the rows of equal suffixes. An internal node is (byte position, children by byte).
type _Trie = list[int] | tuple[int, dict[int, _Trie]]


def sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a byte matrix with one suffix per row.

    The LCP array holds the length of each suffix's longest common prefix with its predecessor.
    """
    count, width = suffixes.shape
    shallow = np.zeros((count, SHALLOW_BYTES), np.uint8)
    shallow[:, :width] = suffixes[:, :SHALLOW_BYTES]
    order, ties = _multikey_quicksort(shallow.view(">u8").astype(np.uint64))
    if width > SHALLOW_BYTES:
        deep = np.ascontiguousarray(suffixes[:, SHALLOW_BYTES:])
        tails = deep.view(f"V{deep.shape[1]}").ravel().tolist()
        rows = order.tolist()
        for start, end in ties:
            rows[start:end] = _blind_sort(rows[start:end], tails)
        order = np.array(rows, np.int64)
    sorted_suffixes = suffixes[order]
    mismatches = np.ones((count, width + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:, :width])
    return order, mismatches.argmax(axis=1)


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the sort order for rows of 8-byte keys, and the ranges in which all keys tie.

    Each pass does a three-way partition of every unsorted range around a pivot key at that range's
    depth. Only the partition equal to the pivot advances to the next key.
    """
    order, ties = np.arange(len(keys)), []
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while True:
        is_tied = (sizes > 1) & (depths == keys.shape[1])
        ties += zip(starts[is_tied].tolist(), (starts + sizes)[is_tied].tolist())
        is_unsorted = (sizes > 1) & ~is_tied
        if not is_unsorted.any():
            return order, ties
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        offsets = lengths_to_offsets(sizes)
        range_ids = owners(offsets)
        positions = np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]
        values = keys[order[positions], depths[range_ids]]
        pivots = values[offsets[:-1] + rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()


def _blind_sort(rows: list[int], tails: list[bytes]) -> list[int]:
    """Sort rows by their equal-length tails using a blind trie."""
    root_ref: dict[int, _Trie] = {0: [rows[0]]}
    for row in rows[1:]:
        _insert(root_ref, row, tails)
    sorted_rows, stack = [], [root_ref[0]]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            sorted_rows += node
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return sorted_rows


def _insert(root_ref: dict[int, _Trie], row: int, tails: list[bytes]) -> None:
    """Insert a row: follow only the branching bytes to a leaf, then branch at the first mismatch."""
    tail, node = tails[row], root_ref[0]
    while isinstance(node, tuple):
        position, children = node
        node = children.get(tail[position]) or next(iter(children.values()))
    leaf_tail = tails[node[0]]
    if leaf_tail == tail:
        node.append(row)
        return
    differing_bits = (int.from_bytes(tail) ^ int.from_bytes(leaf_tail)).bit_length()
    lcp = len(tail) - (differing_bits + 7) // 8
    siblings, byte = root_ref, 0
    while isinstance(node := siblings[byte], tuple) and node[0] < lcp:
        siblings, byte = node[1], tail[node[0]]
    if isinstance(node, tuple) and node[0] == lcp:
        node[1][tail[lcp]] = [row]
    else:
        siblings[byte] = (lcp, {leaf_tail[lcp]: node, tail[lcp]: [row]})
