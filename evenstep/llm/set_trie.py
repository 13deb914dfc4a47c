"""Trie-based set similarity join, run by one task on a bounded group of ordered sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from evenstep.llm.arrays import lengths_to_offsets, owners, row_sums, run_offsets


@dataclass
class _Node:
    """A path-compressed trie node that covers the sets ``[first, end)`` in sorted order."""

    edge: np.ndarray
    first: int
    end: int
    smallest_size: int
    most_remaining: int
    children: list[_Node] = field(default_factory=list)


class SetTrie:
    """A trie of sets whose items follow one global order, so common prefixes are shared.

    :param items: each set's items in ascending order, delimited by ``offsets``.
    :param sizes: each set's full size. Items unique to one set may be omitted from ``items``.
    """

    def __init__(
        self, items: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> None:
        _, inverse, counts = np.unique(items, return_inverse=True, return_counts=True)
        is_shared = (counts > 1)[inverse]
        ranks = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        paths = np.split(ranks, np.cumsum(row_sums(is_shared, offsets))[:-1])
        sort_keys = [path.astype(">u4").tobytes() for path in paths]
        self._order = np.array(sorted(range(len(paths)), key=sort_keys.__getitem__))
        self._paths = [paths[i] for i in self._order]
        self._sizes = sizes[self._order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._offsets = lengths_to_offsets(self._lengths)

        set_indices = owners(self._offsets)
        ranks = np.concatenate(self._paths)
        self._held = set_indices << 32 | ranks
        self._bits = np.zeros((ranks.max(initial=0) // 64 + 1, len(paths)), np.uint64)
        np.add.at(
            self._bits.reshape(-1),
            (ranks >> 6) * len(paths) + set_indices,
            _bit_mask(ranks),
        )
        self._root = self._build()

    def classes(self, labels: np.ndarray, percent: int) -> np.ndarray:
        """Merge the cluster labels of all sets whose Jaccard similarity is at least ``percent``.

        A merged cluster takes its smallest label. A set skips any subtree that already has its
        label, so a group of near-duplicates costs little more than one traversal.
        """
        labels = labels[self._order]

        def has_different_label(node: _Node, probes: np.ndarray) -> np.ndarray:
            subtree_labels = labels[node.first : node.end]
            return (labels[probes] != subtree_labels[0]) | (
                subtree_labels != subtree_labels[0]
            ).any()

        for leaf, probes in self._matches(percent, has_different_label):
            matched_labels = np.append(labels[probes], labels[leaf])
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels[np.argsort(self._order)]

    def links(self, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each pair that meets the threshold once, as a set's index and its matches' indices."""
        for leaf, probes in self._matches(percent, lambda node, probes: True):
            yield self._order[leaf], self._order[probes]

    def _matches(
        self,
        percent: int,
        should_visit: Callable[[_Node, np.ndarray], np.ndarray | bool],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the earlier sets (the *probes*) that are similar to it.

        All sets traverse the trie together, each with a running overlap count that applies to the
        whole subtree. A probe is pruned when it, or the longest set in the subtree, has too few
        items left to reach the threshold.
        """
        num_sets = len(self._paths)
        stack = [(self._root, np.arange(num_sets), np.zeros(num_sets, np.int64))]
        while stack:
            node, probes, overlaps = stack.pop()
            is_active = (probes < node.end - 1) & should_visit(node, probes)
            if not is_active.any():
                continue
            probes, overlaps = self._descend(
                node, probes[is_active], overlaps[is_active], percent
            )
            if len(probes) and node.children:
                stack += [(child, probes, overlaps) for child in node.children]
            elif len(probes):
                yield node.first, probes

    def _descend(
        self, node: _Node, probes: np.ndarray, overlaps: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the overlaps with a node's edge and prune probes that cannot reach the threshold."""
        max_remaining = node.most_remaining
        if len(node.edge):
            word_starts = run_offsets(node.edge >> 6)[:-1]
            masks = np.add.reduceat(_bit_mask(node.edge), word_starts)
            common_bits = (
                self._bits[(node.edge[word_starts] >> 6)[:, None], probes]
                & masks[:, None]
            )
            overlaps = overlaps + np.bitwise_count(common_bits).sum(
                axis=0, dtype=np.int64
            )
            if max_remaining:
                suffix_starts = np.searchsorted(
                    self._held, probes << 32 | node.edge[-1], side="right"
                )
                max_remaining = np.minimum(
                    max_remaining, self._offsets[probes + 1] - suffix_starts
                )
        threshold = percent * (self._sizes[probes] + node.smallest_size)
        is_candidate = (overlaps + max_remaining) * (100 + percent) >= threshold
        return probes[is_candidate], overlaps[is_candidate]

    def _build(self) -> _Node:
        lcp = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )
        roots: list[_Node] = []
        stack = [(roots, 0, len(self._paths), 0)]
        while stack:
            siblings, start, end, parent_depth = stack.pop()
            max_length = self._lengths[start:end].max()
            depth = lcp[start : end - 1].min(initial=max_length)
            edge = self._paths[start][parent_depth:depth]
            node = _Node(
                edge, start, end, self._sizes[start:end].min(), max_length - depth
            )
            siblings.append(node)
            if end - start > 1:
                split_points = start + 1 + np.flatnonzero(lcp[start : end - 1] == depth)
                branches = list(pairwise([start, *split_points.tolist(), end]))
                stack += [
                    (node.children, *branch, depth) for branch in reversed(branches)
                ]
        return roots[0]


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:size] != right[:size])
    return mismatches[0] if len(mismatches) else size
