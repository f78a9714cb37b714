"""Set similarity join within a single task, using an R-tree over count vectors.

Elements are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima. The same sum against the upper
corner of a node's bounding box bounds the overlap with every set in that subtree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from faremart.llm import ragged

_FANOUT = 8


class _Node(NamedTuple):
    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: list["_Node"]


def assign_hash_groups(hashes: np.ndarray, num_groups: np.ndarray | int) -> np.ndarray:
    """Map each 64-bit hash to a group index, preserving sort order."""
    return (hashes >> np.uint64(33)).astype(np.int64) * num_groups >> 31


class CountTree:
    """Similarity index over non-empty sets of 64-bit hashes that tracks their component labels."""

    def __init__(
        self, elements: np.ndarray, sizes: np.ndarray, labels: np.ndarray, percent: int
    ) -> None:
        max_size = int(sizes.max())
        # With many more than 16 elements per group, unrelated sets would have similar counts.
        num_groups = max(min(max_size, 256), max_size // 16)
        flat_indices = np.repeat(
            np.arange(len(sizes)) * num_groups, sizes
        ) + assign_hash_groups(elements, num_groups)
        counts = np.bincount(flat_indices, minlength=len(sizes) * num_groups).reshape(
            -1, num_groups
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self._sizes = sizes
        self._offsets = ragged.lengths_to_offsets(sizes)
        unique_elements, self._elements = np.unique(elements, return_inverse=True)
        self._is_marked = np.zeros(len(unique_elements), bool)
        self._labels = labels.copy()
        self._percent = percent

    def connect(self, is_indexed: np.ndarray, is_probe: np.ndarray) -> np.ndarray:
        """Join the probes to the indexed sets and return the minimum label in each set's component.

        Sets with the same label are already connected and are never compared.
        """
        for member, matches in self._links(is_indexed, is_probe):
            linked_labels = self._labels[np.append(matches, member)]
            self._labels[np.isin(self._labels, linked_labels)] = linked_labels.min()
        return self._labels

    def count(
        self, is_indexed: np.ndarray, is_probe: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Join the probes to the indexed sets and sum the weights of each set's matches."""
        totals = np.zeros_like(weights)
        for member, matches in self._links(is_indexed, is_probe):
            totals[member] += weights[matches].sum()
            totals[matches] += weights[member]
        return totals

    def _links(
        self, is_indexed: np.ndarray, is_probe: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets with matching probes that have a different label, each pair once."""
        if not is_indexed.any():
            return
        root = self._build(np.flatnonzero(is_indexed))
        for member, probes in self._search(root, np.flatnonzero(is_probe)):
            if is_probe[member]:
                probes = probes[
                    (probes != member) & ~(is_indexed[probes] & (probes < member))
                ]
            if len(probes):
                yield member, self._verify(member, probes)

    def _build(self, members: np.ndarray) -> _Node:
        """Bulk-load a subtree, clustering sets by size and then by the highest-variance axis."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > _FANOUT:
            members = members[
                np.lexsort((points[:, points.var(axis=0).argmax()], sizes))
            ]
        if len(members) > 1:
            children = [
                *map(self._build, np.array_split(members, min(_FANOUT, len(members))))
            ]
        return _Node(members, points.max(axis=0), sizes.min(), children)

    def _search(
        self, node: _Node, probes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set in the subtree with the probes that the overlap bound can't prune."""
        labels = self._labels[node.members]
        if labels.min() == labels.max():
            probes = probes[self._labels[probes] != labels[0]]
        bounds = np.minimum(self._points[probes], node.upper_corner).sum(
            axis=1, dtype=np.int64
        )
        probes = probes[self._suffices(bounds, self._sizes[probes] + node.least_size)]
        if len(probes) and not node.children:
            yield node.members[0], probes
        elif len(probes):
            for child in node.children:
                yield from self._search(child, probes)

    def _verify(self, member: int, candidates: np.ndarray) -> np.ndarray:
        member_elements = self._elements[
            self._offsets[member] : self._offsets[member + 1]
        ]
        candidate_elements, sizes = ragged.take(
            self._elements, self._offsets, candidates
        )
        self._is_marked[member_elements] = True
        overlaps = ragged.segment_sums(self._is_marked[candidate_elements], sizes)
        self._is_marked[member_elements] = False
        return candidates[self._suffices(overlaps, sizes + len(member_elements))]

    def _suffices(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self._percent * (size_sums - overlaps)
