"""Dual-tree maximum inner product search between two blocks of integer vectors.

Queries and data are each indexed in a cover tree. For two nodes with centers `q` and `x` and
covering radii `r` and `s`, no inner product exceeds `dot(q, x) + r|x| + s|q| + rs` (Curtin and Ram,
2014). Node pairs are visited in descending order of this bound, and pruned if it is below the query
node's lowest kth-best score.
"""

import heapq
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np

# Each level aims to halve the covering radius. In high dimensions that would make nearly every
# point a center, so the number of children is capped at the fan-out, whatever the resulting radius.
_BASE, _FANOUT, _MAX_DEPTH = 2.0, 12, 40
_LEAF_SIZE = 128
# Data points buffered per query leaf for one matrix multiplication, once its queries have k scores.
_MATMUL_BATCH_SIZE = 1024
_NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True, eq=False)
class Node:
    """A cover tree node whose members lie within `radius` of `center`.

    The center is itself a member, and is also the center of the first child.
    """

    center: np.ndarray
    norm: float
    radius: float
    members: np.ndarray
    children: list["Node"]


def build_tree(points: np.ndarray) -> Node:
    """Build a cover tree, using farthest-first traversal to keep child centers well separated."""

    def build_node(members: np.ndarray, center: np.ndarray, depth: int) -> Node:
        member_points = points[members].astype(np.float64)
        min_distances = _distances(member_points, center)
        radius, children = float(min_distances.max()), []
        if len(members) > _LEAF_SIZE and radius > 0 and depth < _MAX_DEPTH:
            centers = [center]
            nearest = np.zeros(len(members), np.int64)
            while len(centers) < _FANOUT and min_distances.max() > radius / _BASE:
                centers.append(member_points[min_distances.argmax()].copy())
                new_distances = _distances(member_points, centers[-1])
                nearest[new_distances < min_distances] = len(centers) - 1
                min_distances = np.minimum(min_distances, new_distances)
            children = [
                build_node(members[nearest == i], c, depth + 1)
                for i, c in enumerate(centers)
            ]
        return Node(center, float(np.linalg.norm(center)), radius, members, children)

    return build_node(np.arange(len(points)), points[0].astype(np.float64), 0)


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    differences = points - center
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _score_upper_bound(queries: Node, data: Node) -> float:
    max_norm_product = (queries.norm + queries.radius) * (data.norm + data.radius)
    tolerance = 1e-9 * max_norm_product
    return (
        float(queries.center @ data.center)
        + max_norm_product
        - queries.norm * data.norm
        + tolerance
    )


class DualTreeSearch:
    """Find each query's top `k` data points, excluding its own id. Ties go to the smaller id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ) -> None:
        score_bound = (
            np.linalg.norm(queries, axis=1).max() * np.linalg.norm(data, axis=1).max()
        )
        if score_bound >= 2.0**63:
            raise ValueError("The vectors are too long for 64-bit inner products")
        # Floating-point products are much faster, and exact as long as every sum is below 2**53.
        dtype = np.float64 if score_bound < 2.0**52 else np.int64
        self._queries = queries.astype(dtype)
        self._data = data.astype(dtype)
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._k = k
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return parallel arrays of query ids, data ids and scores."""
        tiebreak = count()
        heap = [
            (-np.inf, next(tiebreak), build_tree(self._queries), build_tree(self._data))
        ]
        pending: dict[Node, list[int]] = defaultdict(list)
        while heap:
            negated_bound, _, query_node, data_node = heapq.heappop(heap)
            threshold = self._scores[query_node.members, -1].min()
            if -negated_bound < threshold:
                continue
            if data_node.children and (
                not query_node.children or data_node.radius >= query_node.radius
            ):
                child_pairs = [(query_node, child) for child in data_node.children]
            else:
                child_pairs = [(child, data_node) for child in query_node.children]
            for pair in child_pairs:
                heapq.heappush(
                    heap, (-_score_upper_bound(*pair), next(tiebreak), *pair)
                )
            if not child_pairs:
                pending[query_node] += data_node.members.tolist()
                if len(pending[query_node]) > (
                    self._k if threshold == _NO_SCORE else _MATMUL_BATCH_SIZE
                ):
                    self._score(query_node.members, pending.pop(query_node))
        for query_node, data_indices in pending.items():
            self._score(query_node.members, data_indices)
        rows, cols = np.nonzero(self._scores > _NO_SCORE)
        return self._query_ids[rows], self._ids[rows, cols], self._scores[rows, cols]

    def _score(self, query_indices: np.ndarray, data_indices: list[int]) -> None:
        """Score in batches, since a leaf of identical vectors can be arbitrarily large."""
        for rows in np.split(
            query_indices, range(_LEAF_SIZE, len(query_indices), _LEAF_SIZE)
        ):
            for start in range(0, len(data_indices), 2 * _MATMUL_BATCH_SIZE):
                self._keep_best(
                    rows, np.array(data_indices[start : start + 2 * _MATMUL_BATCH_SIZE])
                )

    def _keep_best(self, rows: np.ndarray, data_indices: np.ndarray) -> None:
        k, ids = self._k, self._data_ids[data_indices]
        scores = (self._queries[rows] @ self._data[data_indices].T).astype(np.int64)
        self.products += scores.size
        scores[self._query_ids[rows, None] == ids] = _NO_SCORE
        scores = np.hstack([self._scores[rows], scores])
        ids = np.hstack([self._ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])

        top_rows, top_cols = np.nonzero(
            scores >= np.partition(scores, -k, axis=1)[:, [-k]]
        )
        scores = scores[top_rows, top_cols]
        ids = ids[top_rows, top_cols]
        row_starts = np.searchsorted(top_rows, np.arange(len(rows)))
        top_k = np.lexsort((ids, -scores, top_rows))[row_starts[:, None] + np.arange(k)]
        self._scores[rows], self._ids[rows] = scores[top_k], ids[top_k]
