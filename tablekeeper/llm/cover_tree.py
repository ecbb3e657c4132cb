"""Dual-tree maximum inner product search between a block of queries and a block of vectors.

The traversal follows Beygelzimer, Kakade and Langford (2006), and the bound follows Curtin and Ram (2014).
"""

from __future__ import annotations

import numpy as np

from tablekeeper.llm.batches import offsets, concat_ranges

NO_SCORE = -(2**63)
# Scores at or below this value are clamped to it.
BELOW_THRESHOLD = NO_SCORE + 1
# The factor by which the covering radius shrinks from a node to its children.
_BASE = 1.3
_MIN_CHILD_SIZE = 4
_LEAVES_PER_STEP = 8
# Pads every bound by more than the floating-point rounding error.
_TOLERANCE = 1e-9


def inner_product_upper_bound(
    queries: np.ndarray, radius: float, centers: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Upper-bound the inner product between points within ``radius`` of each query and ``radii`` of each center."""
    max_query_norms = np.linalg.norm(queries, axis=1)[:, None] + radius
    center_norms = np.linalg.norm(centers, axis=1)
    return (
        queries @ centers.T
        + radius * center_norms
        + max_query_norms * radii
        + _TOLERANCE * max_query_norms * (center_norms + radii)
    )


def sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` points by farthest-point sampling, which yields one level of a cover tree."""
    sq_norms = np.square(points).sum(axis=1)
    selected = [0]
    min_sq_dists = np.inf
    while len(selected) < count:
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms + sq_norms[selected[-1]] - 2 * (points @ points[selected[-1]]),
        )
        if not min_sq_dists.max() > 0:
            break
        selected.append(min_sq_dists.argmax())
    return points[selected]


class CoverTree:
    """A cover tree stored as arrays indexed by node. Node 0 is the root.

    A node contains the points ``order[start : start + size]``. One of them is its ``center``, and all lie within
    ``radius`` of it. Its children are stored contiguously from ``first_child``. Nodes with at most ``leaf_size`` points
    are not split.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int):
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        nodes = [(0, 0, len(vectors))]
        radii = []
        child_counts = []
        for center, start, size in nodes:
            members = self.order[start : start + size]
            sq_dists = np.square(self.points[members] - self.points[center]).sum(axis=1)
            radii.append(np.sqrt(sq_dists.max()))
            cells = (
                self._cover(members, center, sq_dists, leaf_size)
                if size > leaf_size and radii[-1]
                else []
            )
            child_counts.append(len(cells))
            for cell_center, cell in cells:
                self.order[start : start + len(cell)] = cell
                nodes.append((cell_center, start, len(cell)))
                start += len(cell)
        centers, self.start, self.size = np.array(nodes).T
        self.center = self.points[centers]
        self.radius = np.array(radii)
        self.children = np.array(child_counts)
        self.norm = np.linalg.norm(self.center, axis=1)
        self.first_child = offsets(self.children)[:-1] + 1

    def members(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the indices of the points in ``nodes``."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def _cover(
        self, members: np.ndarray, center: int, sq_dists: np.ndarray, leaf_size: int
    ) -> list[tuple]:
        """Split a node into (center, cell) pairs, starting at its center and adding the farthest uncovered point each time."""
        points = self.points[members] - self.points[center]
        child_sq_radius = sq_dists.max() / _BASE**2
        centers = [center]
        assignments = np.zeros(len(members), int)
        min_sq_dists = sq_dists.copy()
        while min_sq_dists[farthest := min_sq_dists.argmax()] > child_sq_radius:
            new_sq_dists = np.maximum(
                sq_dists + sq_dists[farthest] - 2 * (points @ points[farthest]), 0
            )
            new_sq_dists[farthest] = 0
            assignments[new_sq_dists < min_sq_dists] = len(centers)
            min_sq_dists = np.minimum(min_sq_dists, new_sq_dists)
            centers.append(members[farthest])
        # In high dimensions most cells hold a single point. Merge them into shared leaves to avoid visiting each one.
        is_dense = np.bincount(assignments) >= _MIN_CHILD_SIZE
        cells = [
            (centers[cell], members[assignments == cell])
            for cell in np.flatnonzero(is_dense)
        ]
        return cells + self._shared_leaves(members[~is_dense[assignments]], leaf_size)

    def _shared_leaves(self, members: np.ndarray, leaf_size: int) -> list[tuple]:
        """Group nearby points into leaves by recursively bisecting along the axis from centroid to farthest point."""
        if not len(members):
            return []
        centered = self.points[members] - self.points[members].mean(axis=0)
        sq_dists = np.square(centered).sum(axis=1)
        if len(members) <= leaf_size:
            return [(members[sq_dists.argmin()], members)]
        halves = np.array_split(
            members[np.argsort(centered @ centered[sq_dists.argmax()])], 2
        )
        return [
            leaf for half in halves for leaf in self._shared_leaves(half, leaf_size)
        ]


class DualTreeSearch:
    """Find each query's top ``k`` ``scores`` and the corresponding ``matches``, breaking ties by smaller id.

    A query never matches the vector with the same id. Unfilled slots hold ``NO_SCORE``.
    Matches below a query's entry in ``min_scores`` may be omitted. ``compared`` counts the pairs that were not pruned.
    A score above the bigint range raises ``OverflowError``, and one below it is clamped to ``BELOW_THRESHOLD``.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        leaf_size: int,
        min_scores: np.ndarray | float = -np.inf,
    ):
        self._query_ids = query_ids
        self._ids = ids
        self._k = k
        self._step = leaf_size * _LEAVES_PER_STEP
        self._asked = CoverTree(queries, leaf_size)
        self._data = CoverTree(vectors, leaf_size)
        self._largest = np.prod(
            [tree.norm[0] + tree.radius[0] for tree in (self._asked, self._data)]
        )
        # Lower bound on each query's kth best score.
        self._kth = np.full(len(queries), min_scores, float)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.matches = np.zeros((len(queries), k), np.int64)
        self.compared = 0

    def run(self) -> DualTreeSearch:
        """Traverse both trees together, always expanding the side with the larger radius."""
        query_tree, data_tree = self._asked, self._data
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes, bounds = self._promising(query_node, nodes)
            expand_mask = data_tree.children[nodes] > 0
            if query_tree.children[query_node]:
                expand_mask &= data_tree.radius[nodes] >= query_tree.radius[query_node]
            if expand_mask.any():
                child_nodes = concat_ranges(
                    data_tree.first_child[nodes[expand_mask]],
                    data_tree.children[nodes[expand_mask]],
                )
                stack.append(
                    (query_node, np.concatenate([nodes[~expand_mask], child_nodes]))
                )
            elif query_tree.children[query_node]:
                stack += [
                    (query_tree.first_child[query_node] + child, nodes)
                    for child in range(query_tree.children[query_node])
                ]
            else:
                self._scan_leaves(query_tree.members([query_node]), nodes, bounds)
        return self

    def _promising(
        self, query_node: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune nodes whose upper bound is below the query node's lowest kth score. Return the rest and their bounds."""
        query_tree = self._asked
        data_tree = self._data
        query_indices = self._asked.members([query_node])
        products = data_tree.center[nodes] @ query_tree.center[query_node]
        margin = (
            query_tree.radius[query_node] * data_tree.norm[nodes]
            + _TOLERANCE * self._largest
        )
        if len(nodes) > self._k:
            # Centers are data vectors, so they give a lower bound. Use k + 1 of them, since one may be a self-match.
            lower_bound = np.partition(products - margin, -self._k - 1)[-self._k - 1]
            self._kth[query_indices] = np.maximum(self._kth[query_indices], lower_bound)
        bounds = (
            products
            + margin
            + data_tree.radius[nodes]
            * (query_tree.norm[query_node] + query_tree.radius[query_node])
        )
        keep_mask = bounds >= self._kth[query_indices].min()
        return nodes[keep_mask], bounds[keep_mask]

    def _scan_leaves(
        self, query_indices: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Score leaves in batches, highest bound first, until the rest cannot improve any query's top k."""
        order = np.argsort(-bounds)
        while len(order := order[bounds[order] >= self._kth[query_indices].min()]):
            count = (
                np.searchsorted(np.cumsum(self._data.size[leaves[order]]), self._step)
                + 1
            )
            self._score(query_indices, self._data.members(leaves[order[:count]]))
            order = order[count:]

    def _products(
        self, query_indices: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, using float64 when no rounding can occur and Python integers otherwise."""
        queries = self._asked.points[query_indices]
        vectors = self._data.points[candidates]
        if (
            self._largest < 2**52
            or (np.abs(queries) @ np.abs(vectors).max(axis=0)).max() < 2**52
        ):
            return (queries @ vectors.T).astype(np.int64)
        to_int = np.frompyfunc(int, 1, 1)
        return np.maximum(
            to_int(self._asked.vectors[query_indices])
            @ to_int(self._data.vectors[candidates]).T,
            BELOW_THRESHOLD,
        )

    def _score(self, query_indices: np.ndarray, candidates: np.ndarray) -> None:
        scores = self._products(query_indices, candidates)
        self.compared += scores.size
        ids = np.broadcast_to(self._ids[candidates], scores.shape)
        scores[ids == self._query_ids[query_indices, None]] = NO_SCORE
        if scores.max() >= 2**63:
            raise OverflowError("one of the best scores is too high for a bigint")
        scores = scores.astype(np.int64, copy=False)
        scores = np.hstack([self.scores[query_indices], scores])
        ids = np.hstack([self.matches[query_indices], ids])
        rows, cols = np.nonzero(scores >= np.partition(scores, -self._k)[:, [-self._k]])
        scores, ids = scores[rows, cols], ids[rows, cols]
        row_starts = np.searchsorted(rows, np.arange(len(query_indices)))
        top_k = np.lexsort((ids, ~scores, rows))[
            row_starts[:, None] + np.arange(self._k)
        ]
        self.scores[query_indices], self.matches[query_indices] = (
            scores[top_k],
            ids[top_k],
        )
        self._kth[query_indices] = np.maximum(
            self._kth[query_indices], self.scores[query_indices, -1]
        )
