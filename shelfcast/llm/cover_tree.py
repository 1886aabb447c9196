"""Cover trees and dual-tree maximum inner product search (MIPS).

The pruning bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import numpy as np

from shelfcast.llm.arrays import concat_ranges

MAX_LEAF_POINTS = 64
MAX_CHILDREN = 16
# Leaves are scored in batches of about this many points, and the remainder is pruned again between batches.
POINTS_PER_BATCH = 1024
NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to the floating-point bounds so that rounding error never prunes a tie.
ROUNDING_TOLERANCE = 1e-9


class CoverTree:
    """Cover tree over a set of points, stored as parallel arrays with one entry per node. Node 0 is the root.

    A node's center is one of its points and is also the center of its first child. The other children are
    chosen by farthest-first traversal until they cover the node at half its radius, so the centers are at
    least as far apart as any point is from its own center. In high dimensions this would select nearly every
    point, so fan-out is capped at ``MAX_CHILDREN``. A node contains the points ``order[start:start + size]``.
    """

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float64)
        self.norms = np.linalg.norm(self.points, axis=1)
        self.order = np.arange(len(points))
        nodes, node_metadata = [(0, 0, len(points))], []
        for center, start, size in nodes:
            indices = self.order[start : start + size]
            centered = self.points[indices] - self.points[center]
            sq_norms = np.einsum("ij,ij->i", centered, centered)
            first_child = len(nodes)
            if size > MAX_LEAF_POINTS and sq_norms.any():
                new_centers, assignments = _build_net(centered, sq_norms)
                sizes = np.bincount(assignments)
                nodes.extend(
                    zip(
                        [center, *indices[new_centers]],
                        start + np.cumsum(sizes) - sizes,
                        sizes,
                        strict=True,
                    )
                )
                indices[:] = indices[np.argsort(assignments, kind="stable")]
            node_metadata.append(
                (np.sqrt(sq_norms.max()), first_child, len(nodes) - first_child)
            )
        self.centre, self.start, self.size = map(np.array, zip(*nodes, strict=True))
        self.radius, self.first_child, self.children = map(
            np.array, zip(*node_metadata, strict=True)
        )

    def children_of(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.children[nodes])

    def points_of(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]


def _build_net(
    points: np.ndarray, sq_norms: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Select centers in addition to the origin and assign each point to its nearest center (0 is the origin)."""
    centers = []
    assignments = np.zeros(len(points), np.int64)
    min_sq_dists = sq_norms.copy()
    max_centers = min(MAX_CHILDREN, 2 * len(points) // MAX_LEAF_POINTS)
    while len(centers) + 1 < max_centers and min_sq_dists.max() > sq_norms.max() / 4:
        farthest = int(min_sq_dists.argmax())
        centers.append(farthest)
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        is_closer = sq_dists < min_sq_dists
        assignments[is_closer], min_sq_dists[is_closer] = (
            len(centers),
            sq_dists[is_closer],
        )
    return centers, assignments


class DualTreeSearch:
    """Top-``k`` inner product search over integer vectors, excluding data points with the same id as the query.

    Ties are broken by the smaller id. After ``run``, row ``q`` of ``scores`` and ``ids`` holds the top
    matches for query ``q``, with ``scores`` padded with ``NO_SCORE``.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._k = k
        self._query_tree = CoverTree(queries)
        self._data_tree = CoverTree(data)
        floats_are_exact = (
            self._query_tree.norms.max() * self._data_tree.norms.max() < 2**52
        )
        self._queries = self._query_tree.points if floats_are_exact else queries
        self._data = self._data_tree.points if floats_are_exact else data
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0

    def run(self) -> "DualTreeSearch":
        """Traverse both trees, always splitting the node with the larger radius in each pair."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            query_indices = query_tree.points_of([query_node])
            bounds = self._bounds(query_node, data_nodes)
            is_candidate = bounds >= self.scores[query_indices, -1].min()
            data_nodes, bounds = data_nodes[is_candidate], bounds[is_candidate]
            query_radius = (
                query_tree.radius[query_node] if query_tree.children[query_node] else 0
            )
            should_split = (data_tree.children[data_nodes] > 0) & (
                data_tree.radius[data_nodes] >= query_radius
            )
            if should_split.any():
                stack.append(
                    (
                        query_node,
                        np.concatenate(
                            [
                                data_nodes[~should_split],
                                data_tree.children_of(data_nodes[should_split]),
                            ]
                        ),
                    )
                )
            elif query_tree.children[query_node]:
                stack.extend(
                    (child, data_nodes)
                    for child in query_tree.children_of([query_node])
                )
            else:
                self._scan_leaves(query_indices, data_nodes, bounds)
        return self

    def _bounds(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return, per data node, an upper bound on the score between its points and those of ``query_node``."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        query_center = query_tree.centre[query_node]
        data_centers = data_tree.centre[data_nodes]
        max_norm_product = (
            query_tree.norms[query_center] + query_tree.radius[query_node]
        ) * (data_tree.norms[data_centers] + data_tree.radius[data_nodes])
        margin = (
            max_norm_product * (1 + ROUNDING_TOLERANCE)
            - query_tree.norms[query_center] * data_tree.norms[data_centers]
        )
        return data_tree.points[data_centers] @ query_tree.points[query_center] + margin

    def _scan_leaves(
        self, query_indices: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Score leaves in descending bound order until the queries' lowest k-th score exceeds the next bound."""
        order = np.argsort(-bounds)
        data_indices = self._data_tree.points_of(leaves[order])
        point_bounds = np.repeat(bounds[order], self._data_tree.size[leaves[order]])
        for start in range(0, len(data_indices), POINTS_PER_BATCH):
            batch = slice(start, start + POINTS_PER_BATCH)
            candidates = data_indices[batch][
                point_bounds[batch] >= self.scores[query_indices, -1].min()
            ]
            if not len(candidates):
                return
            self._score(query_indices, candidates)

    def _score(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        k, ids = self._k, self._data_ids[data_indices]
        scores = (self._queries[query_indices] @ self._data[data_indices].T).astype(
            np.int64
        )
        scores[self._query_ids[query_indices, None] == ids] = NO_SCORE
        self.pairs_scored += scores.size
        scores = np.hstack([self.scores[query_indices], scores])
        ids = np.hstack(
            [
                self.ids[query_indices],
                np.broadcast_to(ids, (len(query_indices), len(ids))),
            ]
        )
        rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
        scores = scores[rows, columns]
        ids = ids[rows, columns]
        top_k = np.lexsort((ids, ~scores, rows))[
            np.searchsorted(rows, np.arange(len(query_indices)))[:, None] + np.arange(k)
        ]
        self.scores[query_indices], self.ids[query_indices] = scores[top_k], ids[top_k]
