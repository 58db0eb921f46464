"""A vantage-point tree for batched maximum inner product search (MIPS).

The inner product is not a metric, so vectors are scaled into the unit ball and augmented with one
coordinate that places them on the unit sphere. The nearest neighbour of a normalised query is then
the vector with the largest inner product, and the triangle inequality holds.
"""

from typing import NamedTuple

import numpy as np

# Bound on the rounding error of inner products, relative to the largest. Its square root bounds the distance error.
_ROUNDING_TOLERANCE = 1e-12


class _Subtree(NamedTuple):
    """A subtree whose points lie at distances between ``near`` and ``far`` from the parent's vantage point."""

    near: float
    far: float
    node: "_Fork | int"


class _Fork(NamedTuple):
    vantage: np.ndarray
    inner: _Subtree
    outer: _Subtree


class TopKCandidates:
    """The running top-k candidates for each query, by descending score. Empty slots have a score of -inf."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int, max_norm: float
    ):
        self.ids = np.zeros((len(queries), count), dtype=np.int64)
        self.scores = np.full((len(queries), count), -np.inf)
        self.n_compared = 0
        self._query_ids = query_ids
        self._queries = queries
        self._by_axis = np.ascontiguousarray(queries.T)
        self._largest = np.linalg.norm(queries, axis=1) * max_norm

    def radius(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each given query's search radius, beyond which no candidate can enter its top k."""
        return np.sqrt(
            np.maximum(2 - 2 * self.scores[query_idx, -1] / self._largest[query_idx], 0)
        )

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        count = self.ids.shape[1]
        approx_scores = self._queries[query_idx] @ vectors.T
        approx_scores[self._query_ids[query_idx, None] == ids] = -np.inf
        self.n_compared += approx_scores.size

        cutoffs = self.scores[query_idx, -1]
        if len(ids) > count:
            unfilled = np.isinf(cutoffs)
            cutoffs[unfilled] = np.partition(approx_scores[unfilled], -count, axis=1)[
                :, -count
            ]
        rows, columns = np.nonzero(
            approx_scores
            > (cutoffs - _ROUNDING_TOLERANCE * self._largest[query_idx])[:, None]
        )
        rows = query_idx[rows]

        # Recompute scores in a fixed summation order so that equal vectors tie regardless of their matrix position.
        exact_scores = np.zeros(len(rows))
        for query_axis, vector_axis in zip(self._by_axis, vectors.T, strict=True):
            exact_scores += query_axis[rows] * vector_axis[columns]

        updated_rows = np.unique(rows)
        query_rows = np.concatenate((np.repeat(updated_rows, count), rows))
        scores = np.concatenate((self.scores[updated_rows].ravel(), exact_scores))
        candidate_ids = np.concatenate((self.ids[updated_rows].ravel(), ids[columns]))
        order = np.lexsort((candidate_ids, -scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(count)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = (
            scores[top_k],
            candidate_ids[top_k],
        )


class VantagePointTree:
    """An inner product search index over non-zero, finite vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        norms = np.linalg.norm(vectors, axis=1)
        self._longest = norms.max()
        points = np.column_stack(
            (vectors / self._longest, np.sqrt(1 - (norms / self._longest) ** 2))
        )
        self._leaves: list[tuple[np.ndarray, np.ndarray]] = []

        def build_node(indices: np.ndarray) -> _Fork | int:
            if len(indices) <= leaf_rows:
                self._leaves.append((ids[indices], vectors[indices]))
                return len(self._leaves) - 1
            node_points = points[indices]
            # An outlying vantage point gives the widest spread of distances.
            vantage = node_points[
                _unit_sphere_distances(node_points, node_points[0]).argmax()
            ].copy()
            distances = _unit_sphere_distances(node_points, vantage)
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            children = (
                _Subtree(
                    distances[half[0]], distances[half[-1]], build_node(indices[half])
                )
                for half in halves
            )
            return _Fork(vantage, *children)

        self._root = build_node(np.arange(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int, relaxation: float
    ) -> TopKCandidates:
        """Return the top ``count`` vectors for each query, excluding those with the query's own id.

        A subtree is pruned if its triangle-inequality lower bound exceeds the distance to the
        query's worst candidate. ``relaxation`` scales only the increase over the parent's lower
        bound, because vectors with small norms are all far from any query.
        """
        top_k = TopKCandidates(query_ids, queries, count, self._longest)
        unit_queries = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        initial_leaves = np.zeros(len(queries), dtype=np.int64)

        def search_initial_leaves(node: _Fork | int, query_idx: np.ndarray) -> None:
            if isinstance(node, int):
                initial_leaves[query_idx] = node
                top_k.offer(query_idx, *self._leaves[node])
            elif len(query_idx):
                is_inner = (
                    _unit_sphere_distances(unit_queries[query_idx], node.vantage)
                    <= node.inner.far
                )
                search_initial_leaves(node.inner.node, query_idx[is_inner])
                search_initial_leaves(node.outer.node, query_idx[~is_inner])

        def search_subtree(
            node: _Fork | int, query_idx: np.ndarray, bound: np.ndarray
        ) -> None:
            if isinstance(node, int):
                top_k.offer(
                    query_idx[initial_leaves[query_idx] != node], *self._leaves[node]
                )
            elif len(query_idx):
                distances = _unit_sphere_distances(
                    unit_queries[query_idx], node.vantage
                )
                bound = np.max(
                    [bound, node.inner.near - distances, distances - node.outer.far],
                    axis=0,
                )
                for child in (node.inner, node.outer):
                    child_bound = np.max(
                        [bound, child.near - distances, distances - child.far], axis=0
                    )
                    visit = (
                        bound + relaxation * (child_bound - bound)
                        <= top_k.radius(query_idx) + _ROUNDING_TOLERANCE**0.5
                    )
                    search_subtree(child.node, query_idx[visit], child_bound[visit])

        # Search the leaf each query falls into first, to get a tight radius before visiting the others.
        search_initial_leaves(self._root, np.arange(len(queries)))
        search_subtree(self._root, np.arange(len(queries)), np.zeros(len(queries)))
        return top_k


def _unit_sphere_distances(points: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to ``reference``. All must be unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (points @ reference), 0))
