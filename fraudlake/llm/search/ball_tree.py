"""Batched maximum inner product search using branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

LEAST, GREATEST = -(1 << 63), (1 << 63) - 1
# Relative margin added to the floating-point bounds so that rounding errors never prune a valid hit.
_BOUND_MARGIN = 1e-9


class TopKHits:
    """Tracks each query's current top ``k`` hits and the threshold (floor) that a new hit must reach.

    Hits are ranked by descending score, then ascending id. The floor can be initialized from the ``k``-th hit
    in other shards, and rises to the ``k``-th hit found in this one.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        k: int,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
    ):
        self._query_ids, self._k = query_ids, k
        self.floor_scores = floor_scores.copy()
        self._floor_ids = floor_ids.copy()
        self._scores, self._ids = np.zeros((2, len(query_ids), k), np.int64)
        self._is_held = np.zeros((len(query_ids), k), bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top hits from a ``query_indices`` by ``ids`` score matrix, excluding self-matches."""
        row, column = np.nonzero(scores >= self.floor_scores[query_indices, None])
        query = query_indices[row]
        score = scores[row, column]
        vec_id = ids[column]
        meets_floor = (score > self.floor_scores[query]) | (
            vec_id <= self._floor_ids[query]
        )
        is_candidate = meets_floor & (vec_id != self._query_ids[query])
        if is_candidate.any():
            self._merge(query[is_candidate], score[is_candidate], vec_id[is_candidate])

    def hits(self) -> dict[str, np.ndarray]:
        """Return the current top hits as ``query_id``, ``vec_id`` and ``score`` arrays."""
        query_ids = np.repeat(self._query_ids, self._is_held.sum(axis=1))
        return {
            "query_id": query_ids,
            "vec_id": self._ids[self._is_held],
            "score": self._scores[self._is_held],
        }

    def _merge(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        updated_queries = np.unique(query)
        row, slot = np.nonzero(self._is_held[updated_queries])
        existing_queries = updated_queries[row]
        query = np.append(query, existing_queries)
        score = np.append(score, self._scores[existing_queries, slot])
        vec_id = np.append(vec_id, self._ids[existing_queries, slot])
        order = np.lexsort((vec_id, ~score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_k = order[rank < self._k]
        target_slots = query[top_k], rank[rank < self._k]
        (
            self._scores[target_slots],
            self._ids[target_slots],
            self._is_held[target_slots],
        ) = (score[top_k], vec_id[top_k], True)
        full_queries = updated_queries[self._is_held[updated_queries, -1]]
        self.floor_scores[full_queries], self._floor_ids[full_queries] = (
            self._scores[full_queries, -1],
            self._ids[full_queries, -1],
        )


@dataclass(frozen=True)
class BallTree:
    """A complete binary tree in which node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    Each node covers a contiguous range of vectors and stores the centre and radius of their bounding ball.
    """

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_vectors: int) -> BallTree:
        """Build the tree by median splits along the axis between two distant pivots, down to the leaf size."""
        n_leaves = 1 << ((len(ids) - 1) // max(2, leaf_vectors)).bit_length()
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * n_leaves - 1):
            start, end = spans[node]
            points = vectors[order[start:end]].astype(float)
            centres.append(points.mean(axis=0))
            distances = np.linalg.norm(points - centres[node], axis=1)
            radii.append(
                distances.max()
                + _BOUND_MARGIN * (distances.max() + np.linalg.norm(centres[node]))
            )
            if node < n_leaves - 1:
                left_pivot = points[distances.argmax()]
                right_pivot = points[
                    np.linalg.norm(points - left_pivot, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.argsort(points @ (right_pivot - left_pivot))
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order],
            vectors[order],
            np.array(spans),
            np.array(centres),
            np.array(radii),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(self, queries: np.ndarray, top_hits: TopKHits) -> int:
        """Update ``top_hits`` with every vector that could reach a query's floor. Returns the number of scores computed.

        A node's scores are bounded above by its centre's score plus its radius times the query norm. Each query
        visits the child with the higher bound first and prunes nodes whose bound is below its floor.
        """
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        exact_dtype = _select_exact_dtype(
            np.abs(points).sum(axis=1).max()
            * np.abs(self.vectors, dtype=float).max(initial=0)
        )

        def visit(node: int, query_indices: np.ndarray, bounds: np.ndarray) -> int:
            query_indices = query_indices[
                np.maximum(bounds, LEAST) >= top_hits.floor_scores[query_indices]
            ]
            if not len(query_indices):
                return 0
            children = [2 * node + 1, 2 * node + 2]
            if children[0] >= len(self.spans):
                leaf = slice(*self.spans[node])
                scores = (
                    queries[query_indices].astype(exact_dtype)
                    @ self.vectors[leaf].astype(exact_dtype).T
                )
                top_hits.offer(
                    query_indices,
                    self.ids[leaf],
                    np.clip(scores, LEAST, GREATEST).astype(np.int64),
                )
                return scores.size
            left_bounds, right_bounds = self.centres[children] @ points[
                query_indices
            ].T + np.outer(self.radii[children], norms[query_indices])
            left_first = left_bounds >= right_bounds
            n_scores = visit(
                children[0], query_indices[left_first], left_bounds[left_first]
            )
            n_scores += visit(children[1], query_indices, right_bounds)
            return n_scores + visit(
                children[0], query_indices[~left_first], left_bounds[~left_first]
            )

        return visit(
            0, np.arange(len(queries)), points @ self.centres[0] + self.radii[0] * norms
        )


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents every partial sum of an inner product exactly."""
    limits = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}
    return next((dtype for dtype, limit in limits.items() if max_score < limit), object)
