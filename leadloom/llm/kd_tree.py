"""A KD-tree for exact maximum inner product search over integer vectors.

A query's score within a bounding box is highest at the corner selected by the signs of its components. A subtree is
pruned if this upper bound cannot beat the query's current kth result.
"""

import heapq
import io
from dataclasses import dataclass

import numpy as np

NO_CHILD = -1
NO_SCORE = -np.iinfo(np.int64).max
NO_ID = np.iinfo(np.int64).max


class TopKResults:
    """The running top `k` results per query, ordered by score descending, then id ascending."""

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        """Initialize each query's results to its threshold, a previously known kth result that candidates must beat."""
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)

    def would_admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (score, id) pairs that outrank their query's kth result."""
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_indices, -1])
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge any number of candidates into each query's top k."""
        affected = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.concatenate([np.repeat(affected, k), query_indices])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]


@dataclass(frozen=True)
class KdTree:
    """Points in tree order, with each node's index range, tight bounding box, minimum id and first child."""

    points: np.ndarray
    ids: np.ndarray
    spans: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    least_ids: np.ndarray
    first_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray, leaf_size: int) -> "KdTree":
        """Split at the median of the widest dimension until leaves have at most `leaf_size` points. Break ties by id."""
        min_dtype = np.min_scalar_type(-int(np.abs(points).max()) - 1)
        points, ids = points.astype(min_dtype), ids.copy()
        spans, nodes = [(0, len(points))], []
        for start, stop in spans:
            node_points = points[start:stop]
            node_ids = ids[start:stop]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            nodes.append(
                (
                    low,
                    high,
                    node_ids.min(),
                    len(spans) if len(node_points) > leaf_size else NO_CHILD,
                )
            )
            if len(node_points) > leaf_size:
                order = np.lexsort(
                    (node_ids, node_points[:, np.argmax(high.astype(float) - low)])
                )
                node_points[:], node_ids[:] = node_points[order], node_ids[order]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        return cls(points, ids, np.array(spans), *map(np.array, zip(*nodes)))

    def to_bytes(self) -> bytes:
        """Serialize the tree as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def leaves(self) -> list[np.ndarray]:
        """Return the ids in each leaf."""
        return [
            self.ids[start:stop]
            for start, stop in self.spans[self.first_children == NO_CHILD]
        ]

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, top_k: TopKResults
    ) -> int:
        """Update `top_k` in place, excluding self-matches, and return the number of scores computed.

        All queries share one best-first traversal. Each node is visited only for the queries whose results it can
        still improve, and each leaf is scored with a single matrix product.
        """
        vectors = queries.astype(self._exact_type(queries))
        positive = np.maximum(vectors, 0)
        negative = np.minimum(vectors, 0)
        frontier, score_count = [], 0

        def enqueue(node: int, active: np.ndarray) -> None:
            bounds = (
                positive[active] @ self.highs[node] + negative[active] @ self.lows[node]
            ).astype(np.int64)
            heapq.heappush(
                frontier, (-bounds.max(), self.least_ids[node], node, active, bounds)
            )

        enqueue(0, np.arange(len(queries)))
        while frontier:
            _, min_id, node, active, bounds = heapq.heappop(frontier)
            active = active[top_k.would_admit(active, bounds, min_id)]
            if not len(active):
                continue
            if (child := self.first_children[node]) != NO_CHILD:
                enqueue(child, active)
                enqueue(child + 1, active)
                continue
            span = slice(*self.spans[node])
            scores = (
                vectors[active] @ self.points[span].T.astype(vectors.dtype)
            ).astype(np.int64)
            score_count += scores.size
            row, column = np.nonzero(scores >= top_k.scores[active, -1:])
            candidates = active[row], scores[row, column], self.ids[span][column]
            is_better = top_k.would_admit(*candidates) & (
                candidates[2] != query_ids[candidates[0]]
            )
            top_k.admit(*(values[is_better] for values in candidates))
        return score_count

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return the fastest dtype that represents every score and bound exactly."""
        max_abs_coords = np.maximum(
            np.abs(self.lows[0].astype(float)), np.abs(self.highs[0].astype(float))
        )
        max_abs_score = (np.abs(queries.astype(float)) @ max_abs_coords).max()
        for dtype, bits in ((np.float32, 24), (np.float64, 52), (np.int64, 62)):
            if max_abs_score < 2**bits:
                return dtype
        raise OverflowError(
            "The inner products of these vectors do not fit 64 bits; quantise them on a smaller scale"
        )
