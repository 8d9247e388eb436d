"""Approximate k-NN search of one query block in one vector shard (SRS; Sun et al., VLDB 2014).

Under m Gaussian projections, the ratio of projected to true squared distance is chi-square with m
degrees of freedom. So once the squared search radius exceeds the p-quantile times the k-th best
true squared distance, any closer point has been visited with probability p.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.kdtree import KdTree

_LEAF_SIZE = 64
# Number of queries that traverse a tree together. Working arrays hold a leaf of vectors per query.
QUERY_BATCH_SIZE = 256
# Keeps duplicates of the k-th neighbour within the search radius despite rounding error.
_ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at `probability`, computed by bisection."""

    def cdf(x: float) -> float:
        half_x = x / 2
        powers = (degrees_of_freedom / 2 + term for term in range(int(x) + 60))
        return sum(
            math.exp(p * math.log(half_x) - half_x - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 3.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class ProjectedVectors:
    """Double-precision vectors, their L2 norms, and the projections of their unit vectors."""

    vectors: np.ndarray
    norms: np.ndarray
    projected: np.ndarray


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection matrix and the chi-square quantile at which a search stops."""

    directions: np.ndarray
    quantile: float

    def points(self, column: pa.Array) -> ProjectedVectors:
        """Project a column of valid vectors."""
        values = column.flatten().to_numpy(zero_copy_only=False)
        vectors = values.astype(float).reshape(-1, len(self.directions))
        # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        return ProjectedVectors(
            vectors, norms, vectors @ self.directions / norms[:, None]
        )

    def reach(self, min_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected search radius for each cosine similarity threshold."""
        return self.quantile * (2 - 2 * min_scores) + _ROUNDING_TOLERANCE

    def search(self, probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
        """Return up to `k` rows of `query_id`, `vec_id` and `score` for each of the `probes`.

        Each query visits the shard's leaves nearest first, scores points within its search radius
        using the original vectors, and stops at the first leaf outside the radius. A probe's
        `floor` is its k-th best cosine similarity from other shards.
        """
        points = self.points(shard["vector"].combine_chunks())
        ids = shard["vec_id"].to_numpy()
        tree = KdTree.build(points.projected, _LEAF_SIZE)
        batches = probes.combine_chunks().to_batches(QUERY_BATCH_SIZE)
        return pa.concat_tables(
            self._walk(batch, points, ids, tree, k) for batch in batches
        )

    def _walk(
        self,
        probes: pa.RecordBatch,
        points: ProjectedVectors,
        ids: np.ndarray,
        tree: KdTree,
        k: int,
    ) -> pa.Table:
        queries = self.points(probes["vector"])
        query_ids = probes["query_id"].to_numpy()
        min_scores = probes["floor"].to_numpy().copy()
        padded_leaves = np.full((len(tree.leaves), max(map(len, tree.leaves))), -1)
        for row, point_indices in zip(padded_leaves, tree.leaves):
            row[: len(point_indices)] = point_indices

        leaf_distances = tree.gaps(queries.projected)
        top_ids = np.zeros((len(probes), k), np.int64)
        top_scores = np.full((len(probes), k), -np.inf)
        active = np.arange(len(probes))
        for next_leaves in leaf_distances.argsort(axis=1).T:
            active = active[
                leaf_distances[active, next_leaves[active]]
                <= self.reach(min_scores[active])
            ]
            if not len(active):
                break
            point_indices = padded_leaves[next_leaves[active]]
            deltas = points.projected[point_indices] - queries.projected[active, None]
            is_candidate = np.einsum("qpm,qpm->qp", deltas, deltas) <= self.reach(
                min_scores[active, None]
            )
            is_candidate &= (point_indices >= 0) & (
                ids[point_indices] != query_ids[active, None]
            )
            scores = np.full(point_indices.shape, -np.inf)
            scores[is_candidate] = _cosines(
                queries,
                active[is_candidate.nonzero()[0]],
                points,
                point_indices[is_candidate],
            )

            needs_update = (scores >= min_scores[active, None]).any(axis=1)
            rows = active[needs_update]
            merged_ids = np.hstack([top_ids[rows], ids[point_indices[needs_update]]])
            merged_scores = np.hstack([top_scores[rows], scores[needs_update]])
            order = np.lexsort((merged_ids, -merged_scores))[:, :k]
            top_ids[rows] = np.take_along_axis(merged_ids, order, axis=1)
            top_scores[rows] = np.take_along_axis(merged_scores, order, axis=1)
            min_scores[rows] = np.maximum(min_scores[rows], top_scores[rows, -1])

        is_result = np.isfinite(top_scores) & (top_scores >= min_scores[:, None])
        result_query_ids = query_ids[is_result.nonzero()[0]]
        return pa.table(
            {
                "query_id": result_query_ids,
                "vec_id": top_ids[is_result],
                "score": top_scores[is_result],
            }
        )


def _cosines(
    left: ProjectedVectors,
    left_rows: np.ndarray,
    right: ProjectedVectors,
    right_rows: np.ndarray,
):
    products = left.vectors[left_rows]
    products *= right.vectors[right_rows]
    return products.sum(axis=1) / (left.norms[left_rows] * right.norms[right_rows])
