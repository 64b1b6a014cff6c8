"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search.

The inner product is not a metric, so each vector is augmented with one coordinate that gives all
vectors in a tree the same norm. A larger inner product then corresponds to a smaller distance
(Bachrach et al., 2014).
"""

from dataclasses import dataclass
from io import BytesIO

import numpy as np

# Bounds are relaxed by this tolerance so that rounding error never prunes or skips a true neighbour.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. The root is node 1, and node n has children 2n and 2n + 1.

    ``ids`` and ``vectors`` are stored in leaf order, and ``extent[n]`` is node n's index range.
    Its vectors are split between its children by distance to ``vantage[n]``. ``shell`` holds the
    minimum and maximum of those distances for each child.
    """

    ids: np.ndarray
    vectors: np.ndarray
    extent: np.ndarray
    vantage: np.ndarray
    shell: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        """Build a tree by splitting at the median rank, so it is balanced even if all vectors are equal."""
        num_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        scaled = vectors / np.abs(vectors).max()
        sq_norms = (scaled**2).sum(axis=1)
        augmented = (
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
            / sq_norms.max() ** 0.5
        )
        order = np.argsort(ids)
        extent = np.zeros((2 * num_leaves, 2), np.int64)
        shell = np.zeros((2 * num_leaves, 2))
        vantage = np.zeros((num_leaves, augmented.shape[1]))
        extent[1] = 0, len(ids)
        for node in range(1, num_leaves):
            start, end = extent[node]
            points = augmented[order[start:end]]
            # Use the point farthest from the centroid to get the widest spread of distances.
            vantage[node] = points[np.argmin(points @ points.mean(axis=0))]
            distances = _cosine_to_euclidean(points @ vantage[node])
            nearest_first = np.argsort(distances, kind="stable")
            order[start:end], distances = (
                order[start:end][nearest_first],
                distances[nearest_first],
            )
            half = (end - start) // 2
            children = slice(2 * node, 2 * node + 2)
            extent[children] = (start, start + half), (start + half, end)
            shell[children] = distances[[0, half - 1]], distances[[half, -1]]
        return cls(ids[order], vectors[order], extent, vantage, shell)

    def to_bytes(self) -> bytes:
        """Serialize the tree in ``.npz`` format, storing vectors as float32 if that is lossless."""
        with np.errstate(over="ignore"):
            vectors_f32 = self.vectors.astype(np.float32)
        vectors = (
            vectors_f32 if np.array_equal(vectors_f32, self.vectors) else self.vectors
        )
        buffer = BytesIO()
        np.savez(buffer, **vars(self) | {"vectors": vectors})
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "VantageTree":
        """Deserialize a tree written by ``to_bytes``."""
        arrays = dict(np.load(BytesIO(data)))
        return cls(**arrays | {"vectors": arrays["vectors"].astype(np.float64)})

    def search(self, top_k: "Best", pruning_factor: float) -> "Best":
        """Update each query's ``top_k`` results from this tree, excluding the query's own id.

        By the triangle inequality, the gap between a query's distance to the vantage point and a
        child's shell is a lower bound on its distance to any vector in that child. The child is
        pruned if ``pruning_factor`` times this bound exceeds the distance to the query's current
        k-th neighbour, which may come from another tree.
        """
        queries = top_k.queries
        num_leaves = len(self.vantage)
        query_norms = _l2_norms(queries)
        max_norm = _l2_norms(self.vectors).max()
        unit_queries = queries / query_norms[:, None]

        def scan_leaf(leaf: int, rows: np.ndarray) -> None:
            leaf_slice = slice(*self.extent[leaf])
            top_k.offer(
                rows,
                self.ids[leaf_slice],
                self.vectors[leaf_slice],
                _TOLERANCE * max_norm * query_norms[rows],
            )

        # Queries with no search radius yet first scan the leaf they fall into, to get a tight one.
        seed_nodes = np.ones(len(queries), np.int64)
        while seed_nodes[0] < num_leaves:
            distances = _cosine_to_euclidean(
                (unit_queries * self.vantage[seed_nodes, :-1]).sum(axis=1)
            )
            seed_nodes = 2 * seed_nodes + (distances > self.shell[2 * seed_nodes, 1])
        seed_nodes[top_k.scores[:, -1] > -np.inf] = 0
        for leaf in np.unique(seed_nodes[seed_nodes > 0]):
            scan_leaf(leaf, np.flatnonzero(seed_nodes == leaf))

        stack = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, rows, lower_bounds = stack.pop()
            radii = _cosine_to_euclidean(
                top_k.scores[rows, -1] / query_norms[rows] / max_norm
            )
            within_radius = pruning_factor * (lower_bounds - _TOLERANCE) <= radii
            rows, lower_bounds = rows[within_radius], lower_bounds[within_radius]
            if node >= num_leaves:
                scan_leaf(node, rows[seed_nodes[rows] != node])
            elif len(rows):
                distances = _cosine_to_euclidean(
                    unit_queries[rows] @ self.vantage[node, :-1]
                )
                for child in (2 * node + 1, 2 * node):
                    low, high = self.shell[child]
                    child_bounds = np.max(
                        [lower_bounds, low - distances, distances - high], axis=0
                    )
                    stack.append((child, rows, child_bounds))
        return top_k


class Best:
    """Running top-k ``ids`` and ``scores``, one row per query. Unfilled slots score -inf."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self._k = k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.compared = 0

    def offer(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        tolerance: np.ndarray,
    ) -> None:
        """Merge candidates into the top k of the queries in ``rows``, breaking ties by smaller id.

        Rounding in a matrix product depends on position, so it is only used to shortlist
        candidates. Their scores are recomputed in a fixed summation order so that identical
        vectors tie exactly.
        """
        approx_scores = self.queries[rows] @ vectors.T
        self.compared += approx_scores.size
        approx_scores[self.query_ids[rows, None] == ids] = -np.inf
        can_improve = approx_scores.max(axis=1) > self.scores[rows, -1] - tolerance
        rows = rows[can_improve]
        approx_scores = approx_scores[can_improve]
        tolerance = tolerance[can_improve]
        kth_scores = np.partition(
            np.hstack([self.scores[rows], approx_scores]), -self._k
        )[:, -self._k]
        row_idx, col_idx = np.nonzero(approx_scores > (kth_scores - tolerance)[:, None])
        exact_scores = np.cumsum(
            self.queries[rows[row_idx]] * vectors[col_idx], axis=1
        )[:, -1]

        slots = self._k + np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        pad_width = ((0, 0), (0, slots.max(initial=self._k) + 1 - self._k))
        merged_scores = np.pad(self.scores[rows], pad_width, constant_values=-np.inf)
        merged_ids = np.pad(self.ids[rows], pad_width)
        merged_scores[row_idx, slots], merged_ids[row_idx, slots] = (
            exact_scores,
            ids[col_idx],
        )
        ranking = np.lexsort((merged_ids, -merged_scores))[:, : self._k]
        self.scores[rows] = np.take_along_axis(merged_scores, ranking, 1)
        self.ids[rows] = np.take_along_axis(merged_ids, ranking, 1)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
