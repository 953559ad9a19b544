"""NumPy operations on the bounded batches of vectors that a Spark task processes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Maximum number of entries in an intermediate matrix.
_MAX_MATRIX_ENTRIES = 1 << 21

# A matrix product with this many rows and columns fits in the CPU cache.
_CACHE_BLOCK_ROWS = 384

# Conservative error bound for an approximate distance, relative to the sum of both squared norms.
_ROUNDING_TOLERANCE = 1e-12

# K-means stops once an iteration reduces the total squared distance by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.01


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a float64 matrix, one row per vector."""
    if not len(vectors):
        return np.empty((0, 1))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column of vectors. Inverse of :func:`vectors_to_matrix`."""
    return to_list_array(matrix.ravel(), np.full(*matrix.shape))


def iter_row_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that keep a matrix with ``num_cols`` columns within the size limit."""
    step = max(1, _MAX_MATRIX_ENTRIES // num_cols)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors).sum(axis=1)


def approximate_squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances from one matrix product, with an error bound for each."""
    sq_norm_sums = np.einsum("ij,ij->i", left, left)[:, None] + squared_norms(right)
    return sq_norm_sums + left @ (-2 * right.T), _ROUNDING_TOLERANCE * sq_norm_sums


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    mean = centroids.mean(axis=0)
    offsets = centroids - mean
    bias = squared_norms(offsets) / 2 + offsets @ mean
    batches = iter_row_slices(len(vectors), len(centroids))
    return np.concatenate(
        [(bias - vectors[batch] @ offsets.T).argmin(axis=1) for batch in batches]
    )


def paired_squared_distances(
    vectors: np.ndarray, targets: np.ndarray, target_idx: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each ``vectors[i]`` to ``targets[target_idx[i]]``."""
    batches = iter_row_slices(*vectors.shape)
    return np.concatenate(
        [
            squared_norms(vectors[batch] - targets[target_idx[batch]])
            for batch in batches
        ]
    )


def find_nearest_centroids_exact(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Like :func:`find_nearest_centroids`, but recompute near-ties directly so all tasks agree."""
    distances, error = approximate_squared_distances(vectors, centroids)
    is_candidate = distances - error <= (distances + error).min(axis=1, keepdims=True)
    nearest = is_candidate.argmax(axis=1)
    ambiguous = np.flatnonzero(is_candidate.sum(axis=1) > 1)
    for rows in (
        ambiguous[batch] for batch in iter_row_slices(len(ambiguous), centroids.size)
    ):
        nearest[rows] = (
            np.square(vectors[rows, None] - centroids).sum(axis=2).argmin(axis=1)
        )
    return nearest


def fit_k_means(
    vectors: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Fit up to ``k`` centroids to weighted vectors with k-means++ seeding and Lloyd iterations."""
    rng = np.random.default_rng(seed)
    centroids = vectors[[rng.choice(len(vectors), p=weights / weights.sum())]]
    costs = weights * squared_norms(vectors - centroids)
    while len(centroids) < k and costs.any():
        probabilities = costs / costs.sum()
        num_samples = min(
            k // 8 or 1, k - len(centroids), np.count_nonzero(probabilities)
        )
        samples = np.unique(
            vectors[rng.choice(len(vectors), num_samples, False, probabilities)], axis=0
        )
        distances = paired_squared_distances(
            vectors, samples, find_nearest_centroids(vectors, samples)
        )
        centroids, costs = np.concatenate([centroids, samples]), np.minimum(
            costs, weights * distances
        )

    total_cost = costs.sum()
    while True:
        labels = find_nearest_centroids(vectors, centroids)
        members = {
            label: np.flatnonzero(labels == label) for label in np.unique(labels)
        }
        cluster_weights = np.array([weights[idx].sum() for idx in members.values()])
        residual_sums = np.array(
            [weights[idx] @ (vectors[idx] - centroids[c]) for c, idx in members.items()]
        )
        centroids = centroids[list(members)] + residual_sums / cluster_weights[:, None]
        improvement = (squared_norms(residual_sums) / cluster_weights).sum()
        if improvement <= _CONVERGENCE_TOLERANCE * total_cost or not total_cost:
            return centroids
        total_cost = max(total_cost - improvement, 0)


def compute_distance_bounds(
    queries: np.ndarray, centroids: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return squared query-centroid distances, with lower and upper bounds for cluster members."""
    distances, error = approximate_squared_distances(queries, centroids)
    lower = np.maximum(np.sqrt(np.maximum(distances - error, 0)) - radii, 0)
    upper = np.sqrt(distances + error) + radii
    return distances, np.square(lower), np.square(upper) * (1 + _ROUNDING_TOLERANCE)


def mask_first_n_per_group(labels: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting the first ``n`` entries of each group in sorted ``labels``."""
    return np.append(np.ones(min(n, len(labels)), bool), labels[n:] != labels[:-n])


def _min_distance_lower_bounds(
    queries: np.ndarray, query_sq_norms: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return a tight lower bound on each query's squared distance to its nearest vector."""
    products = (-2 * vectors) @ queries.T
    products += (1 - 2 * _ROUNDING_TOLERANCE) * squared_norms(vectors)[:, None]
    return products.min(axis=0) + (1 - 2 * _ROUNDING_TOLERANCE) * query_sq_norms


def mask_candidate_queries(
    queries: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the queries that may have a vector within their squared distance threshold.

    Products are computed in float32 with a margin for the worst-case rounding error, so there are
    no false negatives and few false positives.
    """
    mean = vectors.mean(axis=0)
    float32_info = np.finfo(np.float32)
    queries, vectors = queries - mean, vectors - mean
    scale = max(np.abs(queries).max(initial=0), np.abs(vectors).max()) or 1
    queries = queries / scale
    vectors = vectors / scale
    num_roundings = 2 * (vectors.shape[1] + 4)
    shrink_factor = 1 - num_roundings * float(float32_info.eps)
    left = np.column_stack(
        [-2 * vectors, shrink_factor * squared_norms(vectors)]
    ).astype(np.float32)
    right = np.column_stack([queries, np.ones(len(queries))]).astype(np.float32)
    min_products = np.full(len(queries), np.inf)
    for query_start in range(0, len(queries), _CACHE_BLOCK_ROWS):
        batch = slice(query_start, query_start + _CACHE_BLOCK_ROWS)
        for vector_start in range(0, len(vectors), _CACHE_BLOCK_ROWS):
            products = (
                left[vector_start : vector_start + _CACHE_BLOCK_ROWS] @ right[batch].T
            )
            min_products[batch] = np.minimum(min_products[batch], products.min(axis=0))
    lower_bounds = (
        min_products
        + shrink_factor * squared_norms(queries)
        - 4 * num_roundings * float(float32_info.tiny)
    )
    return lower_bounds * scale * scale <= thresholds


class VectorShard:
    """The vectors of one task, partitioned into ``cells`` given as arrays of row indices."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, cells: Sequence[np.ndarray]
    ):
        self.ids = ids
        self.vectors = vectors
        self.cells = cells
        self.pairs_compared = 0

    def floors(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest cell and a lower bound on its squared distance to each cell.

        The query and a cell's members are projected onto the line from the query's nearest centroid
        to that cell's centroid. The gap between the projections is a lower bound on the distance.
        """
        centroids = np.array(
            [self.vectors[members].mean(axis=0) for members in self.cells]
        )
        nearest_cells = find_nearest_centroids(queries, centroids)
        query_dots = queries @ centroids.T
        query_norms = np.sqrt(squared_norms(queries))
        centroid_norms = np.sqrt(squared_norms(centroids))
        centroid_distances = (
            np.sqrt(sum(approximate_squared_distances(centroids, centroids)))
            + np.finfo(float).tiny
        )
        nearest_dots = query_dots[np.arange(len(queries)), nearest_cells]
        lower_bounds = np.empty_like(query_dots)
        for cell, members in enumerate(self.cells):
            member_dots = self.vectors[members] @ centroids.T
            min_projections = (member_dots[:, [cell]] - member_dots).min(axis=0)
            max_norm = np.sqrt(squared_norms(self.vectors[members]).max())
            error = (
                _ROUNDING_TOLERANCE
                * (query_norms + max_norm)
                * (centroid_norms[nearest_cells] + centroid_norms[cell])
            )
            gap = (
                min_projections[nearest_cells]
                - (query_dots[:, cell] - nearest_dots)
                - error
            )
            lower_bounds[:, cell] = np.square(
                np.maximum(gap, 0) / centroid_distances[cell, nearest_cells]
            )
        return nearest_cells, lower_bounds

    def search(
        self,
        queries: np.ndarray,
        nearest_cells: np.ndarray,
        lower_bounds: np.ndarray,
        k: int,
        thresholds: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and squared distance of each query's ``k`` nearest vectors.

        Each query scans its nearest cell first, then prunes cells whose lower bound exceeds its
        current k-th best distance or its given threshold. Candidate distances are recomputed
        directly, so a pair has the same distance in every task and ties are exact.
        """
        top_k = np.full((len(queries), k), np.finfo(float).max)
        top_k, query_sq_norms = np.minimum(
            top_k, np.reshape(thresholds, (-1, 1))
        ), squared_norms(queries)
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for scan_nearest in (True, False):
            for cell, members in enumerate(self.cells):
                within_bound = lower_bounds[:, cell] <= top_k[:, -1]
                query_idx = np.flatnonzero(
                    ((nearest_cells == cell) == scan_nearest) & within_bound
                )
                for rows in (
                    query_idx[batch]
                    for batch in iter_row_slices(len(query_idx), len(members))
                ):
                    cell_vectors = self.vectors[members]
                    self.pairs_compared += len(rows) * len(members)
                    min_distances = _min_distance_lower_bounds(
                        queries[rows], query_sq_norms[rows], cell_vectors
                    )
                    if not len(rows := rows[min_distances <= top_k[rows, -1]]):
                        continue
                    distances, error = approximate_squared_distances(
                        queries[rows], cell_vectors
                    )
                    top_k[rows] = np.sort(np.hstack([top_k[rows], distances + error]))[
                        :, :k
                    ]
                    distances -= error
                    row, column = np.nonzero(distances <= top_k[rows, -1:])
                    candidates.append(
                        (rows[row], members[column], distances[row, column])
                    )

        rows, columns, min_distances = map(np.concatenate, zip(*candidates))
        rows, columns = (
            idx[min_distances <= top_k[rows, -1]] for idx in (rows, columns)
        )
        batches = iter_row_slices(len(rows), queries.shape[1])
        batch_distances = [
            paired_squared_distances(queries[rows[batch]], self.vectors, columns[batch])
            for batch in batches
        ]
        exact_distances = np.concatenate([np.empty(0), *batch_distances])
        order = np.lexsort((self.ids[columns], exact_distances, rows))
        top_k_idx = order[mask_first_n_per_group(rows[order], k)]
        return rows[top_k_idx], self.ids[columns[top_k_idx]], exact_distances[top_k_idx]
