"""In-memory part of the vector index: balanced centroids and a neighbour graph to search them."""

from dataclasses import dataclass

import numpy as np

_BLOCK_CELLS = 1 << 21
_SPLIT_PASSES = 4
_REFINING_PASSES = 4
_DEGREE = 24
_BEAM_WIDTH = 16
_MIN_LISTS = 4


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit ``k`` centroids with roughly equal cluster sizes. Requires at least ``k`` points.

    Clusters are recursively bisected at the median along the axis between two means, which
    balances them exactly. A few k-means iterations then refine the centroids.
    """
    centroids = np.array(_bisect_cluster(points, k, np.random.default_rng(0)))
    for _ in range(_REFINING_PASSES):
        assignments = nearest_centroids(points, centroids, 1)[0][:, 0]
        sums = np.column_stack(
            [np.bincount(assignments, column, k) for column in points.T]
        )
        sizes = np.bincount(assignments, minlength=k)[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids.astype(np.float32)


def _bisect_cluster(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if k == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (k // 2) // k
    axis = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_SPLIT_PASSES):
        low, high = np.split(
            points[np.argsort(points @ axis, kind="stable")], [split_index]
        )
        axis = high.mean(axis=0) - low.mean(axis=0)
    return _bisect_cluster(low, k // 2, rng) + _bisect_cluster(high, k - k // 2, rng)


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroid indices and squared distances, nearest first."""
    centroids = centroids.astype(np.float32)
    k = min(k, len(centroids))
    sq_norms = np.square(centroids).sum(axis=1)
    indices, distances = [], []
    for block in np.array_split(
        points, len(points) * len(centroids) // _BLOCK_CELLS + 1
    ):
        sq_distances = (
            np.square(block).sum(axis=1)[:, None] - 2 * block @ centroids.T + sq_norms
        )
        nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        sq_distances = np.maximum(np.take_along_axis(sq_distances, nearest, axis=1), 0)
        order = np.argsort(sq_distances, axis=1, kind="stable")
        indices.append(np.take_along_axis(nearest, order, axis=1))
        distances.append(np.take_along_axis(sq_distances, order, axis=1))
    return np.vstack(indices), np.vstack(distances)


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, replicas: int, slack: float
) -> np.ndarray:
    """Assign each point to its nearest posting list and to nearby ones. Unused entries are -1.

    A point is replicated to lists whose squared distance is within ``slack`` times the nearest.
    A list is skipped if it is less than half as far from an already selected list as from the
    point, since a search that probes one of the two is likely to probe both.
    """
    nearest, distances = nearest_centroids(points, centroids, 2 * replicas)
    selected = distances <= slack * distances[:, :1]
    for rank in range(1, nearest.shape[1]):
        for prev_rank in range(rank):
            deltas = centroids[nearest[:, rank]] - centroids[nearest[:, prev_rank]]
            redundant = 4 * np.square(deltas).sum(axis=1) < distances[:, rank]
            selected[:, rank] &= ~(selected[:, prev_rank] & redundant)
    return np.where(selected & (selected.cumsum(axis=1) <= replicas), nearest, -1)


@dataclass(frozen=True)
class CentroidGraph:
    """Graph over ``centroids`` with adjacency lists (``links``) and cluster sizes (``residents``).

    Each vector counts only towards the size of its nearest centroid's cluster.
    """

    centroids: np.ndarray
    links: np.ndarray
    residents: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, cluster_sizes: np.ndarray) -> "CentroidGraph":
        """Build a k-NN graph, adding long-range edges to keep distant clusters connected."""
        n_centroids = len(centroids)
        strides = 4 ** np.arange((n_centroids.bit_length() + 1) // 2)
        long_range_edges = (np.arange(n_centroids)[:, None] + strides) % n_centroids
        knn_edges = nearest_centroids(centroids, centroids, _DEGREE + 1)[0]
        return cls(centroids, np.hstack([knn_edges, long_range_edges]), cluster_sizes)

    def search(self, query: np.ndarray, ratio: float, min_vectors: int) -> np.ndarray:
        """Return the posting lists to probe for ``query``, using beam search.

        The nearest few are always included, plus as many as needed to cover ``min_vectors``. The
        rest are pruned unless their squared distance is within ``ratio`` times that of the last
        required list.
        """
        n_centroids = len(self.centroids)
        distances = np.full(n_centroids, np.inf)
        expanded = np.zeros(n_centroids, bool)
        candidates = np.arange(0, n_centroids, int(n_centroids**0.5))
        while True:
            distances[candidates] = np.square(self.centroids[candidates] - query).sum(
                axis=1
            )
            seen = np.flatnonzero(distances < np.inf)
            seen = seen[np.argsort(distances[seen], kind="stable")]
            last = max(
                np.searchsorted(self.residents[seen].cumsum(), min_vectors),
                _MIN_LISTS - 1,
            )
            threshold = (
                ratio * max(distances[seen[last]], 1e-12)
                if last < len(seen)
                else np.inf
            )
            n_probes = np.searchsorted(distances[seen], threshold, side="right")
            frontier = seen[: n_probes + _BEAM_WIDTH]
            frontier = frontier[~expanded[frontier]]
            if not len(frontier):
                return seen[:n_probes]
            expanded[frontier] = True
            is_neighbour = np.zeros(n_centroids, bool)
            is_neighbour[self.links[frontier]] = True
            candidates = np.flatnonzero(is_neighbour & (distances == np.inf))
