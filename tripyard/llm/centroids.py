"""In-memory layer of an inverted file (IVF) index: balanced centroids and their search graph."""

import math
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 32
BEAM_WIDTH = 8

_SPLIT_PASSES = 8
_VALUES_PER_BATCH = 1 << 21


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, subject to its rounding error."""
    x_sq_norms, y_sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (x, y)
    )
    return (x_sq_norms[:, None] + y_sq_norms - 2 * x @ y.T).clip(min=0)


def row_slices(num_rows: int, num_cols: int) -> list[slice]:
    """Return row slices that split a matrix into batches of a few megabytes each."""
    batch_size = max(_VALUES_PER_BATCH // max(num_cols, 1), 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def compute_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Compute centroids of equal-sized clusters by bisecting k-means, splitting at a fixed rank."""
    if num_clusters == 1:
        return sample.mean(axis=0, keepdims=True)
    left_clusters = num_clusters // 2
    split_index = len(sample) * left_clusters // num_clusters
    centred = sample - sample.mean(axis=0)
    direction = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(_SPLIT_PASSES):
        order = np.argsort(centred @ direction, kind="stable")
        direction = centred[order[split_index:]].mean(axis=0)
    halves = (sample[order[:split_index]], left_clusters), (
        sample[order[split_index:]],
        num_clusters - left_clusters,
    )
    return np.concatenate([compute_balanced_centroids(*half) for half in halves])


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids, with ring edges to guarantee connectivity."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph from the given centroids."""
        num_centroids = len(centroids)
        neighbours = [
            np.argsort(squared_distances(centroids[batch], centroids))[
                :, : GRAPH_DEGREE + 1
            ].copy()
            for batch in row_slices(num_centroids, num_centroids)
        ]
        return cls(
            centroids,
            np.column_stack(
                [np.vstack(neighbours), np.roll(np.arange(num_centroids), 1)]
            ),
        )

    def assign(
        self, vectors: np.ndarray, max_replicas: int, ratio: float
    ) -> np.ndarray:
        """Return a mask assigning each vector to at most `max_replicas` nearest posting lists.

        A list qualifies if its centroid is within `ratio` times the nearest centroid's distance.
        """
        sq_distances = squared_distances(vectors, self.centroids)
        threshold = ratio**2 * sq_distances.min(axis=1)
        rows = np.arange(len(vectors))
        assigned = np.zeros(sq_distances.shape, bool)
        for _ in range(max_replicas):
            nearest = sq_distances.argmin(axis=1)
            assigned[rows, nearest] |= ~(sq_distances[rows, nearest] > threshold)
            sq_distances[rows, nearest] = np.inf
        return assigned

    def select(self, queries: np.ndarray, ratio: float) -> np.ndarray:
        """Return a mask of posting lists with centroids within `ratio` times the nearest distance.

        Runs a beam search for all queries at once. It expands every centroid within the ratio or
        among the `BEAM_WIDTH` nearest so far, and computes distances only for centroids it reaches.
        """
        num_centroids = len(self.centroids)
        distances = np.full((len(queries), num_centroids), np.inf)
        discovered, evaluated, expanded = (
            np.zeros(distances.shape, bool) for _ in range(3)
        )
        discovered[:, :: math.isqrt(num_centroids)] = True
        while len((frontier := np.nonzero(discovered & ~evaluated))[0]):
            for batch in row_slices(len(frontier[0]), queries.shape[1]):
                query = frontier[0][batch]
                node = frontier[1][batch]
                distances[query, node] = np.linalg.norm(
                    queries[query] - self.centroids[node], axis=1
                )
            evaluated |= discovered
            beam_radius = np.partition(distances, min(BEAM_WIDTH, num_centroids) - 1)[
                :, min(BEAM_WIDTH, num_centroids) - 1
            ]
            threshold = np.maximum(ratio * distances.min(axis=1), beam_radius)
            query, node = np.nonzero(
                evaluated & ~expanded & (distances <= threshold[:, None])
            )
            expanded[query, node] = True
            discovered[query[:, None], self.edges[node]] = True
        return distances <= ratio * distances.min(axis=1, keepdims=True)
