"""Inverted multi-index (Babenko and Lempitsky, 2012): one codebook per vector half, one cell per centroid pair."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import flatten_lists, list_lengths

KMEANS_ITERATIONS = 10

ROW_BATCH_SIZE = 2048


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled to near 1 by a power of two, which preserves cosine similarity."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < list_lengths(vectors)[:, None]] = flatten_lists(
        vectors
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two halves of unit vectors. Centroid pair ``(i, j)`` maps to cell ``i * size + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, seed: int = 0) -> "Codebooks":
        rng = np.random.default_rng(seed)
        return cls(
            *[
                _fit_kmeans(half, min(size, len(sample)), rng)
                for half in _normalise_and_split(sample)
            ]
        )

    @property
    def size(self) -> int:
        return len(self.first)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = _normalise_and_split(vectors)
        return _assign_to_centroids(
            first, self.first
        ) * self.size + _assign_to_centroids(second, self.second)

    def distances(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return each half's squared distances to its centroids. A cell's distance is the sum over its centroid pair."""
        halves = zip(_normalise_and_split(vector[None]), (self.first, self.second))
        return [((centroids - half) ** 2).sum(axis=1) for half, centroids in halves]

    def cells_by_distance(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, using a heap to traverse the grid of both halves' sorted centroids."""
        distances = self.distances(vector)
        rows, columns = (
            np.argsort(distance, kind="stable").tolist() for distance in distances
        )
        row_distances, column_distances = (
            np.sort(distance).tolist() for distance in distances
        )
        size = self.size
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * size + columns[j]
            if j + 1 < size:
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < size:
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


def _normalise_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2, axis=1
    )


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, 1 + len(points) // ROW_BATCH_SIZE)
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _assign_to_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=size)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
