"""The centroid graph of a vector index, which every task holds in memory."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPLIT_ITERATIONS = 8
_DEGREE = 24
# Skip edges at these offsets in bisection order keep the graph connected and its paths short.
_JUMPS = (1, 8, 64, 512)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-30)


def _balanced_means(points: np.ndarray, n_clusters: int) -> Iterator[np.ndarray]:
    """Yield cluster means from bisecting k-means, splitting so that cluster sizes are balanced."""
    if n_clusters == 1:
        yield points.mean(axis=0)
        return
    n_left = n_clusters // 2
    split = len(points) * n_left // n_clusters
    direction = points[np.argmin(points @ points[0])] - points[0]
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _balanced_means(left, n_left)
    yield from _balanced_means(right, n_clusters - n_left)


@dataclass(frozen=True)
class CentroidGraph:
    """Unit-length ``centroids`` with ``edges`` to their neighbours, searched by cosine distance."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int) -> CentroidGraph:
        """Build the graph from balanced clusters of unit vectors, deduplicating the centroids."""
        means = unit_rows(np.array(list(_balanced_means(sample, n_clusters))))
        centroids = means[
            np.sort(np.unique(means.round(5), axis=0, return_index=True)[1])
        ]
        edges = []
        for i, centroid in enumerate(centroids):
            similarities = centroids @ centroid
            similarities[(i + np.array(_JUMPS)) % len(centroids)] = np.inf
            edges.append(np.argsort(-similarities)[:_DEGREE].copy())
        return cls(centroids, np.array(edges))

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``beam_width`` approximate nearest centroids and distances per unit vector.

        Runs a best-first beam search, vectorised across all inputs. Results are nearest first.
        """
        shape = (len(vectors), min(beam_width, len(self.centroids)))
        beam = np.zeros(shape, int)
        distances = np.full(shape, np.inf)
        expanded = np.ones(shape, bool)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        entry_points = np.unique(
            np.linspace(0, len(self.centroids) - 1, _DEGREE).astype(int)
        )
        active = np.arange(len(vectors))
        candidates = np.tile(entry_points, (len(vectors), 1))
        while len(active):
            new_distances = 1 - np.einsum(
                "vd,vcd->vc", vectors[active], self.centroids[candidates]
            )
            new_distances[visited[active[:, None], candidates]] = np.inf
            visited[active[:, None], candidates] = True
            best = np.argsort(np.c_[distances[active], new_distances], kind="stable")[
                :, : shape[1]
            ]
            for state, new in (
                (beam, candidates),
                (distances, new_distances),
                (expanded, np.isinf(new_distances)),
            ):
                state[active] = np.take_along_axis(
                    np.c_[state[active], new], best, axis=1
                )
            active = active[~expanded[active].all(axis=1)]
            nearest_unexpanded = expanded[active].argmin(axis=1)
            expanded[active, nearest_unexpanded] = True
            candidates = self.edges[beam[active, nearest_unexpanded]]
        return beam, distances
