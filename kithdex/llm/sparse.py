"""Sparse matrices with a row per text and a column per feature."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_FACTORIZATION_ITERATIONS = 200
_EPSILON = 1e-12


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with nonzero entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def only(self, row_mask: np.ndarray) -> SparseMatrix:
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return SparseMatrix(
            rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            (row_mask.sum(), self.shape[1]),
        )

    def unit_rows(self, column_weights: np.ndarray) -> SparseMatrix:
        """Apply ``column_weights``, then L2-normalise each nonzero row."""
        values = self.values * column_weights[self.columns]
        norms = np.sqrt(np.bincount(self.rows, values**2, self.shape[0]))
        return replace(self, values=values / np.maximum(norms, _EPSILON)[self.rows])

    def topics(self, max_topics: int) -> tuple[np.ndarray, np.ndarray]:
        """Extract up to ``max_topics`` topics by non-negative matrix factorisation (NMF).

        Expects non-negative, L2-normalised rows. Returns per-row topic weights and unit-norm topics.

        Each topic is initialised from the row that best represents the residual of earlier topics.
        Multiplicative updates then reduce the squared error (Lee and Seung, 2001).
        """
        initial_topics = []
        residuals = np.ones(self.shape[0])
        while len(initial_topics) < max_topics:
            support = residuals * self.times(self.transposed_times(residuals))
            if support.max(initial=0) < 1:
                break
            initial_topics.append(
                self.transposed_times(np.arange(len(support)) == support.argmax())
            )
            residuals = np.minimum(residuals, (1 - self.times(initial_topics[-1])) ** 4)
        topics = np.reshape(
            initial_topics, (len(initial_topics), self.shape[1])
        ) + 1 / (1 + self.shape[1])
        weights = np.ones((len(topics), self.shape[0]))
        for _ in range(_FACTORIZATION_ITERATIONS if initial_topics else 0):
            weights *= np.array([*map(self.times, topics)]) / (
                topics @ topics.T @ weights + _EPSILON
            )
            numerator = np.array([*map(self.transposed_times, weights)])
            topics *= numerator / (weights @ weights.T @ topics + _EPSILON)
        norms = np.linalg.norm(topics, axis=1, keepdims=True)
        return (weights * norms).T, topics / np.maximum(norms, _EPSILON)
