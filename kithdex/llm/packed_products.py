"""Exact inner products of integer vectors, several per multiplication (Kronecker substitution).

A bias makes the candidates' components non-negative, and the same component of several candidates
is then packed into separate bit fields of one 64-bit word. Multiplying each word by the anchor's
component and summing leaves every candidate's biased score in its own field. Carries between
fields cancel when the bias is subtracted, because each field is wide enough for any final score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_WORD_BITS = 64
_SCORE_BATCH_SIZE = 1 << 18
# Safety margin for floating-point rounding in vector norms.
_NORM_MARGIN = 1 + 1e-9


def _max_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors, axis=1).max(initial=0))


@dataclass(frozen=True)
class PackedVectors:
    """``n_vectors`` candidates packed into ``words``, for scores of magnitude up to ``reach``."""

    words: np.ndarray
    n_vectors: int
    bias: int
    reach: int
    field_bits: int

    @classmethod
    def of(cls, candidates: np.ndarray, anchors: np.ndarray) -> PackedVectors:
        """Pack as tightly as the Cauchy-Schwarz bound on the scores of ``anchors`` allows."""
        bound = math.ceil(_max_norm(candidates) * _max_norm(anchors) * _NORM_MARGIN)
        bias = -int(candidates.min(initial=0))
        field_bits = max(
            1, 2 * bound, int(candidates.max(initial=0)) + bias
        ).bit_length()
        if field_bits > _WORD_BITS:
            raise OverflowError(
                "scores of these vectors may exceed 64 bits; use a smaller scale"
            )
        n_words = max(1, -(-len(candidates) // (_WORD_BITS // field_bits)))
        words = np.zeros((n_words, candidates.shape[1]), np.uint64)
        for field, start in enumerate(range(0, len(candidates), n_words)):
            biased = candidates[start : start + n_words].astype(np.uint64) + np.uint64(
                bias
            )
            words[: len(biased)] |= biased << np.uint64(field * field_bits)
        return cls(words, len(candidates), bias, bound, field_bits)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products, with one row per anchor and one column per candidate."""
        shifts = (
            np.arange(_WORD_BITS // self.field_bits, dtype=np.uint64) * self.field_bits
        )
        packed_ones = (np.uint64(1) << shifts).sum()
        factors = anchors.astype(np.uint64)
        bound = np.uint64(self.reach)
        sums = np.einsum("ac,wc->aw", factors, self.words)
        sums += ((bound - np.uint64(self.bias) * factors.sum(axis=1)) * packed_ones)[
            :, None
        ]
        fields = sums[:, None, :] >> shifts[:, None] & np.uint64(
            (1 << self.field_bits) - 1
        )
        return (fields.reshape(len(anchors), -1)[:, : self.n_vectors] - bound).view(
            np.int64
        )


def score_rows(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each anchor's inner products with all candidates, in anchor order."""
    packed = PackedVectors.of(candidates, anchors)
    batch_size = max(1, _SCORE_BATCH_SIZE // max(1, len(candidates)))
    for start in range(0, len(anchors), batch_size):
        yield from packed.scores(anchors[start : start + batch_size])
