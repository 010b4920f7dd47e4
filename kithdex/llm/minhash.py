"""MinHash LSH banding and the sequential Bayesian test of Satuluri and Parthasarathy (2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from kithdex.llm import batches

_MAX_HASHES = 288
_HASHES_PER_TEST = 32
_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _min_matches(n_hashes: int, threshold: float, posterior_bound: float) -> int:
    """Return the fewest matches for which P(similarity >= threshold) exceeds ``posterior_bound``.

    Under a uniform prior, ``m`` matches give the posterior ``Beta(m + 1, n - m + 1)``, whose mass
    above the threshold equals ``P(Binomial(n + 1, threshold) <= m)``.
    """
    n = n_hashes + 1
    pmf = (
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m) for m in range(n)
    )
    return next(
        (m for m, cdf in enumerate(accumulate(pmf)) if cdf > posterior_bound), n_hashes
    )


@dataclass(frozen=True)
class MinHasher:
    """MinHash with bands and pruning bounds that make false negatives at the threshold rare."""

    threshold: Fraction
    shingle_words: int
    n_bands: int
    band_rows: int
    # One (hashes compared, minimum matches to remain a candidate) entry per pruning test.
    tests: tuple[tuple[int, int], ...]

    @classmethod
    def tuned(
        cls, threshold: float, shingle_words: int, miss_probability: float
    ) -> MinHasher:
        """Build a hasher that splits ``miss_probability`` evenly between banding and pruning."""
        if not (
            0.1 <= threshold < 1 and 0 < miss_probability < 1 and shingle_words >= 1
        ):
            raise ValueError(
                "need 0.1 <= threshold < 1, 0 < miss_probability < 1 and shingles"
            )

        def count_required_bands(band_rows: int) -> int:
            return math.ceil(
                math.log(miss_probability / 2) / math.log1p(-(threshold**band_rows))
            )

        band_rows = max(
            (r for r in range(1, 33) if r * count_required_bands(r) <= _MAX_HASHES),
            default=1,
        )
        n_hashes = band_rows * count_required_bands(band_rows)
        batch_ends = [*range(_HASHES_PER_TEST, n_hashes, _HASHES_PER_TEST), n_hashes]
        # A similar pair fails a test with probability at most posterior_bound / (1 - threshold).
        posterior_bound = miss_probability / 2 / len(batch_ends) * (1 - threshold)
        tests = tuple(
            (end, _min_matches(end, threshold, posterior_bound)) for end in batch_ends
        )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        return cls(
            exact_threshold,
            shingle_words,
            count_required_bands(band_rows),
            band_rows,
            tests,
        )

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, plus each set's offsets."""
        words = batches.EncodedWords.of(pc.ascii_lower(texts))
        # Zero-pad each text so shingles never span two texts and a short text gets a full shingle.
        padding = self.shingle_words - 1
        padded = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        hashes = batches.hash_values(words.vocabulary)[words.codes]
        padded[np.arange(len(hashes)) + padding * words.text_no] = hashes
        counts = np.maximum(words.counts - padding, words.counts > 0)
        starts = batches.concat_ranges(
            batches.lengths_to_offsets(words.counts + padding)[:-1], counts
        )
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.shingle_words):
            shingles = (shingles ^ (shingles >> 32)) * _WORD_MULTIPLIER + padded[
                starts + step
            ]
        offsets = batches.lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], batches.lengths_to_offsets(is_new[:-1])[offsets]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute each text's shingles, shingle count, set digest, band keys and signature.

        The signature keeps one byte of each MinHash value. Byte collisions can only make a pair
        pass a pruning test, never fail one.
        """
        shingles, offsets = self._shingle_sets(texts)
        sizes = np.diff(offsets)
        n_hashes = self.n_bands * self.band_rows
        multipliers, band_multipliers = (
            np.random.default_rng(0).integers(1 << 63, size=(2, n_hashes)) | 1
        )
        shingles_u32 = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        minhashes = np.zeros((len(texts), n_hashes), np.uint32)
        minhashes[sizes > 0] = np.column_stack(
            [
                np.minimum.reduceat(shingles_u32 * multiplier, starts)
                for multiplier in multipliers.astype(np.uint32)
            ]
        )
        bands = (
            (minhashes * band_multipliers)
            .reshape(len(texts), self.n_bands, self.band_rows)
            .sum(axis=2)
        )
        digests = [
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        signatures = (minhashes >> 4).astype(np.uint8).ravel()
        return {
            "shingles": batches.binary_array(shingles, offsets),
            "n_shingles": sizes,
            "set_id": pa.array(digests, pa.binary()),
            "bands": batches.matrix_to_list_array(bands),
            "signature": batches.binary_array(
                signatures, np.arange(len(texts) + 1) * n_hashes
            ),
        }

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass every pruning test against row ``probe``."""
        matches = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in self.tests:
            if not len(candidates):
                break
            matches += (
                signatures[candidates, start:end] == signatures[probe, start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return candidates

    def reaches_threshold(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        union_size = total_size - intersection_size
        return (
            self.threshold.denominator * intersection_size
            >= self.threshold.numerator * union_size
        )
