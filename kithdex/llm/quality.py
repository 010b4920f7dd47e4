"""Document quality scoring with a Bradley-Terry (1952) model trained on preference pairs.

A document's strength is linear in its text features, and one document is preferred over another
with probability ``sigmoid(strength difference)``. The features describe the structure of the text,
so the ranker is language-independent.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from kithdex.llm import batches, training
from kithdex.llm.corpus import doc_id, doc_key
from kithdex.plans.scratch import materialize

# Byte categories to count. All other bytes, mostly non-ASCII, share one extra category.
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t",
    "\n",
    *string.punctuation,
)
_KIND_OF_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_KINDS) if chr(byte) in chars),
            len(_BYTE_KINDS),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = (2, 4, 7, 11, 16, 31)
_REPEAT_NGRAM_SIZES = (1, 3, 8)
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PENALTY = 1.0
_CALIBRATION_PENALTY = 1e-3
# Strengths are clipped and binned for ranking, which bounds the size of their histogram.
_STRENGTH_STEP = 1e-3
_STRENGTH_LIMIT = 100.0


@dataclass(frozen=True)
class Ranker:
    """A linear model whose strength, ``features @ weights + bias``, is the log odds of quality."""

    weights: np.ndarray
    bias: float


def _count_kinds(
    text_idx: np.ndarray, kinds: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(text_idx * shape[1] + kinds, minlength=math.prod(shape)).reshape(
        shape
    )


def _count_repetitions(words: batches.EncodedWords) -> np.ndarray:
    """Count consecutive duplicate words and repeated n-grams of several sizes in each text."""
    text_idx = words.text_no
    n_texts = len(words.counts)
    hashes = batches.hash_values(words.vocabulary)[words.codes]
    ngrams = hashes + text_idx.astype(np.uint64)
    counts = [np.bincount(text_idx[1:][ngrams[1:] == ngrams[:-1]], minlength=n_texts)]
    for ngram_size in range(1, max(_REPEAT_NGRAM_SIZES) + 1):
        if ngram_size in _REPEAT_NGRAM_SIZES:
            valid_starts = np.flatnonzero(
                text_idx[: len(ngrams)] == text_idx[ngram_size - 1 :]
            )
            ordered = valid_starts[np.argsort(ngrams[valid_starts])]
            duplicates = ordered[1:][ngrams[ordered[1:]] == ngrams[ordered[:-1]]]
            counts.append(np.bincount(text_idx[duplicates], minlength=n_texts))
        ngrams = ngrams[:-1] * _NGRAM_HASH_MULTIPLIER + hashes[ngram_size:]
    return np.column_stack(counts)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute each text's byte category, word length and repetition rates, and log word count."""
    data, offsets = batches.flatten_bytes(texts)
    n_texts, n_bytes = len(texts), np.diff(offsets)
    byte_text_idx = np.repeat(np.arange(n_texts), n_bytes)
    byte_counts = _count_kinds(
        byte_text_idx, _KIND_OF_BYTE[data], (n_texts, len(_BYTE_KINDS) + 1)
    )
    words = batches.EncodedWords.of(texts)
    bins = np.digitize(
        np.diff(batches.flatten_bytes(words.vocabulary)[1]), _WORD_LENGTH_BINS
    )
    length_counts = _count_kinds(
        words.text_no, bins[words.codes], (n_texts, len(_WORD_LENGTH_BINS) + 1)
    )
    byte_rates = byte_counts / np.maximum(1, n_bytes)[:, None]
    word_rates = (
        np.c_[length_counts, _count_repetitions(words)]
        / np.maximum(1, words.counts)[:, None]
    )
    return np.c_[
        np.sqrt(byte_rates), np.sqrt(word_rates), word_rates, np.log1p(words.counts)
    ]


def preferences_from_labels(
    labels: DataFrame,
    label: str = "quality",
    *,
    max_labelled: int = 20_000,
    opponents: int = 5,
) -> DataFrame:
    """Build ``winner_id, loser_id`` pairs that prefer documents labelled 1 to those labelled 0.

    Each of at most ``max_labelled`` sampled documents is paired with ``opponents`` documents from
    the other class. Null ids and ids with null or conflicting labels are dropped.
    """
    consistent_labels = training.get_consistent_labels(labels, [label])
    sample = training.bounded_sample(consistent_labels, max_labelled, by=["doc_id"])
    is_good = col("good")
    row_idx = row_number().over(Window.partitionBy("good").orderBy("doc_id")) - 1
    indexed_docs = materialize(
        sample.select("doc_id", (col(label) == 1).alias("good")).withColumn(
            "seat", row_idx
        )
    )
    n_good, n_bad = indexed_docs.agg(count_if(is_good), count_if(~is_good)).first()
    n_other_class = when(is_good, max(1, n_bad)).otherwise(max(1, n_good))
    sampled_idx = [
        pmod(xxhash64("doc_id", lit(i)), n_other_class) for i in range(opponents)
    ]
    pair_keys = indexed_docs.select(
        col("doc_id").alias("other_id"),
        (~is_good).alias("good"),
        explode(array(*sampled_idx)).alias("seat"),
    )
    return pair_keys.join(indexed_docs, ["good", "seat"]).select(
        when(is_good, col("doc_id")).otherwise(col("other_id")).alias("winner_id"),
        when(is_good, col("other_id")).otherwise(col("doc_id")).alias("loser_id"),
    )


def _fit_strengths(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Minimise logistic loss on ``features[winners] - features[losers]`` without allocating it."""

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[winners] - strengths[losers]

    def compute_gradient(errors: np.ndarray) -> np.ndarray:
        winner_errors, loser_errors = (
            np.bincount(idx, errors, len(features)) for idx in (winners, losers)
        )
        return (winner_errors - loser_errors) @ features

    penalties = np.full(features.shape[1], _PENALTY)
    return training.fit_logistic(
        compute_margins, compute_gradient, np.ones(len(winners)), penalties
    )


def _calibrate(
    strengths: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map a strength to the log odds of being preferred.

    Pairwise differences leave the intercept undetermined, so it is fitted here. Targets are
    smoothed as in Platt (1999).
    """
    design = np.c_[strengths[np.r_[winners, losers]], np.ones(2 * len(winners))]
    smoothing = 1 / (len(strengths) + 2)
    targets = np.repeat([1 - smoothing, smoothing], len(winners))
    penalties = np.full(2, _CALIBRATION_PENALTY)
    return training.fit_logistic(design.dot, design.T.dot, targets, penalties)


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
) -> Ranker:
    """Fit a ranker on a uniform sample of at most ``max_pairs`` rows of ``winner_id, loser_id``.

    Pairs with a null or unknown id are dropped. If no pairs remain, every document scores 0.5.
    """
    id_cols = ["winner_id", "loser_id"]
    non_null_pairs = preferences.select(
        *(col(name).cast("long") for name in id_cols)
    ).dropna()
    pairs = materialize(training.bounded_sample(non_null_pairs, max_pairs, by=id_cols))
    training_ids = pairs.select(explode(array(*id_cols)).alias("doc_id")).distinct()
    doc_features = batches.map_texts(
        training.attach_texts(docs, training_ids),
        ["doc_id"],
        lambda texts: {
            "features": batches.matrix_to_list_array(_extract_features(texts))
        },
        "features ARRAY<DOUBLE>",
    )
    table = doc_features.toArrow().sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    pair_ids = np.array([column.to_numpy() for column in pairs.toArrow().columns])
    winners, losers = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    if not len(winners):
        return Ranker(np.zeros_like(_extract_features(pa.array([""]))[0]), 0.0)
    features = batches.list_array_to_matrix(table["features"])
    # Floor the standard deviation to avoid amplifying features with low variance in the sample.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    standardized = (features - mean) / std
    weights = _fit_strengths(standardized, winners, losers)
    slope, intercept = _calibrate(standardized @ weights, winners, losers)
    weights = slope * weights / std
    return Ranker(weights, intercept - mean @ weights)


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Score the full text of every row without a shuffle. Null text is treated as empty.

    Returns ``doc_id``, ``doc_key``, ``strength`` and ``score``, which ranges from 0 to 1.
    """

    def predict_strengths(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "strength": (_extract_features(texts) * ranker.weights).sum(axis=1)
            + ranker.bias
        }

    scored = batches.map_texts(
        docs, [doc_id(), doc_key()], predict_strengths, "strength DOUBLE"
    )
    return scored.withColumn("score", 1 / (1 + exp(-col("strength"))))


def keep_above_quantile(scored: DataFrame, quantile: float) -> DataFrame:
    """Add a ``kept`` column that is false for rows scoring below the given quantile.

    Strengths within 0.001 of each other may be treated as tied. Rows tied at the quantile are
    kept, so at most that fraction of rows is rejected.
    """
    if not 0 <= quantile < 1:
        raise ValueError("the quantile must be at least 0 and below 1")
    scored = materialize(scored)
    clipped = greatest(least("strength", lit(_STRENGTH_LIMIT)), lit(-_STRENGTH_LIMIT))
    strength_bin = floor(clipped / _STRENGTH_STEP)
    histogram = (
        scored.groupBy(strength_bin.alias("step")).count().toArrow().sort_by("step")
    )
    if not len(histogram):
        return scored.withColumn("kept", lit(True))
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    cutoff_idx = np.searchsorted(
        cumulative_counts, quantile * cumulative_counts[-1], side="right"
    )
    return scored.withColumn(
        "kept", strength_bin >= histogram["step"][cutoff_idx].as_py()
    )
