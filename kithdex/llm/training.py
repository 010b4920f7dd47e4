"""Bounded training samples and logistic regression fitting for the classifiers."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    forall,
    lit,
    pmod,
    xxhash64,
)

from kithdex.llm.corpus import doc_id, text_or_empty

LinearMap = Callable[[np.ndarray], np.ndarray]

_HASH_RANGE = 1 << 40
_LBFGS_HISTORY_SIZE = 10
_LEAST_GAIN = 1e-5
_MIN_STEP_SIZE = 1e-12


def bounded_sample(df: DataFrame, max_rows: int, by: Sequence[str]) -> DataFrame:
    """Return a deterministic uniform sample: the ``max_rows`` rows with the lowest hash of ``by``.

    Rows are prefiltered on the hash, so that no task receives much more than the sample size.
    """
    sample_hash = pmod(xxhash64(*by), lit(_HASH_RANGE))
    fraction = min(1.0, (1.1 * max_rows + 100) / max(1, df.count()))
    return (
        df.filter(sample_hash < fraction * _HASH_RANGE)
        .orderBy(sample_hash, *by)
        .limit(max_rows)
    )


def get_consistent_labels(labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row of 0/1 labels per ``doc_id``, dropping ids with missing or conflicting ones."""
    means = [avg(col(name).cast("int")).alias(name) for name in names]
    label_means_df = labels.filter("doc_id IS NOT NULL").groupBy(doc_id()).agg(*means)
    return label_means_df.filter(forall(array(*names), lambda mean: mean.isin(0, 1)))


def attach_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded ``sample`` of distinct ids.

    If an id has several texts, the one that sorts first is kept.
    """
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        docs.select(doc_id(), text_or_empty().alias("text"))
        .join(broadcast(sample), "doc_id")
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    forward: LinearMap, backward: LinearMap, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights with L-BFGS, minimising logistic loss plus ``penalties * weights ** 2 / 2``.

    ``forward`` maps weights to one margin per target and ``backward`` is its transpose, so the
    design matrix can be sparse or implicit.
    """

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = forward(weights)
        loss = (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalties @ weights**2 / 2
        )
        return loss, backward(sigmoid(margins) - targets) + penalties * weights

    weights = np.zeros(len(penalties))
    loss, gradient = evaluate(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = _quasi_newton_step(gradient, history)
        while (trial := evaluate(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return weights
        if not loss - trial[0] > _LEAST_GAIN * max(1.0, loss):
            return weights
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
