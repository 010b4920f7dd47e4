"""Spectral initialization of topics from the leading eigenvectors of the token co-occurrence matrix.

The matrix is never materialized. Each multiplication propagates a short vector from each token to
its lines and back, which covers the full vocabulary in time linear in the number of records. Only
square matrices with one row per topic are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    from_json,
    lit,
    posexplode,
    size,
    transform,
    xxhash64,
    zip_with,
)

from kithdex.functions.numbers import round_for_comparison
from kithdex.operators.learning.occurrences import Occurrences
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import HotKeys

# Smoothing term added to each token's line count, so that a few outlier lines cannot form a topic.
_PRIOR_LINES = 5
# Convergence threshold for the relative change in the vectors' mean growth per multiplication.
_TOLERANCE = 0.03
_EPSILON = 1e-10


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Multiply each row's ``point`` vector by a small matrix."""
    columns = from_json(lit(json.dumps(matrix.T.tolist())), "array<array<double>>")
    return transform(columns, lambda column: _dot(column, col("point")))


def _compute_gram_matrix(points: DataFrame, n_dims: int) -> np.ndarray:
    sums = [F.sum(col("value") * col("point")[axis]) for axis in range(n_dims)]
    by_axis = points.select(
        "point", posexplode("point").alias("axis", "value")
    ).groupBy("axis")
    return np.array([row[1:] for row in sorted(by_axis.agg(*sums).collect())]).reshape(
        -1, n_dims
    )


def _multiply_by_cooccurrence(
    occurrences: Occurrences, points: DataFrame, n_dims: int
) -> DataFrame:
    """For each token, sum the mean vector of the other tokens in each line that contains it."""
    line_window = Window.partitionBy("line_no")
    scaled_coords = [col("point")[axis] * col("scale") for axis in range(n_dims)]
    context_means = [
        ((F.sum(value).over(line_window) - value) / col("n_others")).alias(
            f"axis_{axis}"
        )
        for axis, value in enumerate(scaled_coords)
    ]
    sums = [F.sum(f"axis_{axis}") * col("scale") for axis in range(n_dims)]
    contexts = occurrences.with_vectors(points).select("token", "scale", *context_means)
    return contexts.groupBy("token", "scale").agg(array(*sums).alias("point"))


def _select_anchors(points: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Greedily select the point furthest from the span of prior anchors (Arora et al., ICML 2013)."""
    anchors = []
    while basis.shape[1]:
        residuals = points.withColumn("rest", _multiply_by_matrix(basis))
        furthest = residuals.orderBy(
            round_for_comparison(_dot(residuals.rest, residuals.rest), 9).desc(),
            "token",
        ).first()
        anchors.append(furthest.point)
        basis = basis @ np.linalg.svd([furthest.rest]).Vh[1:].T
    return np.array(anchors)


def compute_topic_weights(lines: DataFrame, hot: HotKeys, n_topics: int) -> DataFrame:
    """Compute per-topic ``weights`` for each ``token`` that co-occurs with another token.

    ``lines`` contains arrays of distinct ``tokens``. If the vocabulary is very small, some topics
    get all-zero weights.
    """
    entries = materialize(
        lines.filter(size("tokens") > 1)
        .dropDuplicates(["tokens"])
        .selectExpr(
            "line_no", "size(tokens) - 1 AS n_others", "explode(tokens) AS token"
        )
    )
    noise = [xxhash64("token", lit(axis)) / 2.0**63 for axis in range(n_topics)]
    scale = (count("*") + _PRIOR_LINES) ** -0.5
    points = Stage.save(
        entries.groupBy("token").agg(scale.alias("scale"), array(*noise).alias("point"))
    )
    if not points.n_rows:
        return points.rows.select("token", col("point").alias("weights"))
    occurrences = Occurrences(entries, hot, n_topics)
    growth = np.inf
    while True:
        eigvals, eigvecs = np.linalg.eigh(_compute_gram_matrix(points.rows, n_topics))
        nonzero = eigvals > _EPSILON * eigvals.max()
        basis = eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])
        prev_growth = growth
        growth = np.sqrt(eigvals[nonzero]).mean()
        if abs(growth - prev_growth) <= _TOLERANCE * growth:
            break
        orthonormal = materialize(
            points.rows.withColumn(
                "point", _multiply_by_matrix(basis @ eigvecs[:, nonzero].T)
            )
        )
        points = points.advance(
            _multiply_by_cooccurrence(occurrences, orthonormal, n_topics)
        )
    projection = np.zeros((n_topics, n_topics))
    projection[:, : nonzero.sum()] = basis @ np.linalg.inv(
        _select_anchors(points.rows, basis) @ basis
    )
    projection /= np.linalg.norm(np.linalg.pinv(basis) @ projection, axis=0) + _EPSILON
    weights = transform(
        _multiply_by_matrix(projection), lambda weight: weight * col("scale")
    )
    return points.rows.select("token", weights.alias("weights"))
