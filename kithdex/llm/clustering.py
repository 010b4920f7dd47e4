"""Exact k-means on integer vectors, with heap-ordered bounds (Hamerly and Drake, 2015).

A vector's *gap* is the distance to its second-nearest centroid minus the distance to its assigned
centroid. In one iteration, a gap shrinks by at most its cluster's *drift*: the shift of that
centroid plus the largest shift of any other. Each cluster keeps a min-heap of its vectors' gaps,
offset by the cumulative drift at the time they were computed, so entries never need updating in
place. Entries that the cumulative drift has reached are popped, compared against all centroids and
pushed back. All others are skipped.

Vectors are packed into small blocks, each with its own shard of every cluster's heap, so cluster
size is not limited. Blocks stay cached in their partitions. An iteration shuffles and writes only
the heaps (eight bytes per vector) and the deltas to the cluster sums.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithdex.llm import batches
from kithdex.llm.vectors import is_finite, quantise_embedding, vec_id
from kithdex.plans.scratch import Stage, materialize
from kithdex.sources.tables import empty_table

_BLOCK_ROWS = 2048
_TASK_BYTES = 32 << 20
# Fixed-point scale for gaps and drifts, which are rounded conservatively to whole steps.
_STEPS_PER_UNIT = 16
# Sentinel gap for when there is no second centroid. It is larger than any drift.
_INFINITE_GAP = 1 << 50

_BLOCK_SCHEMA = "ids ARRAY<BIGINT>, n_rows INT, vectors BINARY, largest DOUBLE"
_HEAP_SCHEMA = (
    "block BIGINT, heaps ARRAY<ARRAY<BIGINT>>, n_rescanned BIGINT, "
    "cell ARRAY<BIGINT>, change ARRAY<BIGINT>"
)
_ASSIGNMENT_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT"


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``assignments`` has each row's ``vec_id``, ``cluster`` and squared ``distance``. ``inertias`` is
    the sum of squared distances per cluster. ``n_rescanned`` is the number of vectors compared
    against all centroids in each pass.
    """

    centroids: np.ndarray
    assignments: DataFrame
    inertias: tuple[int, ...]
    n_rescanned: tuple[int, ...]


@dataclass(frozen=True)
class _Centroids:
    """The current centroid ``positions`` and each cluster's cumulative ``drift``."""

    positions: np.ndarray
    drift: np.ndarray

    def rescan(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest cluster and the drift at which that assignment expires."""
        dot_products = np.einsum("vd,cd->vc", vectors, self.positions)
        sq_distances = (
            (vectors**2).sum(axis=1)[:, None]
            - 2 * dot_products
            + (self.positions**2).sum(axis=1)
        )
        clusters = sq_distances.argmin(axis=1)
        if len(self.positions) == 1:
            return clusters, np.full(len(vectors), _INFINITE_GAP)
        upper, lower = np.sqrt(np.partition(sq_distances, 1, axis=1)[:, :2].T)
        gaps = np.floor((lower - upper) * _STEPS_PER_UNIT).astype(np.int64) - 1
        return clusters, gaps + self.drift[clusters]

    def moved_to_means(self, totals: np.ndarray) -> _Centroids:
        """Return the centroids moved to their cluster means. Empty clusters keep their position.

        Each row of ``totals`` holds a cluster's component sums followed by its count.
        """
        sums, counts = totals[:, :-1], totals[:, -1:]
        means = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.positions
        ).astype(np.int64)
        distances = np.sqrt(((means - self.positions) ** 2).sum(axis=1))
        shifts = np.ceil(distances * _STEPS_PER_UNIT).astype(np.int64) + (distances > 0)
        second, largest = np.sort(np.r_[0, shifts])[-2:]
        return _Centroids(
            means, self.drift + shifts + np.where(shifts == largest, second, largest)
        )


def _pack_blocks(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks, each using the smallest integer type that fits its components."""
    for batch in arriving:
        for start in range(0, len(batch), _BLOCK_ROWS):
            rows = batch.slice(start, _BLOCK_ROWS)
            vectors = batches.list_array_to_matrix(rows["vector"])
            lower_bound = min(int(vectors.min()), -int(vectors.max()) - 1)
            block = {
                "ids": pa.ListArray.from_arrays([0, len(rows)], rows["vec_id"]),
                "n_rows": pa.array([len(rows)], pa.int32()),
                "vectors": [vectors.astype(np.min_scalar_type(lower_bound)).tobytes()],
                "largest": [float(-lower_bound)],
            }
            yield pa.record_batch(block)


def _unpack_vectors(block: pa.StructScalar, dimensions: int) -> np.ndarray:
    packed = block["vectors"].as_buffer()
    shape = (block["n_rows"].as_py(), dimensions)
    return np.frombuffer(packed, f"i{packed.size // math.prod(shape)}").reshape(shape)


def _unpack_heaps(block: pa.StructScalar) -> list[np.ndarray]:
    """Return the block's heaps. Each entry is ``expiry_drift * _BLOCK_ROWS + row_index``."""
    return [heap.values.to_numpy() for heap in block["heaps"]]


def _pop_expired(
    heaps: list[list[int]], drift: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pop the entries that their cluster's drift has reached. Return row indices and clusters."""
    entries, clusters = [], []
    for cluster, (heap, limit) in enumerate(
        zip(heaps, ((drift + 1) * _BLOCK_ROWS).tolist())
    ):
        while heap and heap[0] < limit:
            entries.append(heapq.heappop(heap))
            clusters.append(cluster)
    return np.array(entries, np.int64) % _BLOCK_ROWS, np.array(clusters, np.int64)


def _assign_block(block: pa.StructScalar, centroids: _Centroids) -> dict:
    """Run one assignment pass. Return the heaps and the ``change`` per ``cell`` of the totals."""
    k, dimensions = centroids.positions.shape
    vectors = _unpack_vectors(block, dimensions)
    if block["heaps"].is_valid:
        heaps = [heap.tolist() for heap in _unpack_heaps(block)]
        row_indices, old_clusters = _pop_expired(heaps, centroids.drift)
    else:
        # On the first pass, all vectors start in dummy cluster k, which is excluded from totals.
        row_indices = np.arange(len(vectors))
        old_clusters = np.full(len(vectors), k)
        heaps = [[] for _ in range(k)]
    vectors = vectors[row_indices].astype(np.int64)
    new_clusters, expiries = centroids.rescan(vectors)
    for cluster, entry in zip(
        new_clusters.tolist(), (expiries * _BLOCK_ROWS + row_indices).tolist()
    ):
        heapq.heappush(heaps[cluster], entry)
    reassigned = new_clusters != old_clusters
    changes = np.zeros((k + 1, dimensions + 1), np.int64)
    contributions = np.c_[vectors[reassigned], np.ones(reassigned.sum(), np.int64)]
    np.add.at(changes, new_clusters[reassigned], contributions)
    np.subtract.at(changes, old_clusters[reassigned], contributions)
    cells = np.flatnonzero(changes[:k])
    return {
        "block": [block["block"].as_py()],
        "heaps": [heaps],
        "n_rescanned": [len(row_indices)],
        "cell": [cells],
        "change": [changes.ravel()[cells]],
    }


def _unpack_block(block: pa.StructScalar, centroids: _Centroids) -> dict:
    """Return one row per vector, with the cluster whose heap holds it and its squared distance."""
    vectors = _unpack_vectors(block, centroids.positions.shape[1])
    clusters = np.empty(len(vectors), np.int32)
    for cluster, heap in enumerate(_unpack_heaps(block)):
        clusters[heap % _BLOCK_ROWS] = cluster
    distances = ((vectors - centroids.positions[clusters]) ** 2).sum(axis=1)
    return {"vec_id": block["ids"].values, "cluster": clusters, "distance": distances}


def _map_blocks(
    blocks: DataFrame,
    map_fn: Callable[[pa.StructScalar, _Centroids], dict],
    centroids: _Centroids,
    schema: str,
) -> DataFrame:
    centroids_broadcast = batches.broadcast_model(blocks.sparkSession, centroids)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arriving:
            for block in batch.to_struct_array():
                yield pa.record_batch(
                    map_fn(block, centroids_broadcast.value), schema=arrow_schema
                )

    return blocks.mapInArrow(run, schema)


def _changes(state: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the changes across all blocks and return them as arbitrary-precision integers."""
    total = F.sum(col("change").cast("decimal(28)"))
    cells = (
        state.select(inline(arrays_zip("cell", "change"))).groupBy("cell").agg(total)
    )
    changes = np.zeros(shape, object)
    for cell, change in cells.collect():
        changes.flat[cell] = int(change)
    return changes


def _run_kmeans(blocks: DataFrame, seeds: np.ndarray, n_rounds: int) -> Clustering:
    def join_heaps(state: Stage) -> DataFrame:
        return blocks.join(
            state.rows.select("block", "heaps").hint("shuffle_hash"), "block"
        )

    def assign_clusters(df: DataFrame) -> DataFrame:
        return _map_blocks(df.drop("ids"), _assign_block, centroids, _HEAP_SCHEMA)

    centroids = _Centroids(seeds, np.zeros(len(seeds), np.int64))
    totals = np.zeros((len(seeds), seeds.shape[1] + 1), object)
    unassigned = blocks.withColumn("heaps", lit(None).cast("array<array<bigint>>"))
    state = Stage.save(assign_clusters(unassigned), n_rescanned=F.sum("n_rescanned"))
    n_rescanned = [state.measures["n_rescanned"]]
    for _ in range(n_rounds):
        totals += _changes(state.rows, totals.shape)
        previous, centroids = centroids, centroids.moved_to_means(totals)
        if np.array_equal(previous.positions, centroids.positions):
            break
        state = state.advance(
            assign_clusters(join_heaps(state)), n_rescanned=F.sum("n_rescanned")
        )
        n_rescanned.append(state.measures["n_rescanned"])
    unpacked = _map_blocks(
        join_heaps(state), _unpack_block, centroids, _ASSIGNMENT_SCHEMA
    )
    assignments = materialize(unpacked)
    state.discard()
    inertia_by_cluster = dict(assignments.groupBy("cluster").sum("distance").collect())
    inertias = tuple(
        inertia_by_cluster.get(cluster, 0) for cluster in range(len(seeds))
    )
    return Clustering(centroids.positions, assignments, inertias, tuple(n_rescanned))


def cluster_vectors(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    *,
    n_rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> Clustering:
    """Group rows of ``vec_id, embedding`` into ``k`` clusters with deterministic k-means.

    Each component ``x`` is quantised to ``floor(scale * x)``. The initial centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Each iteration assigns every
    vector to its nearest centroid, breaking ties by lowest index, and moves the centroid of each
    non-empty cluster to its mean, rounded down. A final assignment follows the ``n_rounds``
    iterations. The loop stops early once no centroid moves.

    Rows are dropped if the vector is null, does not have ``dimensions`` components, or has a null
    or non-finite component. All other rows are clustered and returned, including duplicates and
    rows with a null id; null ids are picked last as initial centroids. With fewer than ``k`` rows
    there is one centroid per row, and empty input returns no centroids or assignments. Other
    columns are ignored. Raises ``OverflowError`` if components are so large that a squared distance
    might not fit in 64 bits.
    """
    if min(k, dimensions) < 1 or n_rounds < 0:
        raise ValueError("k and dimensions must be positive, and n_rounds not negative")
    spark = embeddings.sparkSession
    valid_df = embeddings.where((size("embedding") == dimensions) & is_finite())
    id_hash = sha2(concat(lit(f"{seed}:"), vec_id().cast("string")), 256)
    seed_rows = (
        valid_df.orderBy(id_hash.asc_nulls_last(), "embedding")
        .select(quantise_embedding(scale))
        .take(k)
    )
    seeds = np.array([row.vector for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )
    if not seed_rows:
        return Clustering(seeds, empty_table(spark, _ASSIGNMENT_SCHEMA), (), ())
    packed = valid_df.select(vec_id(), quantise_embedding(scale)).mapInArrow(
        _pack_blocks, _BLOCK_SCHEMA
    )
    block_stage = Stage.save(
        packed.withColumn("block", monotonically_increasing_id()),
        largest=F.max("largest"),
        n_bytes=F.sum(length("vectors")),
    )
    min_partitions = min(block_stage.n_rows, spark.sparkContext.defaultParallelism)
    n_partitions = max(
        min_partitions, math.ceil(block_stage.measures["n_bytes"] / _TASK_BYTES)
    )
    blocks = (
        block_stage.rows.drop("largest").repartition(n_partitions, "block").persist()
    )
    try:
        if dimensions * (2 * block_stage.measures["largest"]) ** 2 >= 2**63:
            raise OverflowError(
                "squared distances may exceed 64 bits; use a smaller scale"
            )
        return _run_kmeans(blocks, seeds, n_rounds)
    finally:
        blocks.unpersist()
        block_stage.discard()
