import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from kithdex.llm import clustering, queries
from kithdex.llm.clustering import cluster_vectors
from tests.llm.corpora import sort_rows, collect_columns, table


def make_embeddings(spark, rows):
    vectors = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    conflicting_cols = ["block", "cluster", "distance", "heaps", "ids", "vector"]
    return vectors.repartition(3).withColumns(
        dict.fromkeys(conflicting_cols, lit("extra"))
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_kmeans(rows, k, n_rounds=10, seed=0):
    """Run Lloyd's k-means algorithm without pruning and return the centroids and assignments."""
    rows = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows]
    shuffled = sorted(
        (vec_id is None, sha256(f"{seed}:{vec_id}"), vector) for vec_id, vector in rows
    )
    centroids = [vector for *_, vector in shuffled[:k]]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_rounds):
        clusters = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster in set(clusters):
            members = [
                vector for (_, vector), label in zip(rows, clusters) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, sort_rows(
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    )


def collect_clustering_result(result):
    return result.centroids.tolist(), collect_columns(result.assignments, "*")


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_columns(
        queries.read(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    centroids, assignments = brute_force_kmeans(rows, 8, seed=3)
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], inertias.total(), digests[row[1]])
        for row in assignments
    ]
    result = queries.vector_clusters(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert collect_columns(result, "*") == sort_rows(expected)


def test_vectors_with_stable_assignments_are_not_rescanned(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6, 4))[rng.integers(6, size=1500)] + rng.normal(
        0, 0.3, (1500, 4)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result = cluster_vectors(make_embeddings(spark, rows), 6, 4)
    assert collect_clustering_result(result) == brute_force_kmeans(rows, 6)
    assert result.n_rescanned[0] == 1500 and result.n_rescanned[-1] < 150


@pytest.mark.parametrize("seed", range(3))
def test_ties_and_empty_clusters_on_a_coarse_grid(spark, seed):
    vectors = np.random.default_rng(seed).integers(-3, 4, (300, 2)) / 1024
    rows = list(enumerate(vectors.tolist()))
    result = cluster_vectors(make_embeddings(spark, rows), 12, 2, n_rounds=4, seed=seed)
    assert collect_clustering_result(result) == brute_force_kmeans(rows, 12, 4, seed)


def test_recovers_from_task_failures_and_cache_eviction(spark, failures, monkeypatch):
    original_changes = clustering._changes

    def evict_cache_and_compute_changes(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_changes(*args)

    monkeypatch.setattr(clustering, "_BLOCK_ROWS", 20)
    monkeypatch.setattr(clustering, "_changes", evict_cache_and_compute_changes)
    failures.inject()
    rows = list(enumerate(np.random.default_rng(2).normal(size=(200, 3)).tolist()))
    result = cluster_vectors(make_embeddings(spark, rows), 4, 3, n_rounds=2)
    assert len(failures) > 5 and collect_clustering_result(
        result
    ) == brute_force_kmeans(rows, 4, 2)


@pytest.mark.parametrize("k, n_rounds", [(1, 3), (3, 0), (3, 3), (20, 3)])
def test_edge_case_rows_match_brute_force(spark, k, n_rounds):
    valid_rows = [
        (1, [0.5, -0.25]),
        (1, [0.5, -0.25]),
        (1, [9.0, 0.0]),
        (None, [-3e5, 1e5]),
    ]
    valid_rows += [(2**63 - 1, [0.0, 0.0]), (-5, [-1e-9, 0.125])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
    ]
    embeddings = make_embeddings(spark, [*valid_rows, *enumerate(invalid_vectors)])
    result = cluster_vectors(embeddings, k, 2, n_rounds=n_rounds)
    assert collect_clustering_result(result) == brute_force_kmeans(
        valid_rows, k, n_rounds
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_empty_result_without_valid_vectors(spark, tmp_path, rows):
    make_embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.vector_clusters(spark, str(tmp_path))
    assert (len(result.columns), result.collect()) == (6, [])


def test_raises_if_distances_could_overflow(spark):
    with pytest.raises(OverflowError):
        cluster_vectors(make_embeddings(spark, [(1, [1e300]), (2, [-1e300])]), 2, 1)
