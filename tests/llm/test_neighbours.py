import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from kithdex.llm import neighbours, queries
from kithdex.llm.centroids import CentroidGraph, unit_rows
from kithdex.plans import scratch
from tests.llm.corpora import collect_columns, table


def make_embeddings(spark, rows):
    vectors = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    conflicting_columns = ["list_no", "score", "rank", "query_id"]
    return vectors.withColumns(dict.fromkeys(conflicting_columns, lit("extra")))


def compute_recall(result, vectors, query_stride):
    """Return recall@5 against exact cosine search over ``vectors``, using row indices as IDs."""
    unit_vectors, hits = unit_rows(vectors), []
    result_rows = result.orderBy("query_id", "rank").collect()
    for query_id in range(0, len(vectors), query_stride):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")
            if vec_id != query_id
        ]
        query_rows = [row for row in result_rows if row.query_id == query_id]
        ids = [row.vec_id for row in query_rows]
        assert [row.rank for row in query_rows] == [1, 2, 3, 4, 5] and ids == sorted(
            ids, key=exact_ranking.index
        )
        assert [row.score for row in query_rows] == pytest.approx(
            cosines[ids], abs=1e-12
        )
        hits += [vec_id in ids for vec_id in exact_ranking[:5]]
    return np.mean(hits)


def test_query_meets_recall_target(spark, large_dir):
    rows = queries.read(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(queries.nearest_vectors(spark, large_dir), vectors, 50) >= 0.93
    )


def test_recall_on_clustered_and_duplicate_vectors_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 64)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(40, size=3000)] + rng.normal(0, 0.4, (3000, 16))
    vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    query_vectors = embeddings.filter("vec_id % 10 = 0")
    index = neighbours.build_index(embeddings, list_size=32, max_sample=1500)
    result = neighbours.nearest_neighbours(index, query_vectors)
    recall = compute_recall(result, vectors, 10)
    assert recall >= 0.95
    assert neighbours.measure_recall(index, query_vectors, result) == pytest.approx(
        recall
    )
    assert index.vectors.count() == 3000 < index.postings.count() <= 9000


def test_inverted_lists_stay_near_target_size_with_one_percent_sample(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(150, 12))
    vectors = centres[rng.integers(150, size=20_000)] + rng.normal(0, 0.3, (20_000, 12))
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    query_vectors = embeddings.filter("vec_id % 100 = 0")
    index = neighbours.build_index(embeddings, list_size=40, max_sample=200)
    primary_list_counts = index.vectors.groupBy("cell", col("lists")[0]).count()
    sizes = [size for (size,) in collect_columns(primary_list_counts, "count")]
    assert len(index.levels) >= 3 and sum(sizes) == 20_000
    assert 30 <= np.median(sizes) <= 45 and max(sizes) <= 3 * 40
    assert (
        compute_recall(
            neighbours.nearest_neighbours(index, query_vectors), vectors, 100
        )
        >= 0.95
    )
    assert neighbours.count_scored_pairs(index, query_vectors) <= 0.02 * 200 * 20_000


def test_uses_only_equi_joins(spark, monkeypatch, capsys):
    write_and_read = scratch._write_and_read

    def explain_and_write(df, path):
        df.explain()
        return write_and_read(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", explain_and_write)
    embeddings = make_embeddings(spark, [(i, [1.0, i / 8]) for i in range(20)])
    neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), embeddings
    ).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "NestedLoop" not in plans and "Cartesian" not in plans


def test_candidates_are_deduplicated_across_probed_lists():
    page = pa.table({"lists": [[0, 1, 2], [1], [3, 0], [4], [2, 1]]})
    probes = pa.table({"lists": [[0, 1], [2], [7], [0, 1, 2, 3, 4]]})
    candidates = [sorted(rows) for rows in neighbours._probed_candidates(probes, page)]
    assert candidates == [[0, 1, 2, 4], [0, 4], [], [0, 1, 2, 3, 4]]


def test_invalid_vectors_are_excluded(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (1, [0.0, 2.0])]
    rows += [(2, [0.0, -1e300]), (3, [-1e-300, 0.0])]
    embeddings = make_embeddings(
        spark, [*rows, *enumerate(invalid_vectors, 4), (None, [1.0, 0.0])]
    )
    query_vectors = embeddings.filter("vec_id NOT IN (1, 2, 3)")
    result = neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), query_vectors
    )
    assert collect_columns(result, *result.columns) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 0.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [-1.0])]]
)
def test_result_is_empty_without_queries_or_candidates(spark, rows):
    embeddings = make_embeddings(spark, rows)
    index = neighbours.build_index(embeddings)
    result = neighbours.nearest_neighbours(index, embeddings.filter("vec_id = 0"))
    assert (result.columns, result.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = unit_rows(np.random.default_rng(0).normal(size=(12_000, 8)) + 1).astype(
        np.float32
    )
    graph = CentroidGraph.fit(points, 300)
    nearest = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() <= 2.5 * 40
    assert (graph.search(points[:2000], 16)[0][:, 0] == nearest[:2000]).mean() >= 0.99
