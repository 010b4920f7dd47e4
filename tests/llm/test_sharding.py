import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import create_map, lit, now, timestamp_micros

from kithdex.errors import OutputExistsError
from kithdex.llm import queries, sharding
from kithdex.llm.sharding import fisher_yates, write_shards
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    generate_text,
)


def assert_shards_balanced_and_contiguous(result, n_shards):
    assignments = sorted(collect_columns(result, "shard", "slot"))
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def collect_ids_in_shard_order(result):
    return [
        row.doc_id for row in result.orderBy("shard", "slot").select("doc_id").collect()
    ]


def test_fisher_yates_permutations_are_uniform():
    permutation_counts = Counter(
        tuple(fisher_yates(4, (seed, 7))) for seed in range(12_000)
    )
    assert len(permutation_counts) == 24
    assert sum((n - 500) ** 2 / 500 for n in permutation_counts.values()) < 50
    assert fisher_yates(0, (0,)).tolist() == [] and fisher_yates(1, (0,)).tolist() == [
        0
    ]


def test_query_includes_every_document(spark, medium_dir):
    docs = collect_columns(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text"
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = sort_rows(
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in contents
    )
    result = queries.training_shards(spark, medium_dir)
    assert (
        collect_columns(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_shards_balanced_and_contiguous(result, 24)


def test_edge_case_rows_and_extra_columns_round_trip(spark, tmp_path):
    extra_columns = {
        name: lit(1) for name in ("shard", "slot", "key", "task", "position")
    }
    extra_columns |= {
        "tags": create_map(lit("id"), "doc_id"),
        "seen": timestamp_micros(lit(7)),
    }
    docs = make_corpus(
        spark, [*make_edge_case_rows(), *((n, generate_text(n, 9)) for n in range(40))]
    ).withColumns(extra_columns)
    result = write_shards(docs, str(tmp_path / "shards"), 7)
    assert result.columns == [*docs.drop("shard", "slot").columns, "slot", "shard"]
    assert collect_columns(result.drop("shard", "slot"), "*") == collect_columns(
        docs.drop("shard", "slot"), "*"
    )
    assert_shards_balanced_and_contiguous(result, 7)
    with pytest.raises(OutputExistsError):
        write_shards(docs, str(tmp_path / "shards"), 7)


@pytest.mark.parametrize("bucket_bytes", [20_000, 1 << 30])
def test_file_row_order_is_random_and_determined_by_seed(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(sharding, "_FEWEST_BUCKETS", 1)
    rows = [(n, generate_text(n % 5, 3)) for n in range(2000)]

    def write_and_collect_ids(name, docs, seed=0):
        shards = write_shards(
            docs, str(tmp_path / name), 3, seed=seed, bucket_bytes=bucket_bytes
        )
        return collect_ids_in_shard_order(shards)

    baseline_order = write_and_collect_ids("first", make_corpus(spark, rows))
    files = sorted((tmp_path / "first").glob("shard=*/part-*"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == baseline_order
    assert (
        write_and_collect_ids("again", make_corpus(spark, rows[::-1]).coalesce(1))
        == baseline_order
    )
    for other_ranks in (
        range(2000),
        np.argsort(write_and_collect_ids("other", make_corpus(spark, rows), seed=1)),
    ):
        assert abs(np.corrcoef(np.argsort(baseline_order), other_ranks)[0, 1]) < 0.08
    assert np.mean(np.diff(baseline_order) > 0) == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_duplicate_rows_are_distributed_across_all_shards(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("kithdex.llm.spread._MOST_BROADCAST_ROWS", broadcast_rows)
    rows = [(n, generate_text(n, 3)) for n in range(1600)] + [(None, "the same")] * 800
    result = write_shards(make_corpus(spark, rows), str(tmp_path / "shards"), 4)
    assert collect_columns(result, "doc_id", "text") == sort_rows(rows)
    assert_shards_balanced_and_contiguous(result, 4)
    duplicates_per_shard = Counter(
        collect_columns(result.filter("doc_id IS NULL"), "shard")
    )
    assert len(duplicates_per_shard) == 4 and max(duplicates_per_shard.values()) < 240


def test_task_failures_do_not_change_row_order(spark, tmp_path, failures):
    docs = make_corpus(
        spark, [(n % 150, generate_text(n % 150, 3)) for n in range(200)]
    )
    baseline_order = collect_ids_in_shard_order(
        write_shards(docs, str(tmp_path / "first"), 3)
    )
    failures.inject()
    failures.inject(sharding, "_bucket_starts")
    assert (
        collect_ids_in_shard_order(write_shards(docs, str(tmp_path / "again"), 3))
        == baseline_order
    )
    assert len(failures) > 3


def test_nondeterministic_extra_columns_do_not_change_row_order(spark, tmp_path):
    docs = make_corpus(
        spark, [(n % 900, generate_text(n % 900, 3)) for n in range(1000)]
    )
    timestamped_docs = docs.withColumn("loaded_at", now())
    result = write_shards(timestamped_docs, str(tmp_path / "stamped"), 3)
    assert_shards_balanced_and_contiguous(result, 3)
    assert collect_ids_in_shard_order(result) == collect_ids_in_shard_order(
        write_shards(docs, str(tmp_path / "plain"), 3)
    )


def test_duplicate_key_assignments_are_independent_of_order_and_partitioning(
    spark, tmp_path
):
    def write_and_collect_assignments(name, ids_df):
        docs = ids_df.select(
            lit(7).alias("doc_id"), lit("the same").alias("text"), "id"
        )
        return collect_columns(
            write_shards(docs, str(tmp_path / name), 3), "id", "shard", "slot"
        )

    assert write_and_collect_assignments(
        "up", spark.range(0, 60, 1, 4)
    ) == write_and_collect_assignments("down", spark.range(59, -1, -1, 1))


def test_rejects_text_that_changes_between_scans(spark, tmp_path):
    docs = spark.range(1000).toDF("doc_id").withColumn("text", now().cast("string"))
    with pytest.raises(PythonException, match="changed after they were counted"):
        write_shards(docs, str(tmp_path / "shards"), 3)
    assert not list(tmp_path.glob("shards/shard=*"))


@pytest.mark.parametrize("n_rows", [0, 1, 5])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    docs = make_corpus(spark, [(n, None) for n in range(n_rows)])
    result = write_shards(docs, str(tmp_path / "shards"), 24)
    assert result.count() == n_rows
    assert_shards_balanced_and_contiguous(result, 24)
