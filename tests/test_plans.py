"""Test that the plan utilities distribute hot keys across tasks without changing results."""

from collections import Counter
from itertools import accumulate, combinations
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, when

from kithdex.errors import ScratchFolderError
from kithdex.operators.mutual import mutual_friends
from kithdex.plans import ordered, ranking
from kithdex.plans.overlap import run_concurrently
from kithdex.plans.pairing import Memberships
from kithdex.plans.scratch import Stage, materialize, scratch_folder, scratch_scope
from kithdex.plans.sets import SetTable
from kithdex.plans.skew import HotKeys
from kithdex.queries import records
from tests.comparing import collect_sorted_rows


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a skewed DataFrame of 900 rows: 300 for key 0 and three for each other key."""
    key = when(col("id") < 300, 0).otherwise(expr("id DIV 3"))
    return spark.range(900).select(key.alias("key"), "id")


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_detects_only_frequent_key_as_hot(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert collect_sorted_rows(
        skewed.filter(hot_keys.contains("key")).groupBy("key").count()
    ) == [(0, 300)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (100, "c"), (None, "d")], "key LONG, v STRING"
    )
    salted = HotKeys.find(skewed, "key").join(skewed, lookup, "key", how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    joined = HotKeys.find(skewed, "key").join(
        skewed, spark.range(300).toDF("key"), "key"
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        rows = joined.select("key", spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert len({row.task for row in rows if row.key == 0}) >= 6


def test_running_totals_accumulate_across_hot_key_slices(skewed):
    totals = ordered.running(
        skewed, "total", ordered.SUM, col("id"), within="key", order=["id"]
    )
    groups = [range(300), *(range(start, start + 3) for start in range(300, 900, 3))]
    assert [row[2] for row in collect_sorted_rows(totals)] == [
        n for ids in groups for n in accumulate(ids)
    ]


def test_number_rows_supports_global_descending_order(skewed):
    numbered = ordered.number_rows(skewed.select("id"), "place", order=[desc("id")])
    assert collect_sorted_rows(numbered) == [(n, 900 - n) for n in range(900)]


def test_concat_sorted_orders_hot_key_values(skewed):
    lists = ordered.concat_sorted(skewed, "key", "id", " ")
    assert collect_sorted_rows(lists)[:2] == [
        (0, " ".join(map(str, range(300))), 300),
        (100, "300 301 302", 3),
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    ranking.top_per_group(skewed, "key", ["id"], 2).explain()
    plan = capsys.readouterr().out
    assert "Partial" in plan.partition("Exchange")[2]


def test_top_k_keeps_all_ties_at_cutoff(spark):
    scores = spark.createDataFrame(
        list(enumerate([9, 7, 7, 7, 5])), "id INT, score INT"
    )
    top_scores = ranking.top_k_with_ties(scores, "score", 2)
    assert collect_sorted_rows(top_scores) == [
        (0, 9, 1),
        (1, 7, 2),
        (2, 7, 2),
        (3, 7, 2),
    ]


def test_ranked_lists_return_first_n_values_across_pages(spark):
    lists = ranking.RankedLists(spark.range(70).withColumn("key", lit(0)), "key", "id")
    limits = [0, 1, 32, 33, 70, 100]
    requests = spark.createDataFrame([(0, n) for n in limits], "key INT, n INT")
    result = lists.first(requests, "n").select("n", "id")
    assert Counter(collect_sorted_rows(result)) == Counter(
        (n, i) for n in limits for i in range(min(n, 70))
    )


def test_intersections_are_exact_for_all_set_sizes(spark):
    sets = {step: set(range(0, 9000, step)) for step in (1, 4, 7, 30, 500, 700)} | {
        0: set()
    }
    entries = [(owner, member) for owner, members in sets.items() for member in members]
    table = SetTable(
        spark.createDataFrame(entries, "owner LONG, member LONG"), "owner", "member"
    )
    pairs = [(a, b) for a in sets for b in sets]
    result = table.shared_members(
        spark.createDataFrame(pairs, "a LONG, b LONG"), "a", "b", "member"
    )
    assert collect_sorted_rows(result) == sorted(
        (a, b, n) for a, b in pairs for n in sets[a] & sets[b]
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_pair_intersection_is_sorted_in_slices(spark):
    sets = {step: set(range(step, 900, step)) for step in (2, 3, 200, 300, 899)}
    entries = [(owner, member) for owner, members in sets.items() for member in members]
    table = SetTable(
        spark.createDataFrame(entries, "owner LONG, member LONG"), "owner", "member"
    )
    pairs = spark.createDataFrame(combinations(sets, 2), "a LONG, b LONG")
    assert collect_sorted_rows(
        pairs.filter(table.hot_pairs(pairs, "a", "b").contains(["a", "b"]))
    ) == [(2, 3)]
    expected = [(a, b, sorted(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    assert (
        collect_sorted_rows(table.intersections(pairs, "a", "b", "shared")) == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_mutual_friends_counts_heavily_duplicated_link_once(spark):
    rows = [(1, 3)] * 500 + [(1, 2), (2, 1), (2, 3), (2, None)]
    links = spark.createDataFrame(rows, "user_id LONG, friend_id LONG")
    assert collect_sorted_rows(mutual_friends(links)) == [
        (1, 2, [3]),
        (1, 3, []),
        (2, 3, []),
    ]


def test_boolean_search_numbers_matches_without_rescanning_text(spark, odd_dir, capsys):
    records.boolean_search(spark, odd_dir).explain("formatted")
    assert "line:string" not in capsys.readouterr().out


def test_group_containing_all_members_is_counted_without_generating_pairs(spark):
    member = col("id").alias("member")
    pair_groups = spark.range(2000).select(
        member, expr("id DIV 2 AS group"), lit(2).alias("size")
    )
    global_group = spark.range(2000).select(member, lit(-1), lit(2000))
    entries = pair_groups.union(global_group).withColumn("weight", lit(1))
    cooccurrences = Memberships(
        entries, max_deferred=1, hot_members=HotKeys()
    ).meetings()
    assert collect_sorted_rows(cooccurrences) == [
        (n, n + 1, 1, 1) for n in range(0, 2000, 2)
    ]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_table = materialize(spark.range(3))
    with scratch_scope(spark):
        first_stage = Stage.save(spark.range(5), total=F.sum("id"))
        first_folder = get_table_folder(first_stage.rows)
        second_folder = get_table_folder(first_stage.advance(first_stage.rows).rows)
        assert (first_stage.n_rows, first_stage.measures) == (5, {"total": 10})
        assert second_folder.exists() and not first_folder.exists()
    assert not second_folder.exists()
    assert outer_table.count() == 3


def test_concurrent_steps_inherit_scratch_scope_and_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with scratch_scope(spark):
            folder, job_group = run_concurrently(
                spark,
                lambda: get_table_folder(materialize(spark.range(3))),
                lambda: context.getLocalProperty("spark.jobGroup.id"),
            )
            assert folder.exists()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert job_group == "nightly" and not folder.exists()


def test_concurrent_steps_have_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_and_get_property(name: str) -> str:
        context.setLocalProperty("step", name)
        barrier.wait()
        return context.getLocalProperty("step")

    assert run_concurrently(
        spark, lambda: set_and_get_property("a"), lambda: set_and_get_property("b")
    ) == ["a", "b"]


def test_failed_step_raises_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_cluster_requires_shared_scratch_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/work"}
    )
    assert scratch_folder(configured_session, "table").path.startswith("hdfs:/work/")
    with pytest.raises(ScratchFolderError):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")
