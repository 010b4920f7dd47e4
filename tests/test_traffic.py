"""Jobs return correct results within limits on shuffled rows, shuffled bytes and task size."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kithdex.filesystem import Folder
from kithdex.operators import birthdates, history, index
from kithdex.operators.graph import (
    centrality,
    communities,
    components,
    cores,
    distances,
    truss,
)
from kithdex.operators.learning import token_space
from kithdex.plans.scratch import materialize
from kithdex.plans.skew import HotKeys
from kithdex.sources.tables import SCHEMAS
from kithdex.streaming import events, patterns
from kithdex.streaming.inbox import Inbox
from tests import brute_force, odd_tables
from tests.comparing import collect_sorted_rows
from tests.traffic import measured, random_links, make_materialized_graph


def test_distance_sketches_exclude_users_reached_via_hub(spark, tmp_path):
    links = random_links(800, 2000, n_at_hub=200)
    graph = make_materialized_graph(spark, links)
    adjacency = brute_force.build_adjacency(links)
    with measured(spark, tmp_path, rows_per_task=5000) as metrics:
        actual = collect_sorted_rows(distances.estimate_distance_distribution(graph))
    distance_counts = Counter(
        n
        for user in adjacency
        for n in brute_force.bfs_distances(adjacency, user).values()
    )
    expected = np.cumsum([distance_counts[hops] / 2 for hops in range(1, 7)])
    assert [row[1] for row in actual] == pytest.approx(expected, rel=0.1)
    assert metrics.shuffled_bytes + metrics.written_bytes < 600 * len(links)


def test_modularity_sweep_shuffles_each_link_once(spark, tmp_path):
    links = random_links(200, 5000)
    graph = make_materialized_graph(spark, links)
    edges_df = graph.friendships.withColumn("weight", lit(1))
    weighted_graph = communities._WeightedGraph(edges_df, len(links), percent_moving=70)
    singleton_exprs = [
        "user_id",
        "n_friends AS strength",
        "0L AS inside",
        "user_id AS community",
    ]
    nodes_df = graph.degrees.selectExpr(*singleton_exprs)
    with measured(spark, tmp_path) as metrics:
        actual = weighted_graph._sweep(nodes_df).measures["modularity"]
    adjacency = brute_force.build_adjacency(links)
    assert actual == pytest.approx(
        brute_force.modularity(adjacency, dict(zip(adjacency, adjacency)))
    )
    assert metrics.shuffled_rows < 1.5 * len(links)


def test_core_numbers_shuffle_rows_only_to_partition_graph(spark, tmp_path):
    links = random_links(600, 1500, n_at_hub=200)
    graph = make_materialized_graph(spark, links)
    adjacency = brute_force.build_adjacency(links)
    with measured(spark, tmp_path, rows_per_task=2000) as metrics:
        actual = collect_sorted_rows(cores.core_numbers(graph).drop("n_friends"))
    assert dict(actual) == brute_force.core_numbers(adjacency)
    assert metrics.shuffled_rows < 5 * len(links)


def make_add_events(spark, adds: list[tuple]):
    """Build a materialized DataFrame of add events from (user, friend, minutes since start)."""
    times = [odd_tables.START + timedelta(minutes=minutes) for *_, minutes in adds]
    rows = [
        (i, *add[:2], "add", time, time)
        for i, (add, time) in enumerate(zip(adds, times))
    ]
    return materialize(spark.createDataFrame(rows, SCHEMAS["link_events"]))


def test_long_session_does_not_reprocess_all_users(spark, tmp_path):
    adds = [(0, i, 30 * i) for i in range(150)] + [
        (user, 0, user) for user in range(1, 5000)
    ]
    batch_df = make_add_events(spark, adds)
    job = patterns.AddingBursts(
        Folder(spark, str(tmp_path / "home")), Inbox(str(tmp_path))
    )
    with measured(spark, tmp_path) as metrics:
        job.store(batch_df, 0)
    assert collect_sorted_rows(
        job.result().select("user_id", "n_adds", "n_targets")
    ) == [(0, 150, 150)]
    assert metrics.shuffled_rows < 6 * len(adds)


def test_frequent_token_vectors_are_not_shuffled_per_occurrence(spark, tmp_path):
    token_expr = "concat(id % 20, '-', pmod(hash(id, no), 30))"
    token_array_expr = (
        f"array_distinct(transform(sequence(1, 8), no -> {token_expr})) AS tokens"
    )
    lines_df = materialize(
        spark.range(4000).selectExpr("id AS line_no", token_array_expr)
    )
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(
            token_space.compute_topic_weights(lines_df, HotKeys(), 20)
        )
    dominant_topics = {
        (token.partition("-")[0], np.argmax(weights)) for token, weights in actual
    }
    assert len(dominant_topics) == len({topic for _, topic in dominant_topics}) == 20
    assert metrics.shuffled_rows < 3 * 8 * 4000


def test_weekly_counts_are_aggregated_with_bounded_task_size(spark, tmp_path):
    batch_df = make_add_events(spark, [(0, friend, 0) for friend in [*range(3000), 7]])
    job = events.MostAddedUsers(
        Folder(spark, str(tmp_path / "home")), Inbox(str(tmp_path)), k=1
    )
    with measured(spark, tmp_path, rows_per_task=500) as metrics:
        job.store(batch_df, 0)
    assert (
        collect_sorted_rows(job.result().select("friend_id", "n_adds")) == [(7, 2)] * 7
    )
    assert max(metrics.tasks_by_stage.values()) >= 7 * 3000 / 500


def test_pagerank_shuffles_rows_only_to_partition_links(spark, tmp_path):
    links = [*random_links(1000, 4000)[::3], (2000, None), (2001, 2001)]
    links_df = make_materialized_graph(spark, links).links
    with measured(spark, tmp_path, rows_per_task=1000) as metrics:
        scores = dict(collect_sorted_rows(centrality.pagerank(links_df, iterations=5)))
    assert scores == pytest.approx(brute_force.pagerank(links, iterations=5), rel=1e-10)
    assert metrics.shuffled_rows < 3 * len(links)


def test_mutual_friends_of_low_activity_users_are_not_shuffled_individually(
    spark, tmp_path
):
    links = random_links(100, 3000)
    adjacency = brute_force.build_adjacency(links)
    pairs = links[::2]
    links_df = make_materialized_graph(spark, links).links
    events_df = make_add_events(spark, [(*pair, 0) for pair in pairs])
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(
            history.mutual_friends_at_add_time(links_df, events_df)
        )
    assert actual == [
        (i, len(adjacency[a] & adjacency[b]), True) for i, (a, b) in enumerate(pairs)
    ]
    assert metrics.shuffled_rows < 5 * len(links)


def test_cascading_edge_removal_does_not_reshuffle_rest_of_truss(spark, tmp_path):
    clique = list(combinations(range(-40, 0), 2))
    lattice = [
        (user, user - user % 4 + 4 * row_offset + (user + col_offset) % 4)
        for user in range(40)
        for row_offset, col_offset in [(0, 1), (1, 0), (1, 1)]
    ]
    graph = make_materialized_graph(
        spark, [link for a, b in clique + lattice for link in ((a, b), (b, a))]
    )
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(truss.mutual_friend_truss(graph))
    assert actual == [(a, b, 38) for a, b in clique]
    assert metrics.shuffled_rows < 12 * len(list(combinations(range(40), 3)))


def test_ages_are_joined_with_bounded_task_size(spark, tmp_path):
    adjacency_df = spark.range(50).selectExpr(
        "id AS user_id", "sequence(id, id + 799) AS friends"
    )
    profiles_df = spark.range(900).selectExpr(
        "id AS user_id", "concat('1/1/', 1100 + id) AS dob_raw"
    )
    as_of = odd_tables.START.date()
    with measured(spark, tmp_path, rows_per_task=2000) as metrics:
        actual = collect_sorted_rows(
            birthdates.youngest_friend_age(adjacency_df, profiles_df, as_of)
        )
    assert actual == [(user, as_of.year - 1899 - user) for user in range(50)]
    assert metrics.most_rows_fetched < 2 * 2000


def test_reach_sketches_are_merged_with_bounded_task_size(spark, tmp_path):
    ring = [link for a, b in pairwise([*range(2000), 0]) for link in ((a, b), (b, a))]
    graph = make_materialized_graph(spark, ring)
    with measured(spark, tmp_path, rows_per_task=200) as metrics:
        actual = collect_sorted_rows(distances.estimate_two_hop_reach(graph))
    assert actual == [(user, 2, 4) for user in range(2000)]
    assert max(metrics.tasks_by_stage.values()) >= len(ring) / 200


def test_friend_circles_of_non_hub_users_shuffle_edges_once(spark, tmp_path):
    graph = make_materialized_graph(
        spark, [(a, b) for a in range(40) for b in range(40)]
    )
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(components.friend_circles(graph))
    assert actual == [(user, int(user == 0), 39) for user in range(40)]
    assert metrics.shuffled_rows < 1.5 * 3 * len(list(combinations(range(40), 3)))


def test_postings_are_paginated_with_bounded_task_size(spark, tmp_path):
    postings_df = spark.range(40_000).selectExpr(
        "string(id % 400) AS token", "id AS line_no"
    )
    with measured(spark, tmp_path, rows_per_task=2000) as metrics:
        actual = collect_sorted_rows(index.page_postings(postings_df, 100))
    assert actual == sorted(
        (str(i), 1, list(range(i, 40_000, 400))) for i in range(400)
    )
    assert metrics.most_rows_fetched < 2 * 2000


def test_hot_token_postings_are_collected_with_bounded_task_size(spark, tmp_path):
    postings_df = materialize(
        spark.range(40_000).selectExpr("'the' AS token", "id AS line_no")
    )
    hot_keys = HotKeys.find(postings_df, "token", threshold=1000)
    with measured(spark, tmp_path, rows_per_task=400) as metrics:
        actual = collect_sorted_rows(
            index.collect_postings(postings_df, "numeric", 1000, hot_keys)
        )
    pages = np.arange(40_000).reshape(-1, 1000).tolist()
    assert actual == [
        ("the", page_no, str(page)) for page_no, page in enumerate(pages, 1)
    ]
    assert metrics.most_rows_fetched < 8 * 400
