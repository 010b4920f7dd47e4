"""Test that hub-heavy graphs give exact results without an all-pairs comparison."""

import random
from fractions import Fraction

from kithdex.operators.graph import similarity, suggestions
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.plans.scratch import materialize
from kithdex.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_graph_and_adjacency(
    spark, friend_lists: dict[int, list[int]]
) -> tuple[FriendGraph, dict]:
    links = [
        link
        for a, neighbors in friend_lists.items()
        for b in neighbors
        for link in ((a, b), (b, a))
    ]
    links_df = materialize(spark.createDataFrame(links, SCHEMAS["friend_links"]))
    return FriendGraph(links_df), brute_force.build_adjacency(links)


def make_hub_heavy_lists(n_users: int) -> dict[int, list[int]]:
    """Build friend lists with ten shared hubs, three more at 50% probability, and two random users."""
    rng = random.Random(0)
    return {
        user: [
            *range(-10, 0),
            *(hub for hub in range(-13, -10) if rng.random() < 0.5),
            *rng.sample(range(n_users), 2),
        ]
        for user in range(n_users)
    }


def test_suggestions_on_hub_heavy_graph_match_brute_force(spark):
    rng = random.Random(1)
    peripheral_lists = {
        user: rng.sample(range(-13, 0), rng.randrange(1, 12))
        for user in range(-99, -20)
    }
    graph, adjacency = make_graph_and_adjacency(
        spark, make_hub_heavy_lists(300) | peripheral_lists
    )
    assert collect_sorted_rows(
        suggestions.friend_suggestions(graph)
    ) == brute_force.suggest_friends(adjacency)


def test_candidate_rows_scale_linearly_with_user_count(spark):
    graphs = [
        make_graph_and_adjacency(spark, make_hub_heavy_lists(n_users))[0]
        for n_users in (1000, 2000)
    ]
    small_count, large_count = (
        suggestions.candidate_cooccurrences(
            graph, graph.edges_with(graph.degrees), 10, 2
        ).count()
        for graph in graphs
    )
    assert large_count < 2.1 * small_count


def test_hub_only_lists_generate_few_candidate_pairs(spark):
    rng = random.Random(0)
    friend_lists = {user: rng.sample(range(-40, 0), 10) for user in range(1000)}
    friend_lists |= {
        user + 1000: [*friend_lists[user][1:], rng.randrange(-40, 0)]
        for user in range(100)
    }
    graph, adjacency = make_graph_and_adjacency(spark, friend_lists)
    expected = brute_force.find_similar_lists(adjacency)
    assert_same_rows(
        collect_sorted_rows(similarity.similar_friend_lists(graph)), expected
    )
    candidates_df = similarity.candidate_pairs(graph, Fraction(7, 10), 5).filter(
        "user_a >= 0"
    )
    assert len(expected) <= candidates_df.count() <= 2 * len(expected)
