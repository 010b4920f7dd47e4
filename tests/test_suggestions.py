"""Friend suggestions are exact and shuffle little more than one row per wedge (two-hop path)."""

import pytest

from kithdex.operators.graph import suggestions
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.traffic import measured, random_links, make_materialized_graph


def test_edges_are_shuffled_twice_to_build_wedges(spark, tmp_path):
    links = random_links(1000, 3000, n_at_hub=100)
    graph = make_materialized_graph(spark, links)
    adjacency = brute_force.build_adjacency(links)
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(suggestions.friend_suggestions(graph))
    assert actual == brute_force.suggest_friends(adjacency)
    n_wedges = sum(
        len(friends) * (len(friends) - 1) // 2
        for user, friends in adjacency.items()
        if user
    )
    assert metrics.shuffled_rows < n_wedges + 5 * len(links)


@pytest.mark.parametrize("rows_per_task", [20, 1000])
def test_identical_friend_lists_get_exact_suggestions_with_and_without_hubs(
    spark, tmp_path, rows_per_task
):
    pairs = [(user, friend) for user in range(100, 140) for friend in (1, 2, 3)]
    pairs += [(user, friend) for user in range(200, 215) for friend in (1, 2, 3, 4)]
    links = random_links(40, 80) + pairs + [pair[::-1] for pair in pairs]
    graph = make_materialized_graph(spark, links)
    with measured(spark, tmp_path, rows_per_task):
        actual = collect_sorted_rows(suggestions.friend_suggestions(graph))
    assert actual == brute_force.suggest_friends(brute_force.build_adjacency(links))
