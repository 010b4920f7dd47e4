"""Test iterative graph algorithms against brute force on graphs with hubs, clones and chains."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from kithdex.operators.graph import (
    communities,
    components,
    cores,
    distances,
    reach,
    truss,
)
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.queries import network
from kithdex.queries.inputs import load_friend_graph
from kithdex.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.odd_tables import HUB, TABLES

pytestmark = pytest.mark.usefixtures("as_if_large")

LINKS = TABLES["friend_links"]
FRIENDS = brute_force.build_adjacency(LINKS)


def to_symmetric_links(friendships) -> list[tuple]:
    return [link for a, b in friendships for link in ((a, b), (b, a))]


def make_graph(spark, friendships) -> FriendGraph:
    return FriendGraph(
        spark.createDataFrame(to_symmetric_links(friendships), SCHEMAS["friend_links"])
    )


def make_high_diameter_friendships() -> list[tuple]:
    """Build a 600-user chain connected to a cycle, a ladder and a random subgraph."""
    rng = random.Random(0)
    return [
        *pairwise(range(600)),
        *pairwise([300, *range(1000, 1100), 300]),
        *pairwise([599, *range(2000, 2060)]),
        *pairwise(range(3000, 3060)),
        *((user, user + 1000) for user in range(2000, 2060)),
        *(tuple(rng.sample([2059, *range(4000, 4030)], 2)) for _ in range(60)),
    ]


def shortest_paths(adjacency: brute_force.Friends, source: int) -> list[tuple]:
    hops = brute_force.bfs_distances(adjacency, source)
    return sorted(
        (
            user,
            n,
            min(
                (friend for friend in adjacency[user] if hops[friend] == n - 1),
                default=None,
            ),
        )
        for user, n in hops.items()
    )


def test_components(spark, odd_dir):
    adjacency = {user: FRIENDS.get(user, set()) for user, _ in LINKS}
    groups = brute_force.connected_components(adjacency)
    expected = [(user, min(group), len(group)) for group in groups for user in group]
    assert collect_sorted_rows(network.friend_components(spark, odd_dir)) == sorted(
        expected
    )


def test_long_chain_is_single_component(spark):
    result_df = components.friend_components(make_graph(spark, pairwise(range(300))))
    assert collect_sorted_rows(result_df) == [(user, 0, 300) for user in range(300)]


def test_circles(spark, odd_dir):
    expected = [
        (user, min(circle), len(circle))
        for user, neighbors in FRIENDS.items()
        for circle in brute_force.connected_components(
            brute_force.induced_subgraph(FRIENDS, neighbors)
        )
    ]
    assert collect_sorted_rows(network.friend_circles(spark, odd_dir)) == sorted(
        expected
    )


def test_hops_from_top_user(spark, odd_dir):
    assert collect_sorted_rows(
        network.hops_from_top_user(spark, odd_dir)
    ) == shortest_paths(FRIENDS, HUB)


def test_hops_are_exact_when_hubs_exceed_route_limit(spark, odd_dir):
    source_df = spark.range(305, 306).toDF("user_id")
    result_df = distances.hops_from(
        load_friend_graph(spark, odd_dir), source_df, 6, max_routes=5000
    )
    assert collect_sorted_rows(result_df) == shortest_paths(FRIENDS, 305)


def test_multi_hop_steps_traverse_long_chains(spark):
    friendships = make_high_diameter_friendships()
    source_df = spark.range(1).toDF("user_id")
    result_df = distances.hops_from(
        make_graph(spark, friendships), source_df, single_steps=1
    )
    assert collect_sorted_rows(result_df) == shortest_paths(
        brute_force.build_adjacency(to_symmetric_links(friendships)), 0
    )


def test_pagerank(spark, odd_dir):
    scores = dict(collect_sorted_rows(network.user_pagerank(spark, odd_dir)))
    assert scores == pytest.approx(
        brute_force.pagerank(LINKS, iterations=20), rel=1e-10
    )


def expected_core_rows(adjacency: brute_force.Friends) -> list[tuple]:
    core_numbers = brute_force.core_numbers(adjacency)
    return sorted(
        (user, len(adjacency[user]), core) for user, core in core_numbers.items()
    )


def test_core_numbers(spark, odd_dir):
    assert collect_sorted_rows(
        network.core_numbers(spark, odd_dir)
    ) == expected_core_rows(FRIENDS)


def test_core_cascade_prunes_long_chains(spark):
    friendships = make_high_diameter_friendships()
    result_df = cores.core_numbers(make_graph(spark, friendships), cascade_every=3)
    assert collect_sorted_rows(result_df) == expected_core_rows(
        brute_force.build_adjacency(to_symmetric_links(friendships))
    )


def expected_truss_rows(adjacency: brute_force.Friends, min_mutual: int) -> list[tuple]:
    subgraph = brute_force.k_truss(adjacency, min_mutual)
    return sorted(
        (a, b, len(subgraph[a] & subgraph[b]))
        for a in subgraph
        for b in subgraph[a]
        if a < b
    )


@pytest.mark.parametrize("min_mutual", [2, 3])
def test_truss(spark, odd_dir, min_mutual):
    result_df = truss.mutual_friend_truss(load_friend_graph(spark, odd_dir), min_mutual)
    assert collect_sorted_rows(result_df) == expected_truss_rows(FRIENDS, min_mutual)


def test_cascades_preserve_truss_and_core_results(spark, odd_dir):
    graph = load_friend_graph(spark, odd_dir)
    assert collect_sorted_rows(
        truss.mutual_friend_truss(graph, 3, cascade_every=1)
    ) == expected_truss_rows(FRIENDS, 3)
    assert collect_sorted_rows(
        cores.core_numbers(graph, cascade_every=1)
    ) == expected_core_rows(FRIENDS)


def make_triangulated_tube(n_rings: int, first_id: int, is_closed: bool) -> list[tuple]:
    """Build four-user rings joined by triangles. Only edges at an open end are in a single triangle."""

    def get_user_id(ring: int, position: int) -> int:
        return first_id + 4 * (ring % n_rings) + position % 4

    return [
        (
            get_user_id(ring, position),
            get_user_id(ring + ring_offset, position + position_offset),
        )
        for ring, position in product(range(n_rings), range(4))
        for ring_offset, position_offset in [(0, 1), (1, 0), (1, 1)]
        if is_closed or ring + ring_offset < n_rings
    ]


def test_truss_cascade_prunes_open_tube_and_keeps_closed_tube(spark):
    friendships = [
        *make_triangulated_tube(200, 0, False),
        *make_triangulated_tube(6, 1000, True),
        *combinations(range(-4, 2), 2),
    ]
    result_df = truss.mutual_friend_truss(
        make_graph(spark, friendships), cascade_every=2
    )
    expected = expected_truss_rows(
        brute_force.build_adjacency(to_symmetric_links(friendships)), 2
    )
    assert collect_sorted_rows(result_df) == expected
    assert len(expected) == 6 * 12 + 15


def test_label_communities(spark, odd_dir):
    labels = brute_force.propagate_labels(FRIENDS, iterations=10)
    sizes = Counter(labels.values())
    expected = [(user, label, sizes[label]) for user, label in labels.items()]
    assert collect_sorted_rows(network.label_communities(spark, odd_dir)) == sorted(
        expected
    )


def test_modularity_levels_nest_improve_and_recover_planted_communities(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    bridges = [(a[0], b[1]) for a, b in pairwise(cliques)]
    friendships = [
        *bridges,
        *(pair for clique in cliques for pair in combinations(clique, 2)),
    ]
    adjacency = brute_force.build_adjacency(
        [*friendships, *((b, a) for a, b in friendships)]
    )
    levels, reported = defaultdict(dict), {}
    rows = collect_sorted_rows(
        communities.modularity_communities(make_graph(spark, friendships))
    )
    for level, user, community, _, modularity in rows:
        levels[level][user], reported[level] = community, modularity

    for level, user, community, size, _ in rows:
        members = [
            member for member, label in levels[level].items() if label == community
        ]
        assert (community, size) == (min(members), len(members))
    recomputed = {
        level: brute_force.modularity(adjacency, labels)
        for level, labels in levels.items()
    }
    assert reported == pytest.approx(recomputed)
    for lower, upper in pairwise(levels):
        assert reported[lower] < reported[upper]
        assert all(
            levels[upper][user] == levels[upper][label]
            for user, label in levels[lower].items()
        )
    assert levels[max(levels)] == {
        user: clique[0] for clique in cliques for user in clique
    }


def test_max_coverage_matches_brute_force_on_sample_graph(spark, medium_dir):
    adjacency = brute_force.build_adjacency(
        brute_force.read_table_rows(medium_dir, "friend_links")
    )
    selected = collect_sorted_rows(network.widest_reach_users(spark, medium_dir))
    assert (
        selected == brute_force.greedy_max_coverage(adjacency, 100)
        and len(selected) == 100
    )


def test_max_coverage_is_exact_with_low_candidate_and_group_limits(spark, monkeypatch):
    monkeypatch.setattr(reach, "_CONTENDERS", 8)
    monkeypatch.setattr(reach, "_MOST_GROUPS", 12)
    rng = random.Random(3)
    friendships = [
        *pairwise(range(30)),
        *(rng.sample(range(-20, 20), 2) for _ in range(50)),
    ]
    expected = brute_force.greedy_max_coverage(
        brute_force.build_adjacency(to_symmetric_links(friendships)), 9
    )
    assert (
        collect_sorted_rows(
            reach.select_max_coverage_users(make_graph(spark, friendships), 9)
        )
        == expected
    )
