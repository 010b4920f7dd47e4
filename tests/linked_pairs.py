"""Edge-case link data and a pure-Python reference for the values shared by each linked pair."""

import random
from collections import defaultdict

from tests.traffic import random_links


def make_edge_case_links() -> list[tuple]:
    """Build links with hubs (0, 1, 2), one-way links, duplicates, self-loops, nulls and min/max ids."""
    rng = random.Random(0)
    pairs = [(1, user) for user in range(20, 70)]
    pairs += [(-(2**63), 2**63 - 1), (-(2**63), 7), (2**63 - 1, 7)]
    links = random_links(80, 200, n_at_hub=50) + pairs + [pair[::-1] for pair in pairs]
    links += [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    links += [(user, 2) for user in range(60)] + [(0, 95), (96, 0), (0, 0), (7, 7)]
    return links + links[:40] + [(5, None), (None, 7), (None, 9), (None, 1)]


def shared_values_by_pair(
    links: list[tuple], value_fn=lambda friend: friend
) -> dict[tuple, list]:
    graph, shared_values = defaultdict(set), {}
    valid_links = [link for link in links if link[1] is not None]
    for user, friend in valid_links:
        graph[user].add(friend)
    for user, friend in valid_links:
        a, b = sorted([friend if user is None else user, friend])
        common = set(map(value_fn, graph[a])) & set(map(value_fn, graph[b]))
        is_reciprocal = a != b and a in graph[b] and b in graph[a]
        shared_values[a, b] = (
            sorted(common, key=lambda value: (value is None, value))
            if is_reciprocal
            else []
        )
    return shared_values
