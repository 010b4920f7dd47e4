"""Brute-force reference implementations of graph algorithms, using adjacency sets."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq

from kithdex.sources.tables import table_path

Friends = dict[int, set[int]]


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def build_adjacency(links: Iterable[tuple]) -> Friends:
    edges = set(links)
    graph = defaultdict(set)
    for user, friend in edges:
        if user != friend and (friend, user) in edges:
            graph[user].add(friend)
    return dict(graph)


def bfs_distances(graph: Friends, source: int) -> dict[int, int]:
    """Return the hop distance from ``source`` to each reachable user, nearest first."""
    distances, queue = {source: 0}, [source]
    for user in queue:
        for friend in graph.get(user, ()):
            if friend not in distances:
                distances[friend] = distances[user] + 1
                queue.append(friend)
    return distances


def connected_components(graph: Friends) -> set[frozenset[int]]:
    return {frozenset(bfs_distances(graph, user)) for user in graph}


def induced_subgraph(graph: Friends, users: set[int]) -> Friends:
    return {user: graph[user] & users for user in users}


def core_numbers(graph: Friends) -> dict[int, int]:
    cores, k = {}, 0
    while graph:
        k = max(k, min(map(len, graph.values())))
        cores |= {user: k for user in graph if len(graph[user]) <= k}
        graph = induced_subgraph(graph, set(graph) - set(cores))
    return cores


def k_truss(graph: Friends, min_support: int) -> Friends:
    pruned = {
        user: {
            friend for friend in friends if len(friends & graph[friend]) >= min_support
        }
        for user, friends in graph.items()
    }
    return pruned if pruned == graph else k_truss(pruned, min_support)


def pagerank(links: list[tuple], iterations: int) -> dict[int, float]:
    users = {user for link in links for user in link if user is not None}
    edges = {(user, friend) for user, friend in links if friend not in (None, user)}
    out_degree = Counter(user for user, _ in edges)
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(iterations):
        dangling_mass = sum(
            score for user, score in scores.items() if not out_degree[user]
        )
        updated = dict.fromkeys(users, (0.15 + 0.85 * dangling_mass) / len(users))
        for user, friend in edges:
            updated[friend] += 0.85 * scores[user] / out_degree[user]
        scores = updated
    return scores


def propagate_labels(graph: Friends, iterations: int) -> dict[int, int]:
    labels = {user: user for user in graph}
    for _ in range(iterations):
        votes = {
            user: Counter(labels[v] for v in friends | {user})
            for user, friends in graph.items()
        }
        labels = {user: max(sorted(votes[user]), key=votes[user].get) for user in graph}
    return labels


def modularity(graph: Friends, community: dict[int, int]) -> float:
    edges = [
        (community[user], community[friend]) for user in graph for friend in graph[user]
    ]
    volumes = Counter(src for src, _ in edges).values()
    return sum(a == b for a, b in edges) / len(edges) - sum(
        (v / len(edges)) ** 2 for v in volumes
    )


def adjacency_matrix(graph: Friends) -> tuple[list[int], np.ndarray]:
    users = sorted(graph)
    user_index = {user: index for index, user in enumerate(users)}
    matrix = np.zeros((len(users), len(users)))
    for user in users:
        matrix[user_index[user], [user_index[friend] for friend in graph[user]]] = 1
    return users, matrix


def betweenness(graph: Friends) -> dict[int, float]:
    """Return the unnormalised betweenness centrality of each user."""
    users, matrix = adjacency_matrix(graph)
    walks = np.eye(len(users))
    n_paths = walks.copy()
    distances = np.where(walks > 0, 0.0, np.nan)
    for length in range(1, len(users)):
        walks = np.where(n_paths == 0, walks @ matrix, 0)
        if not walks.any():
            break
        n_paths += walks
        distances[walks > 0] = length
    scores = {}
    for index, user in enumerate(users):
        on_path = np.add.outer(distances[index], distances[index]) == distances
        on_path[index, :] = on_path[:, index] = False
        n_paths_via_user = np.outer(n_paths[index], n_paths[index])
        scores[user] = (n_paths_via_user[on_path] / n_paths[on_path]).sum() / 2
    return scores


def personalised_pagerank(
    graph: Friends, restart_prob: float
) -> tuple[list[int], np.ndarray]:
    users, matrix = adjacency_matrix(graph)
    transition_matrix = matrix / matrix.sum(axis=1, keepdims=True)
    ranks = np.eye(len(users))
    for _ in range(100):
        ranks = (
            restart_prob * np.eye(len(users))
            + (1 - restart_prob) * ranks @ transition_matrix
        )
    return users, ranks


def betweenness_by_levels(graph: Friends) -> dict[int, float]:
    """Compute :func:`betweenness` with Brandes' algorithm, which scales to thousands of users."""
    users, matrix = adjacency_matrix(graph)
    matrix = matrix.astype(np.float32)
    n_paths = np.eye(len(users), dtype=np.float32)
    levels = [n_paths > 0]
    while levels[-1].any():
        frontier_paths = np.where(n_paths == 0, (n_paths * levels[-1]) @ matrix, 0)
        n_paths += frontier_paths
        levels.append(frontier_paths > 0)
    dependency = np.zeros_like(n_paths)
    for children, parents in pairwise(levels[-2:0:-1]):
        dependency += (
            parents
            * n_paths
            * ((children * (1 + dependency) / np.maximum(n_paths, 1)) @ matrix)
        )
    return dict(zip(users, dependency.sum(axis=0) / 2))


def louvain(graph: Friends) -> dict[int, int]:
    """Detect communities by alternating local node moves and aggregation until convergence."""
    user_to_node = {user: user for user in graph}
    volume = sum(map(len, graph.values()))
    while True:
        edge_weights = defaultdict(Counter)
        for user, friends in graph.items():
            edge_weights[user_to_node[user]].update(map(user_to_node.get, friends))
        community = {node: node for node in edge_weights}
        totals, previous = {
            node: friends.total() for node, friends in edge_weights.items()
        }, None
        while community != previous:
            previous = dict(community)
            for node, friends in sorted(edge_weights.items()):
                degree, weights = friends.total(), Counter({community[node]: 0})
                totals[community[node]] -= degree
                for neighbour, weight in friends.items():
                    weights[community[neighbour]] += weight * (neighbour != node)
                community[node] = max(
                    weights, key=lambda c: weights[c] * volume - degree * totals[c]
                )
                totals[community[node]] += degree
        if len(set(community.values())) == len(edge_weights):
            return user_to_node
        user_to_node = {user: community[node] for user, node in user_to_node.items()}


def suggest_friends(graph: Friends) -> list[tuple]:
    rows = []
    for user, friends in graph.items():
        mutual_counts = Counter(
            other for friend in friends for other in graph[friend] - friends - {user}
        )
        top_candidates = sorted(
            (-n, other) for other, n in mutual_counts.items() if n >= 2
        )[:10]
        rows += [
            (user, other, -n, rank) for rank, (n, other) in enumerate(top_candidates, 1)
        ]
    return sorted(rows)


def find_similar_lists(graph: Friends) -> list[tuple]:
    eligible = sorted(user for user in graph if len(graph[user]) >= 5)
    sizes = (
        (a, b, len(graph[a] & graph[b]), len(graph[a] | graph[b]))
        for a, b in combinations(eligible, 2)
    )
    return [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in sizes
        if 10 * overlap >= 7 * union
    ]


def greedy_max_coverage(graph: Friends, max_seeds: int) -> list[tuple]:
    rows, covered = [], set()
    while len(rows) < max_seeds and len(covered) < len(graph):
        gains = {user: (graph[user] | {user}) - covered for user in sorted(graph)}
        best = max(gains, key=lambda user: len(gains[user]))
        covered |= gains[best]
        rows.append((len(rows) + 1, best, len(gains[best]), len(covered)))
    return rows
