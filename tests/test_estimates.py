"""Test that estimates stay within their stated error bounds of brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from kithdex.operators.graph import triangles
from kithdex.operators.profiles import parse_birthdates
from kithdex.queries import network
from kithdex.queries.inputs import load_friend_graph
from tests import brute_force


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_adjacency(data_dir: str) -> brute_force.Friends:
    return brute_force.build_adjacency(
        brute_force.read_table_rows(data_dir, "friend_links")
    )


def tokens_by_file(data_dir: str) -> dict[str, list[str]]:
    tokens = defaultdict(list)
    for file_name, _, line in brute_force.read_table_rows(data_dir, "record_lines"):
        tokens[file_name] += line.rstrip(",").split(",") if set(line) != {","} else []
    return tokens


def test_triangle_sampling_reaches_target_error_and_is_deterministic(spark, medium_dir):
    graph = load_friend_graph(spark, medium_dir)
    first, second = (
        triangles.estimate_triangles(
            graph, relative_error=0.15, first_sample=100
        ).first()
        for _ in range(2)
    )
    exact_count = triangles.triangles(graph).count()
    assert first == second
    assert 0 < abs(first.est_triangles - exact_count) <= 0.15 * exact_count


def test_modularity_is_close_to_sequential_louvain(spark, medium_dir):
    adjacency = load_adjacency(medium_dir)
    rows = network.modularity_communities(spark, medium_dir).orderBy("level").collect()
    modularity = brute_force.modularity(
        adjacency, {row.user_id: row.community_id for row in rows}
    )
    assert modularity == pytest.approx(rows[-1].modularity)
    assert (
        modularity
        >= brute_force.modularity(adjacency, brute_force.louvain(adjacency)) - 0.01
    )
