"""Test that pruning registers below a lower bound leaves sketches unchanged."""

import pytest

from kithdex.operators.graph.sketches import estimate_pairs_within_hops
from tests.traffic import random_links, make_materialized_graph


@pytest.mark.usefixtures("as_if_large")
def test_estimates_are_independent_of_centre_node(spark):
    graph = make_materialized_graph(
        spark, [*random_links(1500, 1800, n_at_hub=100), (-1, -2), (-2, -1)]
    )
    assert estimate_pairs_within_hops(
        graph, centre=0, max_hops=5
    ) == estimate_pairs_within_hops(graph, centre=-1, max_hops=5)
