"""Test that the backtest counts directed add events within its shuffle row budget."""

from kithdex.operators.graph import suggestions
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.traffic import measured, random_links, make_materialized_graph


def test_deduplicates_add_events_per_directed_pair(spark, tmp_path):
    links = random_links(1000, 3000)
    graph = make_materialized_graph(spark, links)
    adjacency = brute_force.build_adjacency(links)
    suggested = {row[:2] for row in brute_force.suggest_friends(adjacency)}
    hits = sorted(suggested)[:20]
    targets = {*hits, *(hit[::-1] for hit in hits[:5]), (5000, 1)}
    adds_df = spark.createDataFrame(
        [*targets, *hits, *links[:9], (4, 4)], graph.links.schema
    )
    events_df = adds_df.selectExpr(
        "*", "'add' AS op", "timestamp'2020-10-01' AS event_time"
    )
    with measured(spark, tmp_path) as metrics:
        max_k_row = collect_sorted_rows(suggestions.backtest(graph, events_df))[-1]
    assert max_k_row[:4] == (10, len(suggested), len(targets & suggested), len(targets))
    n_wedges = sum(
        len(neighbors) * (len(neighbors) - 1) // 2 for neighbors in adjacency.values()
    )
    assert metrics.shuffled_rows < n_wedges + 5 * len(links)
