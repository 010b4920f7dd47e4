"""The k-truss of the friend graph: the subgraph where every edge has a minimum triangle support.

Triangles are enumerated once, then those with a low-support edge are pruned until none remain. Once
a pass removes only a small fraction, incremental peeling takes over: it tracks only the removed
triangles and avoids reshuffling the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, struct

from kithdex.operators.graph.components import component_labels
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.graph.triangles import (
    TRIANGLE_VERTICES,
    TRIANGLE_EDGES,
    count_triangles_per_edge,
    sides_of,
    triangles,
)
from kithdex.operators.links import PAIR, canonical_pair_columns
from kithdex.plans.scratch import Stage, bucketed, materialize
from kithdex.plans.skew import HotKeys, skew_join, estimate_task_count

# Full passes continue while each retains less than this fraction of the triangles.
_REMAINING_FRACTION = 0.75
# Peeling is much cheaper than a full pass, so its iteration budget is multiplied by this factor.
_STEPS_PER_ITERATION = 3


def _find_low_support_edges(triangles_df: DataFrame, min_mutual: int) -> DataFrame:
    return (
        count_triangles_per_edge(triangles_df)
        .filter(col("n_mutual") < min_mutual)
        .select(PAIR)
    )


def _find_edges_to_prune(
    triangles_df: DataFrame, min_mutual: int, hot: HotKeys
) -> DataFrame:
    """Find low-support edges and the edges that their removal cascades to.

    An edge with exactly the minimum support is pruned as soon as another edge of one of its
    triangles is. A connected component of such edges is therefore pruned whole, regardless of size.
    """
    support = count_triangles_per_edge(triangles_df).filter(
        col("n_mutual") <= min_mutual
    )
    candidate_edges = materialize(support.withColumn("side", struct(*PAIR)))
    edge_adjacency = (
        hot.join(sides_of(triangles_df), candidate_edges, PAIR)
        .groupBy(TRIANGLE_VERTICES)
        .agg(F.min("side").alias("user_a"), collect_list("side").alias("up_to_three"))
        .select("user_a", explode("up_to_three").alias("user_b"))
    )
    labels = component_labels(materialize(edge_adjacency)).withColumnRenamed(
        "user_id", "side"
    )
    labelled_edges = materialize(candidate_edges.join(labels, "side"))
    labels_to_prune = (
        labelled_edges.filter(col("n_mutual") < min_mutual).select("label").distinct()
    )
    return skew_join(labelled_edges, labels_to_prune, "label", "left_semi").select(PAIR)


def _peel_triangles(
    stage: Stage, min_mutual: int, hot: HotKeys, max_steps: int
) -> tuple[DataFrame, bool]:
    """Return the triangles removed within ``max_steps`` and whether peeling converged."""
    n_tasks = estimate_task_count(
        stage.rows.sparkSession, len(TRIANGLE_EDGES) * stage.n_rows
    )
    salted_keys = hot.salted_keys(PAIR)
    salted_edges = hot.salted(sides_of(stage.rows), PAIR, TRIANGLE_VERTICES)
    edges = bucketed(
        salted_edges.repartition(n_tasks, *salted_keys), n_tasks, salted_keys
    )
    support = bucketed(
        edges.groupBy(PAIR).count().repartition(n_tasks, *PAIR), n_tasks, PAIR
    )

    def align_to_buckets(small_df: DataFrame, keys: list[str]) -> DataFrame:
        # With any other number of partitions, Spark may shuffle the bucketed side of the join.
        return small_df.repartition(n_tasks, *keys).hint("shuffle_hash")

    def find_incident_triangles(low_support_edges: DataFrame) -> DataFrame:
        lookup_edges = align_to_buckets(
            hot.repeated(low_support_edges.select(PAIR), PAIR), salted_keys
        )
        return (
            edges.join(lookup_edges, salted_keys, "left_semi")
            .select(TRIANGLE_VERTICES)
            .distinct()
        )

    removed = Stage.save(
        find_incident_triangles(support.filter(col("count") < min_mutual))
    )
    n_previous = 0
    for _ in range(max_steps):
        if removed.n_rows == n_previous:
            break
        affected_edges = support.join(
            align_to_buckets(count_triangles_per_edge(removed.rows), PAIR), PAIR
        )
        n_previous = removed.n_rows
        removed = removed.advance(
            find_incident_triangles(
                affected_edges.filter(expr("count - n_mutual") < min_mutual)
            )
        )
    return removed.rows, removed.n_rows == n_previous


def mutual_friend_truss(
    graph: FriendGraph, min_mutual: int = 2, cascade_every: int = 16
) -> DataFrame:
    """Return the maximal subgraph in which every edge is in at least ``min_mutual`` triangles.

    Every ``cascade_every`` passes, or after a small multiple of that many peeling steps, a cascade
    pass prunes whole chains of edges that would otherwise be removed one at a time. A social graph
    without long chains usually converges before the first cascade.
    """
    if min_mutual < 1:
        raise ValueError("min_mutual must be at least 1")
    stage = Stage.save(triangles(graph))
    hot = HotKeys.find(stage.rows, PAIR, sides_of)
    n_previous, iteration = None, 0
    while stage.n_rows not in (0, n_previous):
        iteration += 1
        is_cascade = iteration % cascade_every == 0
        if (
            not is_cascade
            and n_previous
            and stage.n_rows >= _REMAINING_FRACTION * n_previous
        ):
            removed, converged = _peel_triangles(
                stage, min_mutual, hot, _STEPS_PER_ITERATION * cascade_every
            )
            stage = stage.advance(
                stage.rows.join(removed, TRIANGLE_VERTICES, "left_anti")
            )
            if converged:
                break
            is_cascade = True
        if is_cascade:
            edges_to_prune = _find_edges_to_prune(stage.rows, min_mutual, hot)
        else:
            edges_to_prune = _find_low_support_edges(stage.rows, min_mutual)
        remaining = stage.rows
        for edge in TRIANGLE_EDGES:
            remaining = hot.join(
                remaining.select(*TRIANGLE_VERTICES, *canonical_pair_columns(*edge)),
                edges_to_prune,
                PAIR,
                "left_anti",
            )
        n_previous = stage.n_rows
        stage = stage.advance(remaining.select(TRIANGLE_VERTICES))
    return count_triangles_per_edge(stage.rows)
