"""Shortest-path distances in the friendship graph: exact from a source, estimated for all pairs."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
)

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.graph.sketches import estimate_pairs_within_hops
from kithdex.operators.links import LINK, both_directions
from kithdex.plans.pairing import tiled_join
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import skew_join

# Merging sorts the sketches, and each one costs about as much as this many narrow rows.
_ROWS_PER_SKETCH = 2
# Default row budget for path doubling: proportional to the friendship count, with a minimum.
_ROUTES_PER_FRIENDSHIP = 16
_MIN_ROUTES = 10_000_000
# Sketches have 2 ** bits registers, for a standard error of about 2.3%.
_REACH_SKETCH_BITS = 11


def breadth_first(
    graph: FriendGraph, start: DataFrame, key_cols: list[str], **agg_exprs: Column
) -> Iterator[Stage]:
    """Yield ``start`` and then each breadth-first search level until the frontier is empty.

    ``key_cols`` identify a row and must include ``user_id``. The other columns are computed by
    ``agg_exprs`` over messages from friends in the previous level, tagged with ``sender_id``.
    """
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    recent_levels = [Stage.save(start)]
    while True:
        yield recent_levels[-1]
        # Any already visited neighbor of the frontier is in the current or previous level.
        reached = (
            graph.tell_friends(recent_levels[-1].rows)
            .unionByName(
                Stage.read_together(recent_levels).select(key_cols),
                allowMissingColumns=True,
            )
            .groupBy(key_cols)
            .agg(*aggregates, bool_and(isnotnull("sender_id")).alias("is_new"))
        )
        recent_levels = [
            recent_levels[-1],
            Stage.save(reached.filter("is_new").drop("is_new")),
        ]
        if not recent_levels[-1].n_rows:
            return


def _double_jumps(jumps: DataFrame, max_routes: int) -> DataFrame | None:
    """Self-join ``jumps`` to double their length. Return None if that exceeds ``max_routes`` rows."""
    counts = jumps.groupBy("user_id").count()
    degrees = Stage.save(counts, n_routes=coalesce(F.sum(col("count") ** 2), lit(0)))
    if degrees.measures["n_routes"] > max_routes:
        return None
    edges = skew_join(jumps, degrees.rows, "user_id").select(*LINK, "count")
    routes = tiled_join(
        edges, edges.withColumnRenamed("friend_id", "other_id"), "user_id", "count"
    )
    endpoints = routes.filter(col("friend_id") != col("other_id")).select(
        "friend_id", "other_id"
    )
    return materialize(endpoints.distinct().toDF(*LINK))


def _expand_by_path_doubling(
    graph: FriendGraph, levels: list[Stage], max_routes: int
) -> DataFrame:
    """Compute ``hops`` for the last of ``levels`` and all users beyond it, using path doubling.

    This far from the source, the graph is mostly sparse chains. Doubling the jump length adds no
    rows there, so a chain is traversed in a logarithmic number of steps. The length stops growing
    once doubling would exceed ``max_routes`` rows. The jumps include all shortest paths of their
    length, which keeps every distance exact.
    """
    remaining = graph.degrees.join(
        Stage.read_together(levels[:-1]), "user_id", "left_anti"
    )
    jumps = both_directions(
        materialize(graph.friendships_with(remaining.select("user_id")))
    )
    visited = Stage.save(levels[-1].rows.select("user_id", "hops"))
    depth = len(levels) - 1
    jump_length = 1
    can_double = True
    while True:
        frontier = visited.rows.filter(col("hops") > depth - jump_length)
        reached = skew_join(jumps, frontier, "user_id").select(
            "friend_id", col("hops") + jump_length
        )
        min_hops = (
            visited.rows.union(reached)
            .groupBy("user_id")
            .agg(F.min("hops").alias("hops"))
        )
        visited = visited.advance(min_hops, furthest=F.max("hops"))
        depth += jump_length
        if visited.measures["furthest"] < depth:
            return visited.rows
        doubled_jumps = _double_jumps(jumps, max_routes) if can_double else None
        if can_double := doubled_jumps is not None:
            jumps = doubled_jumps
            jump_length = 2 * jump_length


def hops_from(
    graph: FriendGraph,
    sources: DataFrame,
    single_steps: int = 16,
    max_routes: int | None = None,
) -> DataFrame:
    """Return each reachable user's distance in ``hops`` from the nearest of ``sources``.

    ``via_id`` is the user's lowest-id predecessor on a shortest path. The search runs up to
    ``single_steps`` BFS iterations, enough for most social graphs, then switches to path doubling.
    ``max_routes`` caps the rows used by each doubling. Neither parameter changes the result.
    """
    if single_steps < 1:
        raise ValueError("single_steps must be at least 1")
    null_via_id = lit(None).cast("bigint").alias("via_id")
    start = sources.select("user_id", lit(0).cast("bigint").alias("hops"), null_via_id)
    agg_exprs = {"hops": F.min("hops") + 1, "via_id": F.min("sender_id")}
    levels = list(
        islice(breadth_first(graph, start, ["user_id"], **agg_exprs), single_steps + 1)
    )
    bfs_hops = Stage.read_together(levels)
    if len(levels) <= single_steps:
        return bfs_hops
    if max_routes is None:
        max_routes = max(
            _MIN_ROUTES, _ROUTES_PER_FRIENDSHIP * graph.friendships.count()
        )
    predecessor = F.min(struct("hops", "sender_id"))
    doubling_hops = (
        graph.tell_friends(_expand_by_path_doubling(graph, levels, max_routes))
        .groupBy("user_id")
        .agg(
            (predecessor["hops"] + 1).alias("hops"),
            predecessor["sender_id"].alias("via_id"),
        )
    )
    return bfs_hops.unionByName(doubling_hops.join(bfs_hops, "user_id", "left_anti"))


def hops_from_top_user(graph: FriendGraph) -> DataFrame:
    """Run :func:`hops_from` from the user with the most friends, breaking ties by lowest id."""
    return hops_from(
        graph, graph.degrees.orderBy(desc("n_friends"), "user_id").limit(1)
    )


def _one_hop_sketches(graph: FriendGraph, precision: int) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each user and their friends."""
    with_self = graph.edges.union(graph.degrees.select("user_id", "user_id"))
    return with_self.groupBy("user_id").agg(
        hll_sketch_agg("friend_id", precision).alias("sketch")
    )


def _propagate_sketches(graph: FriendGraph, sketches: DataFrame) -> DataFrame:
    """Merge the sketches of each user's friends. Their union already covers the user's own."""
    merged = hll_union_agg("sketch").alias("sketch")
    n_rows = _ROWS_PER_SKETCH * 2 * graph.friendships.count()
    return graph.tell_friends(sketches, n_rows).groupBy("user_id").agg(merged)


def estimate_two_hop_reach(graph: FriendGraph) -> DataFrame:
    """Estimate each user's number of friends and friends of friends as ``est_reach``.

    A hub sends each friend one small sketch instead of its full friend list.
    """
    sketches = _propagate_sketches(graph, _one_hop_sketches(graph, _REACH_SKETCH_BITS))
    estimates = sketches.select(
        "user_id", (hll_sketch_estimate("sketch") - 1).alias("n_others")
    )
    return graph.degrees.join(estimates, "user_id").select(
        "user_id", "n_friends", greatest("n_others", "n_friends").alias("est_reach")
    )


def estimate_distance_distribution(graph: FriendGraph, max_hops: int = 6) -> DataFrame:
    """Estimate how many pairs of users are within 1 to ``max_hops`` hops of each other.

    Each user's neighborhood sketch expands by one hop per iteration (Boldi et al.,
    WWW 2011). ``n_possible`` is the number of pairs among the users who have friends.
    """
    n_users = graph.degrees.count()
    n_possible = n_users * (n_users - 1) // 2
    estimates = [graph.friendships.count()]
    top_user = graph.degrees.orderBy(desc("n_friends"), "user_id").first()
    raw_estimates = (
        estimate_pairs_within_hops(graph, top_user.user_id, max_hops)
        if top_user
        else [0] * max_hops
    )
    for n_pairs in raw_estimates[1:]:
        estimates.append(min(n_possible, max(estimates[-1], n_pairs)))
    return graph.links.sparkSession.range(1, max_hops + 1, numPartitions=1).select(
        col("id").alias("hops"),
        lit(estimates).cast("array<bigint>")[col("id") - 1].alias("est_pairs"),
        lit(n_possible).cast("bigint").alias("n_possible"),
    )
