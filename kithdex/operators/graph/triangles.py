"""Triangle enumeration and triangle-based metrics.

Each edge is oriented from its lower-degree to its higher-degree endpoint (Suri and Vassilvitskii,
WWW 2011). This bounds the out-degree by sqrt(2 * friendships) and leaves hubs with very few
outgoing edges, so pairs of a hub's friends are never enumerated.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import (
    PAIR,
    attach_user_columns,
    both_directions,
    canonical_pair_columns,
)
from kithdex.plans.ranking import top_k_with_ties, top_per_group
from kithdex.plans.scratch import materialize
from kithdex.plans.sets import explode_intersection

TRIANGLE_VERTICES = ["low", "middle", "high"]
TRIANGLE_EDGES = [("low", "middle"), ("low", "high"), ("middle", "high")]

# An estimate is accepted once this many standard errors fall within the error tolerance.
_STANDARD_ERRORS = 5
_HASH_RANGE = 1 << 40


def _build_oriented_adjacency(graph: FriendGraph) -> DataFrame:
    """Collect the higher-ranked friends of each user ``low`` into the array ``above``."""
    a_is_lower = col("n_friends_a") <= col("n_friends_b")
    src = when(a_is_lower, col("user_a")).otherwise(col("user_b"))
    dst = when(a_is_lower, col("user_b")).otherwise(col("user_a"))
    edges = graph.friendships_with(graph.degrees)
    return materialize(
        edges.groupBy(src.alias("low")).agg(collect_list(dst).alias("above"))
    )


def _close_wedges(
    graph: FriendGraph, adjacency: DataFrame, edge_filter: Column
) -> DataFrame:
    """Find the triangles on each (``low``, ``middle``) edge that matches ``edge_filter``."""
    base_edges = (
        adjacency.filter(size("above") > 1)
        .withColumn("middle", explode("above"))
        .filter(edge_filter)
    )
    joined = graph.hubs.join(base_edges, adjacency.toDF("middle", "further"), "middle")
    return explode_intersection(joined, "further", "above", "high").select(
        TRIANGLE_VERTICES
    )


def triangles(graph: FriendGraph) -> DataFrame:
    """Return one row per triangle, with vertices ``low``, ``middle`` and ``high``."""
    return _close_wedges(graph, _build_oriented_adjacency(graph), lit(True))


def sides_of(found: DataFrame) -> DataFrame:
    """Explode each triangle into three rows, one per edge (``user_a``, ``user_b``)."""
    return found.select(
        "*",
        inline(
            array(*(struct(*canonical_pair_columns(*edge)) for edge in TRIANGLE_EDGES))
        ),
    )


def count_triangles_per_edge(found: DataFrame) -> DataFrame:
    """Return each triangle edge with ``n_mutual``, the number of triangles that contain it."""
    return sides_of(found).groupBy(PAIR).agg(count("*").alias("n_mutual"))


def friendship_mutual_counts(graph: FriendGraph) -> DataFrame:
    """Return every friendship with its mutual friend count, ``n_mutual``."""
    return (
        sides_of(triangles(graph))
        .withColumn("closes", lit(True))
        .unionByName(graph.friendships, allowMissingColumns=True)
        .groupBy(PAIR)
        .agg(count("closes").alias("n_mutual"))
    )


def top_mutual_friend_pairs(
    graph: FriendGraph, names: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` friendships by mutual friend count, including ties, with user names."""
    top_pairs = top_k_with_ties(
        materialize(count_triangles_per_edge(triangles(graph))), "n_mutual", k
    )
    return attach_user_columns(top_pairs, names, "left", graph.hubs)


def closest_friends(graph: FriendGraph, k: int = 3) -> DataFrame:
    """Return each user's top ``k`` friends by ``overlap``.

    Overlap is the Jaccard similarity of the two users' friend sets, excluding the users themselves.
    """
    counts = attach_user_columns(
        friendship_mutual_counts(graph), graph.degrees, hot=graph.hubs
    )
    union_size = col("n_friends_a") + col("n_friends_b") - 2 - col("n_mutual")
    overlap = coalesce(try_divide("n_mutual", union_size), lit(0.0))
    scored = both_directions(counts.select(*PAIR, "n_mutual", overlap.alias("overlap")))
    return top_per_group(scored, "user_id", [desc("overlap"), "friend_id"], k)


def wedge_count() -> Column:
    """Return a user's number of wedges (potential triangles): ``n_friends`` choose 2."""
    return expr("CAST(n_friends AS DECIMAL(19)) * (n_friends - 1) DIV 2")


def user_clustering(graph: FriendGraph) -> DataFrame:
    """Compute each user's ``n_triangles`` and local clustering coefficient."""
    vertices = triangles(graph).select(
        explode(array(*TRIANGLE_VERTICES)).alias("user_id")
    )
    counts = vertices.groupBy("user_id").agg(count("*").alias("n_triangles"))
    clustering = coalesce(try_divide("n_triangles", wedge_count()), lit(0.0))
    user_stats = graph.degrees.join(counts, "user_id", "left").fillna(0)
    return user_stats.withColumn("clustering", clustering)


def estimate_triangles(
    graph: FriendGraph, relative_error: float = 0.05, first_sample: int = 100_000
) -> DataFrame:
    """Return one row with ``est_triangles``, ``est_transitivity`` and the exact ``n_wedges``.

    Triangles are counted on about ``first_sample`` edges, sampled by hash so that the result is
    deterministic. The sample grows until its estimated margin of error is within
    ``relative_error``. In the worst case it covers all edges and the count is exact.
    """
    adjacency = _build_oriented_adjacency(graph)
    hash_fraction = pmod(xxhash64("low", "middle"), lit(_HASH_RANGE)) / _HASH_RANGE
    sample_rate = min(1.0, first_sample / max(graph.friendships.count(), 1))
    while True:
        counts = (
            _close_wedges(graph, adjacency, hash_fraction < sample_rate)
            .groupBy("low", "middle")
            .count()
        )
        sums = counts.agg(F.sum("count"), F.sum(col("count") ** 2))
        total, sum_squares = (value or 0 for value in sums.first())
        margin = _STANDARD_ERRORS * math.sqrt((1 - sample_rate) * sum_squares)
        if sample_rate == 1.0 or margin < relative_error * total:
            break
        sample_rate = min(1.0, 4 * sample_rate)
    return graph.degrees.agg(
        coalesce(F.sum(wedge_count()), lit(0)).alias("n_wedges")
    ).select(
        "n_wedges",
        lit(round(total / sample_rate)).cast("bigint").alias("est_triangles"),
        try_divide(3 * col("est_triangles"), "n_wedges").alias("est_transitivity"),
    )
