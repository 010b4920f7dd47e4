"""Similarity scores and degrees of separation for user pairs, whether or not they are friends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, struct, when

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import (
    PAIR,
    attach_user_columns,
    canonical_pair_columns,
    requested_pairs,
)
from kithdex.operators.profiles import key_by_friend_id
from kithdex.plans.scratch import materialize
from kithdex.plans.skew import skew_join


def pair_scores(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Score pairs by their common friends. ``pairs`` must have no duplicates or self-pairs.

    Adds ``n_mutual``, ``adamic_adar``, both users' ``n_friends`` and ``jaccard``.
    """
    common_friends = graph.hubs.join(
        graph.common_friends(pairs), key_by_friend_id(graph.degrees), "friend_id"
    )
    mutual_stats = (
        common_friends.unionByName(pairs, allowMissingColumns=True)
        .groupBy(pairs.columns)
        .agg(
            count("friend_id").alias("n_mutual"),
            F.sum(1 / log("n_friends")).alias("adamic_adar"),
        )
    )
    union_size = col("n_friends_a") + col("n_friends_b") - col("n_mutual")
    return (
        attach_user_columns(pairs, graph.degrees, "left")
        .join(mutual_stats, pairs.columns)
        .withColumn("jaccard", col("n_mutual") / union_size)
        .fillna(0, ["n_friends_a", "n_friends_b", "adamic_adar", "jaccard"])
    )


def requested_pair_scores(graph: FriendGraph, requests: DataFrame) -> DataFrame:
    """Score each request, excluding self-pairs. Pairs are deduplicated before scoring."""
    requested = requested_pairs(requests).filter(col("user_a") != col("user_b"))
    scores = pair_scores(graph, materialize(requested.select(PAIR).distinct()))
    friendships = graph.friendships.withColumn("are_friends", lit(True))
    results = scores.join(friendships, PAIR, "left").fillna(False)
    return skew_join(requested, results, PAIR).select(
        "request_id", "are_friends", "n_mutual", "jaccard", "adamic_adar"
    )


def _find_three_hop_pairs(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Return the pairs where a friend of one user has a friend in common with the other.

    The first hop starts from the lower-degree user, so a hub's list is probed rather than exploded.
    """
    first_hops = graph.friend_sets.members_of_smaller(pairs, *PAIR, "via_id", "far_id")
    paths = materialize(
        first_hops.select(
            struct(*PAIR).alias("asked"), *canonical_pair_columns("via_id", "far_id")
        )
    )
    candidate_pairs = materialize(paths.select(PAIR).distinct())
    two_hop_pairs = graph.common_friends(candidate_pairs).select(PAIR).distinct()
    return (
        skew_join(paths, two_hop_pairs, PAIR, "left_semi").select("asked.*").distinct()
    )


def requested_pair_separation(graph: FriendGraph, requests: DataFrame) -> DataFrame:
    """Return each request's shortest path length as ``hops``: 0 to 3, or null if further apart."""
    requested = requested_pairs(requests)
    direct_hops = when(col("user_a") == col("user_b"), 0).otherwise(col("hops"))
    within_one = materialize(
        requested.select(PAIR)
        .distinct()
        .join(graph.friendships.withColumn("hops", lit(1)), PAIR, "left")
        .withColumn("hops", direct_hops.cast("bigint"))
    )

    def update_distances(
        distances: DataFrame, reached: DataFrame, hops: int
    ) -> DataFrame:
        updates = reached.select(*PAIR, lit(hops).alias("hops"))
        return (
            distances.unionByName(updates)
            .groupBy(PAIR)
            .agg(F.min("hops").alias("hops"))
        )

    def filter_unresolved(distances: DataFrame) -> DataFrame:
        return distances.filter(col("hops").isNull()).select(PAIR)

    within_two = materialize(
        update_distances(
            within_one, graph.common_friends(filter_unresolved(within_one)), 2
        )
    )
    within_three = update_distances(
        within_two, _find_three_hop_pairs(graph, filter_unresolved(within_two)), 3
    )
    return skew_join(requested, within_three, PAIR).select("request_id", "hops")
