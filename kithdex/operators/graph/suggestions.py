"""Friend suggestions ranked by exact mutual friend counts.

Generating all pairs of a hub's friends is too expensive, but hubs still count as mutual friends.
Each user therefore defers their most popular friends (see :mod:`kithdex.plans.pairing`), which finds
every candidate except those who share only deferred friends with the user. Users who defer the same
set of friends score at least its size, and ties are broken by lowest id, so only the few lowest ids
per set can appear in anyone's top k. Those candidates are added directly.

When a large group shares more hubs than the subsets can cover, users defer many more friends, and
each hub pairs equivalence classes of its friends instead of individual friends. Suggestions for
large groups of accounts with identical friend sets are computed once and reused.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_get,
    bit_xor,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kithdex import settings
from kithdex.operators.events import filter_non_self_adds
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import LINK, PAIR, both_directions, canonical_pair_columns
from kithdex.operators.profiles import key_by_friend_id
from kithdex.plans.ordered import number_rows
from kithdex.plans.pairing import Memberships, count_shared_groups, tiled_join
from kithdex.plans.ranking import RankedLists, top_per_group
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import skew_join

# Enumerate all subsets of this many of a user's most popular friends (2 ** 6 subsets).
_MAX_IN_SUBSETS = 6
# Maximum length of the deferred friends array shuffled with each friend list entry.
_MAX_DEFERRED = 256


def _to_cooccurrences(candidates: DataFrame, n_deferred: Column) -> DataFrame:
    return candidates.filter(col("user_id") != col("other_id")).select(
        *canonical_pair_columns("user_id", "other_id"),
        lit(0).alias("weight"),
        n_deferred.alias("n_deferred")
    )


def _lowest_ids_per_set(users: DataFrame, min_mutual: int) -> DataFrame:
    """Pair each user with the lowest ids that defer each subset of the user's top friends."""
    subset = F.filter("deferred", lambda _, index: bit_get("mask", index) == 1)
    members = materialize(
        users.withColumn("deferred", F.slice("deferred", 1, _MAX_IN_SUBSETS))
        .withColumn(
            "mask", explode(expr("sequence(1, shiftleft(1, size(deferred)) - 1)"))
        )
        .filter(bit_count("mask") >= min_mutual)
        .select("user_id", subset.alias("subset"), "n_needed")
    )
    lowest_ids = RankedLists(
        members.withColumnRenamed("user_id", "other_id"), "subset", "other_id"
    )
    return _to_cooccurrences(lowest_ids.first(members, "n_needed"), size("subset"))


def _lowest_ids_per_class(users: DataFrame, min_mutual: int) -> DataFrame:
    """Find the top candidates through deferred friends not covered by the enumerated subsets.

    A user's *class* at a hub is the prefix of their deferred friends ending at that hub. At two
    users' least popular shared hub, their classes contain all their shared hubs. Each class pair is
    thus scored once, and only the lowest ids of a class's best matches can make its members' top k.
    """
    prefix = F.slice("deferred", 1, col("pos") + 1)
    members = materialize(
        users.select("*", posexplode("deferred").alias("pos", "hub"))
        .filter(col("pos") + 1 >= min_mutual)
        .select("user_id", "n_needed", "hub", prefix.alias("class"))
    )
    classes = materialize(
        members.groupBy("hub", "class").agg(F.max("n_needed").alias("n_needed"))
    )
    with_counts = skew_join(classes, classes.groupBy("hub").count(), "hub")
    is_long = size("class") > _MAX_IN_SUBSETS

    def join_on_hub(left: DataFrame, right: DataFrame) -> DataFrame:
        return tiled_join(
            left, right.selectExpr("hub", "count", "class AS other"), "hub", "count"
        )

    pairs = join_on_hub(with_counts.filter(is_long), with_counts).union(
        join_on_hub(with_counts.filter(~is_long), with_counts.filter(is_long))
    )
    n_shared = size(array_intersect("class", "other")).alias("n_shared")
    scored = materialize(
        pairs.select("class", "n_needed", "other", n_shared).filter(
            col("n_shared") >= min_mutual
        )
    )
    ids = members.selectExpr("class AS other", "user_id AS other_id")
    min_ids = ids.groupBy("other").agg(F.min("other_id").alias("lowest"))
    best_first = [desc("n_shared"), "lowest"]
    ranked = number_rows(
        skew_join(scored, min_ids, "other"), "place", within="class", order=best_first
    )
    # Each higher-ranked class contributes at least one id that outranks every id in this class.
    quotas = materialize(
        ranked.withColumn("room", expr("n_needed - place + 1")).filter("room > 0")
    )
    sort_key = struct((-col("n_shared")).alias("rank"), "other_id").alias("offer")
    candidates = (
        RankedLists(ids, "other", "other_id")
        .first(quotas, "room")
        .select("class", sort_key)
    )
    top_candidates = RankedLists(candidates, "class", "offer").first(
        members, "n_needed"
    )
    return _to_cooccurrences(top_candidates.select("user_id", "offer.*"), -col("rank"))


def _has_hot_prefix(deferred: DataFrame) -> bool:
    """Check whether a large group of users defers the same ``_MAX_IN_SUBSETS`` friends."""
    prefix_counts = (
        deferred.filter(size("deferred") == _MAX_IN_SUBSETS).groupBy("deferred").count()
    )
    threshold = settings.LARGE_GROUP_SIZE.read(deferred.sparkSession)
    return not prefix_counts.filter(col("count") > threshold).isEmpty()


def candidate_cooccurrences(
    graph: FriendGraph, edges: DataFrame, k: int, min_mutual: int
) -> DataFrame:
    """Return co-occurrences for counting mutual friends, complete for every possible top-k pair.

    ``edges`` must include each popular friend's ``n_friends`` and is scanned several times.
    """
    groups = edges.select(*LINK, "n_friends").toDF("member", "group", "size")
    entries = groups.withColumn("weight", lit(1))
    memberships = Memberships(entries, _MAX_IN_SUBSETS, graph.hubs)
    finders = [_lowest_ids_per_set]
    if _has_hot_prefix(memberships.deferred):
        memberships = Memberships(entries, _MAX_DEFERRED, graph.hubs)
        finders.append(_lowest_ids_per_class)
    # Over-fetch, since the top ids may include the user and their friends, who cannot be suggested.
    users = (
        memberships.deferred.withColumnRenamed("member", "user_id")
        .join(graph.degrees, "user_id")
        .withColumn("n_needed", col("n_friends") + 1 + k)
    )
    cooccurrences = memberships.meetings().toDF(*PAIR, "weight", "n_deferred")
    return reduce(
        DataFrame.unionByName,
        (find(users, min_mutual) for find in finders),
        cooccurrences,
    )


def _join_edges_with_users(
    graph: FriendGraph, edges: DataFrame, users: Stage, on: str, how: str
) -> DataFrame:
    """Join edges to ``users``, broadcasting if small or else materializing to keep scans cheap."""
    if users.n_rows <= settings.ROWS_PER_TASK.read(edges.sparkSession):
        return edges.join(broadcast(users.rows), on, how)
    return materialize(graph.hubs.join(edges, users.rows, on, how))


def _edges_with_popularity(graph: FriendGraph) -> DataFrame:
    """Return edges with the friend's ``n_friends``, or 0 if not popular enough to be deferred."""
    is_popular = col("n_friends") > settings.LARGE_GROUP_SIZE.read(
        graph.links.sparkSession
    )
    popular = Stage.save(key_by_friend_id(graph.degrees.filter(is_popular)))
    return _join_edges_with_users(
        graph, graph.edges, popular, "friend_id", "left"
    ).fillna(0, ["n_friends"])


def _find_redundant_users(graph: FriendGraph, edges: DataFrame, k: int) -> DataFrame:
    """Find users whose friends are all popular and identical to those of ``k + 1`` lower ids.

    These users are never suggested, and get the same suggestions as the last of those ids,
    ``stand_in``. Duplicates with any non-popular friend form groups too small to cause skew.
    Friend sets are compared by a 128-bit fingerprint.
    """
    digests = (bit_xor(xxhash64(lit(seed), "friend_id")) for seed in (1, 2))
    users = materialize(
        edges.filter(col("n_friends") > 0)
        .groupBy("user_id")
        .agg(count("*").alias("n_popular"), array(*digests).alias("fingerprint"))
        .join(graph.degrees, "user_id")
        .filter(col("n_popular") >= col("n_friends"))
        .select("user_id", "fingerprint")
    )
    representatives = (
        top_per_group(users, "fingerprint", ["user_id"], k + 1)
        .filter(col("place") > k)
        .select("fingerprint", col("user_id").alias("stand_in"))
    )
    duplicates = skew_join(users, representatives, "fingerprint")
    return duplicates.filter(col("user_id") > col("stand_in")).drop("fingerprint")


def _rank_non_friends(
    graph: FriendGraph, edges: DataFrame, k: int, min_mutual: int
) -> DataFrame:
    """Rank suggestions among users in ``edges``, which must have popular friends' ``n_friends``."""
    non_friends = (
        candidate_cooccurrences(graph, edges, k, min_mutual)
        .groupBy(PAIR)
        .agg(count_shared_groups().alias("n_mutual"))
        .filter(col("n_mutual") >= min_mutual)
        .join(graph.friendships, PAIR, "left_anti")
    )
    candidates = both_directions(non_friends).withColumnRenamed(
        "friend_id", "candidate_id"
    )
    return top_per_group(candidates, "user_id", [desc("n_mutual"), "candidate_id"], k)


def friend_suggestions(
    graph: FriendGraph, k: int = 10, min_mutual: int = 2
) -> DataFrame:
    """Return each user's top ``k`` non-friends by mutual friends, breaking ties by lowest id."""
    edges = _edges_with_popularity(graph)
    redundant = Stage.save(_find_redundant_users(graph, edges, k))
    if not redundant.n_rows:
        return _rank_non_friends(graph, edges, k, min_mutual)
    pruned_edges = _join_edges_with_users(
        graph, edges, redundant, "user_id", "left_anti"
    )
    top_k = materialize(_rank_non_friends(graph, pruned_edges, k, min_mutual))
    copied = skew_join(
        redundant.rows, top_k.withColumnRenamed("user_id", "stand_in"), "stand_in"
    )
    return top_k.unionByName(copied.drop("stand_in"))


def _get_non_friend_adds(graph: FriendGraph, events: DataFrame) -> DataFrame:
    """Return distinct adds between non-friends. Joining by pair shuffles each friendship once."""
    by_a = col("user_id") < col("friend_id")
    pairs = (
        filter_non_self_adds(events)
        .groupBy(canonical_pair_columns(*LINK))
        .agg(bool_or(by_a).alias("by_a"), bool_or(~by_a).alias("by_b"))
        .join(graph.friendships, PAIR, "left_anti")
    )
    was_added = when(by_a, col("by_a")).otherwise(col("by_b"))
    return both_directions(pairs).filter(was_added).select(LINK)


def backtest(graph: FriendGraph, events: DataFrame, k: int = 10) -> DataFrame:
    """Evaluate how well suggestions predict later adds, for each ``list_length`` up to ``k``.

    A target is a distinct add of a non-friend. ``hit_share`` (precision) is the fraction of
    suggestions that were targets, and ``recall`` is the fraction of targets that were suggested.
    """
    targets = Stage.save(_get_non_friend_adds(graph, events).withColumn("hit", lit(1)))
    counts_by_rank = (
        friend_suggestions(graph, k)
        .withColumnsRenamed({"candidate_id": "friend_id", "place": "list_length"})
        .join(targets.rows, LINK, "left")
        .groupBy("list_length")
        .agg(count("*").alias("n_suggested"), count("hit").alias("n_hits"))
    )
    lengths = events.sparkSession.range(1, k + 1, numPartitions=1).toDF("list_length")
    running_window = Window.orderBy("list_length")
    return (
        lengths.join(counts_by_rank, "list_length", "left")
        .fillna(0)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("n_suggested", "n_hits")
            }
        )
        .withColumn("n_targets", lit(targets.n_rows).cast("bigint"))
        .withColumn("hit_share", try_divide("n_hits", "n_suggested"))
        .withColumn("recall", try_divide("n_hits", "n_targets"))
    )
