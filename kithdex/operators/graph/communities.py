"""Community detection by label propagation (faster) or modularity optimization (higher quality)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from kithdex.functions.numbers import round_for_comparison
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import (
    LINK,
    PAIR,
    attach_user_columns,
    both_directions,
    hot_users,
    canonical_pair_columns,
)
from kithdex.plans.scratch import Stage, bucketed, materialize
from kithdex.plans.sets import SetTable
from kithdex.plans.skew import skew_join, estimate_task_count

_VOTES_PER_CHECKPOINT = 2
# Updates are synchronous, so only a sample moves per sweep to stop neighbours swapping communities.
# Merged communities have few, high-weight edges and oscillate more readily than single users.
_PERCENT_OF_USERS_MOVING = 70
_PERCENT_OF_COMMUNITIES_MOVING = 50
_NEGLIGIBLE_GAIN = 1e-7


def _with_sizes(members: DataFrame, key: list[str]) -> DataFrame:
    sizes = members.groupBy(key).agg(F.count("*").alias("community_size"))
    return skew_join(members, sizes, key).select(*members.columns, "community_size")


def label_communities(graph: FriendGraph, iterations: int = 10) -> DataFrame:
    """Detect communities by label propagation.

    In each iteration, users adopt the most common label among their friends and themselves. Ties
    are broken by the lowest label, so the result is deterministic.
    """
    neighbourhoods = SetTable(
        graph.edges.union(graph.degrees.select("user_id", "user_id")), *LINK
    )
    stage = Stage.save(
        graph.degrees.select("user_id", col("user_id").alias("community_id"))
    )
    labels = stage.rows
    most_common_label = F.min(struct(-col("count"), "community_id"))["community_id"]
    for iteration in range(1, iterations + 1):
        labels = (
            neighbourhoods.fan_out(
                labels.withColumnRenamed("user_id", "voter_id"), "voter_id", "user_id"
            )
            .groupBy("user_id", "community_id")
            .count()
            .groupBy("user_id")
            .agg(most_common_label.alias("community_id"))
        )
        if iteration % _VOTES_PER_CHECKPOINT == 0 or iteration == iterations:
            stage = stage.advance(labels)
            labels = stage.rows
    return _with_sizes(labels, ["community_id"])


class _WeightedGraph:
    """One level of the Louvain hierarchy, whose nodes are the previous level's communities.

    ``ties`` holds the edges, with the number of friendships between two nodes as ``weight``; a
    self-loop counts the friendships within a node. ``volume`` is the sum of all user degrees.
    """

    def __init__(self, ties: DataFrame, volume: int, percent_moving: int):
        self.ties = ties
        self.volume = volume
        self._percent_moving = percent_moving
        self._hubs = hot_users(ties)
        self._n_tasks = estimate_task_count(ties.sparkSession, 2 * ties.count())
        links = both_directions(ties.filter(col("user_a") != col("user_b")))
        key = self._hubs.salted_keys("friend_id")
        partitioned = self._hubs.salted(links, "friend_id", "user_id").repartition(
            self._n_tasks, *key
        )
        self._links = bucketed(
            partitioned.sortWithinPartitions(key), self._n_tasks, key
        )

    def _options(self, nodes: DataFrame) -> DataFrame:
        """Return each node's current and neighbouring communities with their ``total`` strengths.

        The bucketed links are not reshuffled, and the aggregation and final join share one shuffle.
        """
        hubs = self._hubs
        user_key, friend_key = map(hubs.salted_keys, LINK)
        totals = nodes.groupBy("community").agg(F.sum("strength").alias("total"))
        assignments = skew_join(
            nodes.select("user_id", "community"), totals, "community"
        )
        friends = hubs.repeated(
            assignments.withColumnRenamed("user_id", "friend_id"), "friend_id"
        )
        neighbours = self._links.join(self._beside(friends, friend_key), friend_key)
        columns = ["user_id", col("community").alias("option"), "total"]
        candidates = neighbours.select(*columns, "weight").union(
            assignments.select(*columns, lit(0))
        )
        return (
            hubs.salted(candidates, "user_id", "option")
            .repartition(self._n_tasks, *user_key)
            .groupBy(*user_key, "option", "total")
            .agg(F.sum("weight").alias("weight"))
            .join(self._beside(hubs.repeated(nodes, "user_id"), user_key), user_key)
        )

    def _beside(self, nodes: DataFrame, key: list[str]) -> DataFrame:
        """Co-partition per-node rows with the links, in partitions small enough for a hash join."""
        return nodes.repartition(self._n_tasks, *key).hint("shuffle_hash")

    def _sweep(self, nodes: DataFrame) -> Stage:
        """Compute the current modularity and each node's best ``next`` community and ``gain``."""
        is_current = col("option") == col("community")
        volume_fraction = col("strength") / self.volume
        other_strength = col("total") - when(is_current, col("strength")).otherwise(0)
        score = col("weight") - volume_fraction * other_strength
        # Break ties in favour of the current community, then by hash.
        tiebreaker = when(is_current, 1.0).otherwise(xxhash64("option") / 2.0**64)
        rank = score + _NEGLIGIBLE_GAIN * tiebreaker
        gain = 2 * (max_by(score, rank) - F.sum(when(is_current, score))) / self.volume
        modularity_term = col("inside") + col("weight") - volume_fraction * col("total")
        moves = (
            self._options(nodes)
            .groupBy(nodes.columns)
            .agg(
                max_by("option", rank).alias("next"),
                round_for_comparison(gain, 15).alias("gain"),
                F.sum(when(is_current, modularity_term)).alias("surplus"),
            )
        )
        return Stage.save(
            moves,
            modularity=coalesce(F.sum("surplus") / self.volume, lit(0.0)),
            on_offer=coalesce(F.sum("gain"), lit(0.0)),
            keenest=F.max(struct("gain", "user_id"))["user_id"],
        )

    def find_communities(self, tolerance: float) -> Stage:
        """Move nodes until the total gain of all candidate moves is at most ``tolerance``.

        A sweep that does not improve modularity is rolled back and retried with half as many nodes.
        The node with the highest gain always moves, which guarantees that a retry succeeds.
        """
        self_loop_weight = when(
            col("user_id") == col("friend_id"), col("weight")
        ).otherwise(0)
        singletons = (
            both_directions(self.ties)
            .groupBy("user_id")
            .agg(
                F.sum("weight").alias("strength"),
                F.sum(self_loop_weight).alias("inside"),
            )
            .withColumn("community", col("user_id"))
        )
        best = self._sweep(materialize(singletons))
        percent = self._percent_moving
        seeds = count()
        while best.measures["on_offer"] > tolerance:
            is_sampled = (
                pmod(xxhash64("user_id", lit(str(next(seeds)))), lit(100)) < percent
            )
            should_move = is_sampled | (col("user_id") == best.measures["keenest"])
            community = when(should_move, col("next")).otherwise(col("community"))
            trial = self._sweep(
                best.rows.withColumn("community", community).select(singletons.columns)
            )
            if (
                trial.measures["modularity"] > best.measures["modularity"]
                or not percent
            ):
                best.discard()
                best, percent = trial, self._percent_moving
            else:
                trial.discard()
                percent //= 2
        return best

    def merged(self, communities: DataFrame) -> "_WeightedGraph":
        """Return the aggregated graph with one node per community."""
        labelled_edges = attach_user_columns(self.ties, communities, hot=self._hubs)
        edges = labelled_edges.groupBy(
            *canonical_pair_columns("community_a", "community_b")
        ).agg(F.sum("weight"))
        edges = materialize(edges.toDF(*PAIR, "weight"))
        return _WeightedGraph(edges, self.volume, _PERCENT_OF_COMMUNITIES_MOVING)


def modularity_communities(graph: FriendGraph, tolerance: float = 1e-3) -> DataFrame:
    """Detect hierarchical communities with a parallel variant of the Louvain method.

    Returns one row per ``level`` (starting at 1) and user with friends. Each level merges whole
    communities from the previous one and has a higher ``modularity``. A community's id is its
    lowest user id. Levels are added until further merging would gain no more than ``tolerance``.
    """
    level_graph = _WeightedGraph(
        ties=graph.friendships.withColumn("weight", lit(1)),
        volume=max(2 * graph.friendships.count(), 1),
        percent_moving=_PERCENT_OF_USERS_MOVING,
    )
    members = graph.degrees.select("user_id", col("user_id").alias("node"))
    levels: list[Stage] = []
    modularity = -1.0
    for level in count(1):
        result = level_graph.find_communities(tolerance)
        gain = result.measures["modularity"] - modularity
        if gain < _NEGLIGIBLE_GAIN:
            break
        modularity += gain
        communities = result.rows.select("user_id", "community")
        assignments = skew_join(
            members, communities.toDF("node", "community"), "node"
        ).select(
            lit(level).cast("bigint").alias("level"),
            "user_id",
            col("community").alias("node"),
            lit(modularity).alias("modularity"),
        )
        levels.append(Stage.save(assignments))
        members = levels[-1].rows.select("user_id", "node")
        level_graph = level_graph.merged(communities)

    hierarchy = Stage.read_together(levels)
    community_stats = hierarchy.groupBy("level", "node").agg(
        F.min("user_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_join(hierarchy, community_stats, ["level", "node"]).select(
        "level", "user_id", "community_id", "community_size", "modularity"
    )
