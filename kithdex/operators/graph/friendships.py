"""The friendship graph and the representations shared by graph analyses."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from kithdex.operators.links import (
    LINK,
    PAIR,
    attach_user_columns,
    both_directions,
    canonical_pairs,
    hot_users,
    is_reciprocal,
    build_friend_sets,
)
from kithdex.operators.profiles import key_by_friend_id
from kithdex.plans.scratch import materialize
from kithdex.plans.sets import SetTable
from kithdex.plans.skew import HotKeys


class FriendGraph:
    """An undirected graph of links, excluding duplicates, nulls, self-links and one-way links.

    Each representation is computed lazily and cached, so one graph can serve many analyses.
    """

    def __init__(self, links: DataFrame):
        self.links = links

    @cached_property
    def friendships(self) -> DataFrame:
        """One row per friendship, with ``user_a < user_b``."""
        return materialize(
            canonical_pairs(self.links).filter(is_reciprocal()).select(PAIR)
        )

    @cached_property
    def edges(self) -> DataFrame:
        """Each friendship in both directions, as ``user_id`` and ``friend_id``."""
        return both_directions(self.friendships)

    @cached_property
    def degrees(self) -> DataFrame:
        """The degree, ``n_friends``, of each ``user_id`` with at least one friend."""
        return materialize(
            self.edges.groupBy("user_id").agg(count("*").alias("n_friends"))
        )

    @cached_property
    def users(self) -> DataFrame:
        """The distinct ``user_id`` values in the links, including users without friends."""
        return self.links.select("user_id").distinct()

    @cached_property
    def hubs(self) -> HotKeys:
        """High-degree users whose friendships must be spread across tasks to avoid skew."""
        return hot_users(self.friendships)

    @cached_property
    def friend_sets(self) -> SetTable:
        """Each user's friend set, packed for set intersection and message passing."""
        return SetTable(self.edges, *LINK)

    def edges_with(self, friend_attrs: DataFrame, how: str = "inner") -> DataFrame:
        """Join the edges to ``friend_attrs``, matching ``friend_id`` to its ``user_id``."""
        return self.hubs.join(
            self.edges, key_by_friend_id(friend_attrs), "friend_id", how
        )

    def friendships_with(self, user_attrs: DataFrame) -> DataFrame:
        """Return friendships between users in ``user_attrs``, with its columns for both users."""
        return attach_user_columns(self.friendships, user_attrs, hot=self.hubs)

    def common_friends(self, pairs: DataFrame) -> DataFrame:
        """Return one row per input row and mutual ``friend_id``. Pairs need not be friends."""
        return self.friend_sets.shared_members(pairs, *PAIR, "friend_id")

    def mutual_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the mutual friend count, ``n_mutual``, to ``pairs``, which must be distinct.

        Builds friend sets only for users in ``pairs``, so it works best on a small subset of users.
        """
        return (
            build_friend_sets(pairs, self.edges)
            .shared_members(pairs, *PAIR, "friend_id")
            .unionByName(pairs, allowMissingColumns=True)
            .groupBy(pairs.columns)
            .agg(count("friend_id").alias("n_mutual"))
        )

    def tell_friends(self, messages: DataFrame, n_rows: int = 0) -> DataFrame:
        """Fan out each user's messages to all their friends, with the recipient as ``user_id``."""
        with_sender = messages.withColumnRenamed("user_id", "sender_id")
        return self.friend_sets.fan_out(with_sender, "sender_id", "user_id", n_rows)
