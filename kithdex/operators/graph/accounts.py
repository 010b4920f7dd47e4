"""Merge duplicate accounts into their main accounts.

An *account map* has one row per duplicate ``user_id``, with its ``main_user_id``. The main account
has the lowest id among the matching profiles, so it is never a duplicate itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull

from kithdex.operators.graph.demographics import duplicate_accounts
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import LINK, filter_valid_links
from kithdex.plans.skew import HotKeys

# Minimum mutual friends for accounts with the same name and birth date to count as one person.
DEFAULT_MIN_MUTUAL = 2


def account_map(
    graph: FriendGraph, profiles: DataFrame, min_mutual: int = DEFAULT_MIN_MUTUAL
) -> DataFrame:
    """Return likely duplicates with at least ``min_mutual`` mutual friends, including the count."""
    return duplicate_accounts(graph, profiles).filter(col("n_mutual") >= min_mutual)


def merge_links(links: DataFrame, account_map: DataFrame) -> DataFrame:
    """Remap both endpoints of each link to their main accounts and deduplicate.

    Links between two accounts of one person are dropped, but existing self-links are kept.
    ``n_sources`` counts the distinct stored links merged into each output link, and ``was_stored``
    is true if the output link is one of them.
    """
    mapped_links = filter_valid_links(links).distinct()
    for endpoint in LINK:
        main_ids = account_map.select("user_id", "main_user_id").toDF(
            endpoint, f"main_{endpoint}"
        )
        mapped_links = HotKeys.find(links, endpoint).join(
            mapped_links, main_ids, endpoint, "left"
        )
    user_id, friend_id = (coalesce(f"main_{endpoint}", endpoint) for endpoint in LINK)
    is_unchanged = isnull("main_user_id") & isnull("main_friend_id")
    return (
        mapped_links.filter(
            (user_id != friend_id) | (col("user_id") == col("friend_id"))
        )
        .groupBy(user_id.alias("user_id"), friend_id.alias("friend_id"))
        .agg(count("*").alias("n_sources"), bool_or(is_unchanged).alias("was_stored"))
    )


def drop_duplicate_profiles(profiles: DataFrame, account_map: DataFrame) -> DataFrame:
    """Drop the profiles of duplicate accounts, leaving the rest unchanged."""
    return profiles.join(account_map, "user_id", "left_anti").select(profiles.columns)
