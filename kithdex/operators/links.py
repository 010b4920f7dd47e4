"""Conversions between friend lists, directed links and unordered user pairs.

A *link* is a directed edge: ``user_id`` lists ``friend_id``. A *pair* has ``user_a <= user_b``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    posexplode,
    size,
    struct,
    when,
)

from kithdex.plans.scratch import materialize
from kithdex.plans.sets import SetTable
from kithdex.plans.skew import HotKeys, skew_join

LINK = ["user_id", "friend_id"]
PAIR = ["user_a", "user_b"]


def canonical_pair_columns(first: str, second: str) -> list[Column]:
    """Order two non-null ids as ``user_a`` and ``user_b``, so both directions share one key."""
    return [
        least(first, second).alias("user_a"),
        greatest(first, second).alias("user_b"),
    ]


def drop_friendless(adjacency: DataFrame) -> DataFrame:
    """Keep only rows with a non-empty ``friends`` list."""
    return adjacency.filter(size("friends") > 0)


def deduplicate_lists(df: DataFrame, column: str = "friends") -> DataFrame:
    """Deduplicate each list, keeping the first occurrence of each value."""
    return df.withColumn(column, array_distinct(column))


def explode_edges(adjacency: DataFrame) -> DataFrame:
    """Explode ``friends`` into one row per entry, with a zero-based ``pos`` and ``friend_id``."""
    return adjacency.select("*", posexplode("friends").alias("pos", "friend_id")).drop(
        "friends"
    )


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Select the id columns of links with a non-null ``friend_id``. Duplicates are kept."""
    return links.filter(col("friend_id").isNotNull()).select(LINK)


def pairs_with_duplicates(links: DataFrame) -> DataFrame:
    """Map each link to its canonical pair, keeping duplicates. Requires no shuffle."""
    return filter_valid_links(links).select(canonical_pair_columns(*LINK))


def canonical_pairs(links: DataFrame) -> DataFrame:
    """Aggregate links into one row per pair, with ``n_entries`` and ``listed_by``.

    ``listed_by`` is ``both``, ``a`` or ``b`` depending on who lists the other user, or ``self``
    for a self-link.
    """
    listed_by = (
        when(col("user_a") == col("user_b"), "self")
        .when(F.max("user_id") == col("user_a"), "a")
        .when(F.min("user_id") == col("user_b"), "b")
        .otherwise("both")
    )
    return (
        filter_valid_links(links)
        .select("user_id", *canonical_pair_columns(*LINK))
        .groupBy(PAIR)
        .agg(count("*").alias("n_entries"), listed_by.alias("listed_by"))
    )


def is_reciprocal() -> Column:
    """Return whether the two users in a :func:`canonical_pairs` row list each other."""
    return col("listed_by") == "both"


def both_directions(pairs: DataFrame) -> DataFrame:
    """Expand each pair into its two directed links, keeping the other columns."""
    directions = [
        struct(col(user).alias("user_id"), col(friend).alias("friend_id"))
        for user, friend in (PAIR, reversed(PAIR))
    ]
    return pairs.select(inline(array(*directions)), "*").drop(*PAIR)


def pairs_to_links(pairs: DataFrame) -> DataFrame:
    """Reconstruct the distinct links from :func:`canonical_pairs` without another shuffle."""
    source_ids = (
        when(is_reciprocal(), array(*PAIR))
        .when(col("listed_by") == "b", array("user_b"))
        .otherwise(array("user_a"))
    )
    friend_id = when(col("user_id") == col("user_a"), col("user_b")).otherwise(
        col("user_a")
    )
    return pairs.withColumn("user_id", explode(source_ids)).select(
        "user_id", friend_id.alias("friend_id"), "listed_by"
    )


def build_friend_sets(pairs: DataFrame, links: DataFrame) -> SetTable:
    """Build packed friend sets for only the users in ``pairs``. ``links`` must be distinct."""
    users = materialize(both_directions(pairs).select("user_id").distinct())
    filtered_links = skew_join(links.select(LINK), users, "user_id", "left_semi")
    return SetTable(filtered_links, *LINK, sized_like=links)


def hot_users(pairs: DataFrame) -> HotKeys:
    """Find the users who appear in enough pairs to be hot keys."""
    return HotKeys.find(pairs.select(explode(array(*PAIR)).alias("user_id")), "user_id")


def attach_user_columns(
    pairs: DataFrame, users: DataFrame, how: str = "inner", hot: HotKeys | None = None
) -> DataFrame:
    """Join the columns of ``users`` (one row per ``user_id``) as ``<name>_a`` and ``<name>_b``."""
    hot = hot_users(pairs) if hot is None else hot
    value_cols = [name for name in users.columns if name != "user_id"]
    for side in "ab":
        renamed = [f"{name}_{side}" for name in value_cols]
        side_users = users.select("user_id", *value_cols).toDF(f"user_{side}", *renamed)
        pairs = hot.join(pairs, side_users, f"user_{side}", how).select(
            *pairs.columns, *renamed
        )
    return pairs


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Key requests by canonical pair, dropping those with a null ``user_id`` or ``other_id``."""
    complete = requests.dropna(subset=["user_id", "other_id"])
    return complete.select("*", *canonical_pair_columns("user_id", "other_id")).drop(
        "user_id", "other_id"
    )


def select_pairs(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter ``pairs`` to those that match a request, with the ids in either order."""
    return pairs.join(
        requested_pairs(requests).select(PAIR).distinct(), PAIR, "left_semi"
    )
