"""Graph-level summary statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
)

from kithdex.operators.events import is_add, filter_valid_events
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.graph.triangles import (
    wedge_count,
    friendship_mutual_counts,
    triangles,
)
from kithdex.operators.links import (
    LINK,
    PAIR,
    canonical_pair_columns,
    filter_valid_links,
)


def _degrees_at_both_ends(graph: FriendGraph) -> DataFrame:
    """Return ``n_friends`` and ``friend_degree`` for both directions of each friendship."""
    degree_cols = ["n_friends_a", "n_friends_b"]
    degree_structs = [
        struct(col(user_col).alias("n_friends"), col(friend_col).alias("friend_degree"))
        for user_col, friend_col in (degree_cols, reversed(degree_cols))
    ]
    return graph.friendships_with(graph.degrees).select(inline(array(*degree_structs)))


def graph_summary(graph: FriendGraph) -> DataFrame:
    """Return one row with graph size, reciprocity, triangle count, transitivity and assortativity.

    Assortativity is the correlation between the degrees of a friendship's endpoints. Undefined
    ratios are null.
    """
    links = (
        filter_valid_links(graph.links)
        .filter(col("user_id") != col("friend_id"))
        .distinct()
    )
    # Both endpoints have the same degree distribution, so either variance normalises the covariance.
    correlation = try_divide(
        covar_pop("n_friends", "friend_degree"), var_pop("n_friends")
    )
    metric_dfs = [
        links.agg(count("*").alias("n_links")),
        triangles(graph).agg(count("*").alias("n_triangles")),
        _degrees_at_both_ends(graph).agg(correlation.alias("assortativity")),
    ]
    totals = graph.degrees.agg(
        count("*").alias("n_users"),
        coalesce(F.sum("n_friends"), lit(0)).alias("n_edges"),
        F.sum(wedge_count()).alias("n_wedges"),
    )
    for metric_df in metric_dfs:
        totals = totals.unionByName(metric_df, allowMissingColumns=True)
    return totals.agg(*(F.max(name).alias(name) for name in totals.columns)).select(
        "n_links",
        "n_users",
        expr("n_edges DIV 2").alias("n_friendships"),
        try_divide("n_edges", "n_links").alias("reciprocity"),
        "n_triangles",
        try_divide(3 * col("n_triangles"), "n_wedges").alias("transitivity"),
        "assortativity",
    )


def degree_distribution(graph: FriendGraph) -> DataFrame:
    """Return the user count, complementary CDF and mean friend degree for each degree."""
    histogram = (
        graph.users.join(graph.degrees, "user_id", "left")
        .fillna(0)
        .groupBy("n_friends")
        .agg(count("*").alias("n_users"))
    )
    mean_friend_degrees = (
        _degrees_at_both_ends(graph)
        .groupBy("n_friends")
        .agg(avg("friend_degree").alias("mean_friend_degree"))
    )
    # Unpartitioned windows are safe: one row per distinct degree, at most 2 * sqrt(friendships).
    cumulative_window = Window.orderBy(desc("n_friends"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("n_users").over(cumulative_window) / F.sum("n_users").over(
        total_window
    )
    return histogram.withColumn("share_at_least", share).join(
        mean_friend_degrees, "n_friends", "left"
    )


def unfriending_by_mutual_count(graph: FriendGraph, events: DataFrame) -> DataFrame:
    """Count the friendships ever removed by either user, grouped by mutual friend count."""
    removals = filter_valid_events(events).filter(~is_add())
    removed_pairs = removals.select(
        *canonical_pair_columns(*LINK), lit(True).alias("broken")
    ).distinct()
    return (
        friendship_mutual_counts(graph)
        .join(removed_pairs, PAIR, "left")
        .groupBy("n_mutual")
        .agg(count("*").alias("n_friendships"), count("broken").alias("n_broken"))
        .withColumn("broken_share", col("n_broken") / col("n_friendships"))
    )
