"""Structural queries over the stored friendship graph, where a friendship is a reciprocal link."""

from pyspark.sql import DataFrame, SparkSession

from kithdex.operators.graph import (
    centrality,
    closeness,
    communities,
    components,
    cores,
    distances,
    reach,
    suggestions,
    summaries,
    triangles,
    truss,
    walks,
)
from kithdex.queries.inputs import load_friend_graph, load_current_profiles
from kithdex.sources.tables import read_table


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten non-friends by mutual friend count."""
    return suggestions.friend_suggestions(load_friend_graph(spark, data_dir))


def suggestion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count later link additions predicted by the top k mutual-friend suggestions (k = 1 to 10)."""
    events = read_table(spark, data_dir, "link_events")
    return suggestions.backtest(load_friend_graph(spark, data_dir), events)


def random_walk_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten non-friends by personalised PageRank, not limited to two hops."""
    return walks.random_walk_suggestions(load_friend_graph(spark, data_dir))


def requested_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of each requested pair based on their mutual friends."""
    requests = read_table(spark, data_dir, "pair_requests")
    return closeness.requested_pair_scores(load_friend_graph(spark, data_dir), requests)


def requested_pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each requested pair is a first-, second- or third-degree connection."""
    requests = read_table(spark, data_dir, "pair_requests")
    return closeness.requested_pair_separation(
        load_friend_graph(spark, data_dir), requests
    )


def top_mutual_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 friendships by mutual friend count, with both usernames."""
    usernames = load_current_profiles(spark, data_dir, "username")
    return triangles.top_mutual_friend_pairs(
        load_friend_graph(spark, data_dir), usernames
    )


def closest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends by neighborhood overlap."""
    return triangles.closest_friends(load_friend_graph(spark, data_dir))


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return triangles.user_clustering(load_friend_graph(spark, data_dir))


def mutual_friend_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truss subgraph, within which every friendship has at least two mutual friends."""
    return truss.mutual_friend_truss(load_friend_graph(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph's size, reciprocity, triangles, transitivity and assortativity."""
    return summaries.graph_summary(load_friend_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by degree and summarize the degrees of their friends."""
    return summaries.degree_distribution(load_friend_graph(spark, data_dir))


def unfriending_by_mutual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unfriending rate by mutual friend count."""
    events = read_table(spark, data_dir, "link_events")
    return summaries.unfriending_by_mutual_count(
        load_friend_graph(spark, data_dir), events
    )


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.friend_components(load_friend_graph(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components among each user's friends, such as family and work circles."""
    return components.friend_circles(load_friend_graph(spark, data_dir))


def hops_from_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's shortest-path distance and next hop to the highest-degree user."""
    return distances.hops_from_top_user(load_friend_graph(spark, data_dir))


def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank over the directed friend links."""
    return centrality.pagerank(read_table(spark, data_dir, "friend_links"))


def widest_reach_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 100 users by greedy maximum coverage, each reaching the most uncovered users."""
    return reach.select_max_coverage_users(load_friend_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition."""
    return cores.core_numbers(load_friend_graph(spark, data_dir))


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with fast, deterministic label propagation."""
    return communities.label_communities(load_friend_graph(spark, data_dir))


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hierarchical communities by modularity optimization."""
    return communities.modularity_communities(load_friend_graph(spark, data_dir))
