"""Queries over raw friend lists, including one-sided links, and their intersections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithdex.functions.formats import format_list
from kithdex.operators import history, links, mutual
from kithdex.queries.inputs import load_exported_friend_lists, output_path
from kithdex.sources.parsers import parse_friend_lines
from kithdex.sources.tables import read_table, write_table


def parse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported friend line with its numeric ids, or null if any id is invalid."""
    return parse_friend_lines(read_table(spark, data_dir, "friend_lines")).drop(
        "status"
    )


def drop_friendless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the exported friend lines with a parseable friend list."""
    return links.drop_friendless(parse_ids(spark, data_dir)).drop("line")


def distinct_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each exported friend list, keeping the first occurrence of each id."""
    return links.deduplicate_lists(load_exported_friend_lists(spark, data_dir))


def explode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the exported friend lists into one row per entry."""
    return links.explode_edges(load_exported_friend_lists(spark, data_dir))


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per linked pair in the stored graph, showing which link directions exist."""
    return links.canonical_pairs(read_table(spark, data_dir, "friend_links"))


def select_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked pairs that appear in ``pair_requests``."""
    requests = read_table(spark, data_dir, "pair_requests")
    return links.select_pairs(canonical_pairs(spark, data_dir), requests)


def pair_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stored list sizes and overlap for every linked pair, including one-sided links."""
    return mutual.pair_neighborhoods(read_table(spark, data_dir, "friend_links"))


def intersect_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of mutual friends for every linked pair in the stored graph."""
    return mutual.mutual_friends(read_table(spark, data_dir, "friend_links"))


def mutual_friend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per linked pair and mutual friend, which avoids oversized rows."""
    return mutual.mutual_friend_rows(read_table(spark, data_dir, "friend_links"))


def requested_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of the linked pairs that appear in ``pair_requests``."""
    requested_pairs = mutual.mutual_friends(
        read_table(spark, data_dir, "friend_links"),
        read_table(spark, data_dir, "pair_requests"),
    )
    return requested_pairs.withColumn(
        "mutual_friends", format_list(col("mutual_friends"))
    )


def mutual_friends_at_add_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends for each added link as of the time it was added."""
    return history.mutual_friends_at_add_time(
        read_table(spark, data_dir, "friend_links"),
        read_table(spark, data_dir, "link_events"),
    )


def friendship_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table with the start and end of each friendship period."""
    links = read_table(spark, data_dir, "friend_links")
    periods = history.friendship_periods(
        links, read_table(spark, data_dir, "link_events")
    )
    return write_table(periods, output_path(spark, "friendship_periods"))
