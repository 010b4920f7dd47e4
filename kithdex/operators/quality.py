"""Audits, reconciliation and cleaning of friend lists and profile files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.index import tokenize
from kithdex.operators.links import (
    LINK,
    both_directions,
    explode_edges,
    filter_valid_links,
)
from kithdex.operators.profiles import key_by_friend_id
from kithdex.plans.ordered import concat_sorted
from kithdex.plans.scratch import materialize
from kithdex.plans.skew import HotKeys


def friend_list_audit(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count each user's null, duplicate, one-sided and orphaned entries, and flag self-links."""
    known_users = profiles.select("user_id", lit(True).alias("has_profile")).distinct()
    # Emit a marker row for each reverse link, so that one aggregation covers both directions.
    reverse_markers = filter_valid_links(links).select("friend_id", "user_id", lit(0))
    entries = (
        links.select(*LINK, lit(1).alias("n_rows"))
        .union(reverse_markers)
        .groupBy(LINK)
        .agg(
            F.sum("n_rows").alias("n_rows"), (F.min("n_rows") == 0).alias("listed_back")
        )
        .filter(col("n_rows") > 0)
    )
    enriched = HotKeys.find(links, "friend_id").join(
        entries, key_by_friend_id(known_users), "friend_id", "left"
    )
    has_friend_id = isnotnull("friend_id")
    audit = enriched.groupBy("user_id").agg(
        F.sum(when(has_friend_id, 0).otherwise(col("n_rows"))).alias("n_null"),
        F.count("friend_id").alias("n_listed"),
        F.sum(when(has_friend_id, col("n_rows") - 1).otherwise(0)).alias("n_repeats"),
        bool_or(col("user_id").eqNullSafe(col("friend_id"))).alias("lists_self"),
        count_if(has_friend_id & ~col("listed_back")).alias("n_one_sided"),
        count_if(has_friend_id & isnull("has_profile")).alias("n_no_profile"),
    )
    return audit.join(known_users, "user_id", "left").fillna(False)


def friend_export_diff(exported: DataFrame, stored_links: DataFrame) -> DataFrame:
    """Diff exported friend lists against stored links, marking changes ``gained`` or ``lost``.

    ``user_in_export`` distinguishes a removed friend from a user who is missing from the export.
    """
    all_links = (
        explode_edges(exported)
        .select(*LINK, lit(True).alias("is_exported"))
        .union(filter_valid_links(stored_links).withColumn("is_exported", lit(False)))
    )
    change_type = when(col("is_exported"), "gained").otherwise("lost")
    changes = (
        all_links.groupBy(LINK)
        .agg(
            F.min("is_exported").alias("only_exported"),
            F.max("is_exported").alias("is_exported"),
        )
        .filter(col("only_exported") | ~col("is_exported"))
        .select(*LINK, change_type.alias("change_type"))
    )
    exported_users = exported.select(
        "user_id", lit(True).alias("user_in_export")
    ).distinct()
    return (
        HotKeys.find(all_links, "user_id")
        .join(changes, exported_users, "user_id", "left")
        .fillna(False)
    )


def clean_friend_lists(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Build each user's sorted, comma-separated ``friend_list``, dropping users with no profile."""
    valid_pairs = graph.friendships_with(profiles.select("user_id").distinct())
    edges = both_directions(materialize(valid_pairs) if graph.hubs else valid_pairs)
    lists = concat_sorted(edges, "user_id", "friend_id", ",", hot=graph.hubs)
    return lists.select("user_id", col("items").alias("friend_list"))


def field_summary(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Profile each field of delimited lines: completeness, cardinality and most frequent value."""
    counts = tokenize(lines, sep).groupBy("field_no", "token").count()
    non_empty = col("token") != ""
    count = col("count")
    return counts.groupBy("field_no").agg(
        F.sum(count).alias("n_values"),
        F.sum(when(non_empty, 0).otherwise(count)).alias("n_empty"),
        count_if(non_empty).alias("n_distinct"),
        F.min(when(non_empty, struct(-count, "token")))["token"].alias("top_token"),
        F.max(when(non_empty, count).otherwise(0)).alias("top_count"),
    )


def index_segment_audit(parsed_index: DataFrame) -> DataFrame:
    """Audit each file of a parsed index before it is merged or searched.

    Counts malformed lines, empty posting lists, lists that are not sorted lexicographically,
    distinct tokens and postings, and reports the range of record lines that the postings span.
    """
    as_text = col("postings").cast("array<string>")
    return parsed_index.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        count_if(isnull("postings")).alias("n_bad"),
        count_if(array_size("postings") == 0).alias("n_empty"),
        count_if(as_text != sort_array(as_text)).alias("n_unsorted"),
        count_distinct("token").alias("n_tokens"),
        coalesce(F.sum(array_size("postings")), lit(0)).alias("n_postings"),
        F.min(array_min("postings")).alias("first_line"),
        F.max(array_max("postings")).alias("last_line"),
    )
