"""Queries that load exports, merge them into stored tables, and reconcile the two."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from kithdex.jobs import loads, merges, reports
from kithdex.operators import quality
from kithdex.operators.links import LINK, PAIR
from kithdex.queries.inputs import (
    PARQUET_JOB_OPTIONS,
    load_exported_friend_lists,
    output_path,
)
from kithdex.sources.parsers import parse_index_lines
from kithdex.sources.tables import read_table, table_path
from kithdex.sources.text import POSITION_COLUMNS


def load_friend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the friend-list export into a typed table and return the status of every line."""
    source = table_path(data_dir, "friend_lines")
    return loads.load_friend_lines(
        spark, source, output_path(spark, "friend_lists"), PARQUET_JOB_OPTIONS
    )


def load_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's last valid profile line and return the status of every line."""
    source = table_path(data_dir, "user_lines")
    audit = loads.load_profile_lines(
        spark, source, output_path(spark, "profiles"), PARQUET_JOB_OPTIONS
    )
    return audit.select(*POSITION_COLUMNS, "status", "user_id", "dob_raw", "is_current")


def load_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived index into a typed table and return the status of every line."""
    source = table_path(data_dir, "index_lines")
    return loads.load_index_lines(
        spark, source, output_path(spark, "index"), PARQUET_JOB_OPTIONS
    )


def records_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the tokens of each historical record from the archived index."""
    source = table_path(data_dir, "index_lines")
    return loads.records_from_index(
        spark, source, output_path(spark, "records"), PARQUET_JOB_OPTIONS
    )


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new export into the stored profiles and return each with its merge outcome."""
    source = table_path(data_dir, "user_lines")
    seed_path = table_path(data_dir, "user_profiles")
    target = output_path(spark, "profiles")
    return merges.upsert_profiles(
        spark, source, target, PARQUET_JOB_OPTIONS, seed_path=seed_path
    )


def apply_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the add and remove events to the stored graph and return the resulting links."""
    source = table_path(data_dir, "link_events")
    seed_path = table_path(data_dir, "friend_links")
    links = merges.apply_link_events(
        spark, source, output_path(spark, "links"), seed_path=seed_path
    )
    return links.select(*LINK, "was_stored", col("changed_at").alias("added_at"))


def append_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records into the archived index and count each token's old and new postings."""
    archive = table_path(data_dir, "index_lines")
    records = table_path(data_dir, "record_lines")
    target = output_path(spark, "merged_index")
    return reports.append_to_index(spark, archive, records, target, PARQUET_JOB_OPTIONS)


def refresh_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of a stored mutual-friends table that the link events insert, update or delete."""
    links = table_path(data_dir, "friend_links")
    events = table_path(data_dir, "link_events")
    changes = merges.refresh_mutual_friends(
        spark, links, events, output_path(spark, "mutual_friends")
    )
    sizes = [
        array_size(side).cast("bigint").alias(f"n_{side}")
        for side in ("before", "after")
    ]
    return changes.select(*PAIR, "change_type", *sizes)


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate accounts into their primary accounts and return the resulting links."""
    links = table_path(data_dir, "friend_links")
    profiles = table_path(data_dir, "user_profiles")
    return merges.merge_duplicate_accounts(
        spark, links, profiles, output_path(spark, "merged")
    )


def friend_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed in the friend-list export relative to the stored graph."""
    stored_links = read_table(spark, data_dir, "friend_links")
    return quality.friend_export_diff(
        load_exported_friend_lists(spark, data_dir), stored_links
    )


def friend_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored lists for missing, duplicate, self-linked, one-sided and unknown entries."""
    links = read_table(spark, data_dir, "friend_links")
    return quality.friend_list_audit(
        links, read_table(spark, data_dir, "user_profiles")
    )


def profile_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the completeness, cardinality and mode of each field in the raw profile export."""
    return quality.field_summary(read_table(spark, data_dir, "user_lines"))


def index_segment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid lines, empty or unsorted lists, size and line range per index segment."""
    lines = read_table(spark, data_dir, "index_lines")
    return quality.index_segment_audit(parse_index_lines(lines))
