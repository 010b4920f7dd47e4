"""Queries that format tables as text: the keys, values and sort order of report lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithdex.functions.formats import format_list, format_pair
from kithdex.operators import birthdates, links
from kithdex.plans.ordered import number_rows
from kithdex.queries.inputs import (
    load_archived_index,
    output_path,
    load_current_profiles,
)
from kithdex.sources import layouts, text
from kithdex.sources.tables import read_table


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archived index as one sorted report and return the numbered lines."""
    output_dir = output_path(spark, "sorted_index")
    posting_lists = load_archived_index(spark, data_dir).withColumn(
        "postings", format_list(col("postings"))
    )
    text.write_results(layouts.format_index(posting_lists), output_dir)
    return text.read_numbered_lines(spark, output_dir).select("line_no", "line")


def format_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each archived posting list in canonical form, without padding or leading zeros."""
    postings_text = format_list(col("postings")).alias("text")
    return load_archived_index(spark, data_dir).select(
        *text.POSITION_COLUMNS, "token", postings_text
    )


def format_pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked pair in the stored graph with its text report key."""
    pairs = links.canonical_pairs(read_table(spark, data_dir, "friend_links"))
    return pairs.select(
        *links.PAIR, format_pair(col("user_a"), col("user_b")).alias("key")
    )


def sort_by_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked pair's report line number, with keys sorted lexicographically."""
    return number_rows(format_pair_keys(spark, data_dir), "line_no", order=["key"])


def format_birthdate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format shared birth dates from the stored graph and profiles as report keys and values."""
    shared_birthdates = birthdates.shared_friend_birthdates(
        read_table(spark, data_dir, "friend_links"),
        load_current_profiles(spark, data_dir, "dob_raw"),
    )
    return layouts.format_birthdate_report(shared_birthdates)
