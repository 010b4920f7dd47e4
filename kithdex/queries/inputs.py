"""Shared helpers for loading query inputs from a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithdex.jobs.intake import JobOptions
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.profiles import latest_profiles
from kithdex.plans.scratch import scratch_folder
from kithdex.sources import parsers
from kithdex.sources.tables import read_table
from kithdex.sources.text import POSITION_COLUMNS, number_lines

# Fixed as-of date for computing ages, so results do not depend on when a query runs.
REPORT_DATE = date(2020, 12, 31)

# A data folder stores its text files as Parquet tables with one row per line.
PARQUET_JOB_OPTIONS = JobOptions(line_format="parquet")


def load_friend_graph(spark: SparkSession, data_dir: str) -> FriendGraph:
    """Build the friendship graph from the stored links."""
    return FriendGraph(read_table(spark, data_dir, "friend_links"))


def load_current_profiles(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the given columns of each user's latest stored profile."""
    return latest_profiles(read_table(spark, data_dir, "user_profiles"), columns)


def load_exported_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the friend-list export."""
    lines = read_table(spark, data_dir, "friend_lines")
    return parsers.select_valid_lines(parsers.parse_friend_lines(lines))


def load_exported_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's ``dob_raw`` from their last valid line in the profile export."""
    parsed = parsers.parse_profile_lines(read_table(spark, data_dir, "user_lines"))
    return latest_profiles(
        parsers.select_valid_lines(parsed), ["dob_raw"], POSITION_COLUMNS
    )


def load_archived_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the archived index."""
    return parsers.select_valid_lines(
        parsers.parse_index_lines(read_table(spark, data_dir, "index_lines"))
    )


def load_numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each record ``line`` with its ``line_no``."""
    return number_lines(read_table(spark, data_dir, "record_lines")).select(
        "line_no", "line"
    )


def output_path(spark: SparkSession, name: str) -> str:
    """Return a new scratch path for a query's output."""
    return scratch_folder(spark, name).path
