"""End-to-end text report queries. The returned rows describe the output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, substring_index

from kithdex.jobs import all_reports, reports
from kithdex.operators.index import posting_counts
from kithdex.queries.inputs import PARQUET_JOB_OPTIONS, REPORT_DATE, output_path
from kithdex.sources import layouts
from kithdex.sources.readers import read_index
from kithdex.sources.tables import table_path
from kithdex.sources.text import read_numbered_lines


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mutual friends of each linked pair of users in the friend-list export."""
    output_dir = output_path(spark, "mutual_friends")
    reports.mutual_friends(
        spark, table_path(data_dir, "friend_lines"), output_dir, PARQUET_JOB_OPTIONS
    )
    return layouts.read_mutual_friends(spark, output_dir)


def chosen_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requested pairs' mutual friends in request order, and each request's outcome."""
    friends_path = table_path(data_dir, "friend_lines")
    requests_path = table_path(data_dir, "pair_requests")
    output_dir = output_path(spark, "chosen_pairs")
    return reports.chosen_pairs(
        spark, friends_path, requests_path, output_dir, PARQUET_JOB_OPTIONS
    )


def shared_friend_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report birth dates common to each linked pair's friend lists, and count those after 1995."""
    output_dir = output_path(spark, "shared_friend_birthdates")
    friends_path = table_path(data_dir, "friend_lines")
    profiles_path = table_path(data_dir, "user_lines")
    reports.shared_friend_birthdates(
        spark, friends_path, profiles_path, output_dir, PARQUET_JOB_OPTIONS
    )
    return layouts.read_birthdate_report(spark, output_dir)


def youngest_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the youngest friend in each exported friend list."""
    output_dir = output_path(spark, "youngest_friend_age")
    friends_path = table_path(data_dir, "friend_lines")
    profiles_path = table_path(data_dir, "user_lines")
    reports.youngest_friend_age(
        spark, friends_path, profiles_path, output_dir, PARQUET_JOB_OPTIONS, REPORT_DATE
    )
    return layouts.read_youngest_ages(spark, output_dir)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each token in the records with the line number of every occurrence."""
    output_dir = output_path(spark, "inverted_index")
    reports.inverted_index(
        spark, table_path(data_dir, "record_lines"), output_dir, PARQUET_JOB_OPTIONS
    )
    return layouts.read_index_text(spark, output_dir)


def most_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tokens with the longest posting list in the archived index, including ties."""
    output_dir = output_path(spark, "most_frequent_tokens")
    reports.most_frequent_tokens(
        spark, table_path(data_dir, "index_lines"), output_dir, PARQUET_JOB_OPTIONS
    )
    return layouts.read_top_tokens(spark, output_dir)


def profile_index_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the profile export, then read the index back for its size and most frequent tokens."""
    index_dir = output_path(spark, "profile_index")
    top_tokens_dir = output_path(spark, "profile_top_tokens")
    reports.inverted_index(
        spark, table_path(data_dir, "user_lines"), index_dir, PARQUET_JOB_OPTIONS
    )
    reports.most_frequent_tokens(spark, index_dir, top_tokens_dir)
    n_postings = coalesce(F.sum("n_occurrences"), lit(0))
    index_size = posting_counts(read_index(spark, index_dir)).agg(
        struct(count("*").alias("n_tokens"), n_postings.alias("n_postings"))
    )
    summary = layouts.read_top_tokens(spark, top_tokens_dir).withColumn(
        "size", index_size.scalar()
    )
    return summary.select("tokens", "max_count", "size.*")


def all_reports_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first two text reports, restart to complete all five, and return their sizes."""
    output_dir = output_path(spark, "all_reports")
    input_paths = [
        table_path(data_dir, name)
        for name in ("friend_lines", "user_lines", "record_lines")
    ]
    for selected_reports in (all_reports.REPORTS[:2], all_reports.REPORTS):
        all_reports.run_all_reports(
            spark,
            *input_paths,
            output_dir,
            PARQUET_JOB_OPTIONS,
            REPORT_DATE,
            only=selected_reports
        )
    return all_reports.report_sizes(spark, output_dir)


def export_clean_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph as symmetric friend-list text and return the numbered lines."""
    output_dir = output_path(spark, "clean_friend_lists")
    links_path = table_path(data_dir, "friend_links")
    profiles_path = table_path(data_dir, "user_profiles")
    reports.export_friend_lists(spark, links_path, profiles_path, output_dir)
    user_id = substring_index("line", "\t", 1).cast("bigint")
    return read_numbered_lines(spark, output_dir).select(
        user_id.alias("user_id"), "line_no", "line"
    )
