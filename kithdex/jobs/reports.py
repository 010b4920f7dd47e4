"""Text report jobs. Each writes a new directory of ``key<TAB>value`` lines.

Lines are sorted by key in byte order unless documented otherwise.
The directory is marked complete only after the report and its quarantined rows have been written.
Reports that share an ``intake`` reader read and parse their common inputs only once.
"""

from dataclasses import replace
from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kithdex.errors import BadInputError
from kithdex.filesystem import Folder
from kithdex.functions.formats import format_report_line
from kithdex.jobs.intake import DEFAULT_OPTIONS, InputReader, JobOptions
from kithdex.operators import birthdates, index, mutual
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import explode_edges, pairs_with_duplicates
from kithdex.operators.profiles import latest_profiles
from kithdex.operators.quality import clean_friend_lists
from kithdex.plans.ordered import number_rows
from kithdex.plans.overlap import run_concurrently
from kithdex.plans.scratch import materialize
from kithdex.sources import layouts
from kithdex.sources.parsers import select_valid_lines
from kithdex.sources.tables import read_parquet
from kithdex.sources.text import write_sorted_text, write_results


class _Report:
    """Handles I/O for one report run. Fails fast if the output path already exists."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        options: JobOptions,
        intake: InputReader | None = None,
    ):
        self._output = Folder(spark, output_path).require_absent()
        self._single_file = options.single_file
        self.intake = intake or InputReader(spark, options)

    def friend_lists(self, path: str) -> DataFrame:
        lines = select_valid_lines(self.intake.friend_lines(path))
        return lines.select(*self.intake.reading_order, "user_id", "friends")

    def birth_dates(self, path: str) -> DataFrame:
        lines = select_valid_lines(self.intake.profile_lines(path, ["dob_raw"]))
        return latest_profiles(lines, ["dob_raw"], self.intake.reading_order)

    def lists_and_dates(self, friends_path: str, profiles_path: str) -> list[DataFrame]:
        return run_concurrently(
            self._output.spark,
            lambda: self.friend_lists(friends_path),
            lambda: self.birth_dates(profiles_path),
        )

    def _finish(self) -> None:
        self.intake.write_quarantine(self._output)
        self._output.mark_complete()

    def publish(self, results: DataFrame, keys: DataFrame | None = None) -> None:
        write_results(
            results, self._output.path, single_file=self._single_file, keys=keys
        )
        self._finish()

    def publish_in_order(self, results: DataFrame, order: str) -> None:
        write_sorted_text(
            results, [order], self._output.path, single_file=self._single_file
        )
        self._finish()


def mutual_friends(
    spark: SparkSession,
    friends_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    *,
    intake: InputReader | None = None,
) -> None:
    """List the mutual friends of every linked pair of users."""
    report = _Report(spark, output_path, options, intake)
    links = explode_edges(report.friend_lists(friends_path))
    lines = layouts.format_mutual_friends(mutual.mutual_friends(links))
    report.publish(lines, layouts.pair_keys(pairs_with_duplicates(links)))


def chosen_pairs(
    spark: SparkSession,
    friends_path: str,
    requests_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """List the mutual friends of each distinct requested pair, in request order.

    Returns every request with its ``status`` and, if it was reported, its ``line_no`` and ``line``.
    """
    report = _Report(spark, output_path, options)
    links = explode_edges(report.friend_lists(friends_path))
    requests = read_parquet(spark, requests_path, like="pair_requests")
    resolved = materialize(mutual.resolve_pair_requests(links, requests))
    is_reported = col("status") == "reported"
    lines = layouts.format_mutual_friends(
        resolved.filter(is_reported), "request_id", "status"
    )
    report.publish_in_order(lines, "request_id")
    line = format_report_line(col("key"), col("value")).alias("line")
    unreported = resolved.filter(~is_reported).select("request_id", "status")
    return (
        number_rows(lines, "line_no", order=["request_id"])
        .select("request_id", "status", "line_no", line)
        .unionByName(unreported, allowMissingColumns=True)
    )


def shared_friend_birthdates(
    spark: SparkSession,
    friends_path: str,
    profiles_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    after_year: int = birthdates.DEFAULT_CUTOFF_YEAR,
    match_on: birthdates.MatchOn = "value",
    *,
    intake: InputReader | None = None,
) -> None:
    """List each linked pair's shared friend birth dates and count those after the cutoff year."""
    report = _Report(spark, output_path, options, intake)
    friend_lists, profiles = report.lists_and_dates(friends_path, profiles_path)
    links = explode_edges(friend_lists)
    pairs, shared_dates = birthdates.pairs_and_birthdates(links, profiles, match_on)
    dates_with_counts = birthdates.count_born_after(shared_dates, after_year)
    report.publish(
        layouts.format_birthdate_report(dates_with_counts), layouts.pair_keys(pairs)
    )


def youngest_friend_age(
    spark: SparkSession,
    friends_path: str,
    profiles_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    as_of: date | None = None,
    *,
    intake: InputReader | None = None,
) -> None:
    """Report the age of the youngest friend in each friend list.

    Friends without a valid birth date are skipped, or raise :class:`BadInputError` in strict mode.
    """
    report = _Report(spark, output_path, options, intake)
    friend_lists, profiles = report.lists_and_dates(friends_path, profiles_path)
    on_missing = "error" if options.strict else "skip"
    ages = birthdates.youngest_friend_age(friend_lists, profiles, as_of, on_missing)
    if options.strict:
        # Materialize first so that any failure occurs before the output directory is created.
        try:
            ages = materialize(ages)
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise BadInputError(error.getMessageParameters()["errorMessage"]) from error
    report.publish(layouts.format_youngest_ages(ages))


def inverted_index(
    spark: SparkSession,
    records_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    sep: str = ",",
    order: index.PostingOrder = "text",
    max_postings_per_line: int | None = None,
) -> None:
    """Build an inverted index mapping each token to the line number of every occurrence.

    Each posting list is written on a single line unless ``max_postings_per_line`` is set.
    """
    report = _Report(spark, output_path, options)
    lines = report.intake.record_lines(records_path)
    postings = index.tokenize(lines, sep)
    hot_tokens = index.hot_tokens(lines, sep)
    posting_lists = index.collect_postings(
        postings, order, max_postings_per_line, hot_tokens
    )
    report.publish(layouts.format_index(posting_lists))


def most_frequent_tokens(
    spark: SparkSession,
    index_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    sum_lines: bool = False,
) -> None:
    """Write all tokens tied for the longest posting list on a single line.

    Index lines are ranked individually unless ``sum_lines`` aggregates their counts by token.
    """
    report = _Report(spark, output_path, replace(options, single_file=True))
    counts = select_valid_lines(report.intake.index_counts(index_path))
    if sum_lines:
        counts = counts.groupBy("token").agg(
            F.sum("n_occurrences").alias("n_occurrences")
        )
    report.publish(layouts.format_top_tokens(index.top_with_ties(counts)))


def append_to_index(
    spark: SparkSession,
    index_path: str,
    records_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    max_postings_per_line: int | None = None,
) -> DataFrame:
    """Merge an existing index and the postings of new records into a new index.

    The existing index is not modified. Returns the old and new posting counts for each token.
    """
    report = _Report(spark, output_path, options)
    old_index = select_valid_lines(report.intake.index_lines(index_path))
    postings = materialize(
        index.append_postings(old_index, report.intake.record_lines(records_path))
    )
    posting_lists = index.collect_postings(postings, "text", max_postings_per_line)
    report.publish(layouts.format_index(posting_lists))
    return index.summarize_appended(postings)


def export_friend_lists(
    spark: SparkSession,
    links_path: str,
    profiles_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> None:
    """Export stored links as symmetric friend lists, restricted to users with a profile."""
    report = _Report(spark, output_path, options)
    graph = FriendGraph(read_parquet(spark, links_path, like="friend_links"))
    friend_lists = clean_friend_lists(
        graph, read_parquet(spark, profiles_path, like="user_profiles")
    )
    report.publish(friend_lists.toDF("key", "value"))
