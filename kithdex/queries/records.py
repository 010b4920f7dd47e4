"""Indexing, token statistics and search queries over the records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min

from kithdex.operators import index, search, vocabulary
from kithdex.plans.scratch import materialize
from kithdex.queries.inputs import (
    load_archived_index,
    load_numbered_records,
    output_path,
)
from kithdex.sources import text
from kithdex.sources.tables import read_table, write_table

_POSTINGS_PER_PAGE = 1000


def _count_record_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.count_tokens(read_table(spark, data_dir, "record_lines"))


def _run_saved_searches(
    spark: SparkSession,
    data_dir: str,
    find: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    searches = read_table(spark, data_dir, "saved_searches")
    lines = read_table(spark, data_dir, "record_lines")
    return search.search_then_number(lines, lambda df: find(df, searches))


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record line a global line number across all files."""
    return text.number_lines(read_table(spark, data_dir, "record_lines"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record line into an array of fields."""
    return index.split_fields(read_table(spark, data_dir, "record_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token occurrence, located by file and offset to avoid a shuffle."""
    return index.tokenize(read_table(spark, data_dir, "record_lines"))


def token_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index as a flat (line, field, token) table, which suits high-frequency tokens."""
    postings = index.tokenize(load_numbered_records(spark, data_dir))
    return write_table(postings, output_path(spark, "token_postings"))


def collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's line numbers as text, sorted numerically, in pages of 1,000."""
    lines = load_numbered_records(spark, data_dir)
    postings = index.tokenize(lines)
    hot_tokens = index.hot_tokens(lines)
    return index.collect_postings(postings, "numeric", _POSTINGS_PER_PAGE, hot_tokens)


def paged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index in pages of 1,000 ascending postings to avoid oversized rows."""
    lines = load_numbered_records(spark, data_dir)
    pages = index.page_postings(
        index.tokenize(lines), _POSTINGS_PER_PAGE, hot=index.hot_tokens(lines)
    ).select(
        "token",
        "page_no",
        array_min("postings").alias("first_line"),
        array_max("postings").alias("last_line"),
        "postings",
    )
    return write_table(pages, output_path(spark, "paged_postings"))


def sort_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each posting list in the archived index numerically instead of lexicographically."""
    return index.sort_postings(load_archived_index(spark, data_dir), "numeric")


def max_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of the longest posting list in the archived index."""
    return index.max_frequency(
        index.posting_counts(load_archived_index(spark, data_dir))
    )


def top_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent non-empty tokens in the records without building an index."""
    return index.top_with_ties(_count_record_tokens(spark, data_dir))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and rank of each token in the records."""
    return vocabulary.token_frequencies(read_table(spark, data_dir, "record_lines"))


def token_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an autocomplete table with the five most frequent tokens for each short prefix."""
    completions = vocabulary.token_completions(_count_record_tokens(spark, data_dir))
    return write_table(completions, output_path(spark, "token_completions"))


def token_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token pairs that co-occur on at least five lines, scored relative to chance."""
    return vocabulary.token_cooccurrence(read_table(spark, data_dir, "record_lines"))


def token_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens differing only in case or surrounding spaces, with their most common form."""
    return vocabulary.spelling_variants(_count_record_tokens(spark, data_dir))


def rising_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 tokens whose frequency grew most from the archived index to the records."""
    return vocabulary.rising_tokens(
        _count_record_tokens(spark, data_dir), load_archived_index(spark, data_dir)
    )


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the lines with all required tokens and no banned tokens."""

    def find_matches(lines: DataFrame, searches: DataFrame) -> DataFrame:
        return search.boolean_search(
            index.tokenize(lines), searches, index.hot_tokens(lines)
        )

    return _run_saved_searches(spark, data_dir, find_matches)


def search_archived_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved boolean searches over the older records using only the archived index."""
    searches = read_table(spark, data_dir, "saved_searches")
    postings = index.flatten_index(load_archived_index(spark, data_dir)).distinct()
    return search.boolean_search(materialize(postings), searches)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the top ten lines by BM25 score."""
    return _run_saved_searches(spark, data_dir, search.ranked_search)


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the lines where its terms appear consecutively, in order."""
    return _run_saved_searches(spark, data_dir, search.phrase_search)


def search_term_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest token for each search term with no matches."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.term_corrections(_count_record_tokens(spark, data_dir), searches)


def document_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a document-level inverted index with document ids as postings."""
    word_index = index.document_word_index(read_table(spark, data_dir, "documents"))
    return write_table(word_index, output_path(spark, "document_word_index"))
