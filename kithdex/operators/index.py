"""Inverted indexes over delimited records.

A *token* is a whole field, verbatim. A *posting* is the line number of one occurrence of a token.
The flat postings table scales to any size; posting lists are built from it.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    split,
)

from kithdex.functions.fields import fields
from kithdex.functions.formats import LIST_SEPARATOR, wrap_in_brackets, format_list
from kithdex.plans.ordered import collect_sorted, concat_sorted, number_rows
from kithdex.plans.skew import HotKeys, ensure_min_parallelism

# As text, postings sort 1, 10, 2. As numbers, they sort 1, 2, 10.
PostingOrder = Literal["text", "numeric"]

_SORT_TYPES = {"text": "string", "numeric": "bigint"}
_WORD_DELIMITER_PATTERN = r"[ \t\r\n,]+"


def split_fields(df: DataFrame, column: str = "line", sep: str = ",") -> DataFrame:
    """Replace a text column with ``fields``, the array of its tokens."""
    return df.withColumn("fields", fields(col(column), sep)).drop(column)


def tokenize(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Explode ``line`` into one row per ``token`` occurrence, with a 0-based ``field_no``."""
    occurrences = posexplode(fields(col("line"), sep)).alias("field_no", "token")
    tokens = lines.select("*", occurrences).drop("line")
    return tokens.withColumn("field_no", col("field_no").cast("bigint"))


def hot_tokens(lines: DataFrame, sep: str = ",") -> HotKeys:
    """Detect hot tokens from a sample, without numbering or splitting every line."""
    return HotKeys.find(
        lines.select("line"), "token", lambda sample: tokenize(sample, sep)
    )


def _cast_for_sort(postings: DataFrame, order: PostingOrder) -> DataFrame:
    return postings.select("token", col("line_no").cast(_SORT_TYPES[order]))


def page_postings(
    postings: DataFrame,
    page_size: int,
    order: PostingOrder = "numeric",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Paginate each token's sorted ``postings`` by ``page_size``, with a 1-based ``page_no``."""
    sortable = _cast_for_sort(postings, order)
    numbered = number_rows(
        sortable,
        "place",
        within="token",
        order=["line_no"],
        hot=hot,
        n_rows=postings.count(),
    )
    return numbered.groupBy(
        "token", ceil(col("place") / page_size).alias("page_no")
    ).agg(sort_array(collect_list("line_no")).cast("array<bigint>").alias("postings"))


def collect_postings(
    postings: DataFrame,
    order: PostingOrder = "text",
    max_per_row: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per ``token`` with its ``postings`` sorted and formatted as ``[n, n]``.

    A Spark row holds at most 2 GB, or about 150 million postings. For more frequent tokens, set
    ``max_per_row`` to split their lists across multiple rows, identified by ``page_no``.
    """
    if max_per_row is not None:
        pages = page_postings(postings, max_per_row, order, hot)
        return pages.withColumn("postings", format_list(col("postings")))
    posting_lists = concat_sorted(
        _cast_for_sort(postings, order), "token", "line_no", LIST_SEPARATOR, hot=hot
    )
    return posting_lists.select(
        "token", wrap_in_brackets(col("items")).alias("postings")
    )


def flatten_index(index: DataFrame) -> DataFrame:
    """Explode each ``postings`` array into (``token``, ``line_no``) rows."""
    return index.select("token", explode("postings").alias("line_no"))


def recover_records(index: DataFrame) -> DataFrame:
    """Rebuild each line's sorted ``tokens`` and ``n_tokens`` from an index, keeping duplicates."""
    records = collect_sorted(flatten_index(index), "line_no", "token")
    return records.toDF("line_no", "tokens", "n_tokens")


def sort_postings(index: DataFrame, order: PostingOrder = "text") -> DataFrame:
    """Sort each ``postings`` array, keeping duplicates."""
    sortable = col("postings").cast(f"array<{_SORT_TYPES[order]}>")
    return index.withColumn("postings", sort_array(sortable).cast("array<bigint>"))


def posting_counts(index: DataFrame) -> DataFrame:
    """Replace each row's ``postings`` with ``n_occurrences``, without aggregating by token."""
    return index.withColumn("n_occurrences", size("postings").cast("bigint")).drop(
        "postings"
    )


def _highest_count() -> Column:
    return coalesce(F.max("n_occurrences"), lit(0)).alias("max_count")


def max_frequency(counts: DataFrame) -> DataFrame:
    """Return one row with ``max_count``: the maximum ``n_occurrences``, or 0 for empty input."""
    return counts.agg(_highest_count())


def top_with_ties(counts: DataFrame) -> DataFrame:
    """Return one row with ``max_count`` and all ``tokens`` with that count, in byte order."""
    top_tokens = counts.filter(col("n_occurrences") == max_frequency(counts).scalar())
    return top_tokens.agg(
        sort_array(collect_list("token")).alias("tokens"), _highest_count()
    )


def append_postings(archive: DataFrame, numbered_lines: DataFrame) -> DataFrame:
    """Append postings for new lines to the archive's, offset by its maximum line number.

    ``is_new`` flags the appended postings.
    """
    max_line_no = archive.agg(coalesce(F.max(array_max("postings")), lit(0))).scalar()
    old_postings = flatten_index(archive).withColumn("is_new", lit(False))
    new_postings = tokenize(numbered_lines).select(
        "token", col("line_no") + max_line_no, lit(True)
    )
    return old_postings.union(new_postings)


def summarize_appended(postings: DataFrame) -> DataFrame:
    """Return each token's old and new posting counts and its line number range."""
    return postings.groupBy("token").agg(
        count_if(~col("is_new")).alias("n_old"),
        count_if("is_new").alias("n_new"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def _word_counts(documents: DataFrame) -> DataFrame:
    return (
        documents.select(
            "doc_id", explode(split("text", _WORD_DELIMITER_PATTERN)).alias("word")
        )
        .filter(col("word") != "")
        .groupBy("word", "doc_id")
        .agg(count("*").alias("n_occurrences"))
    )


def document_word_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index with each ``word``, its counts and its ascending document ids.

    Text is split on whitespace and commas, and words are kept verbatim.
    """
    word_counts = _word_counts(ensure_min_parallelism(documents))
    hot = HotKeys.find(documents, "word", _word_counts)
    posting_lists = concat_sorted(
        word_counts, "word", "doc_id", LIST_SEPARATOR, sums=["n_occurrences"], hot=hot
    )
    return posting_lists.select(
        "word",
        "n_occurrences",
        col("n_items").alias("n_docs"),
        wrap_in_brackets(col("items")).alias("doc_ids"),
    )
