"""Definitions shared by all corpus operators: the word pattern and the document key.

A corpus is a DataFrame with ``doc_id`` and ``text``. Operators read only the columns they
reference, so extra columns are allowed. Ids may be null or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_key(*extra_columns: str) -> Column:
    """Build a non-null key that distinguishes rows with the same id but different content."""
    content_hash = xxhash64(*map(xxhash64, ["text", *extra_columns]))
    return struct(doc_id(), content_hash.alias("content_hash")).alias("doc_key")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
