"""Formatters and readers for each report's text layout.

``format_*`` returns the ``key`` and ``value`` that :func:`kithdex.sources.text.write_results`
writes. ``read_*`` reads a report back, casting ids and counts and leaving lists as strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, split, substring_index

from kithdex.functions.fields import after_first, after_last, before_last
from kithdex.functions.formats import (
    DATE_SEPARATOR,
    KEY_SEPARATOR,
    LIST_SEPARATOR,
    format_list,
    format_pair,
)


def _to_key_value(
    df: DataFrame, key: Column, value: Column, *extra_cols: str
) -> DataFrame:
    return df.select(key.alias("key"), value.alias("value"), *extra_cols)


def _pair_key() -> Column:
    return format_pair(col("user_a"), col("user_b"))


def _read_id_keyed_lines(spark: SparkSession, path: str, *id_cols: str) -> DataFrame:
    """Read lines keyed by comma-separated ids. The value may contain tabs."""
    ids = split(substring_index("value", KEY_SEPARATOR, 1), ",")
    return spark.read.text(path).select(
        *(ids[i].cast("bigint").alias(name) for i, name in enumerate(id_cols)),
        after_first(col("value"), KEY_SEPARATOR).alias("value"),
    )


def _read_text_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines whose key may contain tabs."""
    line = col("value")
    lines = spark.read.text(path)
    return _to_key_value(
        lines, before_last(line, KEY_SEPARATOR), after_last(line, KEY_SEPARATOR)
    )


def pair_keys(pairs: DataFrame) -> DataFrame:
    """Return only the report ``key`` for each pair, formatted as ``a,b``."""
    return pairs.select(_pair_key().alias("key"))


def format_mutual_friends(report: DataFrame, *extra_cols: str) -> DataFrame:
    """Format rows as ``a,b<TAB>[x, y]``, passing ``extra_cols`` through."""
    return _to_key_value(
        report, _pair_key(), format_list(col("mutual_friends")), *extra_cols
    )


def read_mutual_friends(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_a``, ``user_b`` and ``mutual_friends`` from each line."""
    report = _read_id_keyed_lines(spark, path, "user_a", "user_b")
    return report.withColumnRenamed("value", "mutual_friends")


def format_birthdate_report(report: DataFrame) -> DataFrame:
    """Format rows as ``a,b<TAB>[date,  date], n``, with two spaces between dates."""
    dates = format_list(col("birthdates"), DATE_SEPARATOR)
    return _to_key_value(
        report, _pair_key(), concat_ws(LIST_SEPARATOR, dates, "n_born_after")
    )


def read_birthdate_report(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_a``, ``user_b``, ``birthdates`` and ``n_born_after`` from each line."""
    return _read_id_keyed_lines(spark, path, "user_a", "user_b").select(
        "user_a",
        "user_b",
        before_last(col("value"), LIST_SEPARATOR).alias("birthdates"),
        after_last(col("value"), LIST_SEPARATOR).cast("bigint").alias("n_born_after"),
    )


def format_youngest_ages(report: DataFrame) -> DataFrame:
    """Format rows as ``user<TAB>age``. The remaining columns are sort tiebreakers."""
    return report.withColumnsRenamed({"user_id": "key", "min_age": "value"})


def read_youngest_ages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id`` and ``min_age`` from each line."""
    report = _read_id_keyed_lines(spark, path, "user_id")
    return report.select("user_id", col("value").cast("bigint").alias("min_age"))


def format_index(index: DataFrame) -> DataFrame:
    """Format string postings as ``token<TAB>[n, n]``. The remaining columns are sort tiebreakers."""
    return index.withColumnsRenamed({"token": "key", "postings": "value"})


def read_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token`` and ``postings`` from each line."""
    return _read_text_keyed_lines(spark, path).toDF("token", "postings")


def format_top_tokens(report: DataFrame) -> DataFrame:
    """Format rows as ``[token, token]<TAB>count``."""
    return _to_key_value(report, format_list(col("tokens")), col("max_count"))


def read_top_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``tokens`` and ``max_count`` from each line."""
    return _read_text_keyed_lines(spark, path).select(
        col("key").alias("tokens"), col("value").cast("bigint").alias("max_count")
    )
