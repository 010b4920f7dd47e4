"""Read text files directly into typed DataFrames for interactive use.

Every row includes the ``file_name`` and ``byte_offset`` of its line. Malformed lines fail the query
that reads them, or are skipped if ``strict`` is false. The jobs quarantine such lines instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when

from kithdex.sources import parsers
from kithdex.sources.text import read_lines


def _validate_lines(parsed: DataFrame, strict: bool) -> DataFrame:
    if strict:
        parse_error = raise_error(format_string("%s line in %s", "status", "file_name"))
        validated_status = when(parsers.is_malformed(), parse_error).otherwise(
            col("status")
        )
        parsed = parsed.withColumn("status", validated_status)
    return parsers.select_valid_lines(parsed)


def read_adjacency(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``user_id`` and ``friends`` from each line that has a friend list."""
    return _validate_lines(parsers.parse_friend_lines(read_lines(spark, path)), strict)


def read_profiles(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``user_id`` and the nine profile fields from each line, including superseded lines."""
    return _validate_lines(parsers.parse_profile_lines(read_lines(spark, path)), strict)


def read_index(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``token`` and ``postings`` from each index line."""
    return _validate_lines(parsers.parse_index_lines(read_lines(spark, path)), strict)
