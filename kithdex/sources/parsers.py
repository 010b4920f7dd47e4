"""Parsers for the three line formats: friend lists, profiles and index entries.

Each parser keeps every line and adds a ``status`` and typed columns, which are null unless the
status is ``good``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    rtrim,
    size,
    split,
    struct,
    substr,
    when,
)

from kithdex.functions.fields import (
    after_last,
    before_last,
    fields,
    integer,
    integers,
    is_complete,
    null_if_empty,
)
from kithdex.sources.tables import PROFILE_FIELDS

GOOD = "good"
FRIENDLESS = "friendless"


def _with_parse_status(
    lines: DataFrame,
    parsed: DataFrame,
    error_checks: dict[str, Column],
    typed_cols: dict[str, Column],
) -> DataFrame:
    """Set ``status`` to the first matching error and populate the typed columns for valid lines."""
    status = coalesce(
        *(when(condition, error) for error, condition in error_checks.items()),
        lit(GOOD)
    )
    is_valid = col("status") == GOOD
    values = [when(is_valid, value).alias(name) for name, value in typed_cols.items()]
    # The generator blocks predicate pushdown, which would make every filter re-parse the line.
    pushdown_barrier = inline(array(struct("status", *values)))
    return parsed.withColumn("status", status).select(*lines.columns, pushdown_barrier)


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed rows for lines with status ``good``."""
    return parsed.filter(col("status") == GOOD).drop("status", "line")


def is_malformed() -> Column:
    """Return a predicate matching malformed lines. ``friendless`` lines are not malformed."""
    return ~col("status").isin(GOOD, FRIENDLESS)


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the file name, byte offset, text and ``reason`` for each malformed line."""
    reason = col("status").alias("reason")
    return parsed.filter(is_malformed()).select(
        "file_name", "byte_offset", "line", reason
    )


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user<TAB>friend,friend,...`` into ``user_id`` and ``friends``.

    Extra tab-separated fields and trailing commas are ignored. A line without a list is always
    ``friendless``; otherwise an unparseable id makes it ``bad_user`` or ``bad_friend``.
    """
    parsed = (
        lines.withColumn("_parts", split("line", "\t", 3))
        .withColumn("_list", null_if_empty(rtrim(get("_parts", 1), lit(","))))
        .withColumns(
            {"_user": integer(get("_parts", 0)), "_ids": integers(col("_list"))}
        )
    )
    error_checks = {
        FRIENDLESS: col("_list").isNull(),
        "bad_user": col("_user").isNull(),
        "bad_friend": ~is_complete(col("_ids")),
    }
    return _with_parse_status(
        lines, parsed, error_checks, {"user_id": col("_user"), "friends": col("_ids")}
    )


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse ten comma-separated fields into ``user_id`` and the raw profile fields.

    Extra fields are ignored and the birth date is not validated. A line with too few fields is
    ``short``; one with an unparseable id is ``bad_id``.
    """
    parsed = lines.withColumn("_fields", fields(col("line"))).withColumn(
        "_user", integer(get("_fields", 0))
    )
    error_checks = {
        "short": size("_fields") <= len(PROFILE_FIELDS),
        "bad_id": col("_user").isNull(),
    }
    profile_cols = {
        name: get("_fields", i) for i, name in enumerate(PROFILE_FIELDS, start=1)
    }
    return _with_parse_status(
        lines, parsed, error_checks, {"user_id": col("_user"), **profile_cols}
    )


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Parse ``token<TAB>[n, n, ...]`` into ``token`` and ``postings``.

    The line is split on its last tab, so a token may contain tabs or be empty. A malformed line is
    ``no_tab`` or ``bad_list``.
    """
    line = col("line")
    postings_text = col("_list")
    postings = when(postings_text == "[]", array()).when(
        postings_text.startswith("[") & postings_text.endswith("]"),
        integers(substr(postings_text, lit(2), length(postings_text) - 2)),
    )
    parsed = lines.withColumn("_list", after_last(line, "\t")).withColumn(
        "_numbers", postings
    )
    error_checks = {
        "no_tab": ~line.contains("\t"),
        "bad_list": ~is_complete(col("_numbers")),
    }
    typed_cols = {"token": before_last(line, "\t"), "postings": col("_numbers")}
    return _with_parse_status(lines, parsed, error_checks, typed_cols)
