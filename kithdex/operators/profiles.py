"""Deduplication and upserts of user profiles, and columns derived from birth dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from kithdex.functions import dates
from kithdex.functions.fields import null_if_empty
from kithdex.sources.tables import PROFILE_FIELDS


def latest_profiles(
    profiles: DataFrame, columns: Sequence[str], order: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return ``user_id`` and ``columns`` of each user's latest row by ``order``, keeping nulls."""
    latest = max_by(struct(*columns), struct(*order))
    return (
        profiles.groupBy("user_id")
        .agg(latest.alias("latest"))
        .select("user_id", "latest.*")
    )


def parse_birthdates(profiles: DataFrame) -> DataFrame:
    """Add ``dob``: the date parsed from ``dob_raw``, or null if it is invalid."""
    return profiles.withColumn("dob", dates.birth_date(col("dob_raw")))


def compute_ages(profiles: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``dob`` and ``age`` in completed years on ``as_of``, which defaults to today."""
    return parse_birthdates(profiles).withColumn("age", dates.age(col("dob"), as_of))


def extract_birth_years(profiles: DataFrame) -> DataFrame:
    """Add ``birth_year``, extracted from ``dob_raw`` without validating the date."""
    return profiles.withColumn("birth_year", dates.birth_year(col("dob_raw")))


def key_by_friend_id(profiles: DataFrame) -> DataFrame:
    """Rename ``user_id`` to ``friend_id`` for use as the join key to the friend side of links."""
    return profiles.withColumnRenamed("user_id", "friend_id")


def merge_profiles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming profiles into the stored ones. Both tables must have one row per user.

    Empty fields become null. ``outcome`` is ``inserted``, ``kept``, ``unchanged`` or ``updated``.
    """
    profile = struct(*(null_if_empty(col(name)).alias(name) for name in PROFILE_FIELDS))
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        stored.select("user_id", profile.alias("old"))
        .join(incoming.select("user_id", profile.alias("new")), "user_id", "full")
        .select("user_id", coalesce(new, old).alias("merged"), outcome.alias("outcome"))
        .select("user_id", "merged.*", "outcome")
    )
