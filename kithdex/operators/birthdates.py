"""Join friend lists to each friend's birth date and age.

``profiles`` has one row per ``user_id``, with the unparsed birth date in ``dob_raw``.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from kithdex.functions.dates import birth_year
from kithdex.functions.formats import MISSING
from kithdex.operators.links import LINK, PAIR, explode_edges, pairs_with_duplicates
from kithdex.operators.mutual import (
    intersect_all_lists,
    pairs_and_lists,
    explode_shared_entries,
)
from kithdex.operators.profiles import key_by_friend_id, compute_ages
from kithdex.plans.ordered import collect_sorted
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import HotKeys

# By default, count births after this year.
DEFAULT_CUTOFF_YEAR = 1995
# Dictionary-encode dates only if the distinct strings fit in this size, as every task holds a copy.
_MOST_DATE_BYTES = 16 * 1024 * 1024

MatchOn = Literal["value", "id"]
OnMissing = Literal["error", "skip"]


def attach_birthdates(
    edges: DataFrame, profiles: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the ``dob_raw`` of each ``friend_id``, or null if the friend has no profile."""
    hot = HotKeys.find(edges, "friend_id") if hot is None else hot
    joined = hot.join(
        edges,
        key_by_friend_id(profiles.select("user_id", "dob_raw")),
        "friend_id",
        "left",
    )
    return joined.select(*edges.columns, "dob_raw")


def attach_ages(
    edges: DataFrame, ages: DataFrame, on_missing: OnMissing = "error", n_edges: int = 0
) -> DataFrame:
    """Add the ``age`` of each ``friend_id``. Unknown ages raise or are skipped per ``on_missing``.

    Pass ``n_edges``, if known, to limit the number of edges per task.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError(f"on_missing must be 'error' or 'skip', not {on_missing!r}")
    # Materialize the ages, or Spark may defer the computation and repeat it for every link.
    friend_ages = materialize(key_by_friend_id(ages.select("user_id", "age")))
    joined = HotKeys.find(edges, "friend_id").join(
        edges, friend_ages, "friend_id", "left", n_edges
    )
    if on_missing == "skip":
        return joined.filter(col("age").isNotNull()).select(*edges.columns, "age")
    error_message = format_string("friend %d has no valid birth date", "friend_id")
    return joined.select(
        *edges.columns, coalesce("age", raise_error(error_message)).alias("age")
    )


def min_age_per_user(
    edges_with_age: DataFrame, key: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the minimum ``age`` per ``key`` as ``min_age``."""
    return edges_with_age.groupBy(*key).agg(F.min("age").alias("min_age"))


def _row_key(adjacency: DataFrame) -> list[str]:
    return [column for column in adjacency.columns if column != "friends"]


def youngest_friend_age(
    adjacency: DataFrame,
    profiles: DataFrame,
    as_of: date | None = None,
    on_missing: OnMissing = "error",
) -> DataFrame:
    """Replace each ``friends`` list with ``min_age``, the age of the youngest friend.

    The remaining columns form the grouping key. If they include the line position, a user with
    several input lines gets one row per line.
    """
    n_edges = adjacency.agg(F.sum(array_size("friends"))).first()[0] or 0
    edges_with_age = attach_ages(
        explode_edges(adjacency), compute_ages(profiles, as_of), on_missing, n_edges
    )
    return min_age_per_user(edges_with_age, _row_key(adjacency))


def collect_friend_birthdates(adjacency: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace each ``friends`` list with ``birthdates``: one per entry, in order, null if unknown.

    Each input row yields one output row with its other columns intact, even if they are not unique.
    Empty and null lists are preserved. Entries are shuffled with only a generated row id as their
    key, so no group is larger than one list.
    """
    indexed_columns = struct("*").alias("row"), monotonically_increasing_id().alias(
        "row_no"
    )
    rows = materialize(adjacency.select(*indexed_columns))
    edges_with_dob = attach_birthdates(
        explode_edges(rows.select("row_no", "row.friends")), profiles
    )
    ordered_dates = sort_array(collect_list(struct("pos", "dob_raw")))["dob_raw"]
    date_lists = edges_with_dob.groupBy("row_no").agg(ordered_dates.alias("dates"))
    birthdates = when(isnotnull("row.friends"), coalesce("dates", array()))
    joined = rows.join(date_lists, "row_no", "left")
    enriched = joined.select(
        col("row").withField("birthdates", birthdates).alias("row")
    )
    return enriched.select("row.*").drop("friends")


def count_born_after(df: DataFrame, year: int = DEFAULT_CUTOFF_YEAR) -> DataFrame:
    """Add ``n_born_after``, the number of ``birthdates`` with a parseable year after ``year``."""
    dates_after_cutoff = F.filter("birthdates", lambda dob: birth_year(dob) > year)
    return df.withColumn("n_born_after", size(dates_after_cutoff).cast("bigint"))


def _pad_with_nulls(known_dates: Column, n_unknown: Column) -> Column:
    return concat(
        known_dates, array_repeat(lit(None).cast("string"), n_unknown.cast("int"))
    )


def _date_text() -> Column:
    return coalesce("dob_raw", lit(MISSING)).alias("dob_raw")


def _collect_distinct_dates(profiles: DataFrame) -> pa.Array | None:
    """Return the distinct date strings and ``MISSING`` in byte order, or None if too large."""
    missing_marker = profiles.sparkSession.range(1, numPartitions=1).select(
        lit(MISSING)
    )
    distinct_dates = profiles.select(_date_text()).union(missing_marker).distinct()
    # Each string also needs a four-byte Arrow offset.
    stage = Stage.save(distinct_dates, n_bytes=F.sum(octet_length("dob_raw") + 4))
    if stage.measures["n_bytes"] > _MOST_DATE_BYTES:
        return None
    return stage.rows.toArrow()["dob_raw"].combine_chunks().sort()


def _match_birthdates_by_value(
    links: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    profiles = materialize(profiles.select("user_id", "dob_raw"))

    def attach_date_text(edges: DataFrame) -> DataFrame:
        return attach_birthdates(edges, profiles).select(*LINK, _date_text())

    shared = intersect_all_lists(
        links, "shared", attach_date_text, _collect_distinct_dates(profiles)
    )
    dates = _pad_with_nulls(
        array_remove("shared", MISSING), array_contains("shared", MISSING)
    )
    return pairs_with_duplicates(links), shared.select(*PAIR, dates.alias("birthdates"))


def _match_birthdates_by_id(
    links: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    pairs, friend_lists = pairs_and_lists(links)
    mutual_friends = explode_shared_entries(pairs, friend_lists, "friend_id")
    friends_with_dob = attach_birthdates(
        mutual_friends, profiles, HotKeys.find(links, "friend_id")
    )
    rows = friends_with_dob.unionByName(
        pairs.select(PAIR), allowMissingColumns=True
    ).withColumn("n_unknown", (isnotnull("friend_id") & isnull("dob_raw")).cast("int"))
    hot_pairs = friend_lists.hot_pairs(pairs, *PAIR)
    date_lists = collect_sorted(
        rows, PAIR, "dob_raw", sums=["n_unknown"], hot=hot_pairs
    )
    dates = _pad_with_nulls(col("items"), col("n_unknown"))
    return pairs, date_lists.select(*PAIR, dates.alias("birthdates"))


def pairs_and_birthdates(
    links: DataFrame, profiles: DataFrame, match_on: MatchOn
) -> tuple[DataFrame, DataFrame]:
    """Return the linked pairs (cheap to scan, may contain duplicates) and their ``birthdates``."""
    matchers = {"value": _match_birthdates_by_value, "id": _match_birthdates_by_id}
    if match_on not in matchers:
        raise ValueError(f"match_on must be 'value' or 'id', not {match_on!r}")
    return matchers[match_on](links, profiles)


def shared_friend_birthdates(
    links: DataFrame,
    profiles: DataFrame,
    after_year: int = DEFAULT_CUTOFF_YEAR,
    match_on: MatchOn = "value",
) -> DataFrame:
    """Return the ``birthdates`` common to each linked pair's friend lists, with ``n_born_after``.

    Matching on ``value`` returns each date string found in both lists once, even if it belongs to
    different people; unknown dates match each other. Matching on ``id`` returns one date per mutual
    friend. Dates are sorted in byte order, with nulls last.
    """
    _, shared = pairs_and_birthdates(links, profiles, match_on)
    return count_born_after(shared, after_year)
