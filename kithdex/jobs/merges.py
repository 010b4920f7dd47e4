"""Merge jobs that update stored tables.

Merging new input writes a new version of a :class:`kithdex.sources.snapshots.SnapshotTable`, so an
interrupted merge leaves the previous version readable. These merges are idempotent.
``seed_path`` points to plain Parquet data used as the initial state until the table has a version.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from kithdex.filesystem import Folder
from kithdex.jobs.intake import DEFAULT_OPTIONS, InputReader, JobOptions
from kithdex.operators import events, mutual
from kithdex.operators.graph import accounts
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import LINK, PAIR
from kithdex.operators.profiles import latest_profiles, merge_profiles
from kithdex.plans.scratch import bucketed, materialize
from kithdex.plans.skew import estimate_task_count
from kithdex.sources.parsers import select_valid_lines
from kithdex.sources.snapshots import SnapshotTable
from kithdex.sources.tables import (
    PROFILE_FIELDS,
    SCHEMAS,
    empty_table,
    read_parquet,
    write_table,
)

# Sorted IDs compress better with zstd than with dictionary encoding.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# Above this fraction of changed users, filtering to the affected pairs costs more than it saves.
_WIDE_FRACTION = 0.1


def _read_or_empty(spark: SparkSession, path: str | None, dataset: str) -> DataFrame:
    return (
        read_parquet(spark, path, dataset)
        if path
        else empty_table(spark, SCHEMAS[dataset])
    )


def _write_version(table: SnapshotTable, df: DataFrame, reader: InputReader) -> None:
    with table.new_version() as version:
        df.write.parquet(version.path)
        reader.write_quarantine(version)


def upsert_profiles(
    spark: SparkSession,
    profiles_path: str,
    table_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    seed_path: str | None = None,
) -> DataFrame:
    """Upsert each user's latest valid line from a profile export into the profile table.

    Returns the updated table, with the merge result for each profile in ``outcome``.
    """
    table = SnapshotTable(Folder(spark, table_path))
    reader = InputReader(spark, options)
    lines = select_valid_lines(reader.profile_lines(profiles_path))
    if table.exists():
        existing = table.read()
    else:
        existing = latest_profiles(
            _read_or_empty(spark, seed_path, "user_profiles"), PROFILE_FIELDS
        )
    merged = merge_profiles(
        existing, latest_profiles(lines, PROFILE_FIELDS, reader.reading_order)
    )
    _write_version(table, merged, reader)
    return table.read()


def apply_link_events(
    spark: SparkSession,
    events_path: str,
    table_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    seed_path: str | None = None,
) -> DataFrame:
    """Merge an event log of link additions and removals into the link table.

    Returns the active links after the merge. Removed links remain in the table as tombstones
    (``is_listed`` is false) so that logs can be applied in any order.
    """
    table = SnapshotTable(Folder(spark, table_path))
    reader = InputReader(spark, options)
    event_log = reader.link_events(events_path)
    if table.exists():
        states = events.update_states(table.read(), event_log)
    else:
        seed = _read_or_empty(spark, seed_path, "friend_links")
        states = events.apply_events(events.links_to_states(seed), event_log)
    _write_version(table, states, reader)
    return table.read().filter("is_listed")


def _link_states_path(version: Folder) -> str:
    return (version / "_state" / "links").path


def _approx_user_count(df: DataFrame) -> int:
    return df.agg(approx_count_distinct("user_id")).first()[0]


def refresh_mutual_friends(
    spark: SparkSession,
    links_path: str,
    events_path: str,
    table_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Bring the mutual-friends table of some links up to date with a log of changes to them.

    The table is built from the links if it has no version. Every version keeps the link states
    behind it, and the next log continues from those, so logs may come in any order and repeatedly.
    Returns the changed pairs.
    """
    table = SnapshotTable(Folder(spark, table_path))
    reader = InputReader(spark, options)
    event_log = reader.link_events(events_path)
    if not table.exists():
        links = read_parquet(spark, links_path, like="friend_links")
        with table.new_version() as version:
            pairs = mutual.mutual_friends(links).sortWithinPartitions(PAIR)
            pairs.write.options(**_COMPACT_WRITE_OPTIONS).parquet(version.path)
            distinct_links = links.select(LINK).distinct().sortWithinPartitions(LINK)
            states = events.links_to_states(distinct_links)
            states.write.options(**_COMPACT_WRITE_OPTIONS).parquet(
                _link_states_path(version)
            )
    existing = table.read()
    old_states = spark.read.parquet(_link_states_path(table.current()))
    if _approx_user_count(event_log) > _WIDE_FRACTION * _approx_user_count(old_states):
        # Bucket the table and its changes identically so the diff and merge need only one shuffle.
        n_buckets = estimate_task_count(spark, existing.count())
        save = partial(
            bucketed, n_buckets=n_buckets, keys=PAIR, **_COMPACT_WRITE_OPTIONS
        )
        existing = save(
            existing.repartition(n_buckets, *PAIR).sortWithinPartitions(PAIR)
        )
        states = events.apply_events(old_states, event_log)
        changed_users = None
    else:
        states = events.update_states(old_states, event_log)
        changed_users = event_log
        save = materialize
    with table.new_version() as version:
        states.drop("was_stored").write.options(**_COMPACT_WRITE_OPTIONS).parquet(
            _link_states_path(version)
        )
        links = spark.read.parquet(_link_states_path(version)).filter("is_listed")
        changes = save(mutual.mutual_friend_changes(existing, links, changed_users))
        merged = mutual.apply_mutual_friend_changes(existing, changes)
        # Append because the version directory already exists, containing only the link states.
        merged.write.options(**_COMPACT_WRITE_OPTIONS).parquet(
            version.path, mode="append"
        )
        reader.write_quarantine(version)
    return changes


def merge_duplicate_accounts(
    spark: SparkSession,
    links_path: str,
    profiles_path: str,
    output_path: str,
    min_mutual: int = accounts.DEFAULT_MIN_MUTUAL,
) -> DataFrame:
    """Merge duplicate accounts into their primary accounts in a copy of the links and profiles.

    The output is a new data directory with the tables ``account_map``, ``friend_links`` and
    ``user_profiles``, marked complete once all three are written. Returns the merged links.
    """
    output = Folder(spark, output_path).require_absent()

    def write_output(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, (output / f"{name}.parquet").path)

    links = read_parquet(spark, links_path, like="friend_links")
    history = read_parquet(spark, profiles_path, like="user_profiles")
    profiles = materialize(latest_profiles(history, ["line_no", *PROFILE_FIELDS]))
    account_map = write_output(
        accounts.account_map(FriendGraph(links), profiles, min_mutual), "account_map"
    )
    merged = write_output(accounts.merge_links(links, account_map), "friend_links")
    write_output(
        accounts.drop_duplicate_profiles(profiles.select(history.columns), account_map),
        "user_profiles",
    )
    output.mark_complete()
    return merged
