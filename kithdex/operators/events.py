"""Validate friend list change events and apply them to derive the current links.

Events may be late, duplicated or invalid. A link's state comes from the event with the latest
``event_time``, with ties broken by the highest ``event_id``, so arrival order does not matter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from kithdex.operators.links import LINK, filter_valid_links
from kithdex.plans.scratch import materialize


def _invalid_reason() -> Column:
    return (
        when(col("friend_id").isNull(), "no_friend")
        .when(col("event_time").isNull(), "no_time")
        .when(col("op").isNull() | ~col("op").isin("add", "remove"), "unknown_op")
    )


def is_add() -> Column:
    return col("op") == "add"


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return add and remove events that have a friend id and a timestamp. Duplicates are kept."""
    return events.filter(
        col("friend_id").isNotNull()
        & col("event_time").isNotNull()
        & col("op").isin("add", "remove")
    )


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that fail validation, each with its ``reason``."""
    return events.withColumn("reason", _invalid_reason()).filter(
        col("reason").isNotNull()
    )


def filter_add_events(events: DataFrame) -> DataFrame:
    """Return the valid add events. Duplicates are kept."""
    return filter_valid_events(events).filter(is_add())


def filter_non_self_adds(events: DataFrame) -> DataFrame:
    """Return the valid add events, excluding self-links."""
    return filter_add_events(events).filter(col("user_id") != col("friend_id"))


def events_to_states(events: DataFrame) -> DataFrame:
    """Convert each valid event to a link state.

    A *link state* is a link with ``is_listed``, ``changed_at`` and ``last_event_id``.
    """
    return filter_valid_events(events).select(
        *LINK,
        is_add().alias("is_listed"),
        col("event_time").alias("changed_at"),
        col("event_id").alias("last_event_id"),
    )


def links_to_states(links: DataFrame) -> DataFrame:
    """Convert stored links to initial states that sort before any event."""
    return filter_valid_links(links).select(
        *LINK,
        lit(True).alias("is_listed"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("last_event_id"),
    )


def latest_states(states: DataFrame, **extras: Column) -> DataFrame:
    """Return the latest state of each link, plus any per-link aggregates in ``extras``."""
    latest = F.max(struct("changed_at", "last_event_id", "is_listed")).alias("latest")
    extra_aggregates = [aggregate.alias(name) for name, aggregate in extras.items()]
    return (
        states.groupBy(LINK)
        .agg(latest, *extra_aggregates)
        .select(
            *LINK,
            "latest.is_listed",
            "latest.changed_at",
            "latest.last_event_id",
            *extras,
        )
    )


def apply_events(stored_states: DataFrame, events: DataFrame) -> DataFrame:
    """Merge ``events`` into the link states, flagging previously listed links with ``was_stored``.

    A removed link is kept as a tombstone, so an older add that arrives late cannot restore it.
    """
    previous = stored_states.withColumn("was_stored", col("is_listed"))
    changes = events_to_states(events).withColumn("was_stored", lit(False))
    return latest_states(previous.unionByName(changes), was_stored=F.max("was_stored"))


def update_states(states: DataFrame, events: DataFrame) -> DataFrame:
    """Run :func:`apply_events` on the affected links only. ``states`` must have one row per link.

    Links with no events pass through unchanged, without a shuffle if the event log is small.
    """
    affected_links = materialize(filter_valid_events(events).select(LINK).distinct())
    unchanged = states.join(affected_links, LINK, "left_anti").withColumn(
        "was_stored", col("is_listed")
    )
    return unchanged.unionByName(
        apply_events(states.join(affected_links, LINK, "left_semi"), events)
    )
