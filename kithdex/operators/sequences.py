"""Reply and burst detection over friend add events.

Both take *timed adds*: rows of ``event_id``, ``user_id``, ``friend_id`` and ``micros``, the event
time in microseconds since the Unix epoch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from kithdex.operators.events import filter_add_events
from kithdex.operators.links import LINK
from kithdex.plans.ordered import MIN, running
from kithdex.plans.skew import HotKeys, skew_join


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timed_adds(events: DataFrame) -> DataFrame:
    """Convert valid add events to timed adds. Redelivered events are not deduplicated."""
    return filter_add_events(events).select(
        "event_id", *LINK, unix_micros("event_time").alias("micros")
    )


def _add_reply_candidates(added: DataFrame) -> DataFrame:
    """Emit each add for its own link and as a candidate reply (``is_offer``) to the reverse link."""
    directions = array(
        struct(*LINK, lit(False).alias("is_offer")),
        struct(
            col("friend_id").alias("user_id"),
            col("user_id").alias("friend_id"),
            lit(True).alias("is_offer"),
        ),
    )
    return added.select("event_id", "micros", inline(directions))


def first_replies(
    added: DataFrame, max_wait: timedelta, hot: HotKeys | None = None
) -> DataFrame:
    """Return each add that is reciprocated within ``max_wait``, with its first ``reply``.

    The reply is a struct of ``micros`` and ``event_id``. It is backfilled over the link's sorted
    events, which avoids a many-to-many join when two users have many adds between them.
    """
    distinct_adds = added.filter(col("user_id") != col("friend_id")).distinct()
    with_replies = running(
        _add_reply_candidates(distinct_adds),
        "reply",
        MIN,
        when(col("is_offer"), struct("micros", "event_id")),
        within=LINK,
        order=[desc("micros"), desc("event_id")],
        hot=hot,
    )
    within_max_wait = col("reply.micros") - col("micros") <= to_micros(max_wait)
    return with_replies.filter(~col("is_offer") & within_max_wait).drop("is_offer")


def hot_links(added: DataFrame) -> HotKeys:
    """Find the links with enough adds in either direction to be hot keys."""
    return HotKeys.find(added, LINK, _add_reply_candidates)


def assign_time_buckets(added: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``slot``, the start of the event's time bucket. Each bucket is one ``gap`` long."""
    bucket_micros = to_micros(gap)
    return added.withColumn("slot", col("micros") - pmod("micros", lit(bucket_micros)))


def sessionize_buckets(bucketed_adds: DataFrame, gap: timedelta) -> DataFrame:
    """Return each user's non-empty buckets with their session's ``start``, ``end`` and ``n_rows``.

    A session ends after inactivity longer than ``gap``. That cannot happen within a bucket, so adds
    are pre-aggregated and a user's window processes one row per bucket, regardless of event count.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    session_window = Window.partitionBy("user_id", "session_no")
    is_new_session = col("first") - lag("last").over(user_window) > to_micros(gap)
    return (
        bucketed_adds.groupBy("user_id", "slot")
        .agg(
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
            count("*").alias("n"),
        )
        .withColumn("after_pause", is_new_session)
        .withColumn("session_no", count_if("after_pause").over(user_window))
        .select(
            "user_id",
            "slot",
            F.min("first").over(session_window).alias("start"),
            F.max("last").over(session_window).alias("end"),
            F.sum("n").over(session_window).alias("n_rows"),
        )
    )


def detect_bursts(
    bucketed_adds: DataFrame, sessions: DataFrame, min_targets: int
) -> DataFrame:
    """Return the ``sessions`` in which a user adds at least ``min_targets`` distinct users."""
    return (
        skew_join(bucketed_adds, sessions, ["user_id", "slot"])
        .groupBy(
            "user_id",
            timestamp_micros("start").alias("session_start"),
            timestamp_micros("end").alias("session_end"),
        )
        .agg(
            count_distinct("event_id").alias("n_adds"),
            count_distinct("friend_id").alias("n_targets"),
        )
        .filter(col("n_targets") >= min_targets)
    )
