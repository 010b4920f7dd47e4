"""Streaming jobs that detect patterns in add events, where late data can change earlier results.

Add events are appended to a history table instead of being held in streaming state. Each batch
reprocesses the affected users over the days surrounding its events.
"""

import math
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    when,
)

from kithdex.filesystem import Folder
from kithdex.operators import sequences
from kithdex.operators.links import LINK, PAIR, canonical_pair_columns
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import skew_join
from kithdex.streaming.history import (
    MICROS_PER_DAY,
    HistoryTable,
    compute_cell_id,
    to_epoch_day,
)
from kithdex.streaming.inbox import Inbox
from kithdex.streaming.job import StreamJob
from kithdex.streaming.sink import BatchTable

_ADD_SCHEMA = "event_id BIGINT, user_id BIGINT, friend_id BIGINT, micros BIGINT"
_MICROS_PER_SECOND = 1_000_000
# Growth factor for the search margin when a session may extend beyond the days read.
_MARGIN_GROWTH = 4


class _AddHistoryJob(StreamJob):
    reads = "link_events"

    def __init__(self, base_dir: Folder, inbox: Inbox):
        super().__init__(base_dir, inbox)
        self.history = HistoryTable(base_dir / "history", f"{_ADD_SCHEMA}, cell BIGINT")

    def _record(
        self, batch: DataFrame, batch_id: int, *key_columns: str | Column
    ) -> DataFrame:
        """Append a batch's adds to the history, bucketed by ``key_columns``, and return them."""
        new_adds = sequences.timed_adds(batch).distinct()
        bucketed = new_adds.select(
            "*", compute_cell_id(to_epoch_day(col("micros")), *key_columns)
        )
        return self.history.commit(bucketed, batch_id)

    def _history_around(self, df: DataFrame, n_days: int, batch_id: int) -> DataFrame:
        return self.history.read_around(df, batch_id, n_days).drop("cell")


def _get_earliest_replies(matches: DataFrame) -> DataFrame:
    return matches.groupBy("event_id", *LINK, "micros").agg(
        F.min("reply").alias("reply")
    )


class ReturnedAdds(_AddHistoryJob):
    """Track add events reciprocated within ``max_wait``, each with its earliest reply."""

    def __init__(
        self, base_dir: Folder, inbox: Inbox, max_wait: timedelta = timedelta(hours=24)
    ):
        super().__init__(base_dir, inbox)
        self.max_wait = max_wait
        self.matches = BatchTable(
            base_dir / "matches",
            f"{_ADD_SCHEMA}, reply STRUCT<micros: BIGINT, event_id: BIGINT>",
            _get_earliest_replies,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_adds = self._record(batch, batch_id, *canonical_pair_columns(*LINK))
        history = self._history_around(
            new_adds, math.ceil(self.max_wait / timedelta(days=1)), batch_id
        )
        affected_pairs = new_adds.select(*canonical_pair_columns(*LINK)).distinct()
        pair_history = skew_join(
            history.select("*", *canonical_pair_columns(*LINK)),
            affected_pairs,
            PAIR,
            "left_semi",
        )
        replies = sequences.first_replies(
            pair_history.drop(*PAIR), self.max_wait, sequences.hot_links(history)
        )
        self.matches.commit(replies, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().select(
            "event_id",
            *LINK,
            col("reply.event_id").alias("reply_event_id"),
            expr(f"(reply.micros - micros) DIV {_MICROS_PER_SECOND}").alias(
                "wait_seconds"
            ),
        )


def _drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions contained in another. Sessions only grow or merge, so these are stale."""
    user_window = Window.partitionBy("user_id").orderBy(
        "session_start", desc("session_end"), desc("n_adds")
    )
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("covered_until", max_previous_end)
        .filter(isnull("covered_until") | (col("session_end") > col("covered_until")))
        .drop("covered_until")
    )


class AddingBursts(_AddHistoryJob):
    """Detect potential spam: sessions in which a user adds at least ``min_targets`` people."""

    def __init__(
        self,
        base_dir: Folder,
        inbox: Inbox,
        min_targets: int = 20,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(base_dir, inbox)
        self.min_targets = min_targets
        self.gap = gap
        self.sessions = BatchTable(
            base_dir / "sessions",
            "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, n_adds BIGINT, "
            "n_targets BIGINT",
            _drop_superseded_sessions,
        )

    def _touched_slots(
        self, bucketed_history: DataFrame, new_buckets: DataFrame, n_days: int
    ) -> Stage:
        """Return the time buckets of updated sessions that are large enough or may be truncated."""
        margin_micros = n_days * MICROS_PER_DAY - sequences.to_micros(self.gap)
        within_margin = (
            greatest(col("slot") - col("start"), col("end") - col("slot"))
            <= margin_micros
        )
        is_new = isnotnull("cell")
        session_window = Window.partitionBy("user_id", "start")
        affected_buckets = (
            sequences.sessionize_buckets(bucketed_history, self.gap)
            .join(new_buckets, ["user_id", "slot"], "left")
            .withColumn(
                "is_whole", bool_or(when(is_new, within_margin)).over(session_window)
            )
            .filter(isnotnull("is_whole"))
            .filter(~col("is_whole") | (col("n_rows") >= self.min_targets))
        )
        return Stage.save(affected_buckets, n_cut=count_if(~col("is_whole")))

    def _of_busy_users(self, new_adds: DataFrame, batch_id: int) -> DataFrame:
        """Filter new adds to users with enough nearby adds to reach ``min_targets`` in a session."""
        n_days = math.ceil(self.min_targets * self.gap / timedelta(days=1))
        counts = (
            self._history_around(new_adds, max(n_days, 0), batch_id)
            .groupBy("user_id")
            .count()
        )
        candidate_users = materialize(
            counts.filter(col("count") >= self.min_targets).select("user_id")
        )
        return skew_join(new_adds, candidate_users, "user_id", "left_semi")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        candidate_adds = self._of_busy_users(
            self._record(batch, batch_id, "user_id"), batch_id
        )
        bucketed_adds = sequences.assign_time_buckets(candidate_adds, self.gap)
        cell = compute_cell_id(to_epoch_day(col("slot")), "user_id")
        new_buckets = materialize(
            bucketed_adds.select("user_id", "slot", cell).distinct()
        )
        n_days = math.ceil(2 * self.gap / timedelta(days=1))
        bursts = []
        while True:
            users = materialize(new_buckets.select("user_id").distinct())
            history = self._history_around(new_buckets, n_days, batch_id)
            user_history = materialize(
                skew_join(history, users, "user_id", "left_semi")
            )
            bucketed_history = sequences.assign_time_buckets(user_history, self.gap)
            buckets = self._touched_slots(bucketed_history, new_buckets, n_days)
            bursts.append(
                sequences.detect_bursts(
                    bucketed_history, buckets.rows.filter("is_whole"), self.min_targets
                )
            )
            if not buckets.measures["n_cut"]:
                break
            # Reprocess only the sessions that may be truncated.
            truncated = buckets.rows.filter(~col("is_whole") & isnotnull("cell"))
            new_buckets = truncated.select(new_buckets.columns)
            n_days = n_days * _MARGIN_GROWTH
        self.sessions.commit(reduce(DataFrame.union, bursts), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()
