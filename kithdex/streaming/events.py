"""Streaming jobs that derive current states, counts and notifications from link events.

Events are processed regardless of age, so there is no watermark on ``event_time``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from kithdex.filesystem import Folder
from kithdex.operators import events
from kithdex.operators.birthdates import attach_ages
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import LINK, PAIR, canonical_pair_columns
from kithdex.operators.profiles import compute_ages
from kithdex.plans.ranking import top_per_group
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import repartition_for_row_count, skew_join
from kithdex.sources.tables import SCHEMAS
from kithdex.streaming.history import (
    MICROS_PER_DAY,
    HistoryTable,
    compute_cell_id,
    to_epoch_day,
)
from kithdex.streaming.inbox import Inbox
from kithdex.streaming.job import StreamJob
from kithdex.streaming.sink import BatchTable

_SECONDS_PER_HOUR = 3_600


class LinkState(StreamJob):
    """Maintain the current state of every link that appears in the event stream."""

    reads = "link_events"

    def __init__(self, base_dir: Folder, inbox: Inbox):
        super().__init__(base_dir, inbox)
        self.quarantine = BatchTable(
            base_dir / "quarantine", f"{SCHEMAS[self.reads]}, reason STRING"
        )
        # Upserting the latest state is idempotent, so no stateful deduplication is needed.
        self.links = BatchTable(
            base_dir / "links",
            "user_id BIGINT, friend_id BIGINT, is_listed BOOLEAN, changed_at TIMESTAMP, "
            "last_event_id BIGINT",
            events.latest_states,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.commit(events.filter_invalid_events(batch), batch_id)
        self.links.commit(
            events.latest_states(events.events_to_states(batch)), batch_id
        )

    def result(self) -> DataFrame:
        return self.links.read()


class _DeduplicatedEventJob(StreamJob):
    """Base class for jobs that deduplicate events, however often or late they are delivered.

    Redeliveries are exact duplicates, so they share ``received_at``. Seen IDs are stored on disk,
    partitioned by that day, and each batch reads only its own days. The stream itself is stateless.
    """

    reads = "link_events"

    def __init__(self, base_dir: Folder, inbox: Inbox):
        super().__init__(base_dir, inbox)
        self.seen = HistoryTable(base_dir / "seen", "event_id BIGINT, cell BIGINT")

    def _first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        bucketed = batch.select(
            "*", compute_cell_id(to_epoch_day(unix_micros("received_at")), "event_id")
        )
        seen_events = self.seen.read_around(bucketed, through=batch_id - 1)
        duplicate_flags = seen_events.select("event_id", lit(True).alias("is_copy"))
        # Avoid an anti join: Spark could push it below distinct(), joining every duplicate row.
        flagged = bucketed.distinct().join(duplicate_flags, "event_id", "left")
        new_events = materialize(flagged.filter("is_copy IS NULL").drop("is_copy"))
        self.seen.commit(new_events.select("event_id", "cell"), batch_id)
        return new_events.drop("cell")


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    aggregations = [
        F.sum(name).alias(name) for name in ("n_adds", "n_removes", "n_late")
    ]
    return hours.groupBy("hour_start").agg(*aggregations)


class LinkActivity(_DeduplicatedEventJob):
    """Count add, remove and late-arriving events per UTC hour."""

    def __init__(self, base_dir: Folder, inbox: Inbox):
        super().__init__(base_dir, inbox)
        self.hours = BatchTable(
            base_dir / "hours",
            "hour_start TIMESTAMP, n_adds BIGINT, n_removes BIGINT, n_late BIGINT",
            _sum_hourly_counts,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") > col("event_time") + expr("INTERVAL 1 HOUR")
        epoch_hour = floor(unix_seconds("event_time") / _SECONDS_PER_HOUR)
        event_counts = self._first_deliveries(
            events.filter_valid_events(batch), batch_id
        ).select(
            timestamp_seconds(epoch_hour * _SECONDS_PER_HOUR).alias("hour_start"),
            events.is_add().cast("int").alias("n_adds"),
            (~events.is_add()).cast("int").alias("n_removes"),
            when(is_late, 1).otherwise(0).alias("n_late"),
        )
        self.hours.commit(_sum_hourly_counts(event_counts), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def _get_youngest_per_user(candidates: DataFrame) -> DataFrame:
    youngest = F.min(struct("min_age", "friend_id")).alias("youngest")
    return candidates.groupBy("user_id").agg(youngest).select("user_id", "youngest.*")


class YoungestNewFriend(StreamJob):
    """Track the youngest friend each user has added, using ages from the given current profiles."""

    reads = "link_events"

    def __init__(
        self,
        base_dir: Folder,
        inbox: Inbox,
        profiles: DataFrame,
        as_of: date | None = None,
    ):
        super().__init__(base_dir, inbox)
        self._ages = materialize(compute_ages(profiles, as_of).select("user_id", "age"))
        self.youngest = BatchTable(
            base_dir / "youngest",
            "user_id BIGINT, min_age BIGINT, friend_id BIGINT",
            _get_youngest_per_user,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        added_links = events.filter_non_self_adds(batch).select(LINK).distinct()
        with_ages = attach_ages(added_links, self._ages, on_missing="skip")
        self.youngest.commit(
            _get_youngest_per_user(with_ages.withColumnRenamed("age", "min_age")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.youngest.read()


class AddNotices(_DeduplicatedEventJob):
    """Append one notification per add event, with the pair's mutual friends in the given graph."""

    def __init__(self, base_dir: Folder, inbox: Inbox, graph: FriendGraph):
        super().__init__(base_dir, inbox)
        self._friend_sets = graph.friend_sets
        self.notices = BatchTable(
            base_dir / "notices",
            "event_id BIGINT, user_id BIGINT, friend_id BIGINT, n_mutual BIGINT, "
            "first_mutual_id BIGINT",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self._first_deliveries(
            events.filter_non_self_adds(batch), batch_id
        )
        new_adds = new_events.select("event_id", *LINK, *canonical_pair_columns(*LINK))
        mutual_counts = (
            self._friend_sets.shared_members(
                new_adds.select(PAIR).distinct(), *PAIR, "mutual_id"
            )
            .groupBy(PAIR)
            .agg(
                count("*").alias("n_mutual"),
                F.min("mutual_id").alias("first_mutual_id"),
            )
        )
        notices = (
            skew_join(new_adds, mutual_counts, PAIR, "left")
            .fillna(0, ["n_mutual"])
            .drop(*PAIR)
        )
        self.notices.commit(notices, batch_id)

    def result(self) -> DataFrame:
        return self.notices.read()


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("cell", "day", "friend_id").agg(F.sum("n_adds").alias("n_adds"))


class MostAddedUsers(_DeduplicatedEventJob):
    """Maintain the ``k`` most added users per ``n_days`` sliding window, aligned to UTC midnight.

    Add events are counted per day. Each batch recomputes windows only for the users added in it,
    reading only nearby days. Windows extending beyond those days are undercounted, so the higher
    stored counts take precedence.
    """

    def __init__(self, base_dir: Folder, inbox: Inbox, k: int = 10, n_days: int = 7):
        super().__init__(base_dir, inbox)
        self.k = k
        self.n_days = n_days
        self.days = HistoryTable(
            base_dir / "days",
            "cell BIGINT, day BIGINT, friend_id BIGINT, n_adds BIGINT",
            _sum_daily_counts,
        )
        self.leaders = BatchTable(
            base_dir / "leaders",
            "window_start TIMESTAMP, place BIGINT, friend_id BIGINT, n_adds BIGINT",
            self._rank,
        )

    def _rank(self, counts: DataFrame) -> DataFrame:
        # Counts never decrease, so a current top-k user was also in the top k when last updated.
        latest_counts = counts.groupBy("window_start", "friend_id").agg(
            F.max("n_adds").alias("n_adds")
        )
        top_users = top_per_group(
            latest_counts, "window_start", [desc("n_adds"), "friend_id"], self.k
        )
        return top_users.select("window_start", "place", "friend_id", "n_adds")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        day, margin_days = col("day"), self.n_days - 1
        new_adds = (
            self._first_deliveries(events.filter_add_events(batch), batch_id)
            .withColumn("day", to_epoch_day(unix_micros("event_time")))
            .select(
                compute_cell_id(day, "friend_id"),
                "day",
                "friend_id",
                lit(1).alias("n_adds"),
            )
        )
        batch_counts = self.days.commit(_sum_daily_counts(new_adds), batch_id)
        window_start = timestamp_micros(col("start") * MICROS_PER_DAY)
        history = self.days.read_around(
            batch_counts, through=batch_id, n_days=margin_days
        )
        daily_counts = Stage.save(
            history.join(
                batch_counts.select("friend_id").distinct(), "friend_id", "semi"
            )
        )
        window_counts = (
            repartition_for_row_count(
                daily_counts.rows, "friend_id", self.n_days * daily_counts.n_rows
            )
            .withColumn("start", explode(sequence(day - margin_days, day)))
            .groupBy(window_start.alias("window_start"), "friend_id")
            .agg(F.sum("n_adds").alias("n_adds"))
        )
        self.leaders.commit(self._rank(window_counts), batch_id)

    def result(self) -> DataFrame:
        return self.leaders.read()
