"""Point-in-time queries over friend lists.

``moment`` is a struct sort key that orders all link activity. Stored links sort first. At equal
timestamps, queries sort before events, so an event is never visible as of its own timestamp.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from kithdex import settings
from kithdex.operators.events import filter_non_self_adds, is_add, filter_valid_events
from kithdex.operators.links import (
    LINK,
    PAIR,
    canonical_pair_columns,
    filter_valid_links,
)
from kithdex.plans.ordered import MAX, SUM, running
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.sets import SetTable
from kithdex.plans.skew import HotKeys, skew_join

_STORED, _QUESTION, _EVENT = range(3)
# A user's log is scanned for each add, so it is capped at this fraction of the inline set size.
_LOG_FRACTION = 1 / 8
_MAX_BROADCAST_USERS = 200_000


def _event_order_key(time: Column, kind: int, tiebreak_col: str) -> Column:
    fields = [
        time.alias("time"),
        lit(kind).alias("kind"),
        col(tiebreak_col).alias("id"),
    ]
    return struct(*fields).alias("moment")


def _entries(links: DataFrame, events: DataFrame) -> DataFrame:
    """Union links and events into a log of ``state`` (1 or 0) by ``moment``, keeping duplicates."""
    stored_entries = filter_valid_links(links).select(
        *LINK,
        _event_order_key(lit(None).cast("timestamp"), _STORED, "user_id"),
        lit(1).alias("state"),
    )
    event_entries = filter_valid_events(events).select(
        *LINK,
        _event_order_key(col("event_time"), _EVENT, "event_id"),
        is_add().cast("int"),
    )
    return stored_entries.union(event_entries)


def _get_state_changes(entries: DataFrame) -> DataFrame:
    """Return each link's state transitions, with ``step`` 1 for added and -1 for removed."""
    with_previous = running(
        entries.distinct(),
        "previous",
        MAX,
        struct("moment", "state"),
        within=LINK,
        order=["moment"],
        include_own=False,
        hot=HotKeys.find(entries, LINK),
    )
    delta = col("state") - coalesce("previous.state", lit(0))
    return with_previous.select(*LINK, "moment", delta.alias("step")).filter(
        col("step") != 0
    )


def _running_sum_as_of(
    deltas: DataFrame, queries: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``level`` to each query: the running sum of ``step`` for its key as of its ``moment``."""
    merged = queries.withColumn("step", lit(0)).unionByName(
        deltas, allowMissingColumns=True
    )
    # All stored mutual friends of two hubs share one moment; friend_id lets them span multiple tasks.
    order = ["moment", "friend_id"]
    running_totals = running(
        merged, "level", SUM, col("step"), within=keys, order=order
    )
    return running_totals.filter(col("step") == 0).drop("step")


def _find_mutual_candidates(queries: DataFrame, state_changes: DataFrame) -> DataFrame:
    """Return each queried pair with every other ``friend_id`` that both users have ever listed.

    ``is_restless`` flags high-churn candidates, where either link has more state changes than the
    pair has queries.
    """
    pairs = materialize(queries.groupBy(PAIR).agg(count("*").alias("n_asks")))
    change_counts = materialize(state_changes.groupBy(LINK).count())
    shared_friends = SetTable(change_counts, *LINK).shared_members(
        pairs, *PAIR, "friend_id"
    )
    candidates = materialize(
        shared_friends.filter(~col("friend_id").isin(col("user_a"), col("user_b")))
    )
    with_counts = candidates
    for user_col in PAIR:
        join_keys = [user_col, "friend_id"]
        multi_change_links = change_counts.filter(col("count") > 1).toDF(
            *join_keys, f"{user_col}_flips"
        )
        with_counts = HotKeys.find(candidates, join_keys).join(
            with_counts, multi_change_links, join_keys, "left"
        )
    is_high_churn = greatest("user_a_flips", "user_b_flips", lit(1)) > col("n_asks")
    return with_counts.select(*PAIR, "friend_id", is_high_churn.alias("is_restless"))


def _build_state_lookups(queries: DataFrame, state_changes: DataFrame) -> DataFrame:
    """Build all required point-in-time lookups of link state, each tagged with its ``purpose``."""
    candidate_links = _find_mutual_candidates(queries, state_changes).withColumn(
        "user_id", explode(array(*PAIR))
    )
    candidate_links = materialize(candidate_links)
    other_user = when(col("user_id") == col("user_a"), col("user_b")).otherwise(
        col("user_a")
    )
    lookups = {
        "flip": skew_join(
            candidate_links.filter(~col("is_restless")), state_changes, LINK
        ).select(
            *PAIR,
            other_user.alias("user_id"),
            "friend_id",
            "moment",
            col("step").alias("flip"),
        ),
        "probe": skew_join(
            queries.drop(*LINK),
            candidate_links.filter("is_restless").drop("is_restless"),
            PAIR,
        ),
        "back": queries.withColumns(
            {"user_id": col("friend_id"), "friend_id": col("user_id")}
        ),
    }
    tagged = [df.withColumn("purpose", lit(purpose)) for purpose, df in lookups.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def _count_from_state_changes(
    queries: DataFrame, state_changes: DataFrame
) -> DataFrame:
    """Compute partial results for adds between users with any number of links and events.

    A candidate changes a pair's mutual count when one of its two links changes state while the
    other is active, so the count at each add is a running sum of these deltas. Links with more
    state changes than the pair has queries are probed at each add instead. Both strategies avoid
    a cross product between a hot link's events and a hot pair's events.
    """
    active_links = materialize(
        _running_sum_as_of(
            state_changes, _build_state_lookups(queries, state_changes), LINK
        ).filter("level = 1")
    )

    def filter_by_purpose(purpose: str) -> DataFrame:
        return active_links.filter(col("purpose") == purpose)

    deltas = filter_by_purpose("flip").select(
        *PAIR, "friend_id", "moment", col("flip").alias("step")
    )
    running_counts = _running_sum_as_of(deltas, queries.drop(*LINK), PAIR)
    probe_matches = (
        filter_by_purpose("probe")
        .groupBy("event_id", "friend_id")
        .count()
        .filter(col("count") == 2)
    )
    return (
        running_counts.select("event_id", "level", lit(False).alias("is_back"))
        .union(probe_matches.select("event_id", lit(1), lit(False)))
        .union(filter_by_purpose("back").select("event_id", lit(0), lit(True)))
    )


def _attach_list_as_of(
    queries: DataFrame, logs: DataFrame, user_col: str, output_col: str, hot: HotKeys
) -> DataFrame:
    """Add the array ``output_col``: the distinct friend ids of ``user_col`` as of each query."""

    def precedes_query(entry: Column) -> Column:
        return isnull(entry.time) | (entry.time < col("moment.time"))

    def is_active(entry: Column, index: Column) -> Column:
        next_entry = get("log", index + 1)
        is_superseded = next_entry.friend_id.eqNullSafe(
            entry.friend_id
        ) & precedes_query(next_entry)
        return (entry.state == 1) & precedes_query(entry) & ~is_superseded

    friend_ids = coalesce(F.filter("log", is_active)["friend_id"], array())
    return (
        hot.join(queries, logs.toDF(user_col, "log"), user_col, "left")
        .withColumn(output_col, friend_ids)
        .drop("log")
    )


def _exclude_endpoints(array_col: str) -> Column:
    return array_remove(array_remove(array_col, col("user_id")), col("friend_id"))


def _count_from_logs(queries: DataFrame, logs: DataFrame, hot: HotKeys) -> DataFrame:
    """Compute results for adds where both users have a log."""
    with_user_friends = _attach_list_as_of(queries, logs, "user_id", "own", hot)
    return _attach_list_as_of(
        with_user_friends, logs, "friend_id", "theirs", hot
    ).select(
        "event_id",
        size(array_intersect(_exclude_endpoints("own"), "theirs")),
        array_contains("theirs", col("user_id")),
    )


def _count_from_probes(
    queries: DataFrame, logs: DataFrame, state_changes: DataFrame, hot: HotKeys
) -> DataFrame:
    """Compute partial results where only ``quiet_id`` has a log by probing the other user's links."""
    adder_has_log = col("quiet_id") == col("user_id")
    with_friends = materialize(
        _attach_list_as_of(queries, logs, "quiet_id", "listed", hot)
    )
    candidate_ids = _exclude_endpoints("listed")
    probe_ids = when(
        adder_has_log, array_append(candidate_ids, col("user_id"))
    ).otherwise(candidate_ids)
    lookups = with_friends.withColumn("sought", explode(probe_ids)).select(
        "event_id",
        "moment",
        when(adder_has_log, col("friend_id"))
        .otherwise(col("user_id"))
        .alias("user_id"),
        col("sought").alias("friend_id"),
        (col("sought") == col("user_id")).alias("is_back"),
    )
    active_links = _running_sum_as_of(state_changes, lookups, LINK).filter("level = 1")
    probe_matches = active_links.select(
        "event_id", (~col("is_back")).cast("int"), "is_back"
    )
    has_reverse_link = ~adder_has_log & array_contains("listed", col("user_id"))
    return probe_matches.union(
        with_friends.select("event_id", lit(0), has_reverse_link)
    )


def mutual_friends_at_add_time(links: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the mutual friend count ``n_mutual`` and ``was_listed_back`` as of each add event.

    A low-activity user's links and events are collected into one sorted array (the *log*), from
    which their friend list can be rebuilt at any time. Those of a high-activity user stay in
    separate rows.
    """
    entries = _entries(links, events)
    max_log_size = _LOG_FRACTION * settings.INLINE_SET_SIZE.read(links.sparkSession)
    heavy_stage = Stage.save(
        entries.groupBy("user_id").count().filter(col("count") > max_log_size)
    )
    heavy_users = (
        broadcast(heavy_stage.rows)
        if heavy_stage.n_rows <= _MAX_BROADCAST_USERS
        else heavy_stage.rows
    )
    hubs = HotKeys.among(heavy_stage.rows, "user_id", "count")
    state_changes = materialize(
        _get_state_changes(hubs.join(entries, heavy_users, "user_id", "left_semi"))
    )
    log = sort_array(
        collect_list(struct("friend_id", "moment.time", "moment.id", "state"))
    )
    light_user_entries = hubs.join(entries, heavy_users, "user_id", "left_anti")
    logs = materialize(light_user_entries.groupBy("user_id").agg(log.alias("log")))

    add_events = filter_non_self_adds(events).select("event_id", *LINK, "event_time")
    hot = HotKeys.find(
        add_events.select(explode(array(*LINK)).alias("user_id")), "user_id"
    )
    add_events = add_events.distinct()
    for user_col in LINK:
        add_events = hot.join(
            add_events,
            heavy_users.toDF(user_col, f"{user_col}_count"),
            user_col,
            "left",
        )
    light_user_ids = [
        when(isnull(f"{user_col}_count"), col(user_col)) for user_col in LINK
    ]
    queries = materialize(
        add_events.select(
            "event_id",
            *LINK,
            _event_order_key(col("event_time"), _QUESTION, "event_id"),
            array_compact(array(*light_user_ids)).alias("quiet_ids"),
        )
    )
    with_no_logs, with_one_log, with_both_logs = (
        queries.filter(size("quiet_ids") == n_logs) for n_logs in range(3)
    )
    with_one_log = with_one_log.withColumn("quiet_id", get("quiet_ids", 0)).drop(
        "quiet_ids"
    )
    return (
        _count_from_state_changes(
            with_no_logs.select(
                "event_id", *LINK, *canonical_pair_columns(*LINK), "moment"
            ),
            state_changes,
        )
        .union(_count_from_probes(with_one_log, logs, state_changes, hot))
        .union(_count_from_logs(with_both_logs.drop("quiet_ids"), logs, hot))
        .groupBy("event_id")
        .agg(
            F.sum("level").alias("n_mutual"),
            bool_or("is_back").alias("was_listed_back"),
        )
    )


def friendship_periods(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return each continuous period in which two users list each other, with 1-based ``period_no``.

    ``started_at`` is null for friendships in the stored links, and ``ended_at`` is null for ongoing
    ones. Events with the same timestamp are applied together.
    """
    time = col("time")
    delta = col("step")
    is_reciprocal = col("level") == 2
    deltas = materialize(
        _get_state_changes(_entries(links, events))
        .filter(col("user_id") != col("friend_id"))
        .groupBy(*canonical_pair_columns(*LINK), col("moment.time").alias("time"))
        .agg(F.sum(delta).alias("step"))
    )
    accumulate_by_pair = partial(
        running, within=PAIR, order=["time"], hot=HotKeys.find(deltas, PAIR)
    )
    transitions = accumulate_by_pair(deltas, "level", SUM, delta).filter(
        is_reciprocal != (col("level") - delta == 2)
    )
    return (
        accumulate_by_pair(transitions, "period_no", SUM, is_reciprocal.cast("int"))
        .groupBy(*PAIR, "period_no")
        .agg(
            F.max(when(is_reciprocal, time)).alias("started_at"),
            F.max(when(~is_reciprocal, time)).alias("ended_at"),
        )
    )
