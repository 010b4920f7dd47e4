"""Mutual friends, computed by intersecting the friend lists of linked users.

Lists are not symmetrized: a mutual friend does not have to list either user back. Only reciprocal
pairs are intersected; one-sided pairs and self pairs are reported with an empty intersection.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sort_array,
    when,
)

from kithdex.operators.links import (
    LINK,
    PAIR,
    attach_user_columns,
    canonical_pairs,
    is_reciprocal,
    pairs_to_links,
    build_friend_sets,
    canonical_pair_columns,
    requested_pairs,
    select_pairs,
    filter_valid_links,
)
from kithdex.plans.linked_lists import LinkedLists
from kithdex.plans.overlap import run_concurrently
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.sets import SetTable
from kithdex.plans.skew import HotKeys, skew_join, estimate_task_count


def linked_pairs(links: DataFrame) -> DataFrame:
    """Materialize the canonical pairs of ``links`` for reuse."""
    return materialize(canonical_pairs(links).drop("n_entries"))


def pairs_and_lists(
    links: DataFrame, to_entries: Callable[[DataFrame], DataFrame] = lambda links: links
) -> tuple[DataFrame, SetTable]:
    """Build the linked pairs and every user's list, using a separate scan of ``links`` for each.

    ``to_entries`` can map the friend in each link to another value to store in the list.
    """
    links = filter_valid_links(links)

    def build_sets() -> SetTable:
        # Salting cannot spread duplicates of one link, so deduplicate first if any link is hot.
        input_links = (
            materialize(links.distinct()) if HotKeys.find(links, LINK) else links
        )
        entries = to_entries(input_links)
        return SetTable(entries, *entries.columns, sized_like=input_links)

    pairs, lists = run_concurrently(
        links.sparkSession, lambda: linked_pairs(links), build_sets
    )
    return pairs, lists


def explode_shared_entries(
    pairs: DataFrame, lists: SetTable, output_col: str
) -> DataFrame:
    """Return one row per reciprocal pair and shared value, which keeps every row small."""
    return lists.shared_members(
        pairs.filter(is_reciprocal()).select(PAIR), *PAIR, output_col
    )


def intersect_lists(
    pairs: DataFrame, lists: SetTable, output_col: str = "shared"
) -> DataFrame:
    """Return each pair with the sorted, distinct intersection of its lists in ``output_col``."""
    shared = lists.intersections(pairs.filter(is_reciprocal()), *PAIR, output_col)
    return shared.union(pairs.filter(~is_reciprocal()).select(*PAIR, array()))


def _hubs(links: DataFrame) -> HotKeys:
    """Find the users with a very large number of incoming or outgoing links."""
    return HotKeys.find(
        links, "id", lambda df: df.select(explode(array(*LINK)).alias("id"))
    )


def intersect_all_lists(
    links: DataFrame,
    output_col: str = "shared",
    add_labels: Callable[[DataFrame], DataFrame] = lambda links: links,
    labels: pa.Array | None = None,
) -> DataFrame:
    """Compute :func:`intersect_lists` for every linked pair without a precomputed pairs table.

    ``add_labels`` can add a string label to each link, which replaces the friend in the list. Lists
    are shuffled in packed form if they contain ``bigint`` ids, or if ``labels`` contains all the
    labels in byte order.
    """
    links = filter_valid_links(links)
    entries = add_labels(links)
    value_col = entries.columns[-1]
    if {dtype for _, dtype in links.dtypes} != {"bigint"} or (
        labels is None and value_col not in LINK
    ):
        unpacked = pairs_and_lists(
            links, lambda df: add_labels(df).select("user_id", value_col)
        )
        return intersect_lists(*unpacked, output_col)
    hubs = _hubs(links)
    lists = LinkedLists(
        entries, hubs, estimate_task_count(links.sparkSession, links.count()), labels
    )
    shared = lists.intersections().toDF(*PAIR, output_col)
    if not hubs:
        return shared
    to_hub = hubs.contains("friend_id")
    from_hub = when(isnull("user_id"), to_hub).otherwise(hubs.contains("user_id"))
    hub_entries = (
        entries.filter(from_hub).select("user_id", value_col).toDF("hub", "value")
    )
    hub_entries = materialize(hub_entries.distinct())
    hub_matches = (
        lists.sought_at_hubs()
        .join(hub_entries, hub_entries.columns, "left_semi")
        .groupBy(canonical_pair_columns("user", "hub"))
        .agg(sort_array(collect_list("value")).alias(output_col))
    )
    one_hub_pairs = canonical_pairs(links.filter(from_hub != to_hub)).join(
        hub_matches, PAIR, "left"
    )
    shared_if_reciprocal = coalesce(when(is_reciprocal(), col(output_col)), array())
    shared = shared.union(one_hub_pairs.select(*PAIR, shared_if_reciprocal))
    two_hub_pairs = Stage.save(canonical_pairs(links.filter(from_hub & to_hub)))
    if not two_hub_pairs.n_rows:
        return shared
    return shared.union(
        intersect_lists(
            two_hub_pairs.rows, SetTable(hub_entries, "hub", "value"), output_col
        )
    )


def _compute_mutual_friends(target_pairs: DataFrame, all_pairs: DataFrame) -> DataFrame:
    lists = build_friend_sets(
        target_pairs.filter(is_reciprocal()), pairs_to_links(all_pairs)
    )
    return intersect_lists(target_pairs, lists, "mutual_friends")


def mutual_friends(links: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Return ``mutual_friends`` in ascending order for all linked pairs, or only requested ones."""
    if requests is None:
        return intersect_all_lists(links, "mutual_friends")
    pairs = linked_pairs(links)
    return _compute_mutual_friends(materialize(select_pairs(pairs, requests)), pairs)


def resolve_pair_requests(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a ``status`` per ``request_id``, plus its pair and ``mutual_friends`` if ``reported``.

    The other statuses are ``no_id``, ``not_linked`` and ``repeat``, which marks every request for
    a linked pair after the first.
    """
    pairs = linked_pairs(links)
    valid_requests = requested_pairs(requests)
    first_requests = valid_requests.groupBy(PAIR).agg(
        F.min("request_id").alias("first_id")
    )
    target_pairs = materialize(pairs.join(first_requests, PAIR))
    reported = (
        _compute_mutual_friends(target_pairs, pairs)
        .join(target_pairs.select(*PAIR, col("first_id").alias("request_id")), PAIR)
        .withColumn("status", lit("reported"))
    )
    reason = when(isnull("first_id"), "not_linked").otherwise("repeat")
    rejected = (
        skew_join(valid_requests, target_pairs.select(*PAIR, "first_id"), PAIR, "left")
        .filter(~col("request_id").eqNullSafe(col("first_id")))
        .select("request_id", reason.alias("status"))
    )
    incomplete = requests.filter("user_id IS NULL OR other_id IS NULL")
    unreported = rejected.union(incomplete.select("request_id", lit("no_id")))
    return unreported.unionByName(reported, allowMissingColumns=True)


def mutual_friend_rows(links: DataFrame) -> DataFrame:
    """Return one row per linked pair and mutual ``friend_id``. Scales even to pairs of hubs."""
    return explode_shared_entries(*pairs_and_lists(links), "friend_id")


def pair_neighborhoods(links: DataFrame) -> DataFrame:
    """Compare the two friend lists of every linked pair, including one-sided pairs.

    The lists are summarized by the counts ``n_listed_a``, ``n_listed_b`` and ``n_shared``.
    Returning them in full would duplicate a hub's list for each of its links.
    """
    pairs = linked_pairs(links)
    entries = pairs_to_links(pairs)
    shared = SetTable(entries, *LINK).shared_members(
        pairs.select(PAIR), *PAIR, "friend_id"
    )
    sizes = entries.groupBy("user_id").agg(count("*").alias("n_listed"))
    pair_sizes = attach_user_columns(
        pairs.select(*PAIR, is_reciprocal().alias("reciprocal")), sizes, "left"
    )
    shared_counts = shared.groupBy(PAIR).agg(count("*").alias("n_shared"))
    return pair_sizes.join(shared_counts, PAIR, "left").fillna(0)


def _filter_pairs_by_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``pairs`` to rows where either user is in ``users``, which must be distinct."""
    flagged = attach_user_columns(pairs, users.withColumn("_found", lit(True)), "left")
    return flagged.filter(col("_found_a") | col("_found_b")).select(pairs.columns)


def mutual_friend_changes(
    stored: DataFrame, links: DataFrame, changed_users: DataFrame | None
) -> DataFrame:
    """Diff a ``stored`` result of :func:`mutual_friends` against the result for the new ``links``.

    ``changed_users`` contains the ``user_id`` of every user whose list may have changed; pass None
    for a full recompute. A pair's row depends only on its two users' lists, so only pairs with a
    changed user are recomputed. Each changed pair has a ``change_type`` (``insert``, ``update`` or
    ``delete``) and its ``before`` and ``after`` lists.
    """
    before = stored.withColumnRenamed("mutual_friends", "before")
    if changed_users is None:
        after = intersect_all_lists(links, "after")
    else:
        changed_users = materialize(changed_users.select("user_id").distinct())
        links = materialize(filter_valid_links(links))
        pairs = linked_pairs(
            _filter_pairs_by_users(
                links.select(*LINK, *canonical_pair_columns(*LINK)), changed_users
            )
        )
        after = intersect_lists(
            pairs, build_friend_sets(pairs.filter(is_reciprocal()), links), "after"
        )
        before = _filter_pairs_by_users(before, changed_users)
    change_type = (
        when(col("before").isNull(), "insert")
        .when(col("after").isNull(), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, PAIR, "full")
        .filter(~col("before").eqNullSafe(col("after")))
        .select(*PAIR, change_type.alias("change_type"), "before", "after")
    )


def apply_mutual_friend_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`mutual_friend_changes` to ``stored``."""
    upserts = changes.filter(col("change_type") != "delete")
    return stored.join(changes, PAIR, "left_anti").unionByName(
        upserts.select(*PAIR, col("after").alias("mutual_friends"))
    )
