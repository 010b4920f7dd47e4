"""Short and long logs refresh the mutual-friends table to what a rebuild gives."""

import random
from datetime import datetime

from kithdex.filesystem import Folder
from kithdex.jobs import merges
from kithdex.sources.snapshots import SnapshotTable
from kithdex.sources.tables import SCHEMAS
from tests import odd_tables
from tests.comparing import collect_sorted_rows
from tests.linked_pairs import shared_values_by_pair
from tests.traffic import IOMetrics, measured, random_links

LINKS = random_links(500, 4000)


def run_and_verify_refresh(spark, tmp_path, n_edits: int) -> IOMetrics:
    rng = random.Random(1)
    timestamp = datetime(2020, 10, 1)
    ops = {(rng.randrange(510), rng.randrange(510)): "add" for _ in range(n_edits)}
    ops |= dict.fromkeys(
        [*rng.sample(LINKS, n_edits), LINKS[0], LINKS[0][::-1]], "remove"
    )
    events = [
        dict(
            event_id=i,
            user_id=a,
            friend_id=b,
            op=op,
            event_time=timestamp,
            received_at=timestamp,
        )
        for i, ((a, b), op) in enumerate(ops.items())
    ]
    links_path, log_path, table_path = (
        str(tmp_path / name) for name in ("links.parquet", "log", "table")
    )
    odd_tables.write_rows(links_path, "friend_links", LINKS)
    spark.createDataFrame(events, SCHEMAS["link_events"]).write.parquet(log_path)
    with measured(spark, tmp_path, rows_per_task=2000) as metrics:
        changes = merges.refresh_mutual_friends(
            spark, links_path, log_path, table_path
        ).collect()

    before = shared_values_by_pair(LINKS)
    after = shared_values_by_pair(
        [link for link in {*LINKS, *ops} if ops.get(link) != "remove"]
    )
    comparison_rows = [
        (*pair, before.get(pair), after.get(pair)) for pair in sorted(before | after)
    ]
    actual_changes = sorted(
        (row.user_a, row.user_b, row.before, row.after) for row in changes
    )
    assert actual_changes == [row for row in comparison_rows if row[2] != row[3]]
    assert {row.change_type for row in changes} == {"insert", "update", "delete"}
    snapshot = SnapshotTable(Folder(spark, table_path)).read()
    assert collect_sorted_rows(snapshot) == [
        (*pair, after[pair]) for pair in sorted(after)
    ]
    return metrics


def test_large_log_refresh_shuffles_few_rows_per_link(spark, tmp_path):
    assert run_and_verify_refresh(spark, tmp_path, n_edits=800).shuffled_rows < 5 * len(
        LINKS
    )


def test_small_log_refresh_changes_only_affected_pairs(spark, tmp_path):
    run_and_verify_refresh(spark, tmp_path, n_edits=15)
