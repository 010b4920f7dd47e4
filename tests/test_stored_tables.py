"""Test the tables written by load and merge jobs, including after reruns and interruptions."""

import pytest
from pyspark.sql.functions import col

from kithdex.cli import main
from kithdex.errors import OutputExistsError
from kithdex.filesystem import Folder
from kithdex.jobs import loads, merges, reports
from kithdex.jobs.intake import InputReader
from kithdex.operators import mutual
from kithdex.queries import maintenance
from kithdex.queries.inputs import PARQUET_JOB_OPTIONS
from kithdex.sources.readers import read_index
from kithdex.sources.snapshots import SnapshotTable
from kithdex.sources.tables import table_path
from kithdex.sources.text import POSITION_COLUMNS
from tests import odd_tables
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    ("load", "source", "kind", "loaded"),
    [
        (loads.load_friend_lines, "friend_lines", "friend_lines", "status = 'good'"),
        (loads.load_profile_lines, "user_lines", "profile_lines", "is_current"),
        (loads.load_index_lines, "index_lines", "index_lines", "status = 'good'"),
    ],
)
def test_load_output_matches_audit(
    spark, odd_dir, tmp_path, load, source, kind, loaded
):
    args = (
        spark,
        table_path(odd_dir, source),
        str(tmp_path / "out"),
        PARQUET_JOB_OPTIONS,
    )
    audit = load(*args)
    table = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(table) == collect_sorted_rows(
        audit.filter(loaded).select(table.columns)
    )
    quarantined = spark.read.parquet(str(tmp_path / "out" / "_quarantine" / kind)).drop(
        "line"
    )
    invalid = audit.filter(~col("status").isin("good", "friendless")).select(
        *POSITION_COLUMNS, "status"
    )
    assert collect_sorted_rows(quarantined) == collect_sorted_rows(invalid) != []
    with pytest.raises(OutputExistsError):
        load(*args)


def test_profile_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def upsert(*lines: str) -> list[tuple]:
        export_path = tmp_path / f"export-{len(list(tmp_path.iterdir()))}.txt"
        export_path.write_text("\n".join(lines))
        merges.upsert_profiles(spark, str(export_path), str(tmp_path / "table"))
        return read_snapshot()

    def read_snapshot() -> list[tuple]:
        table = SnapshotTable(Folder(spark, str(tmp_path / "table"))).read()
        return collect_sorted_rows(table.select("user_id", "dob_raw", "outcome"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    assert upsert("1,,,,,,,,,old") == [(1, "old", "inserted")]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(InputReader, "write_quarantine", raise_interrupt)
        upsert("1,,,,,,,,,new")
    assert read_snapshot() == [(1, "old", "inserted")]
    assert upsert("1,,,,,,,,,new") == [(1, "new", "updated")]
    assert upsert("1,,,,,,,,,new") == [(1, "new", "unchanged")]


def test_event_logs_can_be_applied_in_batches_and_replayed(spark, odd_dir, tmp_path):
    events = odd_tables.TABLES["link_events"]
    seed_path = table_path(odd_dir, "friend_links")
    for batch_id, batch in enumerate([events[1::2], events[::2], events[1::2]]):
        log_path = str(tmp_path / f"log-{batch_id}.parquet")
        odd_tables.write_rows(log_path, "link_events", batch)
        links = merges.apply_link_events(
            spark, log_path, str(tmp_path / "table"), seed_path=seed_path
        )
    expected = maintenance.apply_link_events(spark, odd_dir).drop("was_stored")
    assert collect_sorted_rows(
        links.select("user_id", "friend_id", "changed_at")
    ) == collect_sorted_rows(expected)
    quarantine_paths = map(str, tmp_path.glob("table/*/_quarantine/link_events"))
    reasons = spark.read.parquet(*quarantine_paths).select("reason").distinct()
    assert collect_sorted_rows(reasons) == [
        ("no_friend",),
        ("no_time",),
        ("unknown_op",),
    ]


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    input_paths = table_path(odd_dir, "friend_links"), table_path(
        odd_dir, "link_events"
    )
    merges.refresh_mutual_friends(spark, *input_paths, str(tmp_path))
    rebuilt = mutual.mutual_friends(maintenance.apply_link_events(spark, odd_dir))
    assert collect_sorted_rows(
        SnapshotTable(Folder(spark, str(tmp_path))).read()
    ) == collect_sorted_rows(rebuilt)
    assert merges.refresh_mutual_friends(spark, *input_paths, str(tmp_path)).isEmpty()


def test_refresh_with_out_of_order_logs_matches_full_rebuild(spark, odd_dir, tmp_path):
    events = odd_tables.TABLES["link_events"]
    links_path = table_path(odd_dir, "friend_links")
    for batch_id in (2, 0, 2, 1):
        log_path = str(tmp_path / f"log-{batch_id}.parquet")
        odd_tables.write_rows(log_path, "link_events", events[batch_id::3])
        merges.refresh_mutual_friends(
            spark, links_path, log_path, str(tmp_path / "table")
        )
    rebuilt = mutual.mutual_friends(maintenance.apply_link_events(spark, odd_dir))
    assert collect_sorted_rows(
        SnapshotTable(Folder(spark, str(tmp_path / "table"))).read()
    ) == collect_sorted_rows(rebuilt)


def test_append_to_index_keeps_all_postings_and_leaves_archive_unchanged(
    spark, tmp_path
):
    archive_path = tmp_path / "index.txt"
    records_path = tmp_path / "records.txt"
    output_dir = str(tmp_path / "out")
    segments = "a\t[8, 8]\nb\t[]\na\t[2]\n"
    archive_path.write_text(segments)
    records_path.write_text("a\nc\td,a\n")
    reports.append_to_index(spark, str(archive_path), str(records_path), output_dir)
    merged = read_index(spark, output_dir).drop(*POSITION_COLUMNS)
    assert collect_sorted_rows(merged) == [("a", [10, 2, 8, 8, 9]), ("c\td", [10])]
    assert archive_path.read_text() == segments


def test_account_merge_writes_account_map_links_and_profiles(spark, tmp_path):
    # Synthetic users: 2 and 3 have the same name as 1, but only 2 has two mutual friends with 1.
    def make_profile(line_no, user, name):
        return (
            line_no,
            user,
            name,
            "Quill",
            None,
            "",
            "North",
            "1",
            "XQ",
            f"u{user}",
            "1/2/1990",
        )

    profiles = [
        make_profile(1, 1, "Ana"),
        make_profile(2, 2, "Bo"),
        make_profile(3, 2, " ANA"),
    ]
    profiles += [make_profile(4, 3, "Cy"), make_profile(5, 3, "ana")]
    friendships = [(1, 8), (1, 9), (2, 8), (2, 9), (3, 8), (1, 2)]
    links = [
        *friendships,
        *((b, a) for a, b in friendships),
        (2, 8),
        (2, 2),
        (7, 2),
        (2, None),
    ]
    source_dir = odd_tables.write(
        tmp_path, {"friend_links": links, "user_profiles": profiles}
    )
    output_dir = str(tmp_path / "merged")
    input_paths = [
        table_path(source_dir, name) for name in ("friend_links", "user_profiles")
    ]
    assert main(["merge-duplicate-accounts", *input_paths, output_dir]) == 0

    def read_output(name):
        return collect_sorted_rows(spark.read.parquet(table_path(output_dir, name)))

    assert read_output("account_map") == [(2, 1, False, 2)]
    assert read_output("user_profiles") == [profiles[0], profiles[4]]
    assert read_output("friend_links") == [
        *[(1, 1, 1, False), (1, 8, 2, True), (1, 9, 2, True), (3, 8, 1, True)],
        *[(7, 1, 1, False), (8, 1, 2, True), (8, 3, 1, True), (9, 1, 2, True)],
    ]
    assert Folder(spark, output_dir).is_complete()
    assert main(["merge-duplicate-accounts", *input_paths, output_dir]) == 1
