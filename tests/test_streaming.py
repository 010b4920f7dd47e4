"""Streaming jobs match batch results despite out-of-order input, a crash and a restart."""

import os
import random
import re
from datetime import timedelta
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kithdex.cli import main
from kithdex.filesystem import Folder
from kithdex.plans.scratch import materialize
from kithdex.queries.definitions import sql_definitions
from kithdex.queries.inputs import REPORT_DATE, load_friend_graph, load_current_profiles
from kithdex.streaming import events, lines, patterns
from kithdex.streaming.history import HistoryTable
from kithdex.streaming.inbox import Inbox
from kithdex.streaming.sink import BatchTable
from tests import odd_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows

START_TIMESTAMP = odd_tables.START.timestamp()
JOBS = {
    "stream_link_state": events.LinkState,
    "stream_link_activity": events.LinkActivity,
    "stream_youngest_new_friend": events.YoungestNewFriend,
    "stream_add_mutual_counts": events.AddNotices,
    "stream_most_added_users": events.MostAddedUsers,
    "stream_returned_adds": patterns.ReturnedAdds,
    "stream_adding_bursts": patterns.AddingBursts,
    "stream_inverted_index": lines.InvertedIndex,
    "stream_most_frequent_tokens": lines.MostFrequentTokens,
    "stream_latest_profiles": lines.LatestProfiles,
}


def static_inputs(spark, data_dir: str, job_type: type) -> list:
    if job_type is events.YoungestNewFriend:
        return [load_current_profiles(spark, data_dir, "dob_raw"), REPORT_DATE]
    return [load_friend_graph(spark, data_dir)] if job_type is events.AddNotices else []


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_after_crash_following_batch_write(
    spark, odd_dir, tmp_path, name
):
    job = JOBS[name]

    class CrashingJob(job):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the batch was acknowledged")

    rows = odd_tables.TABLES[job.reads]
    shuffled = random.Random(0).sample(rows, len(rows))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job_dir = Folder(spark, str(tmp_path / "home"))
    job_args = [
        job_dir,
        Inbox(str(inbox), files_per_batch=1),
        *static_inputs(spark, odd_dir, job),
    ]

    for file_no in (0, 1):
        odd_tables.write_rows(
            inbox / f"{file_no}.parquet", job.reads, shuffled[file_no::3]
        )
    with pytest.raises(StreamingQueryException, match="acknowledged"):
        CrashingJob(*job_args).catch_up()
    odd_tables.write_rows(inbox / "2.parquet", job.reads, shuffled[2::3])
    assert_matches_sql(job(*job_args).catch_up(), sql_definitions()[name], odd_dir)


def test_late_add_event_merges_two_multi_day_sessions(spark, tmp_path):
    half_hourly_events = {
        row for row in odd_tables.TABLES["link_events"] if row[1] == 500
    }
    adds = sorted(half_hourly_events, key=lambda row: row[4])
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = patterns.AddingBursts(
        Folder(spark, str(tmp_path / "home")), Inbox(str(inbox))
    )
    odd_tables.write_rows(inbox / "0.parquet", "link_events", adds[:70] + adds[71:])
    assert collect_sorted_rows(job.catch_up().select("n_adds")) == [(70,), (79,)]
    odd_tables.write_rows(inbox / "1.parquet", "link_events", adds[70:71])
    assert collect_sorted_rows(job.catch_up().select("n_adds")) == [(150,)]


@pytest.mark.parametrize(
    ("job", "reasons"),
    [
        (events.LinkState, ["no_friend", "no_time", "unknown_op"]),
        (lines.LatestProfiles, ["bad_id", "short"]),
    ],
)
def test_invalid_rows_are_quarantined(spark, tmp_path, job, reasons):
    (tmp_path / "inbox").mkdir()
    odd_tables.write_rows(
        tmp_path / "inbox" / "0.parquet", job.reads, odd_tables.TABLES[job.reads]
    )
    stream_job = job(
        Folder(spark, str(tmp_path / "home")), Inbox(str(tmp_path / "inbox"))
    )
    stream_job.catch_up()
    assert (
        sorted({row.reason for row in stream_job.quarantine.read().collect()})
        == reasons
    )


def test_batch_table_ignores_replayed_and_uncommitted_batches_across_compactions(
    spark, tmp_path
):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = BatchTable(Folder(spark, str(tmp_path)), "id BIGINT", sum_ids, fan_in=3)
    for uncommitted_dir in ("1-attempt", "3-attempt"):
        spark.range(1000, 1001).write.parquet(
            str(tmp_path / f"{2:012d}" / uncommitted_dir)
        )
    for batch_id in [0, 1, 1, 2, 2, 3]:
        table.commit(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(1111,)]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_tiered_compaction_handles_gaps_in_batch_ids(spark, tmp_path):
    table = BatchTable(Folder(spark, str(tmp_path)), "id BIGINT", fan_in=2)
    assert collect_sorted_rows(table.read()) == []
    batch_ids = [0, 2, 3, 4, 5, 6]
    for batch_id in batch_ids:
        committed_df = table.commit(spark.range(batch_id, batch_id + 1), batch_id)
        assert collect_sorted_rows(committed_df) == [(batch_id,)]
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in batch_ids]
    assert collect_sorted_rows(table.read(through=2)) == [(0,), (2,)]
    parts = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert sorted(part.partition("-")[0] for part in parts) == ["1", "2", "4"]


def make_add_event(
    event_id: int, day: int, user: int = 1, friend: int = 2, days_late: int = 0
) -> tuple:
    event_time = odd_tables.START + timedelta(day)
    return event_id, user, friend, "add", event_time, event_time + timedelta(days_late)


def run_job_on_batches(spark, job_type: type, base_dir, *batches: list[tuple]):
    (base_dir / "inbox").mkdir(exist_ok=True)
    job = job_type(
        Folder(spark, str(base_dir / "home")), Inbox(str(base_dir / "inbox"))
    )
    for rows in batches:
        odd_tables.write_rows(
            base_dir / "inbox" / f"{uuid4()}.parquet", "link_events", rows
        )
        query = job.start()
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    return job.result()


def test_counts_late_events_and_drops_late_duplicates(spark, tmp_path):
    first_batch = [make_add_event(1, 0), make_add_event(2, 0, days_late=30)]
    second_batch = [
        *first_batch * 50,
        make_add_event(3, 0, days_late=29),
        make_add_event(4, 0),
    ]
    result_df = run_job_on_batches(
        spark, events.LinkActivity, tmp_path, first_batch, second_batch
    )
    assert collect_sorted_rows(result_df.select("n_adds", "n_late")) == [(4, 2)]


def test_duplicate_events_are_partially_aggregated_before_shuffle(
    spark, tmp_path, capsys, monkeypatch
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    run_job_on_batches(spark, events.LinkActivity, tmp_path, [make_add_event(1, 0)])
    monkeypatch.setattr(events, "materialize", explain_and_materialize)
    result_df = run_job_on_batches(
        spark, events.LinkActivity, tmp_path, [make_add_event(1, 0)] * 50
    )
    plan_nodes = re.findall("Join|Exchange hash|HashAggregate", capsys.readouterr().out)
    assert plan_nodes[:4] == ["Join", "HashAggregate", "Exchange hash", "HashAggregate"]
    assert collect_sorted_rows(result_df.drop("hour_start")) == [(1, 0, 0)]


def scanned_files(df) -> list[str]:
    """Return the files that tasks would scan. ``inputFiles`` ignores partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return [
        file.urlEncodedPath()
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
        for partition in scan.inputRDD().partitions()
        for file in partition.files()
    ]


def test_history_reads_use_partition_pruning(spark, tmp_path):
    history = HistoryTable(Folder(spark, str(tmp_path)), "cell BIGINT", fan_in=3)
    for batch_id, cells in enumerate([[], [-1, 0, 300], [1, 600], [], [0, 900]]):
        batch_df = spark.range(-1, 1000).toDF("cell").filter(col("cell").isin(cells))
        history.commit(batch_df, batch_id)
    df = history.read_cells({-1, 0}, through=4)
    assert sorted(map(tuple, df.collect())) == [(-1,), (0,), (0,)]
    assert re.search(r"PartitionFilters: \[on_day", df._jdf.queryExecution().toString())
    assert {re.search(r"on_day=(-?\d+)", path)[1] for path in scanned_files(df)} == {
        "-1",
        "0",
    }
    assert (
        history.read_cells({0}, through=0).isEmpty()
        and history.read_cells((), 4).isEmpty()
    )


@pytest.mark.parametrize("most_named", [4, 1000])
def test_read_around_handles_any_number_of_cells(
    spark, tmp_path, monkeypatch, most_named
):
    monkeypatch.setattr("kithdex.streaming.history._MOST_NAMED_CELLS", most_named)
    history = HistoryTable(Folder(spark, str(tmp_path)), "cell BIGINT")
    cells_df = spark.range(-600, 1200).toDF("cell")
    history.commit(cells_df, 0)
    df = history.read_around(
        cells_df.filter("cell IN (-1, 5, 261)"), through=0, n_days=1
    )
    assert [cell for (cell,) in collect_sorted_rows(df)] == [
        -257,
        -251,
        -1,
        5,
        255,
        261,
        517,
    ]


@pytest.mark.parametrize(
    ("job", "reach"),
    [
        (events.LinkActivity, 0),
        (events.MostAddedUsers, 6),
        (patterns.ReturnedAdds, 1),
        (patterns.AddingBursts, 1),
    ],
)
def test_late_event_scans_only_affected_day_partitions(
    spark, tmp_path, monkeypatch, job, reach
):
    scanned_paths = []
    original_read_cells = HistoryTable.read_cells

    def read_cells_spy(*args, **kwargs):
        df = original_read_cells(*args, **kwargs)
        scanned_paths.extend(scanned_files(df))
        return df

    run_job_on_batches(
        spark, job, tmp_path, [make_add_event(day, day) for day in range(31)]
    )
    monkeypatch.setattr(HistoryTable, "read_cells", read_cells_spy)
    run_job_on_batches(
        spark,
        job,
        tmp_path,
        [make_add_event(100, 0, 2, 1), make_add_event(101, 30, 2, 1)],
    )
    first_day = int(START_TIMESTAMP) // 86_400
    days = {
        int(re.search(r"on_day=(\d+)", path)[1]) - first_day for path in scanned_paths
    }
    assert days == {*range(reach + 1), *range(30 - reach, 31)}


@pytest.mark.parametrize(
    ("stream", "columns", "expected"),
    [
        ("latest-profiles", ["dob_raw", "byte_offset", "n_versions"], ("last", 17, 3)),
        ("inverted-index", ["token", "first_offset", "n_postings"], ("last", 17, 1)),
        ("most-frequent-tokens", ["token", "n_occurrences", "place"], ("1", 3, 2)),
    ],
)
def test_cli_ingests_new_text_files_incrementally(
    spark, tmp_path, stream, columns, expected
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    command = [
        "stream",
        stream,
        str(inbox),
        str(tmp_path / "home"),
        "--line-format",
        "text",
    ]
    (inbox / "b.txt").write_bytes(b"1,,,,,,,,,early\r\n1,,,,,,,,,last\r\n")
    assert main(command) == 0
    (inbox / "a.txt").write_bytes(b"1,,,,,,,,,first\n")
    os.utime(inbox / "a.txt", (START_TIMESTAMP, START_TIMESTAMP))
    assert main([*command, "--output-path", str(tmp_path / "out")]) == 0
    assert expected in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")).select(columns)
    )
