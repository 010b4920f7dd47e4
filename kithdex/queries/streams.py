"""Streaming queries, each backfilled by replaying a stored table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from kithdex.plans.scratch import scratch_folder
from kithdex.plans.skew import estimate_task_count
from kithdex.queries.inputs import REPORT_DATE, load_friend_graph, load_current_profiles
from kithdex.sources.tables import read_table
from kithdex.sources.text import POSITION_COLUMNS
from kithdex.streaming import events, lines, patterns
from kithdex.streaming.inbox import replay
from kithdex.streaming.job import StreamJob


def _backfill(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *arguments
) -> DataFrame:
    job_dir = scratch_folder(spark, job.__name__)
    arrival_order = (
        ["received_at", "event_id"] if job.reads == "link_events" else POSITION_COLUMNS
    )
    source_df = read_table(spark, data_dir, job.reads)
    inbox = replay(source_df, arrival_order, (job_dir / "inbox").path)
    # Spark cannot coalesce state store partitions, so derive their count from the input size.
    cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        cores, inbox.files_per_batch, estimate_task_count(spark, source_df.count())
    )
    return job(job_dir, inbox, *arguments).catch_up(n_partitions)


def stream_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each changed link, handling late and duplicate events."""
    return _backfill(spark, data_dir, events.LinkState)


def stream_link_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds, removes and late arrivals in the event stream by hour."""
    return _backfill(spark, data_dir, events.LinkActivity)


def stream_youngest_new_friend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the youngest friend added by each user."""
    profiles = load_current_profiles(spark, data_dir, "dob_raw")
    return _backfill(spark, data_dir, events.YoungestNewFriend, profiles, REPORT_DATE)


def stream_add_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification for each add event with the two users' mutual friend count."""
    return _backfill(
        spark, data_dir, events.AddNotices, load_friend_graph(spark, data_dir)
    )


def stream_most_added_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most added users in each one-week sliding window."""
    return _backfill(spark, data_dir, events.MostAddedUsers)


def stream_returned_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new friendships: add events reciprocated within a day."""
    return _backfill(spark, data_dir, patterns.ReturnedAdds)


def stream_adding_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely spam: sessions in which a user adds 20 or more people."""
    return _backfill(spark, data_dir, patterns.AddingBursts)


def stream_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index incrementally as record files arrive and summarise it by token and file."""
    return _backfill(spark, data_dir, lines.InvertedIndex)


def stream_most_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent tokens across all records seen so far, including ties."""
    return _backfill(spark, data_dir, lines.MostFrequentTokens)


def stream_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current birth date, regardless of profile file arrival order."""
    return _backfill(spark, data_dir, lines.LatestProfiles)
