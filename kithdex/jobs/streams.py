"""Entry point for running a streaming job from input and output paths."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithdex.errors import UsageError
from kithdex.filesystem import Folder
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.profiles import latest_profiles
from kithdex.sources.tables import read_parquet, write_table
from kithdex.sources.text import LineFormat
from kithdex.streaming import events, lines, patterns
from kithdex.streaming.inbox import DEFAULT_FILES_PER_BATCH, Inbox
from kithdex.streaming.job import StreamJob

STREAMS: dict[str, type[StreamJob]] = {
    "link-state": events.LinkState,
    "link-activity": events.LinkActivity,
    "youngest-new-friend": events.YoungestNewFriend,
    "add-notices": events.AddNotices,
    "most-added-users": events.MostAddedUsers,
    "returned-adds": patterns.ReturnedAdds,
    "adding-bursts": patterns.AddingBursts,
    "inverted-index": lines.InvertedIndex,
    "most-frequent-tokens": lines.MostFrequentTokens,
    "latest-profiles": lines.LatestProfiles,
}


def _static_table(spark: SparkSession, path: str | None, table_name: str) -> DataFrame:
    if path is None:
        raise UsageError(f"this job needs the path of a {table_name} table")
    return read_parquet(spark, path, table_name)


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox_path: str,
    home_path: str,
    output_path: str | None = None,
    every: str | None = None,
    line_format: LineFormat = "parquet",
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    profiles_path: str | None = None,
    links_path: str | None = None,
    as_of: date | None = None,
) -> None:
    """Run a streaming job over the files in its inbox, either once or continuously.

    Without the trigger interval ``every``, the job stops after processing all available input. Its
    result is then written to ``output_path``, if given, as a plain Parquet table.
    """
    job_type, static_args = STREAMS[stream], []
    if job_type is events.YoungestNewFriend:
        profile_history = _static_table(spark, profiles_path, "user_profiles")
        static_args = [latest_profiles(profile_history, ["dob_raw"]), as_of]
    elif job_type is events.AddNotices:
        static_args = [FriendGraph(_static_table(spark, links_path, "friend_links"))]
    inbox = Inbox(inbox_path, files_per_batch, line_format)
    job = job_type(Folder(spark, home_path), inbox, *static_args)
    job.start(every).awaitTermination()
    if output_path:
        write_table(job.result(), output_path)
