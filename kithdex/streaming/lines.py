"""Streaming jobs that process record and profile lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from kithdex.filesystem import Folder
from kithdex.operators.index import tokenize
from kithdex.plans.ranking import top_k_with_ties
from kithdex.plans.scratch import materialize
from kithdex.sources.parsers import (
    select_malformed_lines,
    select_valid_lines,
    parse_profile_lines,
)
from kithdex.sources.tables import LINES_SCHEMA
from kithdex.sources.text import POSITION_COLUMNS
from kithdex.streaming.inbox import Inbox
from kithdex.streaming.job import StreamJob
from kithdex.streaming.sink import BatchTable


class InvertedIndex(StreamJob):
    """Append the postings from each new record file to a stored inverted index."""

    reads = "record_lines"

    def __init__(self, base_dir: Folder, inbox: Inbox):
        super().__init__(base_dir, inbox)
        # Postings identify lines by file and offset, which remain stable as new files arrive.
        self.postings = BatchTable(
            base_dir / "postings", "token STRING, file_name STRING, byte_offset BIGINT"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.postings.commit(
            tokenize(self.inbox.lines(batch)).select("token", *POSITION_COLUMNS),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the posting count and offset range for each token and file."""
        return (
            self.postings.read()
            .groupBy("token", "file_name")
            .agg(
                count("*").alias("n_postings"),
                F.min("byte_offset").alias("first_offset"),
                F.max("byte_offset").alias("last_offset"),
            )
        )


class MostFrequentTokens(StreamJob):
    """Publish the top ``k`` tokens by cumulative count, including ties, after every batch."""

    reads = "record_lines"

    def __init__(self, base_dir: Folder, inbox: Inbox, k: int = 20):
        super().__init__(base_dir, inbox)
        self.k = k
        self.leaders = BatchTable(
            base_dir / "leaders",
            "token STRING, n_occurrences BIGINT, place BIGINT",
            self._rank,
        )

    def _rank(self, counts: DataFrame) -> DataFrame:
        # Counts never decrease, so a current top-k token was also in the top k when last updated.
        latest_counts = counts.groupBy("token").agg(
            F.max("n_occurrences").alias("n_occurrences")
        )
        return top_k_with_ties(latest_counts, "n_occurrences", self.k)

    def transform(self, stream: DataFrame) -> DataFrame:
        return tokenize(stream).groupBy("token").agg(count("*").alias("n_occurrences"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Reading the batch commits the aggregation state, so every attempt reads it exactly once.
        self.leaders.commit(self._rank(materialize(batch)), batch_id)

    def result(self) -> DataFrame:
        return self.leaders.read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(struct(*POSITION_COLUMNS, "dob_raw")).alias("last")
    return (
        versions.groupBy("user_id")
        .agg(latest, F.sum("n_versions").alias("n_versions"))
        .select(
            "user_id",
            "last.dob_raw",
            "last.file_name",
            "last.byte_offset",
            "n_versions",
        )
    )


class LatestProfiles(StreamJob):
    """Maintain each user's birth date from their last valid line, regardless of arrival order."""

    reads = "user_lines"

    def __init__(self, base_dir: Folder, inbox: Inbox):
        super().__init__(base_dir, inbox)
        self.quarantine = BatchTable(
            base_dir / "quarantine", f"{LINES_SCHEMA}, reason STRING"
        )
        self.profiles = BatchTable(
            base_dir / "profiles",
            "user_id BIGINT, dob_raw STRING, file_name STRING, byte_offset BIGINT, "
            "n_versions BIGINT",
            _get_latest_versions,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_profile_lines(self.inbox.lines(batch))
        self.quarantine.commit(select_malformed_lines(parsed), batch_id)
        versions = select_valid_lines(parsed).withColumn("n_versions", lit(1))
        self.profiles.commit(_get_latest_versions(versions), batch_id)

    def result(self) -> DataFrame:
        return self.profiles.read()
