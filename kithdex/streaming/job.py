"""Base class for streaming jobs with a file source, a checkpoint and a result."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithdex.filesystem import Folder
from kithdex.plans.scratch import scratch_scope
from kithdex.streaming.inbox import Inbox

# State is retained indefinitely for late data, so store it on disk instead of the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Starting a job temporarily changes the session config, so jobs must start one at a time.
_query_start_lock = Lock()


@contextmanager
def _temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A query retains the config it was started with."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``base_dir``.

    Restarting a job with the same ``base_dir`` resumes it from the checkpoint.
    """

    # Name of the table that defines the input schema.
    reads: ClassVar[str]

    def __init__(self, base_dir: Folder, inbox: Inbox):
        self.home = base_dir
        self.inbox = inbox

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the stream itself, such as stateful operators."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's new and updated rows into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all data committed so far."""

    def _store_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.home.spark):
            self.store(batch, batch_id)

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``1 minute``.

        By default, process the available data and stop. ``partitions`` overrides the session's
        shuffle partition count, which Spark fixes when the job first starts.
        """
        spark = self.home.spark
        conf = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            conf["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(self.inbox.stream(spark, self.reads))
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.home / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
        )
        with _query_start_lock, _temporary_conf(spark, conf):
            return writer.start()

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(partitions=partitions).awaitTermination()
        return self.result()
