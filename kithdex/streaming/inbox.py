"""Input directories for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from kithdex.errors import UsageError
from kithdex.sources.tables import LINES_SCHEMA, SCHEMAS
from kithdex.sources.text import LineFormat, with_scan_order, scan_text, with_offsets

DEFAULT_FILES_PER_BATCH = 1000
# By default, Spark ignores files last modified over a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A streaming source directory of Parquet files, or text files for line-based jobs.

    Files must be added atomically, for example by a move. They may arrive in any order.
    """

    path: str
    files_per_batch: int = DEFAULT_FILES_PER_BATCH
    line_format: LineFormat = "parquet"

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming files as a stream, using the schema declared for ``table_name``."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        if self.line_format == "parquet":
            return reader.schema(SCHEMAS[table_name]).parquet(self.path)
        if SCHEMAS[table_name] != LINES_SCHEMA:
            raise UsageError(f"{table_name} cannot arrive as text files")
        return scan_text(reader, self.path, self.line_format)

    def lines(self, batch: DataFrame) -> DataFrame:
        """Return a batch's lines with their byte offsets, computing the offsets for text input."""
        return (
            batch
            if self.line_format == "parquet"
            else with_offsets(with_scan_order(batch))
        )


def replay(
    df: DataFrame, arrival_order: list[str], path: str, n_batches: int = 3
) -> Inbox:
    """Write an existing table as an inbox, to backfill a job over several batches."""
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    # The row ID breaks ties between duplicate rows so that they can span several files.
    with_row_id = df.withColumn("_row", monotonically_increasing_id())
    partitioned = with_row_id.repartitionByRange(
        n_batches * files_per_batch, *arrival_order, "_row"
    )
    partitioned.drop("_row").write.parquet(path)
    return Inbox(path, files_per_batch)
