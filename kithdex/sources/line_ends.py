"""Detect large text files with CR line endings, which cannot be split on LF.

All reads run on executors. Each split of a large file is probed only up to its first LF-terminated
line. Only files with splits that have none are then fully scanned to classify their CR usage. The
result determines where files are split; it does not affect lines or offsets.
"""

from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

# Makes the reader skip longer records and search for a delimiter only within its own split.
_MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"
_MAX_PROBE_LINE_BYTES = 1 << 20
_MAX_CR_LINE_BYTES = 1 << 27
_BYTE_ORDER_MARK_BYTES = 3


class CrFiles(NamedTuple):
    """CR-delimited files: ``plain`` have no CRLF; ``mixed`` have CRLF but no leading or trailing LF."""

    plain: Sequence[str] = ()
    mixed: Sequence[str] = ()


def _estimate_split_bytes(scan: DataFrame) -> int:
    """Estimate the size above which Spark splits a file across multiple tasks."""
    spark = scan.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    total_bytes = scan._jdf.queryExecution().analyzed().stats().sizeInBytes()
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    return min(
        conf.filesMaxPartitionBytes(), max(conf.filesOpenCostInBytes(), bytes_per_core)
    )


def _read_records(
    spark: SparkSession, path: str, line_sep: str, max_bytes: int
) -> DataFrame:
    """Read records shorter than ``max_bytes``, along with their file and split metadata."""
    reader = spark.read.option(_MAX_LINE_LENGTH_KEY, max_bytes)
    records = reader.text(path, lineSep=line_sep, recursiveFileLookup=True)
    # An oversized record that crosses a split boundary is truncated rather than skipped.
    return records.filter(octet_length("value") + 1 < max_bytes).select(
        "value", "_metadata.*"
    )


def _find_files_lacking_lf(
    spark: SparkSession, path: str, split_bytes: int
) -> list[str]:
    """Return files where the splits with no LF-terminated line total more than ``split_bytes``."""
    lines = _read_records(spark, path, "\n", min(split_bytes, _MAX_PROBE_LINE_BYTES))
    splits = lines.filter(col("file_size") > split_bytes).select(
        "file_path", "file_block_length"
    )
    if not splits.rdd.getNumPartitions():
        return []
    # Use the RDD API because no DataFrame operation stops each task after its first row.
    first_lines = splits.rdd.mapPartitions(lambda rows: islice(rows, 1)).toDF(
        splits.schema
    )
    file_listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    bytes_without_lf = (
        file_listing.select("_metadata.file_path", "length")
        .union(first_lines.select("file_path", -col("file_block_length")))
        .groupBy("file_path")
        .agg(F.sum("length").alias("n_bytes"))
    )
    # The scan filter needs these paths on the driver, where Spark's file index already holds them.
    return [
        file.file_path
        for file in bytes_without_lf.filter(col("n_bytes") > split_bytes).collect()
    ]


def _classify_cr_files(
    spark: SparkSession, path: str, file_paths: list[str], split_bytes: int
) -> DataFrame:
    """Return the ``file_paths`` that split on CR into short records, with flags for how to read them."""
    record = col("value")
    file_size = F.max("file_size")
    n_bytes = F.sum(octet_length(record) + 1)
    follows_crlf = record.startswith("\n")
    has_boundary_lf = min_by(follows_crlf, "place") | max_by(
        record.endswith("\n"), "place"
    )
    return (
        _read_records(spark, path, "\r", min(split_bytes, _MAX_CR_LINE_BYTES))
        .filter(col("file_path").isin(file_paths))
        .withColumn("place", struct("file_block_start", monotonically_increasing_id()))
        .groupBy("file_path")
        .agg(
            (n_bytes >= file_size - _BYTE_ORDER_MARK_BYTES).alias("is_covered"),
            (~bool_or(follows_crlf)).alias("is_plain"),
            # Only uncompressed files are guaranteed to have no skipped records.
            (~has_boundary_lf & (n_bytes <= file_size + 1)).alias("splits_at_cr"),
        )
        .filter("is_covered AND (is_plain OR splits_at_cr)")
    )


def find_large_cr_files(scan: DataFrame, path: str) -> CrFiles:
    """Find files in a text ``scan`` that span multiple splits and mostly use CR line endings.

    No Spark job is triggered if no file spans multiple splits.
    """
    spark = scan.sparkSession
    split_bytes = _estimate_split_bytes(scan)
    candidate_paths = _find_files_lacking_lf(spark, path, split_bytes)
    if not candidate_paths:
        return CrFiles()
    files = _classify_cr_files(spark, path, candidate_paths, split_bytes).collect()
    return CrFiles(
        plain=[file.file_path for file in files if file.is_plain],
        mixed=[file.file_path for file in files if not file.is_plain],
    )
