"""Read and write text files. Input rows have ``file_name``, ``byte_offset`` and ``line``.

*Reading order* sorts lines by file name, then by offset. Line endings can be LF, CRLF or CR.

The ``text`` line format gives exact offsets for any mix of line endings. ``text-lf``, ``text-crlf``
and ``text-cr`` declare a uniform line ending. Files are then read without prior inspection, and
line by line even if compressed or streamed. A line with a different ending is still read correctly,
but shifts subsequent offsets. ``parquet`` reads a table of lines instead of text files.
"""

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    raise_error,
    replace,
    shiftright,
    size,
    split,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from kithdex.filesystem import Folder
from kithdex.functions.formats import format_report_line
from kithdex.plans.ordered import SUM, running, exclusive_running_sum
from kithdex.plans.ranges import repartition_by_key_ranges
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import shuffle_partitions
from kithdex.sources.line_ends import CrFiles, find_large_cr_files
from kithdex.sources.tables import LINES_SCHEMA

LineFormat = Literal["text", "text-lf", "text-crlf", "text-cr", "parquet"]

POSITION_COLUMNS = ["file_name", "byte_offset"]

# _block is the input split's start offset; _row is a consecutive row ID within that split.
_SCAN_POSITION_COLUMNS = ["file_name", "_block", "_row"]
_LINE_END_BYTES = {"text-lf": 1, "text-crlf": 2, "text-cr": 1}
_BLOCK_COLUMNS = ["file_name", "_block"]
# Number lines in 2 MiB file blocks to bound the size of each window partition.
_BLOCK_BITS = 21
# Spark pads part file numbers to five digits, so any more files would not sort by name.
_MAX_FILES = 100_000
# A million default-size splits cover 128 TB. Above that, join the split table with a shuffle.
_MAX_BROADCAST_SPLITS = 1_000_000
_BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_PARTITION = 1 << 33


def _with_preceding_line_counts(blocks: DataFrame) -> DataFrame:
    """Add ``_lines_before``, the sum of ``_n_lines`` over preceding blocks in reading order."""
    cumulative = running(blocks, "_reached", SUM, col("_n_lines"), order=_BLOCK_COLUMNS)
    return cumulative.withColumn("_lines_before", col("_reached") - col("_n_lines"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Prepend ``line_no``, the 1-based line number in reading order across all files."""
    lines_with_block = lines.withColumn(
        "_block", shiftright("byte_offset", _BLOCK_BITS)
    )
    blocks = _with_preceding_line_counts(
        lines_with_block.groupBy(_BLOCK_COLUMNS).agg(count("*").alias("_n_lines"))
    )
    # Grouping proves the join key is unique, so Spark can eliminate the join if line_no is unused.
    block_starts = blocks.groupBy(_BLOCK_COLUMNS).agg(
        F.max("_lines_before").alias("_lines_before")
    )
    line_no = (
        col("_lines_before")
        + exclusive_running_sum(lit(1), _BLOCK_COLUMNS, ["byte_offset"])
        + 1
    )
    return lines_with_block.join(block_starts, _BLOCK_COLUMNS, "left").select(
        line_no.alias("line_no"), *lines.columns
    )


def _decode_file_uri(uri: Column) -> Column:
    """Decode percent escapes in a file URI, preserving literal plus signs."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def _input_split_columns() -> list[Column]:
    file_name = _decode_file_uri(col("_metadata.file_path")).alias("file_name")
    return [file_name, col("_metadata.file_block_start").alias("_block")]


def _explode_lines(raw: DataFrame, lines: Column, has_crlf: Column) -> DataFrame:
    """Explode each scanned record's ``lines`` array into rows indexed by ``_piece``."""
    records = raw.select(
        *_input_split_columns(), has_crlf.alias("_crlf"), lines.alias("_lines")
    )
    return records.select("*", posexplode_outer("_lines").alias("_piece", "line"))


def _with_byte_lengths(
    lines: DataFrame, ends_in_crlf: Column, follows_crlf: Column
) -> DataFrame:
    """Compute ``_bytes``: the line, its ending and any ``_lead`` byte from the previous ending."""
    n_bytes = octet_length("line") + when(ends_in_crlf | follows_crlf, 2).otherwise(1)
    leading_bytes = follows_crlf.cast("int")
    return lines.select(
        *_BLOCK_COLUMNS, n_bytes.alias("_bytes"), leading_bytes.alias("_lead"), "line"
    )


def _split_lf_records(raw: DataFrame) -> DataFrame:
    # Using LF as the only separator preserves CR characters, which count toward later offsets.
    ends_in_cr = col("value").endswith("\r")
    without_cr = when(ends_in_cr, left("value", length("value") - 1))
    split_on_cr = split(coalesce(without_cr, "value"), "\r")
    lines = when(col("value").contains("\r"), split_on_cr).otherwise(array("value"))
    is_last = col("_piece") == size("_lines") - 1
    return _with_byte_lengths(
        _explode_lines(raw, lines, ends_in_cr), col("_crlf") & is_last, lit(False)
    )


def _split_cr_records(raw: DataFrame) -> DataFrame:
    """Split CR-delimited records into lines. Files must not start or end with LF."""
    starts_with_lf = col("value").startswith("\n")
    lines = split(substr("value", starts_with_lf.cast("int") + 1), "\n")
    is_first = col("_piece") == 0
    return _with_byte_lengths(
        _explode_lines(raw, lines, starts_with_lf), lit(False), col("_crlf") & is_first
    )


def _split_default_records(raw: DataFrame, end_bytes: int) -> DataFrame:
    lines = raw.select(*_input_split_columns(), col("value").alias("line"))
    return _with_byte_lengths(lines, lit(end_bytes == 2), lit(False))


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    line_format: LineFormat = "text",
) -> DataFrame:
    """Scan text files into ``file_name`` and ``line``, with each line's input split and size."""
    # Reader options persist across calls, so the scan without lineSep must come first.
    default_scan = reader.text(path, recursiveFileLookup=True)
    if line_format != "text":
        return _split_default_records(default_scan, _LINE_END_BYTES[line_format])
    cr_files, mixed_files = (
        CrFiles()
        if default_scan.isStreaming
        else find_large_cr_files(default_scan, path)
    )
    file_path = col("_metadata.file_path")
    scans = [
        _split_lf_records(
            reader.text(path, lineSep="\n").filter(
                ~file_path.isin([*cr_files, *mixed_files])
            )
        )
    ]
    if cr_files:
        scans.append(
            _split_default_records(
                default_scan.filter(file_path.isin(cr_files)), end_bytes=1
            )
        )
    if mixed_files:
        scans.append(
            _split_cr_records(
                reader.text(path, lineSep="\r").filter(file_path.isin(mixed_files))
            )
        )
    return reduce(DataFrame.union, scans)


def with_scan_order(scanned: DataFrame) -> DataFrame:
    """Record the row order of :func:`scan_text`. Call this before anything reorders the rows."""
    return scanned.withColumn("_row", monotonically_increasing_id())


def scan_order(line_format: LineFormat) -> list[str]:
    """Return the :func:`scan_lines` columns that identify a line and sort in reading order."""
    return POSITION_COLUMNS if line_format == "parquet" else _SCAN_POSITION_COLUMNS


def scan_lines(
    spark: SparkSession, path: str, line_format: LineFormat = "text"
) -> DataFrame:
    """Read each ``line`` with its :func:`scan_order` columns, in one pass and without a shuffle."""
    if line_format == "parquet":
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return with_scan_order(scan_text(spark.read, path, line_format))


def with_offsets(scanned: DataFrame) -> DataFrame:
    """Compute each line's ``byte_offset`` within its file. The scan must include every line.

    Windows are partitioned by input split. Spark prunes them and the join if offsets are unused.

    An unmaterialized scan runs a second time to compute split sizes. The query fails if the split
    boundaries differ, which only happens if the cluster is resized while the scans are planned.
    """
    # Referencing the row IDs blocks predicate pushdown into the second scan, as in the first.
    # Scanning fewer files would produce smaller splits.
    bytes_before = exclusive_running_sum(
        "_n_bytes", ["file_name"], ["_block", "_first_row"]
    )
    splits = (
        scanned.groupBy(_BLOCK_COLUMNS)
        .agg(F.sum("_bytes").alias("_n_bytes"), F.min("_row").alias("_first_row"))
        .withColumn("_bytes_before", bytes_before)
    )
    error_message = format_string(
        "%s was split in two ways; run the query again", "file_name"
    )
    split_start = coalesce("_bytes_before", raise_error(error_message))
    byte_offset = (
        split_start
        + exclusive_running_sum("_bytes", _BLOCK_COLUMNS, ["_row"])
        + col("_lead")
    )
    other_columns = scanned.drop(*_SCAN_POSITION_COLUMNS, "_bytes", "_lead").columns
    return scanned.join(splits, _BLOCK_COLUMNS, "left").select(
        "file_name", byte_offset.alias("byte_offset"), *other_columns
    )


def _with_line_numbers(scanned: DataFrame) -> DataFrame:
    """Add ``line_no`` to a text scan by applying one offset to each split's consecutive row IDs."""
    split_sizes = scanned.groupBy(_BLOCK_COLUMNS).agg(
        count("*").alias("_n_lines"), F.min("_row").alias("_first_row")
    )
    row_offset = col("_lines_before") + 1 - col("_first_row")
    splits = Stage.save(
        _with_preceding_line_counts(split_sizes).select(
            *_BLOCK_COLUMNS, row_offset.alias("_shift")
        )
    )
    row_offsets = (
        broadcast(splits.rows)
        if splits.n_rows <= _MAX_BROADCAST_SPLITS
        else splits.rows
    )
    line_no = col("_row") + col("_shift")
    return (
        scanned.join(row_offsets, _BLOCK_COLUMNS, "left")
        .withColumn("line_no", line_no)
        .drop("_shift")
    )


def read_lines(
    spark: SparkSession, path: str, line_format: LineFormat = "text"
) -> DataFrame:
    """Read a file or directory into one row per line, including blank lines."""
    scanned = scan_lines(spark, path, line_format)
    return scanned if line_format == "parquet" else with_offsets(scanned)


def read_numbered_lines(
    spark: SparkSession, path: str, line_format: LineFormat = "text"
) -> DataFrame:
    """Read lines as in :func:`read_lines`, adding a ``line_no`` column."""
    scanned = scan_lines(spark, path, line_format)
    if line_format == "parquet":
        return number_lines(scanned)
    # Split size depends on the available cores, so a second scan could split the files differently.
    numbered = _with_line_numbers(materialize(scanned))
    return with_offsets(numbered).select("line_no", *POSITION_COLUMNS, "line")


def write_sorted_text(
    results: DataFrame,
    order: list[str],
    path: str,
    *,
    single_file: bool = False,
    keys: DataFrame | None = None,
) -> None:
    """Write ``key<TAB>value`` lines to a new directory, globally sorted by ``order``.

    File names follow the sort order. Readers strip a leading U+FEFF, so a file whose first key
    starts with that character is prefixed with a byte order mark to preserve the key.
    ``single_file`` writes every line in a single task and is only suitable for small reports.

    Sorting runs the last stage of ``results`` twice, first to sample it. To avoid this, pass
    ``keys``: a cheap-to-compute table of the strings in the first sort column, with no hot keys.
    """
    Folder(results.sparkSession, path).require_absent()
    n_partitions = shuffle_partitions(results.sparkSession)
    if single_file:
        partitioned = results.repartition(1)
    elif keys is not None:
        partitioned = repartition_by_key_ranges(
            results, order[0], keys, min(n_partitions, _MAX_FILES)
        )
    elif n_partitions > _MAX_FILES:
        partitioned = results.repartitionByRange(_MAX_FILES, *order)
    else:
        partitioned = results.repartitionByRange(*order)
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom = when(is_first_row & col("key").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK)
    line = concat_ws("", bom, format_report_line(col("key"), col("value")))
    lines = partitioned.sortWithinPartitions(*order, "value").select(line)
    lines.write.option("maxRecordsPerFile", 0).text(path)


def write_results(
    results: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    keys: DataFrame | None = None,
) -> None:
    """Write the ``key`` and ``value`` columns as lines, sorted bytewise by the key as a string.

    Additional columns act as secondary sort keys, which also lets a hot key span several files.
    See :func:`write_sorted_text` for the options.
    """
    with_string_keys = results.withColumn("key", col("key").cast("string"))
    order = ["key", *with_string_keys.drop("key", "value").columns]
    write_sorted_text(with_string_keys, order, path, single_file=single_file, keys=keys)
