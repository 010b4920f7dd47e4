"""Line-level deduplication: keep each frequently repeated line in only one document.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and
position, so each line's occurrences are streamed in order, starting with the owner document's. The
result is a run-length-encoded bitmap per document, which can be stored, audited, and applied later.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    first,
    flatten,
    isnull,
    lag,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from kithdex.llm import spread
from kithdex.llm.corpus import ASCII_WHITESPACE, bind, doc_id, doc_key, text_or_empty
from kithdex.plans.scratch import Stage
from kithdex.plans.skew import HotKeys

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH_HEX_DIGITS = 32


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _line_hash(line: Column, min_chars: int) -> Column:
    """Return a 128-bit hash of the trimmed, ASCII-lowercased line, or null if too short to drop."""

    def hash_trimmed(trimmed: Column) -> Column:
        is_ascii = octet_length(trimmed) == length(trimmed)
        lowered = when(is_ascii, lower(trimmed)).otherwise(
            translate(trimmed, _UPPER, _UPPER.lower())
        )
        digest = unhex(substring(sha2(lowered, 256), 1, _HASH_HEX_DIGITS))
        return when(length(trimmed) >= min_chars, digest)

    return bind(btrim(line, lit(ASCII_WHITESPACE)), hash_trimmed)


def _occurrences(hashed: DataFrame) -> DataFrame:
    lines = hashed.select("*", posexplode("hashes").alias("pos", "hash")).drop("hashes")
    return lines.filter("hash IS NOT NULL")


def _with_occurrence_stats(
    occurrences: DataFrame, hot: HotKeys, owner_rank: Column
) -> DataFrame:
    """Add each line's ``first`` occurrence and ``n_docs``, its count of distinct document ids."""
    lines = occurrences.withColumn("seniority", owner_rank)
    occurrence = struct("seniority", "pos")
    is_hot = hot.contains("hash")
    hash_window = Window.partitionBy("hash").orderBy("seniority", "pos")
    is_first_in_doc = ~lag("seniority").over(hash_window).eqNullSafe(col("seniority"))
    non_hot_lines = (
        lines.filter(~is_hot)
        .repartitionByRange("hash")
        .sortWithinPartitions("hash", "seniority", "pos")
        .withColumns(
            {"first": first(occurrence).over(hash_window), "opens_doc": is_first_in_doc}
        )
        .withColumn("n_docs", count_if("opens_doc").over(Window.partitionBy("hash")))
        .drop("opens_doc")
    )
    if not hot:
        return non_hot_lines
    # A hot key would fill a whole range partition, so use partial aggregation instead of a window.
    # Hot keys are few, so their stats are small enough to broadcast.
    hot_lines = lines.filter(is_hot)
    hot_stats = hot_lines.groupBy("hash").agg(
        F.min(occurrence).alias("first"), count_distinct("seniority").alias("n_docs")
    )
    return non_hot_lines.unionByName(hot_lines.join(broadcast(hot_stats), "hash"))


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_docs: int = 5,
    owner: Literal["smallest", "largest"] = "smallest",
    owner_keeps_repeats: bool = True,
) -> DataFrame:
    """Build a bitmap of the lines to keep for each document that has lines to drop.

    Texts are split on line feeds; a null or empty text has one empty line. Lines are compared after
    trimming ASCII whitespace and lowercasing A-Z. A line of at least ``min_chars`` code points that
    appears under at least ``min_docs`` ids is kept only in its ``owner``, the smallest or largest
    of those ids. The owner keeps every occurrence if ``owner_keeps_repeats`` is set, and otherwise
    only the first. Rows that share an id count as one document, as do all rows with a null id,
    which own a line only if no other document contains it. Texts are never truncated, and empty
    input produces no rows.

    Returns ``doc_id``, ``doc_key``, ``n_lines``, ``n_dropped`` and ``keep_runs``: the runs of ones
    in the bitmap of lines to keep, each as a zero-based ``start`` and a ``length``.
    """
    ranked_id = {"smallest": col("doc_id"), "largest": bitwise_not("doc_id")}[owner]
    owner_rank = struct(isnull("doc_id").alias("nameless"), ranked_id.alias("id"))
    hashes = transform(_lines(), lambda line: _line_hash(line, min_chars))
    hashed = Stage.save(
        docs.select(doc_id(), doc_key(), hashes.alias("hashes")).withColumn(
            "n_lines", size("hashes")
        ),
        n_lines=coalesce(F.sum("n_lines"), lit(0)),
    )
    hot = spread.detect_hot_keys(
        hashed.rows, "hash", hashed.measures["n_lines"], _occurrences
    )
    is_kept_by_owner = col("seniority") == col("first.seniority")
    if not owner_keeps_repeats:
        is_kept_by_owner &= col("pos") == col("first.pos")
    return (
        _with_occurrence_stats(_occurrences(hashed.rows), hot, owner_rank)
        .filter((col("n_docs") >= min_docs) & ~is_kept_by_owner)
        .groupBy("doc_id", "doc_key", "n_lines")
        .agg(sort_array(collect_set("pos")).alias("dropped"))
        .select(
            "doc_id",
            "doc_key",
            "n_lines",
            size("dropped").alias("n_dropped"),
            _runs_between(col("dropped"), col("n_lines")).alias("keep_runs"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the lines that ``bitmaps`` marks as dropped from each document.

    Returns every row of ``docs`` as ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining
    ``text``. Null text becomes an empty string. Only texts that may have a bitmap are shuffled.
    """

    def concat_kept_lines(lines: Column) -> Column:
        runs = transform(
            "keep_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    bitmap_stage = Stage.save(bitmaps.select("doc_key", "n_dropped", "keep_runs"))
    unchanged_docs, candidate_docs = spread.split_by_bloom_filter(
        docs.select(doc_id(), doc_key(), "text"), bitmap_stage, "doc_key"
    )
    is_unchanged = col("keep_runs").isNull()
    return (
        candidate_docs.join(bitmap_stage.rows, "doc_key", "left")
        .unionByName(unchanged_docs, allowMissingColumns=True)
        .select(
            "doc_id",
            size(_lines()).cast("long").alias("n_lines"),
            coalesce("n_dropped", lit(0)).cast("long").alias("n_dropped"),
            when(is_unchanged, text_or_empty())
            .otherwise(bind(_lines(), concat_kept_lines))
            .alias("text"),
        )
    )
