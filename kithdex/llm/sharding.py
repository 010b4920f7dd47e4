"""Shuffle a corpus and split it into training shards with a two-pass external shuffle.

The first pass uses a seeded hash to assign rows to buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a uniformly
random permutation of all rows (Rao, 1961; Sandelius, 1962). Bucket sizes are precomputed from the
key columns alone, so each bucket's offset is known and the text is shuffled only once.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from kithdex.filesystem import Folder
from kithdex.functions.numbers import integer_divide
from kithdex.llm import spread
from kithdex.llm.corpus import text_or_empty
from kithdex.plans.ordered import SUM, number_rows, running
from kithdex.plans.scratch import Stage
from kithdex.plans.skew import shuffle_partitions

# Minimum bucket count, so that the order of a small corpus need not depend on the cluster size.
_FEWEST_BUCKETS = 256
_BUCKETS_PER_TASK = 4
# Spark pads file numbers to five digits, so any more files would not sort by name.
_MAX_TASKS = 100_000
# Per-row memory overhead, in addition to the column values.
_ROW_BYTES = 128


def fisher_yates(n: int, seed: tuple[int, ...]) -> np.ndarray:
    """Return a uniformly random permutation of ``range(n)``."""
    permutation = list(range(n))
    swap_indices = np.random.default_rng(seed).integers(np.arange(n), max(1, n))
    for i, j in enumerate(swap_indices.tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _non_text_fields_json() -> Column:
    return to_json(col("row").dropFields("text"), {"timeZone": "UTC"})


def _with_hash_key(docs: DataFrame) -> DataFrame:
    """Pack each record into a ``row`` struct and add a hash ``key`` and estimated ``n_bytes``.

    Only the id and text are hashed, since other columns, such as a load timestamp, may differ
    between scans.
    """
    packed_df = docs.select(
        struct("*").alias("row"), octet_length(text_or_empty()).alias("length")
    )
    n_bytes = (
        col("length").cast("long") + octet_length(_non_text_fields_json()) + _ROW_BYTES
    )
    key = xxhash64("row.text", "row.doc_id").alias("key")
    return packed_df.select(key, "row", n_bytes.alias("n_bytes"))


def _with_copy_numbers(df: DataFrame, keys: Stage) -> tuple[DataFrame, DataFrame]:
    """Add a ``copy_no`` that is unique within each ``key``.

    Returns the numbered rows and a DataFrame of just ``key`` and ``copy_no``. Duplicates are
    ordered by a hash of their non-text fields, with ties broken arbitrarily.
    """
    first_copy_no = lit(1).cast("long").alias("copy_no")
    unique_keys_df = keys.rows.filter("n_copies = 1").select("key", first_copy_no)
    if keys.n_rows == keys.measures["n_documents"]:
        return df.select("key", first_copy_no, "row"), unique_keys_df
    duplicate_keys_df = spread.broadcast_if_small(
        Stage.save(keys.rows.filter("n_copies > 1").select("key"))
    )
    sort_columns = {
        "rest": xxhash64(_non_text_fields_json()),
        "arrival": monotonically_increasing_id(),
    }
    duplicates = Stage.save(
        df.join(duplicate_keys_df, "key", "left_semi")
        .drop("n_bytes")
        .withColumns(sort_columns)
    )
    hot_keys = spread.detect_stage_hot_keys(duplicates, "key")
    numbered_df = number_rows(
        duplicates.rows, "copy_no", order=list(sort_columns), within="key", hot=hot_keys
    )
    duplicates = duplicates.advance(numbered_df.select("key", "copy_no", "row"))
    unique_df = df.join(duplicate_keys_df, "key", "left_anti").select(
        "key", first_copy_no, "row"
    )
    return unique_df.union(duplicates.rows), unique_keys_df.union(
        duplicates.rows.drop("row")
    )


def _bucket_starts(row_keys: DataFrame, bucket: Column) -> DataFrame:
    """Return the row ``count`` and global ``start`` offset of each ``bucket``."""
    counts_df = row_keys.groupBy(bucket).count()
    cumulative_df = running(counts_df, "end", SUM, col("count"), order=["bucket"])
    return cumulative_df.select(
        "bucket", "count", (col("end") - col("count")).alias("start")
    )


def _shuffle_rows(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``position`` (increasing across tasks), and the row count."""
    keyed_df = _with_hash_key(docs)
    keys = Stage.save(
        keyed_df.groupBy("key").agg(
            count("*").alias("n_copies"), F.sum("n_bytes").alias("n_bytes")
        ),
        n_documents=coalesce(F.sum("n_copies"), lit(0)),
        n_bytes=coalesce(F.sum("n_bytes"), lit(0)),
    )
    n_required_buckets = math.ceil(keys.measures["n_bytes"] / bucket_bytes)
    n_buckets = max(n_required_buckets, _FEWEST_BUCKETS)
    n_tasks = max(
        shuffle_partitions(docs.sparkSession), n_required_buckets // _BUCKETS_PER_TASK
    )
    n_tasks = min(n_tasks, n_buckets, _MAX_TASKS)
    bucket = pmod(xxhash64(lit(seed), "key", "copy_no"), lit(n_buckets)).alias("bucket")
    keyed_df, row_keys_df = _with_copy_numbers(keyed_df, keys)

    def shuffle_bucket(table: pa.Table) -> pa.Table:
        """Shuffle one bucket, sorting first so that the result does not depend on input order.

        One extra row with a null key carries the bucket's start offset and expected count.
        """
        if pc.max(table["count"]).as_py() != len(table) - 1:
            raise ValueError(
                "the documents changed after they were counted; save them first"
            )
        sorted_indices = pc.sort_indices(
            table, [("key", "ascending"), ("copy_no", "ascending")]
        )
        permutation = fisher_yates(len(table) - 1, (seed, table["bucket"][0].as_py()))
        positions = pc.max(table["start"]).as_py() + np.arange(len(permutation))
        return pa.table(
            {
                "row": table["row"].take(sorted_indices.take(permutation)),
                "position": positions,
            }
        )

    partitioned_df = (
        keyed_df.select("*", bucket)
        .unionByName(_bucket_starts(row_keys_df, bucket), allowMissingColumns=True)
        .withColumn(
            "task", integer_divide(col("bucket") * n_tasks, lit(n_buckets)).cast("int")
        )
        .repartitionById(n_tasks, "task")
    )
    schema = partitioned_df.select("row", col("start").alias("position")).schema
    shuffled_df = partitioned_df.groupBy("task", "bucket").applyInArrow(
        shuffle_bucket, schema
    )
    return shuffled_df, keys.measures["n_documents"]


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write all rows in random order to ``n_shards`` shards whose row counts differ by at most one.

    Creates a Parquet table at ``path``, partitioned by a zero-based ``shard``. Reading a
    partition's files in name order yields its rows ordered by ``slot``, a contiguous zero-based
    index. Each task holds one bucket of about ``bucket_bytes`` in memory at a time, plus any text
    larger than that. The same rows, ``seed`` and ``bucket_bytes`` produce the same shards,
    regardless of input partitioning or order.

    Every row is written exactly once and unchanged, even if its id or text is null or empty.
    Duplicate texts and rows are shuffled independently. Existing ``shard`` and ``slot`` columns are
    replaced, and all others are preserved. Empty shards have no partition directory, so empty input
    produces an empty table.

    ``docs`` is scanned to compute the bucket sizes and again to populate the buckets. If its ids or
    texts change between scans and a bucket's count no longer matches, the job fails rather than
    assign two rows the same slot.

    Returns the written table.
    """
    if n_shards < 1 or bucket_bytes < 1 or seed < 0:
        raise ValueError(
            "n_shards and bucket_bytes must be positive, and the seed not negative"
        )
    output_dir = Folder(docs.sparkSession, path).require_absent()
    shuffled_df, n_rows = _shuffle_rows(docs.drop("shard", "slot"), seed, bucket_bytes)
    shard = integer_divide(col("position") * n_shards, lit(max(1, n_rows)))
    slot = col("position") - integer_divide(
        shard * n_rows + n_shards - 1, lit(n_shards)
    )
    sharded_df = shuffled_df.select(
        "row.*", slot.alias("slot"), shard.cast("int").alias("shard")
    )
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", 0).parquet(path)
    output_dir.mark_complete()
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
