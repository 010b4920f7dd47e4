"""Exact deduplication using deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
ID. Adjacent IDs are paired and the pairs get IDs in the same way, until each text is reduced to one
ID. Two texts get the same ID if and only if they are equal: the hash only selects a block's bucket,
while its bytes determine its ID. No shuffled row is larger than a block.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from kithdex.llm import spread
from kithdex.llm.corpus import ASCII_WHITESPACE, doc_id, doc_key, text_or_empty
from kithdex.plans.scratch import Stage
from kithdex.plans.skew import HotKeys

# A content ID packs the level, the bucket, and the content's dense rank within that bucket.
_BUCKET_BITS = 22
_RANK_BITS = 35
# Placeholder for the missing right half of a text's last pair. Real IDs are positive.
_PADDING_ID = 0


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def _with_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn(
        "bucket", pmod(xxhash64("content"), lit(1 << _BUCKET_BITS))
    )


def _n_blocks(content: Column, block_bytes: int) -> Column:
    return greatest(ceil(length(content) / block_bytes), lit(1)).cast("int")


def _split_into_blocks(
    docs: DataFrame, binary_text: Column, block_bytes: int
) -> DataFrame:
    """Return one row per block, with its ``position`` and the text's block count (``width``)."""
    block_count = _n_blocks(col("whole"), block_bytes)
    content = substring("whole", col("position") * block_bytes + 1, block_bytes)
    return _with_bucket(
        docs.select(doc_key(), binary_text.alias("whole"))
        .select("*", explode(sequence(lit(0), block_count - 1)).alias("position"))
        .select(
            "doc_key", "position", block_count.alias("width"), content.alias("content")
        )
    )


def _named(blocks: DataFrame, level: int, hot: HotKeys) -> DataFrame:
    """Add a content ID (``name``) by sorting each bucket. Hot buckets sort only distinct values."""
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    content_id = shiftleft(col("bucket") + (level << _BUCKET_BITS), _RANK_BITS) + rank
    is_hot = hot.contains("bucket")
    cold_blocks = blocks.filter(~is_hot).withColumn("name", content_id)
    if not hot:
        return cold_blocks
    hot_blocks = blocks.filter(is_hot)
    id_lookup = (
        hot_blocks.select("bucket", "content").distinct().withColumn("name", content_id)
    )
    joined = hot.join(
        hot_blocks, id_lookup.withColumnRenamed("content", "named"), "bucket"
    )
    return cold_blocks.unionByName(joined.filter("content = named").drop("named"))


def _pair_adjacent_blocks(blocks: DataFrame) -> Stage:
    """Pair adjacent IDs into the next level's blocks. Texts with only one ID are ``finished``."""

    def get_child_id(parity: int) -> Column:
        return F.max(
            when(col("position") % 2 == parity, col("name")).otherwise(_PADDING_ID)
        )

    pairs = blocks.groupBy(
        "doc_key", "width", shiftright("position", 1).alias("pair")
    ).agg(
        struct(get_child_id(0).alias("left"), get_child_id(1).alias("right")).alias(
            "content"
        )
    )
    next_level = pairs.select(
        "doc_key",
        col("pair").alias("position"),
        shiftright(col("width") + 1, 1).alias("width"),
        (col("width") == 1).alias("finished"),
        "content",
    )
    return Stage.save(next_level, n_open=count_if(~col("finished")))


def _assign_content_ids(
    docs: DataFrame, binary_text: Column, block_bytes: int, n_blocks: int
) -> DataFrame:
    hot_keys = spread.detect_hot_keys(
        docs,
        "bucket",
        n_blocks,
        lambda sample: _split_into_blocks(sample, binary_text, block_bytes),
    )
    levels = [
        _pair_adjacent_blocks(
            _named(_split_into_blocks(docs, binary_text, block_bytes), 0, hot_keys)
        )
    ]
    while n_pending := levels[-1].measures["n_open"]:
        blocks = _with_bucket(levels[-1].rows.filter("NOT finished"))
        # A pair is never more frequent than its halves, so skew cannot reappear at a later level.
        hot_keys = hot_keys and spread.detect_hot_keys(blocks, "bucket", n_pending)
        levels.append(_pair_adjacent_blocks(_named(blocks, len(levels), hot_keys)))
    finished = Stage.read_together(levels).filter("finished")
    return finished.select("doc_key", col("content.left").alias("identity"))


def exact_duplicates(
    docs: DataFrame, *, ignore_blanks: bool = True, block_bytes: int = 2048
) -> DataFrame:
    """Group rows with identical text, ignoring ASCII whitespace by default.

    Each group keeps the row with the most code points, breaking ties by smallest ID (nulls last).
    Null text is treated as empty. Every row is returned and counted, and exactly one per group is
    flagged as ``kept``, even if entire rows are duplicated. Texts are compared in full regardless
    of length. Empty input yields an empty result.

    Returns ``doc_id``, ``doc_key``, ``keep_id``, ``group_size``, ``kept``, ``identity`` (the
    group ID within this corpus) and ``text_sha256`` (the hash of the compared text).
    """
    text = text_or_empty()
    binary_text = (remove_whitespace(text) if ignore_blanks else text).cast("binary")
    prepared = docs.select(
        doc_id(), doc_key(), length(text).alias("n"), binary_text.alias("whole")
    )
    precedence = struct(
        (-col("n")).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        "doc_key",
        monotonically_increasing_id().alias("row_no"),
    )
    metadata = Stage.save(
        prepared.select(
            "doc_id",
            "doc_key",
            precedence.alias("precedence"),
            sha2("whole", 256).alias("text_sha256"),
            _n_blocks(col("whole"), block_bytes).alias("n_blocks"),
        ),
        n_blocks=coalesce(F.sum("n_blocks"), lit(0)),
    )
    content_ids = _assign_content_ids(
        docs, binary_text, block_bytes, metadata.measures["n_blocks"]
    )
    with_ids = Stage.save(
        spread.detect_stage_hot_keys(metadata, "doc_key").join(
            metadata.rows, content_ids, "doc_key"
        )
    )
    grouped = spread.with_totals(
        with_ids.rows,
        "identity",
        spread.detect_stage_hot_keys(with_ids, "identity"),
        keeper=F.min("precedence"),
        group_size=count("*"),
    )
    return grouped.select(
        "doc_id",
        "doc_key",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.row_no") == col("precedence.row_no")).alias("kept"),
        "identity",
        "text_sha256",
    )
