"""Apply an operator's narrow decision table to the documents without shuffling most of the text.

Most rows get the same number of copies, such as one, so only the keys that override this default
are materialized. A Bloom filter of those keys lets the other rows bypass the shuffle, and possible
matches are shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    mode,
    struct,
    to_json,
)

from kithdex.llm import spread
from kithdex.llm.corpus import doc_key
from kithdex.plans.scratch import Stage


def _find_copy_overrides(decisions: DataFrame, copies: Column) -> tuple[Stage, int]:
    """Return keys that are duplicated or have non-default ``copies``, and the default (mode)."""
    totals = decisions.groupBy("doc_key").agg(
        copies.cast("int").alias("copies"), (count("*") > 1).alias("is_repeated")
    )
    stage = Stage.save(totals, usual=mode("copies"))
    default_copies = stage.measures["usual"] or 0
    overrides = stage.rows.filter(
        col("is_repeated") | (col("copies") != default_copies)
    )
    return stage.advance(overrides.drop("is_repeated")), default_copies


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per key. Spark also limits each key before the shuffle, so hot keys are safe."""
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy(tiebreaker))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def select_documents(
    docs: DataFrame, decisions: DataFrame, copies: Column, *key_columns: str
) -> DataFrame:
    """Return the requested number of copies of each row of ``docs``, with the same columns.

    ``decisions`` must have a row with the ``doc_key`` of every row of ``docs``. The aggregate
    ``copies`` gives the number of output rows per key. ``key_columns`` are the columns in the key
    besides id and text. Rows with the same key are deduplicated deterministically before copying.
    """
    overrides, default_copies = _find_copy_overrides(decisions, copies)
    # Match the join key types exactly: even a nullability mismatch adds a cast and another shuffle.
    join_key = doc_key(*key_columns).cast(overrides.rows.schema["doc_key"].dataType)
    keyed = docs.select(join_key.alias("doc_key"), struct("*").alias("row"))
    unmatched, candidates = spread.split_by_bloom_filter(keyed, overrides, "doc_key")
    rows = _deduplicate_by_key(candidates).join(overrides.rows, "doc_key", "left")
    if default_copies:
        rows = rows.unionByName(unmatched, allowMissingColumns=True)
    repeats = array_repeat(lit(0), coalesce("copies", lit(default_copies)))
    return rows.select("row", explode(repeats)).select("row.*")


def keep_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key marked ``kept``. ``decisions`` must cover every row."""
    return select_documents(docs, decisions, count_if("kept") > 0)
