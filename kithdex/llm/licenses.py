"""Detect license notices in documents using MinHash LSH over sliding windows.

A notice is too small a part of a document for whole-document hashes to collide with it, so windows
of a few shingles are hashed instead. Templates are indexed at every offset, and documents probe the
index with a stride of two. The index is broadcast, so windows are never shuffled and the scan cost
is independent of the number of templates. Candidates are verified against the exact shingle text,
within a passage of about the template's length.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    posexplode,
    rank,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    xxhash64,
)

from kithdex.llm import spread
from kithdex.llm.corpus import bind, doc_key, text_or_empty
from kithdex.llm.license_templates import TEMPLATES, Template
from kithdex.plans.scratch import Stage

_SHINGLE_WORDS = 3
_WINDOW_SHINGLES = 4
_STRIDE = 2
# The product of a shingle hash and a band multiplier must fit in a signed 64-bit integer.
_HASH_BITS = 40
_MULTIPLIER_BITS = 22
# Maximum passage length relative to the template, in shingles. Allows for inserted words.
_MAX_PASSAGE_RATIO = 1.5
# Treat an SPDX identifier as a single token, so that a tag never matches inside a longer one.
_TAGGED_ID = r"(?<=identifier:[ \t]{0,8}\(?)\w[\w.+-]*[\w+]"
_WORD = r"[\p{L}\p{N}]+"


def bands_needed(miss_probability: float) -> int:
    """Return how many single-row bands keep the false negative rate within ``miss_probability``.

    For any match, some document window contains the template's only shingle, or two adjacent
    shingles of a longer template. Its Jaccard similarity with a template window, and therefore its
    collision probability per band, is at least 1 / window length. Longer matches have many such
    windows. Two-row bands would need nine times as many hashes for the same guarantee.
    """
    return math.ceil(math.log(miss_probability) / math.log(1 - 1 / _WINDOW_SHINGLES))


def _words() -> Column:
    def tokenise(text: Column) -> Column:
        with_tags = regexp_extract_all(text, lit(f"{_TAGGED_ID}|{_WORD}"), 0)
        plain_words = regexp_extract_all(text, lit(_WORD), 0)
        return when(text.contains("identifier:"), with_tags).otherwise(plain_words)

    return bind(lower(text_or_empty()), tokenise)


def _shingles() -> Column:
    def build_shingles(words: Column) -> Column:
        n_shingles = greatest(size(words) - _SHINGLE_WORDS + 1, lit(0))
        return transform(
            F.slice(words, 1, n_shingles),
            lambda _, start: concat_ws(
                " ", *(words[start + i] for i in range(_SHINGLE_WORDS))
            ),
        )

    return bind(_words(), build_shingles)


def _band_keys(texts: DataFrame, id_col: str, stride: int, n_bands: int) -> DataFrame:
    """Return one ``band_key`` per window and band. Everything but word hashing uses codegen."""
    mask = (1 << _HASH_BITS) - 1
    multipliers = random.Random(0).sample(range(1, 1 << _MULTIPLIER_BITS, 2), n_bands)
    last_shingle = greatest(size("words") - _SHINGLE_WORDS, lit(0))

    def hash_shingle(offset: int) -> Column:
        position = least(col("start") + offset, last_shingle)
        words = [get("words", position + i) for i in range(_SHINGLE_WORDS)]
        return xxhash64(*words).bitwiseAND(mask).alias(f"shingle_{offset}")

    offsets = range(_WINDOW_SHINGLES)
    permuted = [
        (col(f"shingle_{i}") * col("multiplier")).bitwiseAND(mask) for i in offsets
    ]
    band_key = shiftleft("multiplier", _HASH_BITS).bitwiseOR(least(*permuted))
    return (
        texts.select(
            id_col, transform(_words(), lambda word: xxhash64(word)).alias("words")
        )
        .select(
            "*", explode(sequence(lit(0), last_shingle, lit(stride))).alias("start")
        )
        .select(id_col, *map(hash_shingle, offsets))
        .select(
            "*", explode(lit(multipliers).cast("array<bigint>")).alias("multiplier")
        )
        # Make the key non-nullable so Spark does not recompute it for a pre-join null filter.
        .select(id_col, coalesce(band_key, lit(0)).alias("band_key"))
    )


def _template_table(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    fields = [
        lit([getattr(template, name) for template in templates])
        .cast("array<string>")
        .alias(name)
        for name in Template._fields
    ]
    exploded = posexplode(arrays_zip(*Template._fields)).alias(
        "template_no", "template"
    )
    field_arrays = spark.sql("SELECT 1").select(*fields)
    return field_arrays.select(exploded).select("template_no", "template.*")


def _find_best_passages(occurrences: DataFrame) -> DataFrame:
    """Find the passage with the most distinct matching shingles per document and template.

    An occurrence counts towards passages that start within ``reach`` before it, but after the
    previous occurrence of the same shingle. A single sweep over the endpoints of those intervals
    therefore counts the matches in every passage.
    """
    match_window = Window.partitionBy("doc_key", "template_no")
    position = col("at")
    shingle_window = match_window.orderBy("shingle", "at")
    is_repeat = lag("shingle").over(shingle_window) == col("shingle")
    prev_position = when(is_repeat, lag(position).over(shingle_window))
    events = expr("stack(2, opens, 1, at, -1) AS (first_word, step)")
    sweep_window = match_window.orderBy("first_word", desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank_window = match_window.orderBy(desc("n_matched"), "first_word")
    return (
        occurrences.withColumn(
            "opens", greatest(prev_position, position - col("reach")) + 1
        )
        # Drop occurrences from duplicate rows, whose intervals are empty.
        .filter("opens <= at")
        .select("doc_key", "template_no", events)
        .withColumn("n_matched", F.sum("step").over(sweep_window).cast("int"))
        .filter("step < 0")
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per document and matching license template.

    A template matches if a passage up to 1.5 times its length contains at least ``min_containment``
    of its shingles. The best passage is reported, with ties going to the earliest. Shingles are
    word trigrams, ignoring case and punctuation. A text or template that is null or shorter than
    three words never matches. Texts are scanned in full regardless of length, duplicate rows are
    reported once, and empty input yields an empty result.

    Returns ``doc_id``, ``doc_key``, ``license``, ``family``, ``template_no``, ``n_matched``,
    ``containment``, ``first_word`` (zero-based word offset of the first matching shingle) and
    ``best`` (whether the template ranks first in its family for the document, which distinguishes
    license variants).
    """
    n_bands = bands_needed(miss_probability)
    templates_df = _template_table(docs.sparkSession, templates)
    lsh_index = (
        _band_keys(templates_df, "template_no", 1, n_bands)
        .groupBy("band_key")
        .agg(collect_set("template_no").alias("template_nos"))
    )
    texts = docs.select(doc_key(), "text")
    candidates = Stage.save(
        _band_keys(texts, "doc_key", _STRIDE, n_bands)
        .join(broadcast(lsh_index), "band_key")
        .select("doc_key", explode("template_nos").alias("template_no"))
        .distinct()
        .groupBy("doc_key")
        .agg(collect_list("template_no").alias("template_nos"))
    )
    shingled_templates = templates_df.withColumn("shingles", _shingles()).drop("text")
    shingle_lookup = shingled_templates.select(
        "template_no",
        floor(_MAX_PASSAGE_RATIO * size("shingles")).alias("reach"),
        explode(array_distinct("shingles")).alias("shingle"),
    )
    occurrences = (
        texts.join(spread.broadcast_if_small(candidates), "doc_key")
        .select(
            "doc_key", "template_nos", posexplode(_shingles()).alias("at", "shingle")
        )
        .join(broadcast(shingle_lookup), "shingle")
        .filter(array_contains("template_nos", col("template_no")))
        .withColumn("at", col("at").cast("long"))
    )
    rank_window = Window.partitionBy("doc_key", "family").orderBy(
        desc("containment"), desc("n_matched")
    )
    metric_cols = ["n_matched", "containment", "first_word"]
    return (
        _find_best_passages(occurrences)
        .join(broadcast(shingled_templates), "template_no")
        .withColumn("containment", col("n_matched") / size(array_distinct("shingles")))
        .filter(col("containment") >= min_containment)
        .select(
            "doc_key.doc_id",
            "doc_key",
            "license",
            "family",
            "template_no",
            *metric_cols,
        )
        .withColumn("best", rank().over(rank_window) == 1)
    )
