"""Queries that run each corpus operator over full tables with its production settings.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

import hashlib
import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    try_element_at,
)

from kithdex.llm import bpe, line_dedup, mixing, neighbours, quality, toxicity
from kithdex.llm.clustering import cluster_vectors
from kithdex.llm.corpus import text_or_empty
from kithdex.llm.exact_dedup import exact_duplicates
from kithdex.llm.licenses import scan_licenses
from kithdex.llm.near_dedup import near_duplicates
from kithdex.llm.sharding import write_shards
from kithdex.llm.surrogates import replace_entities
from kithdex.plans.scratch import scratch_folder
from kithdex.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SURROGATE_KEY_SETTING = "spark.kithdex.surrogateSecret"


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL used to validate one of the exact queries."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def default_tokenizer(vocab_dir: str | None = None) -> bpe.ByteBpe:
    """Load the 50,256-token vocabulary from ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.ByteBpe.load(
        f"{vocab_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the holdout set for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability. ``kept`` rejects the fraction labelled bad."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    train_labels = labels.filter(~_is_held_out())
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(train_labels))
    n_bad, n_labelled = train_labels.agg(
        count_if(col("quality") == 0), count("quality")
    ).first()
    scored = quality.score_quality(docs, ranker)
    flagged = quality.keep_above_quantile(scored, n_bad / (n_labelled + 1))
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return flagged.select("doc_id", _is_held_out(), "score", predicted, "kept")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document."""
    return scan_licenses(read(spark, data_dir, "documents")).drop("doc_key")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text, and its final end offset."""
    outputs = ("n_tokens", "packed_ids", "decoded", "ends")
    return bpe.encode(
        read(spark, data_dir, "documents"), default_tokenizer(), outputs
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0)).alias("last_offset"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on five-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), threshold=0.85).drop(
        "doc_key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic and, if so, its most likely abuse category."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    chain = toxicity.fit_chain(docs, labels.filter(~_is_held_out()))
    scored = toxicity.score_toxicity(docs, chain)
    return scored.select(
        "doc_id", "toxic", "score", "category", "category_score", _is_held_out()
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 50 == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), queries, k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix as large as the corpus."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each only in the latest document that contains it."""
    docs = read(spark, data_dir, "documents")
    cleaned = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, owner="largest")
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates. If no key is configured, one is derived from the data."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    return replace_entities(read(spark, data_dir, "documents"), key)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace."""
    return exact_duplicates(read(spark, data_dir, "documents")).drop(
        "doc_key", "identity"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and centroid digest after ten k-means iterations (k=8)."""
    result = cluster_vectors(
        read(spark, data_dir, "embeddings"), k=8, dimensions=64, seed=3
    )
    serialized = (
        ",".join(map(str, centroid)) for centroid in result.centroids.tolist()
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in serialized]
    return result.assignments.withColumns(
        {
            "cluster_inertia": lit(list(result.inertias)).cast("array<bigint>")[
                col("cluster")
            ],
            "inertia": lit(sum(result.inertias)).cast("long"),
            "centroid_sha256": lit(digests).cast("array<string>")[col("cluster")],
        }
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shuffled shards with equal row counts and read back each document's position.

    ``size`` is the text length in bytes plus eight for the id. ``law`` is the balancing criterion.
    ``grown_shard`` is null because adding a shard would redistribute rows across all shards.
    """
    docs = read(spark, data_dir, "documents")
    shards = write_shards(docs, scratch_folder(spark, "shards").path, n_shards=24)
    content = text_or_empty().cast("binary")
    return shards.select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
