"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``.
``sf_dir`` is a data directory as described in :mod:`kithdex.llm.queries`.

Every stage processes texts without truncation and returns an empty result for empty input. IDs may
be null or duplicated, and extra columns may have any name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from kithdex.filesystem import Folder
from kithdex.llm import bpe, mixing, toxicity
from kithdex.llm.exact_dedup import exact_duplicates
from kithdex.llm.near_dedup import near_duplicates
from kithdex.llm.queries import SOURCE_WEIGHTS, default_tokenizer, read
from kithdex.llm.selection import keep_documents
from kithdex.plans.scratch import materialize, scratch_scope
from kithdex.session import build_session
from kithdex.sources.tables import write_table

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled data in ``sf_dir``.

    Null text is scored as an empty string, which carries no toxicity signal. All other rows are
    kept unless flagged, including duplicates.
    """
    chain = toxicity.fit_chain(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic_docs(docs, chain)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and treating null as empty.

    Keeps the longest text, breaking ties by the smallest ID (nulls last).
    """
    return keep_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a 0.8 similarity threshold, keeping the smallest ID per cluster.

    Identical rows are collapsed into one. Texts that are null or have no words never match
    anything and are kept.
    """
    return keep_documents(docs, near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their ``doc_id``.

    A null source is treated as its own source. Null and empty texts have zero weight and are
    sampled like the rest of their source. A source with no words produces no rows.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ``ids`` and hash the decoded text. Null text yields no tokens."""
    # Default to small Arrow batches because the vocabulary leaves workers little free memory.
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "4m"))
    output_cols = ("n_tokens", "ids", "decoded")
    encoded = bpe.encode(
        docs, default_tokenizer(), output_cols, carried=("doc_id", "source")
    )
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the tokens as a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    Folder(spark, args.output_path).require_absent()
    with scratch_scope(spark):
        write_table(run(spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
