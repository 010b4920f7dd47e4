"""End-to-end tests for the corpus pipeline. All toxic text samples are synthetic."""

import hashlib

import pyarrow as pa
import pytest

import corpus_pipeline
from kithdex.errors import OutputExistsError
from kithdex.plans.scratch import materialize
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    collect_columns,
    generate_text,
    table,
)


def write_folder(spark, folder, rows, labels):
    make_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (n, generate_text(n, 80, 300) + " idiot" * 3 * (n % 10 == 0), f"s{n % 4}")
        for n in range(200)
    ]
    rows += [(300, rows[1][1] + "\n", "s0"), (301, rows[2][1] + " more", None), rows[3]]
    labels = [(n, int(n % 10 == 0)) for n in range(150)]
    return write_folder(
        spark, tmp_path_factory.mktemp("corpus"), rows + make_edge_case_rows(), labels
    )


@pytest.fixture(scope="module")
def stages(spark, folder):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    results = {"input": (docs := spark.read.parquet(f"{folder}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, folder))
    return results


def get_dropped_ids(stages, before, after):
    assert stages[after].columns == stages[before].columns
    ids = [stages[name].select("doc_id") for name in (before, after)]
    return sorted((row.doc_id for row in ids[0].exceptAll(ids[1]).collect()), key=str)


def test_each_filter_drops_only_expected_documents(stages):
    assert get_dropped_ids(stages, "input", "toxicity") == sorted(
        range(0, 200, 10), key=str
    )
    duplicate_ids = [1, 3, 9000, 9001, 9006, 2**63 - 1, None]
    assert get_dropped_ids(stages, "toxicity", "exact_dedup") == duplicate_ids
    assert get_dropped_ids(stages, "exact_dedup", "near_dedup") == [301]


def test_mixing_upsamples_documents_and_each_copy_is_encoded(stages):
    assert stages["mixing"].columns == stages["input"].columns
    mixed = collect_columns(stages["mixing"], "doc_id", "text")
    assert max(map(mixed.count, mixed)) == 3
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in mixed
    ]
    assert collect_columns(stages["byte_bpe"], "doc_id", "decoded_sha256") == sorted(
        digests, key=repr
    )


def test_cli_writes_final_stage_output(spark, folder, stages, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", folder, str(tmp_path / "tokens")]
    )
    corpus_pipeline.main()
    output = spark.read.parquet(str(tmp_path / "tokens"))
    assert collect_columns(output, "*") == collect_columns(stages["byte_bpe"], "*")
    with pytest.raises(OutputExistsError):
        corpus_pipeline.main()


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).count() == 0
    )
