import base64
import hashlib
import os
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kithdex.llm import bpe, queries
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    table,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0 ᠎﻿aé1.'漢😀\0",
    "  ",
    "'s",
    "'LL",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.default_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(expected_ids, texts)
    )


def test_edge_case_rows_round_trip_and_match_tokenizer_offsets(
    spark, vocabulary, expected_ids
):
    encoded = bpe.encode(make_corpus(spark, make_edge_case_rows()), vocabulary)
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    spans = [(r.doc_id, r.ids, list(zip(r.starts, r.ends))) for r in encoded.collect()]
    assert sort_rows(spans) == sort_rows(
        (doc_id, expected_ids(text), vocabulary.tokenizer.encode(text).offsets)
        for doc_id, text in texts
    )
    assert collect_columns(
        bpe.decode(encoded, vocabulary), "doc_id", "text"
    ) == sort_rows(texts)


def test_decode_preserves_bytes_of_character_split_across_windows(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("a😀b")
    rows = [(1, ids[:2]), (2, ids[2:]), (3, None), (4, [ids[0], -1, None, 10**6])]
    windows = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    head, tail, missing, unknown = (
        bpe.decode(windows, vocabulary).orderBy("doc_id").collect()
    )
    assert (head.text, head.whole_characters, tail.whole_characters) == (
        "a�",
        False,
        False,
    )
    assert (head.decoded + tail.decoded).decode() == "a😀b"
    assert (missing.text, unknown.text) == ("", "a" + "�" * 3)


def test_query_digests_match_reference(spark, medium_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        hashes = [hashlib.sha256(data).hexdigest() for data in (packed, text.encode())]
        return doc_id, len(ids), *hashes, len(text)

    rows = collect_columns(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text"
    )
    result = queries.token_digests(spark, medium_dir)
    assert collect_columns(result, *result.columns) == sort_rows(
        build_expected_row(n, text or "") for n, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_empty_input_round_trips(spark, vocabulary, rows):
    decoded = bpe.decode(bpe.encode(make_corpus(spark, rows), vocabulary), vocabulary)
    assert collect_columns(decoded, "doc_id", "text") == rows
