"""Helpers for processing Arrow text batches as flat arrays, in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from kithdex.llm.corpus import text_or_empty

_SLICE_BYTES = 1 << 20
# Fixed per-row overhead, so that a slice of empty texts is also bounded.
_ROW_BYTES = 256

TextFunction = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]]


@dataclass(frozen=True)
class _PickleByValue:
    model: Any

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code, which executors may lack."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and each value's offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and each list's offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists)[0].reshape(len(lists), -1)


def slice_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about 1 MiB, given row sizes in bytes."""
    slice_ids = lengths_to_offsets(row_sizes + _ROW_BYTES)[:-1] // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def _slice_text_batches(
    input_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in input_batches:
        yield from slice_batch(batch, pc.binary_length(batch["text"]).to_numpy())


def release_memory() -> None:
    """Return freed memory to the OS, as a reused worker's allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _with_memory_release(results: Iterator) -> Iterator:
    """Yield ``results``, releasing unused memory before and after.

    The first release reclaims an earlier task's model, which Spark has only just dropped.
    """
    release_memory()
    yield from results
    release_memory()


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def score_texts(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score each text with ``score_fn``, which receives texts as described in :func:`map_texts`.

    Rows are buffered in the JVM while they are scored, so a filter sends no text back from Python.
    """

    def run(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = _slice_text_batches(
            pa.record_batch({"text": texts}) for texts in input_batches
        )
        return _with_memory_release(
            pa.array(score_fn(batch["text"])) for batch in slices
        )

    return arrow_udf(run, "DOUBLE")(_valid_text())


def map_texts(
    docs: DataFrame,
    passthrough_cols: list[str | Column],
    map_fn: TextFunction,
    schema: str,
) -> DataFrame:
    """Return one row per document: ``passthrough_cols``, then the columns computed by ``map_fn``.

    ``map_fn`` receives whole texts. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD.
    """
    input_df = docs.select(*passthrough_cols, _valid_text())
    computed_schema = StructType.fromDDL(schema)
    output_schema = StructType([*input_df.schema[:-1], *computed_schema])

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        computed = map_fn(batch["text"])
        columns = [
            *batch.columns[:-1],
            *(computed[name] for name in computed_schema.names),
        ]
        return pa.record_batch(columns, names=output_schema.names)

    def run(input_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _with_memory_release(
            map(transform_batch, _slice_text_batches(input_batches))
        )

    return input_df.mapInArrow(run, output_schema)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class EncodedWords:
    """The words of several texts in order, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_no: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, codes[is_word], text_indices, counts)
