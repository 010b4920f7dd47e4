"""Byte-level BPE encoding and decoding using the tokenizers library.

The library merges characters, so each of the 256 byte values is mapped to a printable character.
Decoding inverts that mapping. A token is a byte sequence and may contain only part of a character.
Such tokens share the character's offsets, and token bytes are concatenated before UTF-8 decoding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8, make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from kithdex.llm import batches

OUTPUTS = {
    "n_tokens": "BIGINT",
    "ids": "ARRAY<INT>",
    "packed_ids": "BINARY",
    "starts": "ARRAY<INT>",
    "ends": "ARRAY<INT>",
    "decoded": "BINARY",
}

_ID = np.dtype("<i4")
_MAX_CACHE_BYTES = 48 << 20
_BYTES_PER_CACHE_ENTRY = 150


def byte_characters() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, else one from U+0100 upward."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(substitutes)) for byte in range(256)]


def _load_tokenizer_from_ranks(path: Path) -> Tokenizer:
    """Build a tokenizer from a ranks file. As in tiktoken, a merge has its output token's rank."""
    byte_to_char = byte_characters()
    ranks = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenizer always splits, regardless of context.

    These are the start of a text, a space next to a visible ASCII character, and a newline that
    follows such a character.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_space[1:] | (data[1:] == 0x0A)) & is_visible[:-1]
    is_start[:-2] |= is_space[:-1] & is_visible[1:]
    is_start[offsets] = True
    return np.flatnonzero(is_start)


@dataclass
class ByteBpe:
    """A byte-level BPE tokenizer with the GPT-2 split pattern and no special tokens."""

    tokenizer: Tokenizer
    token_bytes: pa.Array
    _known_chunks: dict[str, bytes] = field(default_factory=dict)
    _known_bytes: int = 0

    @classmethod
    def load(cls, path: str | Path) -> ByteBpe:
        """Load a ``.tiktoken`` ranks file. Only the calling process needs access to the file."""
        tokenizer = _load_tokenizer_from_ranks(Path(path))
        char_to_byte = {
            character: byte for byte, character in enumerate(byte_characters())
        }
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in tokenizer.get_vocab().items()
        }
        return cls(
            tokenizer,
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()),
        )

    def _encode_chunks(self, chunks: Sequence[str]) -> pa.Array:
        """Return the packed ids of distinct chunks, caching them since most are common words."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known_chunks, self._known_bytes = {}, 0
        cache = self._known_chunks
        uncached = [chunk for chunk in chunks if chunk not in cache]
        for chunk, encoding in zip(
            uncached, self.tokenizer.encode_batch_fast(uncached)
        ):
            cache[chunk] = np.array(encoding.ids, _ID).tobytes()
            self._known_bytes += _BYTES_PER_CACHE_ENTRY + len(chunk) + len(cache[chunk])
        return pa.array([cache[chunk] for chunk in chunks], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        data, offsets = batches.flatten_bytes(texts)
        starts = _chunk_starts(data, offsets)
        chunks = batches.binary_array(data, starts).dictionary_encode()
        distinct = chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        packed, byte_offsets = batches.flatten_bytes(
            self._encode_chunks(distinct).take(chunks.indices)
        )
        return (
            packed.view(_ID),
            byte_offsets[np.searchsorted(starts, offsets)] // _ID.itemsize,
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``ids`` into bytes and per-token offsets. Unknown ids decode to U+FFFD."""
        in_vocab = (ids >= 0) & (ids < len(self.token_bytes))
        indices = pa.array(np.where(in_vocab, ids, 0).astype(np.int32), mask=~in_vocab)
        return batches.flatten_bytes(
            self.token_bytes.take(indices).fill_null("�".encode())
        )


def _encoded_columns(bpe: ByteBpe, texts: pa.Array, outputs: Sequence[str]) -> dict:
    ids, offsets = bpe.encode(texts)
    columns = {
        "n_tokens": np.diff(offsets),
        "ids": batches.list_array(ids, offsets),
        "packed_ids": batches.binary_array(ids, offsets),
    }
    if not columns.keys() >= set(outputs):
        data, byte_offsets = bpe.spell(ids)
        columns["decoded"] = batches.binary_array(data, byte_offsets[offsets])
    if not columns.keys() >= set(outputs):
        char_offsets = batches.lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        text_starts = np.repeat(
            char_offsets[byte_offsets[offsets[:-1]]], np.diff(offsets)
        )
        columns["starts"] = batches.list_array(
            char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts, offsets
        )
        columns["ends"] = batches.list_array(
            char_offsets[byte_offsets[1:]] - text_starts, offsets
        )
    return columns


def encode(
    docs: DataFrame,
    bpe: ByteBpe,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
    carried: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize the full text of each row without a shuffle. Null text is treated as empty.

    Each text is encoded as a single sequence regardless of length. Duplicate rows are preserved,
    and empty input returns no rows. The result has the ``carried`` passthrough columns and any of
    these ``outputs``:

    - ``n_tokens``, ``ids``, and ``packed_ids`` (the ids as little-endian 32-bit integers);
    - ``starts`` and ``ends``: each token's code point offsets, zero-based and end-exclusive;
    - ``decoded``: the bytes that the ids decode to, for a round-trip check in the same pass.
    """
    bpe_broadcast = batches.broadcast_model(docs.sparkSession, bpe)

    def run(texts: pa.Array) -> dict:
        # Each task has one core, so stop the library from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _encoded_columns(bpe_broadcast.value, texts, outputs)

    schema = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return batches.map_texts(docs, list(carried), run, schema)


def decode(
    encoded: DataFrame, bpe: ByteBpe, carried: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded`` bytes and ``text``. Null is treated as empty.

    If the ids start or end mid-character, as a token window may, ``decoded`` keeps the partial
    bytes so that windows can be concatenated again. In ``text`` they are replaced with U+FFFD, and
    ``whole_characters`` is false.
    """
    bpe_broadcast = batches.broadcast_model(encoded.sparkSession, bpe)
    input_df = encoded.select(*carried, "ids")
    schema = StructType(input_df.schema.fields[:-1]).add("decoded", "binary")

    def run(input_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            n_ids = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for batch_slice in batches.slice_batch(batch, n_ids * _ID.itemsize):
                ids, offsets = batches.flatten_lists(batch_slice["ids"])
                data, byte_offsets = bpe_broadcast.value.spell(ids)
                decoded = batches.binary_array(data, byte_offsets[offsets])
                yield pa.record_batch(
                    [*batch_slice.columns[:-1], decoded], names=schema.names
                )

    text = col("decoded").cast("string")
    return input_df.mapInArrow(run, schema).withColumns(
        {"text": make_valid_utf8(text), "whole_characters": is_valid_utf8(text)}
    )
