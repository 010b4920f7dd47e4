"""Compressed bundles of integer columns for shuffling between blocks of users.

A shuffled row of ids is several times larger than the ids themselves, while sorted columns
compress to two or three bytes per value. Unlike :mod:`kithdex.plans.blocks`, this module does not
persist a layout first, which suits jobs that make only a few passes over their edges.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kithdex import settings
from kithdex.plans.blocks import compress, decompress

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block loads all its local (OWN) bundles into memory and streams the incoming (VISITING) ones.
OWN, VISITING = range(2)
_BUNDLE_SCHEMA = "block INT, kind INT, payload BINARY"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_OFFSETS = np.arange(8, dtype=np.uint8)[:, None]

Columns = Sequence[np.ndarray]
Handler = Callable[[int, list[Columns], Iterator[Columns]], Iterable[pa.RecordBatch]]


def encode_bundle(block: int, kind: int, columns: Columns) -> pa.RecordBatch:
    """Encode integer columns, which may differ in length, as a compressed bundle for ``block``."""
    flat = np.concatenate(
        [[len(columns), *map(len, columns)], *columns], dtype=np.int64
    )
    deltas = np.diff(flat, prepend=0)
    # Zigzag-encode so that the high bytes of small deltas are zero and can be dropped.
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    widths = np.digitize(zigzag, 256 ** np.arange(8, dtype=np.uint64)).astype(np.uint8)
    packed = zigzag.view(np.uint8).reshape(-1, 8).T[_BYTE_OFFSETS < widths]
    low_bytes, high_bytes = np.split(
        packed, [np.count_nonzero(_BYTE_OFFSETS[:2] < widths)]
    )
    payload = pickle.dumps([compress(part) for part in (widths, low_bytes, high_bytes)])
    header = {"block": np.int32([block]), "kind": np.int32([kind])}
    return pa.record_batch({**header, "payload": [payload]})


def _decode_bundle(payload: bytes) -> Columns:
    widths, *packed = (decompress(part, np.uint8) for part in pickle.loads(payload))
    byte_planes = np.zeros((8, len(widths)), np.uint8)
    byte_planes[_BYTE_OFFSETS < widths] = np.concatenate(packed)
    zigzag = byte_planes.T.ravel().view(np.uint64)
    flat = np.cumsum(((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64))
    return np.split(flat[1 + flat[0] :], np.cumsum(flat[1 : flat[0]]))


def partition_by_block(
    users: np.ndarray, n_blocks: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition ``users``, yielding each non-empty block's id and ascending row indices."""
    blocks = (users.astype(np.uint64) * _GOLDEN_RATIO >> 32) * n_blocks >> 32
    order = np.argsort(blocks.astype(np.min_scalar_type(n_blocks)), kind="stable")
    block_ids, starts = np.unique(blocks[order], return_index=True)
    return zip(block_ids.tolist(), np.split(order, starts[1:]))


def concat_bundles(bundles: Iterable[Columns], n_columns: int) -> np.ndarray:
    """Concatenate bundles of ``n_columns`` equal-length columns into one table."""
    return np.concatenate([np.empty((n_columns, 0), np.int64), *bundles], axis=1)


def distinct(columns: np.ndarray) -> np.ndarray:
    """Return a table's distinct rows in lexicographic order."""
    sorted_columns = columns[:, np.lexsort(columns[::-1])]
    is_first = np.ones(sorted_columns.shape[1], bool)
    is_first[1:] = (sorted_columns[:, 1:] != sorted_columns[:, :-1]).any(axis=0)
    return sorted_columns[:, is_first]


def rows_to_bundles(
    rows: DataFrame, n_blocks: int, labels: pa.Array | None = None
) -> DataFrame:
    """Encode non-null rows as ``OWN`` bundles, partitioned by the user id in the first column.

    Duplicates may be dropped. Strings are encoded as indices into ``labels`` and must appear in it.
    """
    max_buffered_rows = settings.ROWS_PER_TASK.read(rows.sparkSession)

    def encode_batches(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_columns = [
            column if pa.types.is_integer(column.type) else pc.index_in(column, labels)
            for column in pa.Table.from_batches(batches).columns
        ]
        columns = distinct(
            np.array([column.to_numpy() for column in int_columns], np.int64)
        )
        for block, indices in partition_by_block(columns[0], n_blocks):
            yield encode_bundle(block, OWN, columns[:, indices])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_rows:
                yield from encode_batches(buffer)
                buffer = []
        if buffer:
            yield from encode_batches(buffer)

    return rows.mapInArrow(encode_partition, _BUNDLE_SCHEMA)


def map_blocks(
    bundles: DataFrame, n_blocks: int, handler: Handler, schema: str = _BUNDLE_SCHEMA
) -> DataFrame:
    """Apply ``handler`` to each block's local and incoming bundles. Outputs bundles by default."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for block, block_rows in groupby(rows, lambda row: row["block"]):
            local, incoming = [], []
            for row in block_rows:
                if row["kind"] == VISITING:
                    incoming = chain([row], block_rows)
                    break
                local.append(_decode_bundle(row["payload"]))
            yield from handler(
                block, local, (_decode_bundle(row["payload"]) for row in incoming)
            )

    partitioned = bundles.repartitionById(n_blocks, "block").sortWithinPartitions(
        "block", "kind"
    )
    return partitioned.mapInArrow(process_partition, schema)
