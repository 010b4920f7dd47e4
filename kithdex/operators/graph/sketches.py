"""HyperLogLog sketches of every user's multi-hop neighborhood (Boldi et al., WWW 2011).

A user ``d`` hops from the highest-degree user (``centre``) reaches in ``h`` hops everyone the centre
reaches in ``h - d``. The centre's earlier sketch is therefore a lower bound, or *floor*, on their
own, and only registers above it are sent or stored. The result is the same as with full sketches.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.plans.blocks import KEPT, Block, BlockedLinks, Parcel, compress, decompress
from kithdex.plans.scratch import Stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The standard error is about 3.3%.
_HLL_PRECISION = 10
_REGISTERS = 1 << _HLL_PRECISION
_ROWS_PER_SKETCH = 3
_SKETCH_BATCH_SIZE = 1024
_INFINITE_DISTANCE = np.iinfo(np.int32).max - 1
# Block state keys for the users' sketches and the centre's full sketch. KEPT holds the distances.
_SKETCHES, _CENTRE = KEPT - 1, KEPT - 2


def _build_singleton_sketches(user_ids: np.ndarray) -> np.ndarray:
    """Build one sketch per user containing only that user. Ids are hashed with SplitMix64."""
    hashes = user_ids.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]:
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(factor)
    _, n_bits = np.frexp(hashes >> _HLL_PRECISION)
    sketches = np.zeros((len(user_ids), _REGISTERS), np.uint8)
    sketches[np.arange(len(user_ids)), hashes % _REGISTERS] = (
        65 - _HLL_PRECISION - n_bits
    )
    return sketches


def _estimate_total_cardinality(sketches: np.ndarray) -> float:
    total = 0.0
    powers = 0.5 ** np.arange(64, dtype=np.float32)
    for batch in np.array_split(sketches, 1 + len(sketches) // _SKETCH_BATCH_SIZE):
        raw = (
            0.7213
            / (1 + 1.079 / _REGISTERS)
            * _REGISTERS**2
            / powers[batch].sum(axis=1)
        )
        n_empty = _REGISTERS - np.count_nonzero(batch, axis=1)
        linear = _REGISTERS * np.log(_REGISTERS / np.maximum(n_empty, 1))
        total += (
            np.where((raw <= 2.5 * _REGISTERS) & (n_empty > 0), linear, raw)
            .round()
            .sum()
        )
    return total


def _union_by_group(
    groups: np.ndarray, sketch_indices: np.ndarray, sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``groups`` and the union of each group's sketches."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    merged = sketches[sketch_indices[order]]
    offsets = np.arange(len(groups)) - np.searchsorted(groups, groups)
    stride = 1
    while len(right := np.flatnonzero(offsets % (2 * stride) == stride)):
        merged[right - stride] = np.maximum(merged[right - stride], merged[right])
        stride *= 2
    return groups[offsets == 0], merged[offsets == 0]


def _emit_state(
    block: Block, distances: np.ndarray, sketches: np.ndarray, total_reach: float
):
    """Yield the block's state and, for each sender, the min and max distance of its receivers."""
    yield Parcel(block.number, KEPT, compress(distances))
    yield Parcel(block.number, _SKETCHES, compress(sketches), total_reach)
    for peer, slots, user_indices in block.inbound:
        starts = np.flatnonzero(np.diff(slots, prepend=-1))
        bounds = [
            op.reduceat(distances[user_indices], starts)
            for op in (np.minimum, np.maximum)
        ]
        yield Parcel(peer, block.number, compress(np.array(bounds)))


def _init_sketches(centre: int, block: Block, _: dict[int, bytes]) -> Iterator[Parcel]:
    distances = np.where(block.users == centre, 0, _INFINITE_DISTANCE).astype(np.int32)
    return _emit_state(block, distances, _build_singleton_sketches(block.users), 0.0)


def _send_sketches(
    floors: np.ndarray, block: Block, inbox: dict[int, bytes]
) -> Iterator[Parcel]:
    distances = decompress(inbox[KEPT], np.int32).copy()
    sketches = decompress(inbox[_SKETCHES], np.uint8).reshape(-1, _REGISTERS)
    for peer, slots, user_indices in block.outbound:
        min_distances, max_distances = decompress(inbox[peer], np.int32).reshape(2, -1)
        np.minimum.at(distances, user_indices, min_distances[slots] + 1)
        _, outgoing = _union_by_group(slots, user_indices, sketches)
        outgoing *= outgoing > floors.take(max_distances, axis=0, mode="clip")
        yield Parcel(peer, block.number, compress(outgoing))
    yield Parcel(block.number, KEPT, compress(distances))


def _receive_sketches(
    centre: int, floors: np.ndarray, block: Block, inbox: dict[int, bytes]
) -> Iterator[Parcel]:
    distances = decompress(inbox[KEPT], np.int32)
    floor = floors.take(distances, axis=0, mode="clip")
    sketches = np.maximum(_build_singleton_sketches(block.users), floor)
    for peer, slots, user_indices in block.inbound:
        incoming = decompress(inbox[peer], np.uint8).reshape(-1, _REGISTERS)
        receivers, merged = _union_by_group(user_indices, slots, incoming)
        sketches[receivers] = np.maximum(sketches[receivers], merged)
    for sketch in sketches[block.users == centre]:
        yield Parcel(block.number, _CENTRE, sketch.tobytes())
    total_reach = _estimate_total_cardinality(sketches) - len(sketches)
    sketches *= sketches > floor
    yield from _emit_state(block, distances, sketches, total_reach)


def estimate_pairs_within_hops(
    graph: FriendGraph, centre: int, max_hops: int
) -> list[int]:
    """Estimate how many pairs of users are within 1 to ``max_hops`` hops of each other.

    ``centre`` may be any user with friends. A better-connected centre reduces shuffle volume.
    """
    blocks = BlockedLinks(graph.edges, _ROWS_PER_SKETCH)
    state = Stage.save(blocks.deliver(None, partial(_init_sketches, centre)))
    centre_sketches = [np.zeros(_REGISTERS, np.uint8)]
    estimates = []
    for _ in range(max_hops):
        floors = np.array([centre_sketches[0], *centre_sketches])
        messages = blocks.deliver(state.rows, partial(_send_sketches, floors))
        state = state.advance(
            blocks.deliver(messages, partial(_receive_sketches, centre, floors)),
            n_others=F.sum("measure"),
            of_centre=F.max(when(col("peer") == _CENTRE, col("payload"))),
        )
        centre_sketches.insert(0, np.frombuffer(state.measures["of_centre"], np.uint8))
        estimates.append(int(state.measures["n_others"]) // 2)
    state.discard()
    return estimates
