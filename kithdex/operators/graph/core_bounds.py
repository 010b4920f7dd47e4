"""Upper bounds that converge to the core numbers (Montresor et al., 2013).

Each step sets a user's bound to the largest k such that k of their friends have a bound of at least
k. Once no bound decreases, the bounds equal the core numbers. Bounds are small and compress well,
so a step shuffles only a few bits per friendship.
"""

import sys
from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.plans.blocks import KEPT, Block, BlockedLinks, Parcel, compress, decompress
from kithdex.plans.scratch import Stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_PER_CHECKPOINT = 8


def _send_bounds(
    block: Block, bounds: np.ndarray, decreased: np.ndarray
) -> Iterator[Parcel]:
    """Send a histogram of the source users' bounds for each slot."""
    yield Parcel(block.number, KEPT, compress(bounds), float(decreased.sum()))
    base = bounds.max() + 1
    for peer, slots, user_idx in block.outbound:
        keys, counts = np.unique(slots * base + bounds[user_idx], return_counts=True)
        histogram = np.array([np.diff(keys // base, prepend=-1), keys % base, counts])
        downcast = histogram.astype(np.min_scalar_type(histogram.max()))
        yield Parcel(
            peer, block.number, downcast.dtype.char.encode() + compress(downcast)
        )


def _receive_bounds(block: Block, inbox: dict[int, bytes]) -> Iterator[np.ndarray]:
    """Decode each peer's message into local user indices, friend bounds and friend counts."""
    for peer, slots, user_idx in block.inbound:
        slot_deltas, bounds, counts = decompress(
            inbox[peer][1:], chr(inbox[peer][0])
        ).reshape(3, -1)
        offsets = np.flatnonzero(np.append(slot_deltas, 1))
        lengths = np.diff(offsets)[slots]
        entry_idx = np.arange(lengths.sum()) + np.repeat(
            offsets[slots + 1] - lengths.cumsum(), lengths
        )
        yield np.array(
            [np.repeat(user_idx, lengths), bounds[entry_idx], counts[entry_idx]],
            np.int64,
        )


def _init_bounds(highest: int, block: Block, _: dict[int, bytes]) -> Iterator[Parcel]:
    return _send_bounds(
        block, np.full(len(block.users), highest), np.ones(len(block.users))
    )


def _update_bounds(block: Block, inbox: dict[int, bytes]) -> Iterator[Parcel]:
    previous_bounds = decompress(inbox[KEPT], np.int64)
    received = np.concatenate(list(_receive_bounds(block, inbox)), axis=1)
    user_idx, friend_bounds, counts = received.take(
        np.argsort(received[0] * received[1].max() - received[1]), axis=1
    )
    offsets = np.flatnonzero(np.diff(user_idx, prepend=-1))
    cumulative_counts = counts.cumsum()
    n_at_or_above = cumulative_counts - (cumulative_counts - counts)[offsets][user_idx]
    bounds = np.maximum.reduceat(np.minimum(friend_bounds, n_at_or_above), offsets)
    return _send_bounds(block, bounds, bounds < previous_bounds)


def _finish(block: Block, inbox: dict[int, bytes]) -> Iterator[tuple]:
    return zip(block.users.tolist(), decompress(inbox[KEPT], np.int64).tolist())


def core_bounds(graph: FriendGraph, max_steps: int) -> tuple[DataFrame, bool]:
    """Return each user's ``bound`` after at most ``max_steps``, and whether they all converged."""
    blocks = BlockedLinks(graph.edges)
    # A k-core has more than k * k / 2 edges, which gives the initial upper bound.
    init_fn = partial(_init_bounds, isqrt(2 * graph.friendships.count()))
    state = Stage.save(blocks.deliver(None, init_fn), n_fallen=F.sum("measure"))
    while state.measures["n_fallen"] and max_steps > 0:
        messages = state.rows
        for _ in range(min(max_steps, _STEPS_PER_CHECKPOINT)):
            messages = blocks.deliver(messages, _update_bounds)
        state = state.advance(messages, n_fallen=F.sum("measure"))
        max_steps -= _STEPS_PER_CHECKPOINT
    bounds = state.advance(
        blocks.deliver(state.rows, _finish, "user_id BIGINT, bound BIGINT")
    )
    return bounds.rows, not state.measures["n_fallen"]
