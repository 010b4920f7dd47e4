"""Measure user influence with PageRank centrality."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithdex.operators.links import LINK
from kithdex.plans.blocks import KEPT, Block, BlockedLinks, Parcel, compress, decompress
from kithdex.plans.scratch import Stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITERATIONS_PER_CHECKPOINT = 20


def _compress_doubles(values: np.ndarray) -> bytes:
    """Compress doubles, grouping their bytes by position so that the exponents compress well."""
    return compress(values.view(np.uint8).reshape(-1, 8).T)


def _decompress_doubles(payload: bytes) -> np.ndarray:
    return decompress(payload, np.uint8).reshape(8, -1).T.flatten().view(np.float64)


def _count_links(block: Block, _: dict[int, bytes]) -> Iterator[Parcel]:
    """Send each source block the number of destination users per slot in this block."""
    yield Parcel(block.number, KEPT, b"", len(block.users))
    for peer, slots, _ in block.inbound:
        yield Parcel(peer, block.number, compress(np.bincount(slots)))


def _send_contributions(
    n_blocks: int, block: Block, scores: np.ndarray, out_degrees: np.ndarray
) -> Iterator[Parcel]:
    """Send every block its per-slot contributions, followed by this block's dangling-node mass."""
    contributions = scores / np.maximum(out_degrees, 1)
    dangling_mass = scores[out_degrees == 0].sum()
    slot_sums = {
        peer: np.bincount(slots, contributions[user_idx])
        for peer, slots, user_idx in block.outbound
    }
    yield Parcel(block.number, KEPT, compress(out_degrees))
    for peer in range(n_blocks):
        yield Parcel(
            peer,
            block.number,
            _compress_doubles(np.append(slot_sums.get(peer, []), dangling_mass)),
        )


def _init_scores(
    block: Block, inbox: dict[int, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    out_degrees = np.zeros(len(block.users), np.int64)
    for peer, slots, user_idx in block.outbound:
        np.add.at(out_degrees, user_idx, decompress(inbox[peer], np.int64)[slots])
    return np.ones(len(block.users)), out_degrees


def _update_scores(
    damping: float, n_users: float, block: Block, inbox: dict[int, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    messages = {
        peer: _decompress_doubles(inbox[peer]) for peer in sorted(inbox) if peer != KEPT
    }
    received = np.full(
        len(block.users), sum(message[-1] for message in messages.values()) / n_users
    )
    for peer, slots, user_idx in block.inbound:
        np.add.at(received, user_idx, messages[peer][slots])
    return 1 - damping + damping * received, decompress(inbox[KEPT], np.int64)


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every id in ``links``, treating links as directed edges.

    One-sided links are included; duplicates and self-links are ignored. The scores of dangling
    nodes (users with no outgoing links) are redistributed evenly, so the scores sum to 1. Each
    iteration shuffles at most one value per link.
    """
    blocks = BlockedLinks(links.select(LINK))
    checkpoint = Stage.save(
        blocks.deliver(None, _count_links), n_users=F.sum("measure")
    )
    # Scores average 1 during iteration and are normalized to sum to 1 at the end.
    n_blocks = blocks.n_blocks
    n_users = checkpoint.measures["n_users"] or 1

    def propagate_scores(
        score_fn, block: Block, inbox: dict[int, bytes]
    ) -> Iterator[Parcel]:
        return _send_contributions(n_blocks, block, *score_fn(block, inbox))

    def finalize_scores(
        score_fn, block: Block, inbox: dict[int, bytes]
    ) -> Iterator[tuple]:
        scores, _ = score_fn(block, inbox)
        return zip(block.users.tolist(), (scores / n_users).tolist())

    messages, score_fn = checkpoint.rows, _init_scores
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            checkpoint = checkpoint.advance(messages)
            messages = checkpoint.rows
        messages = blocks.deliver(messages, partial(propagate_scores, score_fn))
        score_fn = partial(_update_scores, damping, n_users)
    ranks = blocks.deliver(
        messages, partial(finalize_scores, score_fn), "user_id BIGINT, score DOUBLE"
    )
    return checkpoint.advance(ranks).rows
