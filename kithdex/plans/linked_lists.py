"""Adjacency list intersections for all linked pairs, computed across blocks of users.

Each user first sends their degree to their neighbors. This identifies the reciprocal edges and
the shorter list of each such pair. Only that list is then shuffled to the other user's block.
Hubs are too large to fit in a block, so the caller computes the intersections for their pairs.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from kithdex.plans.blocks import spans
from kithdex.plans.bundles import (
    OWN,
    VISITING,
    Columns,
    encode_bundle,
    rows_to_bundles,
    partition_by_block,
    distinct,
    map_blocks,
    concat_bundles,
)
from kithdex.plans.skew import HotKeys

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edge roles. An edge from a hub is reversed and stored under the friend. An edge with a null user
# belongs to no adjacency list and becomes a self-loop on the friend.
_ORDINARY, _TO_HUB, _FROM_HUB, _OWNERLESS = range(4)

Batches = Iterator[pa.RecordBatch]


def _places(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``values``, or -1 if it is missing."""
    idx = np.searchsorted(values, targets)
    return np.where(
        (idx < len(values)) & (values.take(idx, mode="clip") == targets), idx, -1
    )


class _PairIndex:
    """Lookup index over two columns whose rows are distinct and sorted."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self._firsts = np.unique(first)
        self._seconds = np.unique(second)
        self._keys = self._keys_of(first, second)

    def _keys_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        major = _places(self._firsts, first)
        minor = _places(self._seconds, second)
        return np.where(
            (major < 0) | (minor < 0), -1, major * len(self._seconds) + minor
        )

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the row index of each pair, or -1 if it is missing."""
        if not len(self._keys):
            return np.full(len(first), -1)
        return _places(self._keys, self._keys_of(first, second))


def _find_runs(
    values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each target's run in the sorted ``values``."""
    starts = np.searchsorted(values, targets)
    return starts, np.searchsorted(values, targets, "right") - starts


class _BlockProcessor(NamedTuple):
    """Per-block handlers. Each edge has a user, a friend, a role and an optional label."""

    n_blocks: int
    labels: pa.Array | None

    def _links(self, local: list[Columns]) -> np.ndarray:
        return concat_bundles(local, 3 if self.labels is None else 4)

    def _lists(self, edges: np.ndarray) -> np.ndarray:
        entries = edges[[0, 1 if self.labels is None else 3]]
        return distinct(entries[:, np.isin(edges[2], [_ORDINARY, _TO_HUB])])

    def _named(self, values: np.ndarray) -> pa.Array:
        return pa.array(values) if self.labels is None else self.labels.take(values)

    def announce(
        self, block: int, local: list[Columns], _: Iterator[Columns]
    ) -> Batches:
        edges = self._links(local)
        edges = distinct(edges[:, edges[2] != _FROM_HUB])
        yield encode_bundle(block, OWN, edges)
        user, friend, role = edges[:3]
        edges_with_degree = np.array([user, friend, _find_runs(user, user)[1]])
        messages = edges_with_degree[:, (role == _ORDINARY) & (user != friend)]
        for dst_block, idx in partition_by_block(messages[1], self.n_blocks):
            yield encode_bundle(dst_block, VISITING, messages[:, idx])

    def send_shorter(
        self, block: int, local: list[Columns], degrees: Iterator[Columns]
    ) -> Batches:
        edges, (src, dst, src_degree) = self._links(local), concat_bundles(degrees, 3)
        users, values = adjacency = self._lists(edges)
        yield encode_bundle(block, OWN, adjacency)
        pairs = distinct(edges[:2, edges[2] != _TO_HUB])
        reverse_idx = _PairIndex(*pairs).find(dst, src)
        one_way = np.delete(pairs, reverse_idx[reverse_idx >= 0], axis=1)
        yield encode_bundle(
            block, VISITING, [*one_way, np.zeros_like(one_way[0]), values[:0]]
        )
        dst_degree = _find_runs(edges[0], dst)[1]
        is_shorter = np.where(
            dst_degree == src_degree, dst < src, dst_degree < src_degree
        )
        senders, receivers = pairs[
            :, np.sort(reverse_idx[(reverse_idx >= 0) & is_shorter])
        ]
        starts, counts = _find_runs(users, senders)
        headers = np.array([senders, receivers, counts])
        for dst_block, idx in partition_by_block(receivers, self.n_blocks):
            for chunk, offsets in spans(starts[idx], counts[idx]):
                yield encode_bundle(
                    dst_block, VISITING, [*headers[:, idx[chunk]], values[offsets]]
                )

    def intersect(
        self, _: int, local: list[Columns], incoming: Iterator[Columns]
    ) -> Batches:
        index = _PairIndex(*concat_bundles(local, 2))
        for senders, receivers, counts, values in incoming:
            matches = np.flatnonzero(
                index.find(np.repeat(receivers, counts), values) >= 0
            )
            offsets = np.searchsorted(matches, np.append(0, np.cumsum(counts))).astype(
                np.int32
            )
            shared = pa.ListArray.from_arrays(offsets, self._named(values[matches]))
            endpoints = np.minimum(senders, receivers), np.maximum(senders, receivers)
            yield pa.record_batch([*endpoints, shared], ["lower", "higher", "shared"])

    def ask_hubs(self, _: int, local: list[Columns], __: Iterator[Columns]) -> Batches:
        edges = self._links(local)
        users, values = self._lists(edges)
        to_hub, from_hub = (
            distinct(edges[:2, edges[2] == role]) for role in (_TO_HUB, _FROM_HUB)
        )
        pairs = to_hub[:, _PairIndex(*from_hub).find(*to_hub) >= 0]
        starts, counts = _find_runs(users, pairs[0])
        for chunk, idx in spans(starts, counts):
            endpoints = np.repeat(pairs[:, chunk], counts[chunk], axis=1)
            yield pa.record_batch(
                [*endpoints, self._named(values[idx])], ["user", "hub", "value"]
            )


class LinkedLists:
    """Adjacency lists for all users except ``hubs``, from ``bigint`` (user, friend) id pairs.

    Each list contains friend ids or, if ``labels`` is given, the strings in a third column.
    ``labels`` must be distinct, ascending and contain all those strings. Duplicates count once.
    """

    def __init__(
        self,
        entries: DataFrame,
        hubs: HotKeys,
        n_blocks: int,
        labels: pa.Array | None = None,
    ):
        user, friend, *label = entries.columns
        role = (
            when(isnull(user), _OWNERLESS)
            .when(hubs.contains(user), _FROM_HUB)
            .when(hubs.contains(friend), _TO_HUB)
            .otherwise(_ORDINARY)
        )
        src = when(role.isin(_FROM_HUB, _OWNERLESS), col(friend)).otherwise(col(user))
        dst = when(role == _FROM_HUB, col(user)).otherwise(col(friend))
        edges = entries.select(
            src.alias(user), dst.alias(friend), role.alias("_role"), *label
        )
        self._bundles = rows_to_bundles(
            edges.filter(~hubs.contains(user)), n_blocks, labels
        )
        self._n_blocks = n_blocks
        self._steps = _BlockProcessor(n_blocks, labels)
        self._value_type = "BIGINT" if labels is None else "STRING"

    def intersections(self) -> DataFrame:
        """Return the ``lower`` id, ``higher`` id and ``shared`` values of each linked non-hub pair.

        ``shared`` is a sorted array, and is empty for self-loops and non-reciprocal edges.
        """
        degree_bundles = map_blocks(self._bundles, self._n_blocks, self._steps.announce)
        list_bundles = map_blocks(
            degree_bundles, self._n_blocks, self._steps.send_shorter
        )
        schema = f"lower BIGINT, higher BIGINT, shared ARRAY<{self._value_type}>"
        return map_blocks(list_bundles, self._n_blocks, self._steps.intersect, schema)

    def sought_at_hubs(self) -> DataFrame:
        """Return one row per reciprocal ``user``-``hub`` pair and ``value`` in the user's list."""
        schema = f"user BIGINT, hub BIGINT, value {self._value_type}"
        return map_blocks(self._bundles, self._n_blocks, self._steps.ask_hubs, schema)
