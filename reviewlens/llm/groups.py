"""Batches of whole groups, for functions that run over partitions sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of each key they contain; ``batches`` come sorted by ``key``.

    One table holds many small groups, so that they can be handled together.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))  # where the last key begins
        same = waiting and waiting[-1].column(key)[-1].as_py() == keys[-1]
        if last or (waiting and not same):
            head = batch.slice(0, last)
            yield pa.Table.from_batches([*waiting, head] if last else waiting)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each group begins in sorted ``keys``, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)


def roots_of(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that each of n nodes is linked to, directly or not, by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after
