"""Each row's best inner products with sparse vectors that it meets, in cells of bounded size.

Two rows meet if one has a key that the other offers, or if they share a
group. Every block of rows meets every block in a cell, which holds both
vectors of each pair: it adds up their product over all keys, and passes on
only each row's best. So pairs and their vectors are never shuffled, and what
is shuffled grows in step with the rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below run in Python workers; shipping them by value means
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS = 8  # the same for small tables, so that the shuffled data grows no faster than they do
BLOCK_ROWS = 200_000  # beyond which there are more blocks
AT_ONCE = 1 << 19  # meetings held in memory


def _runs(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of places whose counts add up to ``AT_ONCE`` at most, or of one place."""
    so_far, a = np.concatenate([[0], np.cumsum(counts)]), 0
    while a < len(counts):
        b = max(a + 1, int(np.searchsorted(so_far, so_far[a] + AT_ONCE, "right")) - 1)
        yield a, b
        a = b


def _spread(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and length: of each element its range and its place."""
    which = np.repeat(np.arange(len(count)), count)
    return which, np.arange(len(which)) + (start - np.cumsum(count) + count)[which]


def _column(rows: pa.StructArray, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The elements of an array column, and the row of each."""
    lists = rows.field(name)
    owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return lists.flatten().to_numpy(zero_copy_only=False), owner


def _places(rows: pa.StructArray, chosen: np.ndarray | slice) -> tuple[np.ndarray, ...]:
    """(place, row, weight) of the chosen keys and of all groups, which have negative numbers and no weight."""
    (key, owner), (weight, _), (group, member) = (_column(rows, name) for name in ("keys", "weights", "groups"))
    return (
        np.concatenate([key[chosen].astype(np.int64), -1 - group.astype(np.int64)]),
        np.concatenate([owner[chosen], member]),
        np.concatenate([weight[chosen], np.zeros(len(group))]),
    )


def _best_met(lefts: pa.StructArray, rights: pa.StructArray, k: int, decimals: int) -> Iterator[pa.RecordBatch]:
    ids, partners, width = (*(side.field("id").to_numpy(zero_copy_only=False) for side in (lefts, rights)), len(rights))
    place, owner, weight = _places(lefts, slice(None))
    order = np.argsort(owner, kind="stable")
    place, owner, weight = place[order], owner[order], weight[order]
    offered = _column(rights, "offered")[0].astype(bool)
    met_place, met_row, met_weight = _places(rights, offered)
    order = np.argsort(met_place, kind="stable")
    met_place, met_row, met_weight = met_place[order], met_row[order], met_weight[order]
    start = np.searchsorted(met_place, place, "left")
    meets = np.searchsorted(met_place, place, "right") - start
    first = np.searchsorted(owner, np.arange(len(lefts) + 1))
    # Keys that a partner does not offer still count once they have met.
    (key, key_row), (key_weight, _) = _column(lefts, "keys"), _column(lefts, "weights")
    (rest, rest_row), (rest_weight, _) = _column(rights, "keys"), _column(rights, "weights")
    rest, rest_row, rest_weight = rest[~offered], rest_row[~offered], rest_weight[~offered]
    rest_first = np.searchsorted(rest_row, np.arange(width + 1))
    for a, b in _runs(np.diff(np.concatenate([[0], np.cumsum(meets)])[first])):
        part = slice(first[a], first[b])
        entry, met = _spread(start[part], meets[part])
        pairs, pair = np.unique((owner[part] - a)[entry] * width + met_row[met], return_inverse=True)
        common = np.bincount(pair, (place[part] >= 0)[entry], len(pairs))
        product = np.bincount(pair, weight[part][entry] * met_weight[met], len(pairs))
        row, column = np.divmod(pairs, width)
        own = slice(*np.searchsorted(key_row, [a, b]))
        codes = ((key_row[own] - a) << 32) + key[own]
        more = rest_first[column + 1] - rest_first[column]
        for c, d in _runs(more) if len(codes) else ():
            which, at = _spread(rest_first[column[c:d]], more[c:d])
            code = (row[c:d][which] << 32) + rest[at]
            found = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            same = codes[found] == code
            common[c:d] += np.bincount(which[same], minlength=d - c)
            product[c:d] += np.bincount(which[same], key_weight[own][found[same]] * rest_weight[at[same]], d - c)
        real = (common > 0) & (ids[a:b][row] != partners[column])
        row, partner, product = row[real], partners[column[real]], product[real]
        order = np.lexsort((partner, -np.round(product, decimals), row))
        row = row[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        ends = np.searchsorted(row[best], np.arange(b - a + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order][best])) for values in (partner, product)]
        yield pa.RecordBatch.from_arrays([pa.array(ids[a:b]), *lists], ["id", "partners", "products"])


def best_met_products(left: DataFrame, right: DataFrame, k: int, decimals: int = 12) -> DataFrame:
    """(id, partner, product): for each row of ``left`` the k highest products with rows of ``right`` that it meets.

    Both have an ``id`` (int), a vector as ``keys`` (array of int from 0, in
    order) and ``weights`` (array of double), and ``groups`` (array of int from
    0); ``right`` also has ``offered``, which of its keys others meet it by. Rows
    that only share a group need a common key too. Products are ordered by
    their value, rounded to ``decimals``, then by partner. Both tables are read
    twice, so they should be written ones.
    """
    lefts, rights = (max(BLOCKS, math.ceil(side.count() / BLOCK_ROWS)) for side in (left, right))

    def blocks(side: DataFrame, name: str, own: str, count: int, other: str, others: int) -> DataFrame:
        packed = side.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own)).agg(
            F.collect_list(F.struct(*side.columns)).alias(name)
        )
        return packed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _best_met(batch.column("left")[i].values, batch.column("right")[i].values, k, decimals)

    ours = blocks(left.select("id", "keys", "weights", "groups"), "left", "_left", lefts, "_right", rights)
    theirs = blocks(right.select("id", "keys", "weights", "groups", "offered"), "right", "_right", rights, "_left", lefts)
    cells = ours.join(theirs.hint("merge"), ["_left", "_right"]).select("left", "right")
    found = cells.mapInArrow(multiply, "id int, partners array<int>, products array<double>").where(F.size("partners") > 0)
    merged = found.groupBy("id").agg(
        F.flatten(F.collect_list("partners")).alias("partner"), F.flatten(F.collect_list("products")).alias("product")
    )
    ordered = F.array_sort(F.transform(
        F.arrays_zip("partner", "product"),
        lambda x: F.struct((-F.round(x["product"], decimals)).alias("order"), x["partner"].alias("partner"), x["product"].alias("product")),
    ))
    return merged.select("id", F.explode(F.slice(ordered, 1, k)).alias("_b")).select("id", "_b.partner", "_b.product")
