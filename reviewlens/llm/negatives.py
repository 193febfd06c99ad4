"""Hard negatives for contrastive training: rows of another label that score almost as high as the positives.

An anchor's positives are the rows of its own label with the highest inner
products. For each positive, negatives are wanted whose score lies in a window
relative to the positive's. The windows of an anchor overlap. Their upper limits
cut the scores into disjoint slots; every task keeps the best few rows of each
slot, and the best of all tasks are merged. A window's rows are then the first
of its own slot and all lower ones, down to its lower limit.

Scores are exact: components are scaled to whole numbers. Anchors and rows are
dealt in blocks, each compared by one matrix product.

Cases: rows with a null id or label, or a vector that is null, holds a null or
non-finite value, or has another length than most, take no part; of rows with
the same id the one with the smallest label and vector counts; a positive whose
score is negative has an empty window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.groups import group_bounds, whole_groups
from reviewlens.llm.storage import written

ANCHORS = 2048  # in a block
ROWS = 65_536  # in a block, at most
EXACT = 2.0**53


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in floating point where that is exact."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    bound = np.linalg.norm(a.astype(float), axis=1).max() * np.linalg.norm(b.astype(float), axis=1).max()
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if bound < EXACT / 2 else a @ b.T


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by id."""
    some = np.arange(len(score))
    if len(score) > k:
        some = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    return some[np.lexsort((ids[some], -score[some]))][:k]


def _compare(k: int, negatives: bool):
    """The best k rows for each anchor (and slot) in every pair of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            table, bounds = table.combine_chunks(), group_bounds(table["task"].to_numpy())
            for start, end in zip(bounds[:-1], bounds[1:]):
                block = table.slice(start, end - start)
                ids, labels, asks = (block[c].to_numpy() for c in ("id", "label", "asks"))
                vectors = block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                anchors, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
                limits = block["limits"].take(pa.array(anchors)).to_pylist()
                row_ids, row_labels, found = ids[rows], labels[rows], []
                for low in range(0, len(anchors), 256):
                    scores = _products(vectors[anchors[low : low + 256]], vectors[rows])
                    for i, score in enumerate(scores, low):
                        anchor = anchors[i]
                        same = row_labels == labels[anchor]
                        if negatives:
                            upper = np.array(limits[i]["upper"])  # descending
                            fit = np.flatnonzero(~same & (score <= upper[0]) & (score >= limits[i]["least"]))
                            slot = np.searchsorted(-upper, -score[fit], side="right") - 1
                            parts = [(s, fit[slot == s]) for s in range(len(upper))]
                        else:
                            parts = [(0, np.flatnonzero(same & (row_ids != ids[anchor])))]
                        for s, part in parts:
                            best = part[_best(score[part], row_ids[part], k)]
                            found.append((np.full(len(best), ids[anchor]), np.full(len(best), s), row_ids[best], score[best]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["anchor_id", "slot", "id", "score"])

    return run


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int, negatives: bool) -> DataFrame:
    """(anchor_id, slot, id, score, rank): the best k of all blocks."""
    of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (
        anchors.withColumn("a", of(blocks[0])).withColumn("r", every(blocks[1])).withColumn("asks", F.lit(True))
        .unionByName(rows.withColumn("r", of(blocks[1])).withColumn("a", every(blocks[0])).withColumn("asks", F.lit(False)), allowMissingColumns=True)
        .withColumn("task", F.col("a") * blocks[1] + F.col("r")).drop("a", "r")
    )
    found = dealt.repartition("task").sortWithinPartitions("task").mapInArrow(
        _compare(k, negatives), "anchor_id long, slot long, id long, score long"
    )
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 10, lowest: int = 30, highest: int = 90, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, embedding).

    Each anchor has up to ``positives`` positives, and each of those up to ``k``
    negatives whose scores are ``lowest`` to ``highest`` percent of its own,
    highest first. Ties go to the smaller id.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), value.alias("vector"), is_anchor.alias("asks")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = usable.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"), F.max("asks").alias("asks"))
    rows = written(rows.select("id", "row.*", "asks"), "rows")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (lengths["n"] if lengths else 0))
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    count = lengths["count"] if lengths else 0
    # More and larger blocks as the table grows, so that neither tasks nor their results outgrow it.
    blocks = max(1, math.ceil(anchors.count() / ANCHORS)), max(1, math.ceil(count / ROWS), math.ceil(math.sqrt(count) / 16))
    nothing = F.lit(None).cast("struct<upper:array<long>,least:long>")
    near = _search(anchors.withColumn("limits", nothing), rows, blocks, positives, False)
    near = written(near.select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.floor(F.col("score") * highest / 100).alias("upper"), F.ceil(F.col("score") * lowest / 100).alias("lower"),
    ), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.struct(F.sort_array(F.collect_set("upper"), asc=False).alias("upper"), F.min("lower").alias("least")).alias("limits")
    )
    limits = written(limits, "limits")
    slots = _search(anchors.join(limits, "id"), rows, blocks, k, True)
    # At most one row for each slot and rank, so the list of an anchor is short.
    best = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id", "slot"))).alias("best"))
    own = F.array_position("limits.upper", F.col("upper")) - 1
    merged = F.slice(F.filter("best", lambda x: x["slot"] >= F.col("own")), 1, k)
    return (
        near.join(best, "anchor_id").join(limits.withColumnRenamed("id", "anchor_id"), "anchor_id").withColumn("own", own)
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.filter(merged, lambda x: -x["minus"] >= F.col("lower"))).alias("rank", "x"))
        .select(
            "anchor_id", "positive_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("x.id").alias("negative_id"),
            "positive_score", (-F.col("x.minus")).alias("negative_score"),
        )
    )
