"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by a few random projections, each cut into cells of
one width; vectors in the same cells share a bucket. For a neighbour at a given
distance each nearby bucket has a known probability, since its projections
differ from the query's by a normal variable. A query visits the buckets of
each table in the order of that probability until their sum, over all tables,
promises the wanted recall. The candidates of all tables are merged and ranked
by their exact distance.

Cell width and expected distance come from a sample of about ``SAMPLE``
vectors. Buckets grow no larger than the number of projections allows for the
number of vectors; large ones, and buckets that many queries visit, are cut
into blocks, so that a task compares a block of queries with one of vectors.
Of equal vectors only the ``k + 1`` with the smallest ids can be among the
nearest, so a vector that fills much of a table is not compared again and again.

Queries that meet fewer than ``k`` candidates search again with wider cells.

Cases: vectors that are null, zero, of another length than most, or hold a null
or non-finite value take no part, neither do rows with a null id. Rows with the
same id are one, that with the smallest vector, which asks if any of them does.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.groups import group_bounds, whole_groups
from reviewlens.llm.storage import one_of_each_id, read_table, written
from reviewlens.llm.words import mix

TABLES = 3
SAMPLE = 2000
BUCKET = 8192  # vectors in a bucket, about
BLOCK = 2048


class BucketTables:
    """Random projections of several tables, with a cell width that suits the data."""

    def __init__(self, sample: np.ndarray, count: int, recall: float, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.projections = max(2, round(math.log(max(4, count / BUCKET), 4)))
        self.directions = rng.normal(size=(TABLES, self.projections, sample.shape[1]))
        self.shift = rng.random((TABLES, self.projections))
        self.width = 1.25 * float(np.median(np.std(self.directions @ sample.T, axis=2))) or 1.0
        gaps = np.sqrt(np.maximum(0, _squares(sample[:500], sample)))
        gaps[np.arange(len(gaps)), np.arange(len(gaps))] = np.inf
        nearest = gaps.min(axis=1)
        self.distance = max(float(np.quantile(nearest[np.isfinite(nearest)], 0.9)) if len(sample) > 1 else 0.0, self.width / 50)
        self.enough = 1 - (1 - recall) ** (1 / TABLES)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """(tables, vectors, projections), in cells."""
        return np.einsum("tpd,nd->tnp", self.directions, vectors) / self.width + self.shift[:, None]

    @staticmethod
    def buckets(cells: np.ndarray, table: int) -> np.ndarray:
        code = np.full(cells.shape[:-1], table, dtype=np.uint64)
        for j in range(cells.shape[-1]):
            code = mix(code + cells[..., j].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return code.view(np.int64)

    def visits(self, place: np.ndarray) -> np.ndarray:
        """Cells that a query visits in one table, likeliest first."""
        own = np.floor(place).astype(int)
        reach = np.arange(-8, 9)
        edges = (own[:, None] + np.arange(-8, 10) - place[:, None]) * self.width / self.distance / math.sqrt(2)
        chance = np.diff(np.vectorize(math.erf)(edges), axis=1) / 2
        order = np.argsort(-chance, axis=1)
        chance = np.take_along_axis(chance, order, 1)
        last = len(own) - 1

        def at(ranks: tuple[int, ...]) -> float:
            return float(np.prod([chance[j, r] for j, r in enumerate(ranks)]))

        agenda, total, out = [(-at((0,) * len(own)), 0, (0,) * len(own))], 0.0, []
        while agenda and total < self.enough:
            p, j, ranks = heapq.heappop(agenda)
            total -= p
            out.append(own + reach[[order[i, r] for i, r in enumerate(ranks)]])
            for i in range(j, last + 1):  # raise one rank, never one before the last raised: each cell comes once
                if ranks[i] + 1 < len(reach):
                    after = (*ranks[:i], ranks[i] + 1, *ranks[i + 1 :])
                    heapq.heappush(agenda, (-at(after), i, after))
        return np.array(out)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _hashed(tables: BucketTables, probe: bool):
    """Rows (bucket, id, vector): the buckets that hold each vector, or that each query visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = tables.places(_matrix(batch.column("vector")))
            for t, place in enumerate(places):
                if probe:
                    cells = [tables.visits(x) for x in place]
                    row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
                    code = tables.buckets(np.concatenate(cells), t)
                else:
                    row, code = np.arange(len(place)), tables.buckets(np.floor(place), t)
                for i in range(0, len(row), 10_000):
                    some = pa.array(row[i : i + 10_000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(code[i : i + 10_000]), batch.column("id").take(some), batch.column("vector").take(some)],
                        ["bucket", "id", "vector"],
                    )

    return run


def _nearest_in_blocks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            ids, query, vectors = table["id"].to_numpy(), table["query"].to_numpy(zero_copy_only=False), _matrix(table["vector"])
            bounds, found = group_bounds(table["task"].to_numpy()), []
            for a, b in zip(bounds[:-1], bounds[1:]):
                asks = a + np.flatnonzero(query[a:b])
                own, near = ids[a:b][~query[a:b]], vectors[a:b][~query[a:b]]
                for q in asks if len(own) else []:
                    gap = np.sqrt(np.square(near - vectors[q]).sum(axis=1))
                    gap[own == ids[q]] = np.inf
                    best = np.flatnonzero(gap <= np.partition(gap, min(k, len(gap)) - 1)[min(k, len(gap)) - 1])
                    best = best[np.lexsort((own[best], gap[best]))][:k]
                    best = best[np.isfinite(gap[best])]
                    found.append((np.full(len(best), ids[q]), own[best], gap[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _search(queries: DataFrame, index: DataFrame, tables: BucketTables, k: int) -> DataFrame:
    schema = "bucket long, id long, vector array<double>"
    held = written(index.mapInArrow(_hashed(tables, probe=False), schema), "buckets")
    asked = written(queries.mapInArrow(_hashed(tables, probe=True), schema), "visits")
    blocks = lambda rows, name: rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    sizes = written(blocks(held, "parts").join(blocks(asked, "shares"), "bucket"), "sizes")

    def dealt(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        """Each row once for every block of the other side that its own block meets."""
        mine, each = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        placed = rows.join(sizes, "bucket").select("bucket", "id", "vector", mine.alias("mine"), each.alias("each"))
        pair = ("each", "mine") if query else ("mine", "each")
        return placed.select(F.xxhash64("bucket", *pair).alias("task"), "id", "vector", F.lit(query).alias("query"))

    both = dealt(held, "parts", "shares", False).unionByName(dealt(asked, "shares", "parts", True))
    near = both.repartition("task").sortWithinPartitions("task").mapInArrow(
        _nearest_in_blocks(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest others found for each row of (vec_id, embedding) that asks."""
    asks = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    usable = asks.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return usable.select(
            F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")
        ).limit(0)
    asking = usable.where("asks").select("id").distinct()
    usable = one_of_each_id(usable.where(F.size("vector") == lengths["n"]), "id", "vector")
    copies = Window.partitionBy("vector").orderBy("id")
    index = written(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector"), "vectors")
    queries = written(usable.join(asking, "id", "left_semi"), "queries")
    share = min(1.0, SAMPLE / lengths["count"])
    chosen = index.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("id").select("vector").limit(2 * SAMPLE).collect()
    if len(chosen) < 2:
        chosen = index.select("vector").limit(2).collect()
    tables = BucketTables(np.array([r["vector"] for r in chosen]), lengths["count"], recall)
    wanted, found = min(k, index.count() - 1), []
    while True:
        near = written(_search(queries, index, tables, k), "nearest")
        full = near.groupBy("query_id").count().where(F.col("count") >= wanted).select(F.col("query_id").alias("id"))
        found.append(near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi"))
        queries = written(queries.join(full, "id", "left_anti"), "queries") if wanted > 0 else queries.limit(0)
        if not queries.limit(1).count():
            break
        tables.width, tables.distance = 4 * tables.width, 4 * tables.distance
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
