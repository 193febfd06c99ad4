"""Benchmark decontamination: find and remove test passages in training documents.

The word windows of the benchmark items go to every executor as a hash set,
and each document is scanned once, in place: no document moves. A window is
``n`` consecutive words of an item (see ``words``); an item with fewer words
is one window. Code hits are verified against the words themselves.

The hash set is bounded: a benchmark of more than ``max_windows`` windows is
cut into several sets, each scanned by its own tasks, whose hits are merged.

Cases: a null or empty text has no words and no hits; items without words are
ignored; repeated items, or items that share a window, are all reported;
repeated documents are judged one by one; an empty benchmark hits nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewlens.llm.storage import read_table, written
from reviewlens.llm.words import sequence_codes, sequence_starts, small_batches, split_words

FOUND = "struct<n_words:long,n_hit:long,spans:array<struct<start:int,end:int>>,items:array<string>>"
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string())),
])
FILTER_BITS = 22


class WindowSet:
    """Windows of benchmark items by length: sorted codes, the words behind them and their items."""

    def __init__(self, rows: list[tuple[str | None, str | None]], n: int):
        words = split_words(pa.array([text for _, text in rows], pa.string()))
        self.by_length: dict[int, tuple[np.ndarray, list[dict[bytes, set[str | None]]]]] = {}
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        owner, counts = words.owner(), words.counts()
        for length in sorted({min(n, int(c)) for c in counts if c}):
            starts = sequence_starts(words.first, length)
            starts = starts[np.minimum(counts[owner[starts]], n) == length]
            found: dict[int, dict[bytes, set[str | None]]] = {}
            codes = sequence_codes(words.code, length)[starts]
            for i, code in zip(starts.tolist(), codes.tolist()):
                found.setdefault(code, {}).setdefault(words.sequence(i, length), set()).add(rows[owner[i]][0])
            order = np.array(sorted(found), dtype=np.uint64)
            self.by_length[length] = order, [found[int(c)] for c in order]
            self.seen[order & np.uint64(self.seen.size - 1)] = True

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        change = np.zeros(len(words.code) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for length, (order, windows) in self.by_length.items():
            codes = sequence_codes(words.code, length)
            maybe = np.flatnonzero(self.seen[codes & np.uint64(self.seen.size - 1)])
            place = np.minimum(np.searchsorted(order, codes[maybe]), len(order) - 1)
            same = order[place] == codes[maybe]
            maybe, place = maybe[same], place[same]
            text = np.searchsorted(words.first, maybe, side="right") - 1
            whole = maybe + length <= words.first[text + 1]
            for i, p, t in zip(maybe[whole].tolist(), place[whole].tolist(), text[whole].tolist()):
                if (found := windows[p].get(words.sequence(i, length))) is not None:
                    change[i] += 1
                    change[i + length] -= 1
                    items[t] |= found - {None}
        return self._rows(words, np.cumsum(change)[:-1] > 0, items)

    @staticmethod
    def _rows(words, hit: np.ndarray, items: list[set[str]]) -> pa.Array:
        total = np.concatenate([[0], np.cumsum(hit)])
        n_hit = total[words.first[1:]] - total[words.first[:-1]]
        spans: list[list[dict[str, int]]] = [[] for _ in items]
        for t in np.flatnonzero(n_hit).tolist():
            first = int(words.first[t])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first : words.first[t + 1]], [0]])))
            spans[t] = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
        return pa.StructArray.from_arrays(
            [
                pa.array(words.counts(), pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array(spans, FOUND_ARROW.field("spans").type), pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ],
            fields=list(FOUND_ARROW),
        )


def _scanner(windows: WindowSet, spark: SparkSession):
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scan(part) for part in small_batches(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], FOUND_ARROW)

    return scan.asNondeterministic()  # otherwise a filter on the result would scan a second time


def _merged(spans: Column) -> Column:
    """Sorted spans with touching or overlapping ones joined."""
    def add(acc: Column, x: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when(F.size(acc) == 0, F.array(x)).when(
            x["start"] <= last["end"], F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(joined))
        ).otherwise(F.concat(acc, F.array(x)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def with_leaks(
    documents: DataFrame, benchmark: DataFrame, n: int = 10, max_windows: int = 250_000, text: str = "text", into: str = "leak"
) -> DataFrame:
    """``documents`` with a column ``into``: n_words, n_hit, spans of hit words (end exclusive) and items."""
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    # Every second character begins a word at most, which bounds the windows of all items. One takes about 900 bytes
    # in each Python worker, so larger benchmarks are searched in several passes.
    most = items.agg(F.sum(F.greatest(F.lit(1), F.length("text") / 2))).first()[0] or 0
    parts = max(1, math.ceil(most / max_windows))
    if parts == 1:
        scan = _scanner(WindowSet([tuple(r) for r in items.collect()], n), spark)
        return documents.withColumn(into, scan(F.col(text).cast("string")))
    kept = written(documents.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row")), "documents")
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        scan = _scanner(WindowSet([tuple(r) for r in rows], n), spark)
        found.append(kept.select("_row", scan(F.col(f"_doc.{text}").cast("string")).alias("_leak")))
    leaks = reduce(DataFrame.unionAll, found).groupBy("_row").agg(
        F.max("_leak.n_words").alias("n_words"),
        _merged(F.array_sort(F.flatten(F.collect_list("_leak.spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_leak.items")))).alias("items"),
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    leaks = leaks.select("_row", F.struct("n_words", n_hit.alias("n_hit"), "spans", "items").alias("_leak"))
    return kept.join(leaks, "_row").select("_doc.*", F.col("_leak").alias(into))


@F.arrow_udf(StringType())
def _without_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words of the spans and what stands between those words."""
    out = []
    for text, cut in zip(texts.to_pylist(), spans.to_pylist()):
        if cut:
            words, raw, last = split_words(pa.array([text])), text.encode(), 0
            kept = []
            for span in cut:
                kept.append(raw[last : words.start[span["start"]]])
                last = words.end[span["end"] - 1]
            text = b"".join([*kept, raw[last:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def without_leaks(documents: DataFrame, benchmark: DataFrame, n: int = 10, drop_share: float = 0.5) -> DataFrame:
    """``documents`` with benchmark passages cut out, less those of which more than ``drop_share`` is hit."""
    leak = "_leak"
    while leak in documents.columns:
        leak += "_"
    found = with_leaks(documents, benchmark, n, into=leak)
    kept = found.where(F.col(f"{leak}.n_hit") <= drop_share * F.col(f"{leak}.n_words"))
    cleaned = F.when(F.size(f"{leak}.spans") > 0, _without_words("text", f"{leak}.spans")).otherwise(F.col("text"))
    return kept.select(*[cleaned.alias(c) if c == "text" else F.col(c) for c in documents.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words inside benchmark windows and a digest of the items found."""
    found = with_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("leak.n_words").alias("n_words"), F.col("leak.n_hit").alias("n_hit"),
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )
