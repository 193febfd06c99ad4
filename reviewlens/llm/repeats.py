"""Passages that repeat across documents, found with a sparse suffix array.

Sorting every suffix of a corpus would cost many times its size. Here only
those suffixes are kept that begin where the text itself decides: at the word
n-gram with the smallest code in each window. Two copies of a passage of
``PASSAGE`` words choose the same places, so at least one kept suffix begins
early enough in both to share its next ``SHARED`` words.

Each run of ``PASSAGE`` words is tied to the one suffix it chose, which carries a code
of all words of each of its runs. Suffixes are sorted by a code of their shared words,
and each partition compares the runs of its own. Those of suffixes
at its borders, and of very common ones, may have equals elsewhere too: the first
copy of each such run in a partition is then compared with those of the others.
Spans are the runs that several documents have, joined; they end at the very word where the copies part.

Cases: texts that are null or shorter than a passage have none; repetition
within one document does not count, and rows with the same id are one document;
rows with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.groups import group_bounds, whole_groups
from reviewlens.llm.storage import read_table, written
from reviewlens.llm.words import BASE, mix, sequence_codes, sequence_starts, small_batches, split_words

PASSAGE = 50
WINDOW = 16
SHARED = PASSAGE - WINDOW + 1
CODE = 5  # bytes of a run's code; equal runs also have equal shared words
GRAM = 8
COMMON = 100_000  # suffixes with the same shared words that one task still compares
SUFFIX = "key long, runs binary, doc_id long, at int"
SPAN = "doc_id long, start int, end int, earlier boolean, several boolean, run long"


def suffixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Text, word position and code of each kept suffix, and the runs that chose it.

    Runs are bytes: how many words before the suffix the first run begins, then
    the code of each run. Every further run begins one word later.
    """
    words = split_words(texts)
    windows = sequence_starts(words.first, PASSAGE)
    if not len(windows):
        return (np.zeros(0, int),) * 3 + (pa.array([], pa.binary()),)
    grams = np.lib.stride_tricks.sliding_window_view(sequence_codes(words.code, GRAM), WINDOW)
    kept, first = np.unique(windows + grams.argmin(axis=1)[windows], return_index=True)
    key = np.zeros(len(kept), dtype=np.uint64)
    for j in range(SHARED):
        key = key * np.uint64(BASE) + words.code[kept + j]
    text = np.searchsorted(words.first, kept, side="right") - 1
    offsets = np.arange(len(kept) + 1) + CODE * np.append(first, len(windows))
    runs = np.zeros(offsets[-1], np.uint8)
    coded = np.ones(len(runs), bool)
    coded[offsets[:-1]] = False
    runs[~coded] = kept - windows[first]
    runs[coded] = sequence_codes(words.code, PASSAGE)[windows].view(np.uint8).reshape(-1, 8)[:, :CODE].ravel()
    packed = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(runs)])
    return text, kept - words.first[text], mix(key).view(np.int64), packed


def _keep_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in small_batches(batch.column("text"), 1 << 20):
            text, at, key, runs = suffixes(part)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[done + text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), runs, pa.array(ids, pa.int64()), pa.array(at, pa.int32())],
                ["key", "runs", "doc_id", "at"],
            )
            done += len(part)


def _runs(key: np.ndarray, runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run that chose one of the suffixes: which suffix, how many words before it the run begins, and its code."""
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int32)[runs.offset : runs.offset + len(runs) + 1]
    data, begin = np.frombuffer(data, np.uint8), offsets[:-1]
    count = (np.diff(offsets) - 1) // CODE
    suffix = np.repeat(np.arange(len(key)), count)
    nth = np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count)
    place, code = begin[suffix] + 1 + CODE * nth, np.zeros(len(suffix), np.uint64)
    for j in range(CODE):
        code |= data[place + j].astype(np.uint64) << np.uint64(8 * j)
    return suffix, data[begin].astype(int)[suffix] - nth, mix(key.view(np.uint64)[suffix] + mix(code)).view(np.int64)


def _spans(key: np.ndarray, doc: np.ndarray, at: np.ndarray, runs: pa.Array, whole: bool) -> pa.RecordBatch:
    """Spans of the runs that several documents have.

    Unless these are the ``whole`` suffixes of their keys, runs of which no
    smaller id is here stand alone, with their code and whether ``several``
    documents here have them.
    """
    suffix, lead, run = _runs(key, runs)
    start, doc = at[suffix] - lead, doc[suffix]
    order = np.argsort(run)
    bounds, d = group_bounds(run[order]), doc[order]
    size, first = np.diff(bounds), bounds[:-1]
    least, most = np.empty_like(doc), np.empty_like(doc)
    least[order] = np.repeat(np.minimum.reduceat(d, first), size)
    most[order] = np.repeat(np.maximum.reduceat(d, first), size)
    earlier, several = doc > least, most > least
    alone = ~earlier & (not whole)
    kept = np.flatnonzero(several | alone)
    a, b = kept[:-1], kept[1:]
    new = (suffix[a] != suffix[b]) | (b != a + 1) | (earlier[a] != earlier[b]) | alone[b]
    head, tail = kept[np.append(True, new)[: len(kept)]], kept[np.append(new, True)[: len(kept)]]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc[head]), pa.array(start[head], pa.int32()), pa.array(start[tail] + PASSAGE, pa.int32()),
            pa.array(earlier[head]), pa.array(several[head]), pa.array(run[head], mask=~alone[head]),
        ],
        ["doc_id", "start", "end", "earlier", "several", "run"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans from the sorted suffixes of a partition."""

    def compare(table: pa.Table, first: bool, last: bool) -> Iterator[pa.RecordBatch]:
        key, doc, at = (table[c].to_numpy() for c in ("key", "doc_id", "at"))
        runs = table["runs"].combine_chunks()
        bounds = group_bounds(key)
        size, begin = np.diff(bounds), bounds[:-1]
        beyond = size > COMMON
        beyond[0] |= first
        beyond[-1] |= last
        repeated = np.minimum.reduceat(doc, begin) != np.maximum.reduceat(doc, begin)
        here, partly = (np.flatnonzero(np.repeat(x, size)) for x in (repeated & ~beyond, beyond))
        parts = [(here, True)] if len(here) else []
        for i, whole in parts + [(partly[k : k + COMMON], False) for k in range(0, len(partly), COMMON)]:
            yield _spans(key[i], doc[i], at[i], runs.take(pa.array(i)), whole)

    held, first = None, True
    for table in whole_groups(batches, "key"):
        if held is not None:
            yield from compare(held, first, False)
            first = False
        held = table
    if held is not None:
        yield from compare(held, first, True)


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, start, end, earlier): word spans of passages that other documents have too.

    Spans do not overlap. ``earlier`` tells that documents with smaller ids have
    all of the span's passages. Words that also belong to a passage that no
    smaller id has are in a span of their own, so that dropping the ``earlier``
    spans leaves the first copy of each passage whole.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    kept = documents.where(F.col("doc_id").isNotNull()).mapInArrow(_keep_suffixes, SUFFIX).orderBy("key", "doc_id", "at")
    found = written(kept.mapInArrow(_compare, SPAN), "spans")
    runs = found.where("run is not null")
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.max("several").alias("copied"))
    # Written, since Spark can split a common run in a join with a table, but not with an aggregate.
    firsts = written(firsts.where("copied or least < most").select("run", "least"), "runs")
    across = runs.join(firsts, "run").select("doc_id", "start", "end", (F.col("doc_id") > F.col("least")).alias("earlier"))
    spans = found.where("run is null").select("doc_id", "start", "end", "earlier").unionByName(across)
    # Along each document, how many first and later copies cover a word; first ones win.
    by_place = Window.partitionBy("doc_id").orderBy("place")
    step = lambda place, n: F.struct(
        F.col(place).alias("place"), F.when(F.col("earlier"), 0).otherwise(n).alias("first"), F.when(F.col("earlier"), n).otherwise(0).alias("later")
    )
    state = F.when(F.sum("first").over(by_place) > 0, False).when(F.sum("later").over(by_place) > 0, True)
    return (
        spans.select("doc_id", F.inline(F.array(step("start", 1), step("end", -1))))
        .select("doc_id", "place", state.alias("earlier"))
        .withColumn("before", F.lag("earlier").over(by_place))
        .where(~F.col("earlier").eqNullSafe(F.col("before")))
        .select("doc_id", F.col("place").alias("start"), F.lead("place").over(by_place).alias("end"), "earlier")
        .where("earlier is not null")
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that stands in several documents, once for each of them."""
    return repeated_passages(read_table(spark, folder, "documents"))
