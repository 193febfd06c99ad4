"""Similarity join of documents on the Jaccard similarity of their word 5-grams.

Candidates come from a chosen-path join: each document keeps ``TOKENS``
minimum hashes of its 5-grams; a bucket of documents is split, again and again,
on a few tokens sampled for that bucket, so that only documents that share the
token stay together. Small buckets are compared pair by pair on 512-bit
sketches. Similar documents part ways in some runs, so the splitting repeats as
often as the target recall asks.

The similarity of candidates is then computed exactly. Copies, documents with
the same set of 5-grams, take part once, with their number. Candidates are
first joined to clusters, and a cluster is compared in pairs of blocks of
``BLOCK`` documents, which tasks share; pairs never become rows. Blocks of
a large cluster hold no texts, but only the 5-grams in which a document and the
first one of its cluster, the hub, differ, which are few in near copies.

Cases: a text of one to four words is one 5-gram of its own; a text that is
null or has no words is like no other; rows with a null id are left out, and rows
with the same id are one document, that with the smallest text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import components
from reviewlens.llm.groups import group_bounds, roots_of, whole_groups
from reviewlens.llm.storage import one_of_each_id, read_table, written
from reviewlens.llm.words import mix, sequence_codes, sequence_starts, small_batches, split_words

WORDS = 5
TOKENS = 32
BITS = 512
SPREAD = 1.5  # tokens that two documents of just the wanted similarity share in a split, on average
SMALL = 256  # documents in a bucket that is compared pair by pair
DENSE = 0.6  # a split that leaves this share of a bucket together shows that its documents are alike
DEPTH = 8
BLOCK = 400
ORDERS = np.random.default_rng(13).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "struct<high:long,low:long,n:int,tokens:array<long>,bits:binary>"


def shingle_sets(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of each text's word n-grams in ascending order, and where each text's begin."""
    words = split_words(texts)
    starts = sequence_starts(words.first, n)
    owner = np.searchsorted(words.first, starts, side="right") - 1
    codes = sequence_codes(words.code, n)[starts]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < n))
    whole = [int(sequence_codes(words.code[words.first[t] : words.first[t + 1]], int(words.counts()[t]))[0]) for t in short]
    owner, codes = np.concatenate([owner, short]), np.concatenate([codes, np.array(whole, np.uint64)])
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _least_by_bin(codes: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """The smallest code in each of ``bins`` ranges of codes; an empty range takes that of the next one.

    Two sets agree in a range with the probability of their Jaccard similarity.
    """
    n = len(first) - 1
    place = np.repeat(np.arange(n), np.diff(first)) * bins + (codes >> np.uint64(64 - int(math.log2(bins)))).astype(int)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    turn = len(codes) + 1  # added to what lies behind the last range, where the first ones follow again
    at = np.full((n, bins), 3 * turn - 1)
    at.reshape(-1)[place[new]] = new
    at = np.concatenate([at, at + turn], axis=1)
    at = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :bins] % turn
    return np.append(codes, np.uint64(0))[at]


def _least_of_orders(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest code of each set in ``TOKENS`` orders of the codes: (sets, tokens)."""
    out = np.zeros((len(first) - 1, TOKENS), dtype=np.uint64)
    some = np.flatnonzero(np.diff(first))
    for i, factor in enumerate(ORDERS if len(some) else []):
        out[some, i] = np.minimum.reduceat(codes * factor, first[some])
    return out


def _sketch(texts: pa.Array) -> pa.Array:
    codes, first = shingle_sets(texts)
    bits = _least_by_bin(codes, first, BITS)
    place = np.arange(BITS, dtype=np.uint64)
    packed = np.packbits((mix(bits + place) & np.uint64(1)).astype(bool), axis=1)
    tokens = _least_of_orders(codes, first).view(np.int64)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(codes + np.uint64(k)))]) for k in (1, 2)]
    high, low = (pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums)
    return pa.StructArray.from_arrays(
        [
            high, low, pa.array(np.diff(first), pa.int32()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * TOKENS, pa.int32()), pa.array(tokens.reshape(-1))),
            pa.array([x.tobytes() for x in packed], pa.binary()),
        ],
        ["high", "low", "n", "tokens", "bits"],
    )


def runs_for(recall: float, depth: int = DEPTH) -> int:
    """How many runs find a pair of just the wanted similarity with probability ``recall``, at any depth."""
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-SPREAD * together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _buckets(kinds: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """Small buckets (path, rep), and pairs (a, b) that tie together buckets whose documents are alike."""
    rng = np.random.default_rng(11)
    share = SPREAD / similarity / TOKENS
    chosen = [(run, i) for run in range(runs_for(recall)) for i in np.flatnonzero(rng.random(TOKENS) < share).tolist()]
    step = lambda path, i, used: F.struct(
        F.xxhash64(path, i, F.get("tokens", i)).alias("path"), used.bitwiseOR(F.call_function("shiftleft", F.lit(1), i)).alias("used")
    )
    paths = F.array(*[step(F.lit(run), F.lit(i), F.lit(0)) for run, i in chosen])
    level = kinds.select("rep", F.explode(paths).alias("at"), F.lit(None).cast("long").alias("before"))
    small, alike = [], []
    for depth in range(1, DEPTH + 1):
        level = written(level.select("rep", "at.*", "before"), "paths")
        sizes = written(level.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("hub")).where("n > 1"), "sizes")
        level = level.join(sizes, "path")
        small.append(level.where(F.col("n") <= SMALL).select("path", "rep"))
        stays = F.lit(depth == DEPTH) | F.coalesce(F.col("n") >= DENSE * F.col("before"), F.lit(False))
        alike.append(level.where((F.col("n") > SMALL) & stays).select(F.col("rep").alias("a"), F.col("hub").alias("b")))
        if depth == DEPTH or not sizes.where(F.col("n") > SMALL).limit(1).count():
            break
        wide = level.where((F.col("n") > SMALL) & ~stays).select("rep", "path", "used", "n")
        unused = lambda i: F.call_function("shiftright", F.col("used"), i).bitwiseAND(F.lit(1)) == 0
        picked = F.filter(
            F.sequence(F.lit(0), F.lit(TOKENS - 1)),
            lambda i: (F.pmod(F.xxhash64("path", i), F.lit(1 << 20)) < share * (1 << 20)) & unused(i),
        )
        deeper = F.transform(picked, lambda i: step(F.col("path"), i, F.col("used")))
        level = wide.join(kinds.select("rep", "tokens"), "rep").select(
            "rep", F.explode(deeper).alias("at"), F.col("n").alias("before")
        )
    out = []
    for parts in (small, alike):
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        out.append(whole)
    return out[0], out[1]


def _pairs_in_buckets(similarity: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "path"):
            path, rep = table["path"].to_numpy(), table["rep"].to_numpy()
            n = table["n"].to_numpy().astype(np.float64)
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(path), -1)
            left = [np.zeros(0, int)]
            right = [np.zeros(0, int)]
            for gap in range(1, len(path)):
                i = np.flatnonzero(path[gap:] == path[:-gap])
                if not len(i):
                    break
                j, least, most = i + gap, np.minimum(n[i], n[i + gap]), np.maximum(n[i], n[i + gap])
                i, j, least = (x[least >= similarity * most] for x in (i, j, least))
                alike = 1 - 2 * np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1) / BITS
                # Four standard deviations below the wanted similarity; exact comparison follows.
                near = alike >= similarity - 2.4 / np.sqrt(np.minimum(least, BITS))
                left.append(i[near])
                right.append(j[near])
            a, b = np.concatenate(left), np.concatenate(right)
            root = roots_of(a, b, len(path))
            tied = np.flatnonzero(root != np.arange(len(path)))
            yield pa.RecordBatch.from_arrays([pa.array(rep[tied]), pa.array(rep[root[tied]])], ["a", "b"])

    return find


def _apart_from_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each document's set, and the codes that only it or only the hub of its cluster has."""
    for batch in batches:
        start = 0
        for texts in small_batches(batch.column("text")):
            rows, start = batch.slice(start, len(texts)), start + len(texts)
            root = rows.column("root").to_numpy()
            new = np.diff(root, prepend=root[0] - 1) != 0
            hub_codes, hub_first = shingle_sets(rows.column("hub").filter(pa.array(new)))
            codes, first = shingle_sets(texts)
            size = np.diff(first)
            hub = np.cumsum(new) - 1
            hub_size = np.diff(hub_first)[hub]
            place = np.arange(hub_size.sum()) + np.repeat(hub_first[hub] - np.cumsum(hub_size) + hub_size, hub_size)
            owner = np.concatenate([np.repeat(np.arange(len(rows)), size), np.repeat(np.arange(len(rows)), hub_size)])
            both = np.concatenate([codes, hub_codes[place]])
            order = np.lexsort((both, owner))
            owner, both = owner[order], both[order]
            same = (both[1:] == both[:-1]) & (owner[1:] == owner[:-1])
            alone = ~(np.append(same, False) | np.insert(same, 0, False))[: len(both)]
            bounds = np.searchsorted(owner[alone], np.arange(len(rows) + 1))
            apart = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(both[alone].view(np.int64)))
            kept = [rows.column(c) for c in ("rep", "root", "blocks", "side", "copies")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(size), apart], ["rep", "root", "blocks", "side", "copies", "size", "apart"])


def _common(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many codes each two sets of a group share."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    _, code, times = np.unique(codes, return_inverse=True, return_counts=True)
    shared = times[code] > 1
    column = np.cumsum(times > 1)[code[shared]] - 1
    owner = owner[shared]
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, columns, 4096):
        high = min(low + 4096, columns)
        a, b = np.searchsorted(column, [low, high])
        there = np.zeros((n, high - low), dtype=np.float32)
        there[owner[a:b], column[a:b] - low] = 1
        common += there @ there.T
    return common


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric matrix is linked to, directly or not."""
    root = np.arange(len(linked))
    while True:
        after = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def _compare_blocks(similarity: float):
    """Links of each document to those of the other block, or within one block, and a root that it is linked to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            table = table.combine_chunks()
            rep, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
            side, inner = table["side"].to_numpy(), table["inner"].to_numpy(zero_copy_only=False)
            if "text" in table.column_names:
                parts = [shingle_sets(x) for x in small_batches(table["text"].combine_chunks())]
                codes = np.concatenate([c for c, _ in parts])
                size = own = np.concatenate([np.diff(f) for _, f in parts])
            else:
                apart = pa.concat_arrays(table["apart"].chunks)
                codes, own, size = apart.flatten().to_numpy(), apart.value_lengths().to_numpy().astype(np.int64), table["size"].to_numpy()
            first = np.concatenate([[0], np.cumsum(own)])
            n_links, root = np.zeros(len(rep), np.int64), rep.copy()
            bounds = group_bounds(table["task"].to_numpy())
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a < 2:
                    continue
                # Two sets differ in as many codes as their differences from the hub do.
                sizes = size[a:b, None] + size[a:b]
                differ = own[a:b, None] + own[a:b] - 2 * _common(codes[first[a] : first[b]], first[a : b + 1] - first[a])
                linked = sizes - differ >= similarity * (sizes + differ) - 2e-6
                # Rows of one document that repeat are no links, nor are pairs that another task compares.
                linked &= rep[a:b, None] != rep[a:b]
                if not inner[a]:
                    linked &= side[a:b, None] != side[a:b]
                n_links[a:b] = linked @ copies[a:b]
                root[a:b] = rep[a:b][_least_linked(linked)]
            yield pa.RecordBatch.from_arrays([pa.array(rep), pa.array(n_links), pa.array(root)], ["rep", "n_links", "root"])

    return compare


def similar_documents(
    documents: DataFrame, similarity: float = 0.8, recall: float = 0.999, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, class_id, n_links) for each document.

    ``n_links`` counts the other documents, copies included, of at least the
    wanted similarity; ``class_id`` is the smallest id among all that are
    linked, directly or through others.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    documents = one_of_each_id(documents.where(F.col("doc_id").isNotNull()), "doc_id", "text")

    @F.arrow_udf(SKETCH)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_sketch(part) for part in small_batches(texts)]
            yield pa.concat_arrays(parts) if parts else _sketch(texts)

    sketches = written(documents.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    full = sketches.where("n > 0")
    kinds = written(
        full.groupBy("high", "low", "n").agg(
            F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
            F.first("tokens").alias("tokens"), F.first("bits").alias("bits"),
        ),
        "kinds",
    )
    small, alike = _buckets(kinds, similarity, recall)
    buckets = small.join(kinds.select("rep", "n", "bits"), "rep").repartition("path").sortWithinPartitions("path")
    near = buckets.mapInArrow(_pairs_in_buckets(similarity), "a long, b long").unionByName(alike)
    clusters = written(components(near), "clusters")
    blocks = F.ceil(F.col("count") / BLOCK)
    sizes = written(clusters.groupBy("root").count().select("root", blocks.alias("blocks")), "sizes")
    members = (
        clusters.join(sizes, "root")
        .join(kinds.select(F.col("rep").alias("node"), "copies"), "node")
        .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")))
    )
    near = written(documents.join(members.withColumnRenamed("node", "rep"), F.col("doc_id") == F.col("rep")).drop("doc_id"), "near")
    large = near.where("blocks > 1")
    hubs = large.where("rep = root").select("root", F.col("text").alias("hub"))
    apart = (
        large.join(hubs, "root").select("rep", "root", "blocks", "side", "copies", "text", "hub")
        .mapInArrow(_apart_from_hub, "rep long, root long, blocks long, side long, copies long, size long, apart array<long>")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("root", F.least("side", "other"), F.greatest("side", "other")).alias("task"),
            "rep", "copies", "side", (F.col("side") == F.col("other")).alias("inner"), "size", "apart",
        )
    )
    whole = near.where("blocks = 1").select(F.col("root").alias("task"), "rep", "copies", "side", F.lit(True).alias("inner"), "text")
    compared, more = (
        rows.repartition("task").sortWithinPartitions("task").mapInArrow(_compare_blocks(similarity), "rep long, n_links long, root long")
        for rows in (whole, apart)
    )
    compared = compared.unionByName(more)
    compared = written(compared, "compared")
    classes = components(compared.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    links = compared.groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    found = written(
        kinds.join(links, "rep", "left").join(classes, "rep", "left").select(
            "high", "low", "n", F.coalesce("root", "rep").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "found",
    )
    return sketches.select("doc_id", "high", "low", "n").join(found, ["high", "low", "n"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def without_near_copies(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The first row of each class of similar documents; ids play no part, so they may repeat or be null."""
    rows = written(documents.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    found = similar_documents(rows.select("row", "doc.text"), similarity, doc_id="row")
    dropped = found.where(F.col("class_id") != F.col("doc_id")).select(F.col("doc_id").alias("row"))
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that every document belongs to, and how many are similar to it."""
    return similar_documents(read_table(spark, folder, "documents"))
