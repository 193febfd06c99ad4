"""A hash tree over the rows of a table, and checks of received rows against its root.

Every row has a digest, the leaf. The leaves of a part of the table (such as a
source) stand in order, and every ``FAN`` neighbours have one parent, the digest
of their digests, up to a single node for the part. The nodes of all parts are
joined in the same way to the root, which stands for the whole table.

A parent keeps a copy of the state of its hash before each child's slot. To see
which root a changed leaf would give, the matching state goes on with the new
digest and the siblings to its right only, level by level.

A task holds blocks of up to ``levels`` levels. Blocks become the nodes of the
next pass upwards; on the way down each block learns the siblings above it,
which its rows share. So neither a part nor the root's tree is ever in one task.

Cases: a null value differs from an empty one; a null part comes first; rows
with a null or repeated id take part, in the order of their digests; an empty
table has no root and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.groups import group_bounds, whole_groups
from reviewlens.llm.storage import written

FAN = 3
LEVELS = 7  # of a block, which thus has up to 2,187 leaves
NODE = "tree long, place long, size long, id long, digest string"
PATH = "array<struct<before:string,after:string>>"
PATH_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes, or a dash for a null."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


class HashTree:
    """The nodes above a block of leaves, with the state of each parent's hash before each child's slot."""

    def __init__(self, leaves: list[str], height: int):
        self.levels, self.before = [leaves], []
        for _ in range(height):
            nodes, parents, states = self.levels[-1], [], []
            for i, digest in enumerate(nodes):
                if i % FAN == 0:
                    state = sha256()
                states.append(state.copy())
                state.update(digest.encode())
                if i % FAN == FAN - 1 or i == len(nodes) - 1:
                    parents.append(state.hexdigest())
            self.levels.append(parents)
            self.before.append(states)

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """The digests to the left and to the right of the leaf and of each node above it."""
        out = []
        for nodes in self.levels[:-1]:
            first = leaf - leaf % FAN
            out.append(("".join(nodes[first:leaf]), "".join(nodes[leaf + 1 : first + FAN])))
            leaf //= FAN
        return out

    def folded(self, leaf: int, digest: str) -> str:
        """The top node if the leaf were ``digest``."""
        for nodes, before in zip(self.levels, self.before):
            state = before[leaf].copy()
            state.update("".join([digest, *nodes[leaf + 1 : leaf - leaf % FAN + FAN]]).encode())
            digest, leaf = state.hexdigest(), leaf // FAN
        return digest


def _height(size: int, levels: int) -> int:
    """Levels above the leaves that belong to a block of a tree with ``size`` leaves."""
    height = 0
    while height < levels and FAN**height < size:
        height += 1
    return height


def _block(levels: int) -> Column:
    """A number for each block of each tree; trees are numbered so far apart that blocks never share one."""
    return F.col("tree") + F.floor(F.col("place") / FAN**levels)


def _placed(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """``rows`` sorted by part and ``order``, with their tree, place in it, and the tree's size."""
    by_slice = F.shiftright("at", 33)
    ordered = written(rows.orderBy(part, *order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    along = Window.partitionBy(part).orderBy("slice")
    whole = Window.partitionBy(part)
    runs = ordered.groupBy(part, by_slice.alias("slice")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        part, "slice", (F.sum("n").over(along) - F.col("n") - F.col("first")).alias("shift"),
        F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
    )
    placed = ordered.withColumn("slice", by_slice).join(written(runs, "runs"), [part, "slice"])
    return written(placed.withColumn("place", F.col("at") + F.col("shift")).drop("slice", "shift", "at", part), "placed")


def _raise(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top node of each block."""
    for table in whole_groups(batches, "block"):
        bounds = group_bounds(table["block"].to_numpy())
        head = table.take(pa.array(bounds[:-1]))
        digests, sizes = table["digest"].to_pylist(), head["size"].to_pylist()
        tops = [HashTree(digests[a:b], _height(n, levels)).levels[-1][0] for a, b, n in zip(bounds[:-1], bounds[1:], sizes)]
        yield pa.RecordBatch.from_pydict({
            "tree": head["tree"].combine_chunks(), "place": pa.array([p // FAN**levels for p in head["place"].to_pylist()], pa.int64()),
            "size": pa.array([-(-n // FAN**levels) for n in sizes], pa.int64()), "id": head["block"].combine_chunks(), "digest": pa.array(tops, pa.string()),
        })


def _climbed(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the passes above them, up to one node for each tree."""
    passes = [nodes]
    while len(passes) == 1 or passes[-1].where("size > 1").limit(1).count():
        dealt = passes[-1].select(_block(levels).alias("block"), "tree", "place", "size", "digest").repartition("block")
        passes.append(written(dealt.sortWithinPartitions("block", "place").mapInArrow(partial(_raise, levels), NODE), "nodes"))
    return passes


def _with_paths(nodes: DataFrame, paths: DataFrame, levels: int, work, schema: str) -> DataFrame:
    """``work`` on each block, whose first row holds the path above it."""
    return (
        nodes.withColumn("block", _block(levels)).unionByName(paths.withColumn("place", F.lit(-1).cast("long")), allowMissingColumns=True)
        .repartition("block").sortWithinPartitions("block", "place").mapInArrow(partial(work, levels), schema)
    )


def _blocks(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, HashTree, list[dict], str | None]]:
    """Each block's rows, tree, path above and the top node of its part."""
    for table in whole_groups(batches, "block"):
        bounds = group_bounds(table["block"].to_numpy())
        for a, b in zip(bounds[:-1], bounds[1:]):
            head, rows = table.slice(a, 1).to_pylist()[0], table.slice(a + 1, b - a - 1)
            yield rows, HashTree(rows["digest"].to_pylist(), _height(rows["size"][0].as_py(), levels)), head["path"], head["top"]


def _descend(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path above each node of the blocks."""
    for rows, tree, above, top in _blocks(levels, batches):
        paths = [[{"before": x, "after": y} for x, y in tree.siblings(i)] + above for i in range(len(rows))]
        tops = [top] * len(rows) if top else rows["digest"].to_pylist()
        yield pa.RecordBatch.from_arrays([rows["id"].combine_chunks(), pa.array(paths, PATH_ARROW), pa.array(tops, pa.string())], ["block", "path", "top"])


def _check(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf a digest of all its siblings, and the root that the received row gives."""
    for rows, tree, above, top in _blocks(levels, batches):
        shared = "".join(step["before"] + step["after"] for step in above).encode()
        states = [(sha256(step["before"].encode()), step["after"]) for step in above]
        proofs, roots = [], []
        for i, digest in enumerate(rows["received"].to_pylist()):
            proofs.append(sha256("".join([x for pair in tree.siblings(i) for x in pair]).encode() + shared).hexdigest())
            digest = tree.folded(i, digest)
            for before, after in states:
                state = before.copy()
                state.update((digest + after).encode())
                digest = state.hexdigest()
            roots.append(digest)
        yield pa.RecordBatch.from_arrays(
            [rows["id"].combine_chunks(), rows["digest"].combine_chunks(), pa.array([top] * len(rows), pa.string()), pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
            ["id", "leaf", "subroot", "proof_sha256", "folded_root"],
        )


def checked_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Each of ``rows`` (part, id, leaf, received) checked against the root over all leaves.

    ``leaf`` is the digest of the row as it was listed and ``received`` that of
    the row as it came. Returns (id, leaf, subroot, root, proof_sha256,
    folded_root, verified): ``subroot`` is the top node of the row's part,
    ``proof_sha256`` the digest of all siblings from the leaf to the root, and
    ``verified`` tells that the received row gives the same root.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("-"))
    leaves = rows.select(part.alias("part"), F.col("id").cast("long").alias("id"), F.col("leaf").alias("digest"), "received")
    parts = _climbed(_placed(leaves, "part", ["id", "digest", "received"]), levels)
    tops = parts[-1].select(F.lit("").alias("part"), F.col("tree").alias("turn"), "id", "digest")
    whole = _climbed(_placed(tops, "part", ["turn"]).drop("turn"), levels)
    root = whole[-1].first()
    nowhere = F.array().cast(PATH)
    paths = whole[-1].select(F.col("id").alias("block"), nowhere.alias("path"), F.lit(None).cast("string").alias("top"))
    path = f"block long, path {PATH}, top string"
    for nodes in whole[-2::-1]:
        # Within the root's tree each node has its own digest as top; at its leaves those are the parts' top nodes.
        paths = written(_with_paths(nodes, paths.withColumn("top", F.lit(None).cast("string")), levels, _descend, path), "paths")
    # The uppermost pass of the parts holds single nodes, whose paths these are.
    for nodes in parts[-2:0:-1]:
        paths = written(_with_paths(nodes, paths, levels, _descend, path), "paths")
    checked = _with_paths(parts[0], paths, levels, _check, "id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(root["digest"] if root else None).cast("string")
    return checked.select(
        "id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
