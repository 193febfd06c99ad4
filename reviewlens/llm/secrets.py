"""Secrets in documents, told from widely copied examples by who holds them.

Patterns find assignments of passwords and keys, access keys, long hexadecimal
strings and, as further candidates, long strings that mix letters and digits.
The hash of every candidate's value is counted over the whole corpus: in how
many repositories it stands, and under how many owners. A value that several
owners share is an example that people copy, and so is one that stands in very
many repositories, even of one owner. One that a single owner has in a few places
looks live, and only such values are reported of the further candidates.

Patterns first run over Arrow memory as a filter, so that only texts with a
match become Python strings. Places are in code points, ends exclusive.

Cases: null and empty texts have no secrets; a null owner or repository counts
for none; every row is judged by itself, also if its id is null or repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewlens.llm.storage import read_table, written
from reviewlens.llm.words import small_batches

# Kinds in their order, each with the least length of its value.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST = {"assign": 8, "access": 16, "hex": 32}
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{24,}")
# What any match of the four patterns contains.
ANY = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]{8}"
    r"|AKIA[A-Z0-9]{12}|[0-9a-f]{32}|[A-Za-z0-9+/_-]{24}"
)
FOUND = "array<struct<kind:string,start:int,end:int,value:long>>"
FOUND_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
HIDDEN = "<secret>"


def _value(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def find_secrets(text: str) -> list[dict]:
    """Candidates by start, then kind; "owned" ones are those that no other kind overlaps."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST["access"]]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text) if m.end() - m.start() >= LEAST["hex"]]
    taken, i, reach = sorted((start, end) for _, start, end, _ in found), 0, 0
    for m in MIXED.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            reach, i = max(reach, taken[i][1]), i + 1
        if reach <= m.start():
            found.append(("owned", m.start(), m.end(), m[0]))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [{"kind": kind, "start": start, "end": end, "value": _value(value)} for kind, start, end, value in found]


def _candidates(text: Column) -> Column:
    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out: list[list[dict]] = []
            for part in small_batches(texts):
                maybe = pc.fill_null(pc.match_substring_regex(part, ANY), False).to_pylist()
                out += [find_secrets(part[i].as_py()) if hit else [] for i, hit in enumerate(maybe)]
            yield pa.array(out, FOUND_ARROW)

    return scan(text.cast("string"))


def document_candidates(
    documents: DataFrame, owner: str = "source", repository: str = "doc_id", copied_by: int = 3, copied_in: int = 20
) -> DataFrame:
    """(doc_id, text_key, secrets) of each document: structs kind, start, end and copied.

    ``copied`` tells that at least ``copied_by`` owners or ``copied_in``
    repositories have the value; "owned" candidates are kept only if a single
    owner has them and they are not copied. ``text_key`` is the MD5 of the text.
    """
    found = documents.select(
        "doc_id", F.md5("text").alias("text_key"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), _candidates(F.col("text")).alias("found")
    )
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "candidates")
    values = found.select("row", "owner", "repository", F.explode("found").alias("x")).select("row", "owner", "repository", "x.*")
    held = values.groupBy("value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    # Written, since Spark can split a value that very many texts hold in a join with a table, but not with an aggregate.
    shared = written(held.where("owners > 1 or repositories > 1"), "shared")
    owners, repositories = (F.coalesce(c, F.lit(1)) for c in ("owners", "repositories"))
    judged = values.join(shared, "value", "left").select(
        "row", "kind", "start", "end", (owners <= 1).alias("single"), ((owners >= copied_by) | (repositories >= copied_in)).alias("copied")
    ).where("kind != 'owned' or (single and not copied)")
    turn = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", turn.alias("turn"), "kind", "end", "copied"))).alias("spans"))
    secrets = F.transform("spans", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["copied"].alias("copied")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,copied:boolean>>")
    return found.join(spans, "row", "left").select("doc_id", "text_key", F.coalesce(secrets, none).alias("secrets"))


@F.arrow_udf(StringType())
def _hide(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cut in zip(texts.to_pylist(), spans.to_pylist()):
        last, kept = 0, []
        for span in cut:
            if span["end"] > last:
                kept += [text[last : max(last, span["start"])], HIDDEN]
                last = span["end"]
        out.append("".join(kept) + text[last:])
    return pa.array(out, pa.string())


def without_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``<secret>`` in place of what looks live; widely copied examples stay."""
    live = F.filter("secrets", lambda x: ~x["copied"])
    # Equal texts have the same secrets, so texts find theirs by digest; written, so that Spark can split a very common text.
    found = document_candidates(documents).select("text_key", live.alias("_live")).where(F.size("_live") > 0).dropDuplicates(["text_key"])
    rows = documents.select(F.struct("*").alias("_doc"), F.md5("text").alias("text_key")).join(written(found, "live"), "text_key", "left")
    text = F.when(F.col("_live").isNotNull(), _hide(F.coalesce("_doc.text", F.lit("")), F.coalesce("_live", F.array().cast(found.schema["_live"].dataType))))
    return rows.select(*[
        text.otherwise(F.col("_doc.text")).alias(c) if c == "text" else F.col("_doc").getField(c).alias(c) for c in documents.columns
    ])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and their places."""
    found = document_candidates(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("secrets", lambda x: x["kind"] != "owned")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda x: x["copied"])).cast("long").alias("n_copied"),
    )
