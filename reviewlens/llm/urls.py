"""URL filtering by nested host and path rules, as a sort-merge range join.

A host is written with its labels reversed (``www.example.com`` becomes
``com.example.www.``), so that a host and all its subdomains are one interval
of the sorted order. Pages and rules are sorted together; a sweep keeps the
rules whose interval it is in on a stack, outermost first, and judges each page
by the longest rule whose path its own begins with. The sorted order is cut at
sampled keys into parts of like size, and a rule is sent to every part that its
interval reaches. Pages of one host can lie in many parts.

Cases: a null URL, or one without ``://``, has an empty host and path, which no
rule fits; pages that no rule fits get the default verdict; of rules for the
same host and path a block wins; rules with a null host or path are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.storage import read_table

SAMPLE = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ROW = "part int, key string, page_id long, host string, path string, verdict string"
JUDGED = "page_id long, host string, path string, rule string, verdict string"

# The rules of the crawl: host, path, verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(default: str):
    """Judge pages among rows sorted by part and key, where a rule comes before what is in its interval."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []  # of (key, verdicts by path, lengths of those paths)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, stack = row["part"], []
                while stack and not row["key"].startswith(stack[-1][0]):
                    stack.pop()
                if row["verdict"] is not None:
                    if not stack or stack[-1][0] != row["key"]:
                        stack.append((row["key"], {}, set()))
                    _, verdicts, lengths = stack[-1]
                    verdicts[row["path"]] = max(row["verdict"], verdicts.get(row["path"], ""))  # "block" is the larger
                    lengths.add(len(row["path"]))
                    continue
                best = (0, "", None)
                for key, verdicts, lengths in stack:
                    fits = max((n for n in lengths if row["path"][:n] in verdicts and n <= len(row["path"])), default=None)
                    if fits is not None and len(key) + fits >= best[0]:
                        host = ".".join(key[:-1].split(".")[::-1])
                        best = (len(key) + fits, host + row["path"][:fits], verdicts[row["path"][:fits]])
                out.append((row["page_id"], row["host"], row["path"], best[1] or None, best[2] or default))
            columns = list(zip(*out)) if out else [[]] * 5
            types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["page_id", "host", "path", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for ``pages`` (page_id, url) by ``rules`` (host, path, verdict)."""
    spark = pages.sparkSession
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER)
    split = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), F.regexp_extract(url, PARTS, 2).alias("path"))
    # The path and the id follow, so that any number of pages of one host, or of one URL, can be cut.
    split = split.withColumn("key", F.concat(_reversed(F.col("host")), "path", F.lit(" "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    total = split.count()
    sampled = split.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < min(1.0, SAMPLE / max(1, total)) * (1 << 30))
    keys = sorted(r["key"] for r in sampled.select("key").limit(2 * SAMPLE).collect())
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({keys[i * len(keys) // n] for i in range(1, n)}) if keys else []
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<string>")
    part = lambda key: F.size(F.filter(bounds, lambda cut: cut <= key))

    own = _reversed(F.lower("host"))
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull()).select(
        own.alias("key"), "path", "verdict",
        F.explode(F.sequence(part(own), part(F.concat(own, F.lit("\U0010ffff"))))).alias("part"),
    )
    rows = split.select(part(F.col("key")).alias("part"), "key", "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    rows = rows.unionByName(known.select("part", "key", F.lit(None).cast("long").alias("page_id"), F.lit("").alias("host"), "path", "verdict"))
    dealt = rows.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("part", "key", F.col("verdict").isNull())
    return dealt.mapInArrow(_sweep(default), JUDGED)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the crawl rules on every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
