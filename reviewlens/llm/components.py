"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import written


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every end of ``edges`` (a, b): root is the smallest node of its component.

    In each round a node ties its smaller neighbours to the smallest of them,
    and itself to that one's own smallest neighbour, until every node points
    straight to its root. Each round is written to the shared folder and holds
    no more rows than there are edges and nodes. A node with very many
    neighbours meets them in joins of written tables, which Spark can split.
    """
    links = written(_descending(edges), "links")
    while True:
        least = written(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = least.select(F.col("a").alias("least"), F.col("least").alias("above"))
        jumped = least.join(above, "least", "left").select("a", F.coalesce("above", "least").alias("b"))
        after = written(_descending(tied.unionByName(jumped)), "links")
        changed = after.join(links, ["a", "b"], "left_anti").limit(1).count()
        links = after
        if not changed:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )


def _descending(edges: DataFrame) -> DataFrame:
    """Different pairs with the larger node first."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
