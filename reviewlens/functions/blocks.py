"""Comparing every row of one table with every row of another in cells of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(left: DataFrame, right: DataFrame, left_id: str, right_id: str, block_rows: int = 2048, most: int | None = None):
    """The cogroups (left block, right block), for ``applyInPandas``.

    Blocks are hashes of the ids. Their numbers follow the measured sizes, so
    a cell holds about ``block_rows`` rows of each side at any table size. With
    ``most`` blocks a side, cells grow instead, and what is dealt to them grows
    in step with the tables.
    """
    lefts, rights = (max(1, math.ceil(side.count() / block_rows)) for side in (left, right))

    lefts, rights = min(lefts, most or lefts), min(rights, most or rights)

    def blocks(df: DataFrame, own: str, count: int, other: str, others: int, by: str):
        return df.select(
            "*",
            F.pmod(F.xxhash64(by), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        ).groupBy("_left", "_right")

    return blocks(left, "_left", lefts, "_right", rights, left_id).cogroup(
        blocks(right, "_right", rights, "_left", lefts, right_id)
    )
