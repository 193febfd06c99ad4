"""Top-k helpers.

``top_k`` keeps ``limit`` right after ``orderBy`` so Spark plans a
TakeOrderedAndProject (a bounded heap per partition, no full sort).
``top_k_per_group`` filters directly on a row_number so Spark plans a
WindowGroupLimit, which trims every group to k rows before the shuffle; a
hot group therefore never ships more than k rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
