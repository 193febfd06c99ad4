"""Running sums over long histories, without putting a whole group into one task.

The rows of a group are cut into chunks along their order. Sums run within
each chunk, and the totals of all earlier chunks, one row each, are added. So a
city or business that holds a large share of all rows is spread over as many
tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import run_folder


def running_sums(rows: DataFrame, group: str, order: list[str], chunk: Column, values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` summed over the rows of its group up to and including its place in ``order``.

    Rows in the same place see each other. ``chunk`` must never fall along
    ``order``; a null ``group`` is a group of its own. ``values`` are whole numbers.
    """
    folder = run_folder(rows.sparkSession, "running_sums")
    rows.withColumn("_chunk", chunk).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(group, "_chunk").agg(*[F.sum(v).alias(v) for v in values])
        .select(F.col(group).alias("_group"), F.col("_chunk").alias("_of"), *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    )
    within = Window.partitionBy(group, "_chunk").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.select(*[F.sum(c).over(within).alias(c) if c in values else F.col(c) for c in rows.columns])
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_of"))
    columns = [c for c in rows.columns if c != "_chunk"]
    return summed.join(carried, same).select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in values else F.col(c) for c in columns])


def week_of(at: str) -> Column:
    """Weeks since 1970, a chunk for histories of several years."""
    return F.floor(F.datediff(at, F.lit("1970-01-01").cast("date")) / 7)
