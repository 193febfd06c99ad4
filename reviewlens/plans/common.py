"""Shared steps of the jobs: reading tables, current reviews, writing result tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import recommend as rec_ops
from reviewlens.operators import social as social_ops
from reviewlens.operators.feed import current_reviews
from reviewlens.session import ensure_checkpoint_dir
from reviewlens.sources.stores import catalog_store
from reviewlens.sources.tables import read_table

# Portable SQL for the current version of every review; reused by the SQL
# statements of the review jobs.
CURRENT_REVIEWS_SQL = """
current_reviews AS (
    SELECT * FROM reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)"""


def report_counts_sql(statements: Mapping[str, str]) -> str:
    """SQL giving (result, row_count) for a report job from its queries' SQL statements."""
    parts = [
        f"SELECT '{name}' AS result, CAST(count(*) AS BIGINT) AS row_count FROM ({sql.strip()}) AS q_{i}"
        for i, (name, sql) in enumerate(statements.items())
    ]
    return "\nUNION ALL\n".join(parts)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def reviews_now(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Current reviews read from ``folder``, restricted to ``columns`` before the shuffle."""
    return current_reviews(read_table(spark, folder, "reviews"), columns)


def member_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per (member, known business), checkpointed: similarity jobs read it several times."""
    ensure_checkpoint_dir(spark)
    inter = rec_ops.interactions(
        reviews_now(spark, folder, ["review_id", "rev_user_id", "rev_business_id", "rev_stars"]),
        read_table(spark, folder, "businesses"),
    )
    return social_ops.member_ratings(inter).checkpoint(eager=True)


def result_table_name(database: str | None, name: str) -> str:
    return f"{database}.{name}" if database else name


def write_result_tables(
    spark: SparkSession, results: Mapping[str, DataFrame], database: str | None = None
) -> DataFrame:
    """Write every result as a catalog table named after its query, replacing earlier contents.

    Returns one row per table (result, row_count) counted from the written
    tables, without bringing any table to the driver.
    """
    counts = []
    for name, df in results.items():
        full = result_table_name(database, name)
        catalog_store(df, full)
        counts.append(
            spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("result"), F.col("row_count")
            )
        )
    return reduce(DataFrame.unionByName, counts)
