"""Intermediate tables in the shared folder that all executors reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read back.

    That cuts the lineage, survives lost executors, lets several readers share
    the work, and gives the optimiser real sizes.
    """
    folder = f"{run_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def one_of_each_id(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) with one row for each id, that with the smallest value; only repeated ids are shuffled with their values."""
    rows = rows.select(key, value)
    repeated = written(rows.groupBy(key).count().where("count > 1").select(key), "repeated")
    if not repeated.limit(1).count():
        return rows
    least = rows.join(repeated, key, "left_semi").groupBy(key).agg(F.min(value).alias(value))
    return rows.join(repeated, key, "left_anti").unionByName(least)
