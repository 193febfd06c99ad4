"""Writing tables: catalog tables, partitioned datasets, relational databases, upserts.

``upsert_latest`` keeps the latest version of every key. Batches are appended
as they come, readers take the newest version per key, and
``compact_upserted`` drops superseded versions now and then.

``append_changes`` is the sink for streaming aggregates: every batch
writes only the rows it updated, into its own partition, and readers take
the latest row per key.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_location(spark: SparkSession, name: str) -> str:
    """A new folder for one write of table ``name`` under the warehouse directory."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/reviewlens_tables/{name.replace('.', '/')}/{uuid.uuid4().hex}"


def catalog_store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Point catalog table ``name`` at a new copy of ``df`` (optionally partitioned) and read it back.

    The data goes to a new folder under the warehouse directory and the
    table is registered as an external table there, replacing any earlier
    table of that name. Earlier data is never deleted, and a name whose
    managed folder already exists (from another session) cannot block the
    write.
    """
    writer = df.write.mode("overwrite").option("path", table_location(df.sparkSession, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def store_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only the partitions present.

    A table that does not exist yet is written directly; an existing one is
    rewritten partition by partition (dynamic overwrite), which stages the
    new partitions first. The table is read back with the written schema, so
    no file footers are opened to infer it.
    """
    writer = df.write.partitionBy(*partition_by)
    if _exists(df.sparkSession, path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def jdbc_store(
    df: DataFrame,
    url: str,
    table: str,
    partition_column: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace ``table`` in a relational database with ``df`` and read it back in parallel.

    ``partition_column`` must be numeric; ``store_with_bucket`` adds one.
    The read splits its range into ``partitions`` concurrent queries.
    """
    props = dict(properties or {})
    df.write.mode("overwrite").jdbc(url, table, properties=props)
    bounds = df.agg(F.min(partition_column), F.max(partition_column)).first()
    low, high = (bounds[0], bounds[1]) if bounds[0] is not None else (0, 0)
    return df.sparkSession.read.jdbc(
        url, table, column=partition_column, lowerBound=low, upperBound=high + 1,
        numPartitions=partitions, properties=props,
    )


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def bucket_column(key: str | list[str], buckets: int):
    return F.pmod(F.xxhash64(*_keys(key)), F.lit(buckets)).cast("int")


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (copies count once)."""
    w = Window.partitionBy(*_keys(key)).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def upsert_latest(batch: DataFrame, path: str, key: str | list[str], version: str) -> None:
    """Add the newest row per key of ``batch`` to the versions stored at ``path``.

    A batch writes only its own rows and replaces no file, so a crash at any
    moment loses nothing, and applying a batch again changes no answer.
    """
    latest_per_key(batch, key, version).write.mode("append").parquet(path)


def read_upserted(spark: SparkSession, path: str, key: str | list[str], version: str) -> DataFrame:
    """The current table: per key, the stored row with the greatest version."""
    return latest_per_key(spark.read.parquet(path), key, version)


def compact_upserted(spark: SparkSession, path: str, into: str, key: str | list[str], version: str) -> DataFrame:
    """Write the current table to the new folder ``into``, without superseded versions.

    Later batches go there; the old folder stays until its owner removes it.
    """
    read_upserted(spark, path, key, version).write.mode("errorifexists").parquet(into)
    return spark.read.parquet(into)


def append_changes(batch: DataFrame, path: str, batch_id: int) -> None:
    """Record the rows a streaming batch updated, under its batch id.

    Each batch owns one partition; a replayed batch overwrites its own
    partition with the same rows, so the log never holds a batch twice.
    """
    (
        batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def read_changes(spark: SparkSession, path: str, key: str | list[str], schema: str | None = None) -> DataFrame:
    """The current value of every key in a change log: its row from the latest batch.

    A log that may have no rows yet needs its ``schema``.
    """
    reader = spark.read.schema(f"{schema}, _batch long") if schema else spark.read
    return latest_per_key(reader.parquet(path), key, "_batch").drop("_batch")
