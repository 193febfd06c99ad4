"""Hourly search traffic from the search log read as a stream.

Retried requests are identical rows sharing a request_id and are counted
once: a streaming deduplication on request_id (state kept in the checkpoint)
feeds the request and located-request counts. State is kept in RocksDB, on disk. Distinct signed-in members
per (hour, client) come from a second deduplication on (hour, client,
user_id). Both are JVM-side stateful operators; each batch appends the
totals it updated to a change log, and the latest totals are joined when read. Rows that arrive out of
order still update their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.stores import append_changes, read_changes
from reviewlens.sources.tables import SEARCH_REQUESTS
from reviewlens.streaming.review_feed import FILES_PER_BATCH
from reviewlens.streaming.state import stateful_session

_KEYS = ["hour_start", "client"]


def hour_start(ts):
    """The zone-free timestamp truncated to its hour, built from its parts (no session time zone)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def search_log(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(SEARCH_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .withColumn("hour_start", hour_start(F.col("requested_at")))
    )


def request_counts(log: DataFrame) -> DataFrame:
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        log.dropDuplicates(["request_id"])
        .groupBy(*_KEYS)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.when(located, 1).otherwise(0)).cast("bigint").alias("located_requests"),
        )
    )


def member_counts(log: DataFrame) -> DataFrame:
    return (
        log.where(F.col("user_id").isNotNull())
        .dropDuplicates([*_KEYS, "user_id"])
        .groupBy(*_KEYS)
        .agg(F.count(F.lit(1)).alias("signed_in_users"))
    )


def _run(frame: DataFrame, table: str, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table, batch_id)

    query = (
        frame.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_hourly_search_counts(
    spark: SparkSession, landing: str, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Consume the files now in ``landing``; return (hour_start, client) traffic counts.

    ``folder`` holds the two stored totals and their checkpoints.
    """
    session = stateful_session(spark)
    _run(request_counts(search_log(session, landing, files_per_batch)), f"{folder}/requests", f"{folder}/requests_checkpoint")
    _run(member_counts(search_log(session, landing, files_per_batch)), f"{folder}/members", f"{folder}/members_checkpoint")
    return hourly_search_counts(spark, folder)


def hourly_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_changes(spark, f"{folder}/requests", _KEYS)
    members = read_changes(spark, f"{folder}/members", _KEYS)
    return requests.join(members, _KEYS, "left").select(
        *_KEYS,
        F.col("requests").cast("bigint"),
        F.coalesce("signed_in_users", F.lit(0)).cast("bigint").alias("signed_in_users"),
        "located_requests",
    )
