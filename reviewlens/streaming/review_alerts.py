"""Alerts on bursts of reviews, from the review feed read as a stream.

The feed delivers a review again when it is edited, even years later. The stream
keeps the first delivery of each review as state, in RocksDB, and every
micro-batch appends the first deliveries of the reviews it touched to a log.
Alerts for the new deliveries are then worked out from the last 14 months of
that log, so the work of a batch does not grow with the age of the feed.

Batches own their parts of both logs, and a replayed batch writes the same
again: a restart neither loses nor repeats an alert. The feed arrives in order
of ``loaded_at``; deliveries at the very time of the last ones may follow later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.activity import RECENT_DAYS, USUAL_MONTHS, burst_alerts
from reviewlens.sources.stores import append_changes, read_changes
from reviewlens.streaming.review_feed import FILES_PER_BATCH, review_feed
from reviewlens.streaming.state import stateful_session

HISTORY_DAYS = RECENT_DAYS * (USUAL_MONTHS + 2)
ALERT = "business_id string, alerted_at timestamp_ntz, recent_reviews long, usual_reviews double, avg_stars double"
DELIVERY = "review_id string, business_id string, delivered_at timestamp_ntz, stars int"


def deliveries_between(log: DataFrame, since) -> DataFrame:
    """First deliveries from ``since`` on, each once."""
    return log.where(F.col("delivered_at") >= since).select("review_id", "business_id", "delivered_at", "stars").distinct().drop("review_id")


def _raise_alerts(folder: str):
    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        spark, log = batch.sparkSession, f"{folder}/deliveries"
        append_changes(batch.select("review_id", F.col("first.*")), log, batch_id)
        stored = spark.read.schema(f"{DELIVERY}, _batch long").parquet(log)
        last = stored.where(F.col("_batch") < batch_id).agg(F.max("delivered_at")).first()[0]
        since = last or stored.agg(F.min("delivered_at")).first()[0]
        if since is None:
            return
        start = F.lit(since).cast("timestamp_ntz")
        recent = deliveries_between(stored, start - F.expr(f"INTERVAL {HISTORY_DAYS} DAYS"))
        append_changes(burst_alerts(recent).where(F.col("alerted_at") >= start), f"{folder}/alerts", batch_id)

    return raise_alerts


def run_burst_alerts(spark: SparkSession, landing: str, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Consume the files now in ``landing``, raise alerts for them, and return all alerts so far.

    ``folder`` holds the deliveries, the alerts and the checkpoint.
    """
    first = F.min(F.struct("loaded_at", "rev_business_id", "rev_stars"))
    named = first.cast("struct<delivered_at:timestamp_ntz,business_id:string,stars:int>").alias("first")
    query = (
        review_feed(stateful_session(spark), landing, files_per_batch).groupBy("review_id").agg(named)
        .writeStream.outputMode("update").foreachBatch(_raise_alerts(folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_changes(spark, f"{folder}/alerts", ["business_id", "alerted_at"], ALERT)
