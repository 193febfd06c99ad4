"""The review feed as a stream: applying it to the review table, and daily counts with edits.

An edited review arrives again with the same review_id and a later
loaded_at. Every micro-batch adds its newest versions to a stored table, whose
readers take the latest version per review. An edit thereby takes back what
the earlier version counted for, and re-deliveries and late old versions change
nothing, whatever the batch boundaries and the order of arrival. No state is
held in executor memory; the stream only remembers which files it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.stores import read_upserted, upsert_latest
from reviewlens.sources.tables import REVIEWS

FILES_PER_BATCH = 1000


def review_feed(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The review feed as a stream of Parquet files arriving in ``landing``."""
    return (
        spark.readStream.schema(REVIEWS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _store_versions(feed: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Consume what has arrived of ``feed`` into ``table`` and return the current reviews there.

    The consumed position is committed in ``checkpoint`` after each batch; a
    later call resumes after the last committed batch.
    """
    query = (
        feed.writeStream.foreachBatch(lambda batch, _id: upsert_latest(batch, table, "review_id", "loaded_at"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_upserted(feed.sparkSession, table, "review_id", "loaded_at")


def apply_review_feed(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Consume every file now in ``landing`` into the review table at ``table`` and stop."""
    return _store_versions(review_feed(spark, landing, files_per_batch), table, checkpoint)


def run_daily_review_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Consume the files now in ``landing`` and return per-business daily counts and mean stars.

    ``table`` keeps the few columns that the counts need.
    """
    feed = review_feed(spark, landing, files_per_batch).select(
        "review_id", "loaded_at", "rev_business_id", F.to_date("rev_date").alias("review_day"), "rev_stars"
    )
    return _store_versions(feed, table, checkpoint).groupBy("rev_business_id", "review_day").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rev_stars").alias("avg_stars")
    )
