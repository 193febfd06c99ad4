"""Check-in history: packed check-in strings unpacked, counted and ranked.

A checkins row packs a business's check-in times into one string. Exact
repeated rows count once; differing rows of one business all count. Counting
uses ``size(split(...))`` per row and sums per business, so no query that only
needs counts ever explodes the strings, and check-ins are summed per business
before any join with the business table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.packed import packed_item_count, packed_items, parse_checkin_time
from reviewlens.functions.ranking import top_k_per_group


def distinct_checkin_rows(checkin: DataFrame) -> DataFrame:
    """Drop exact repeated rows."""
    return checkin.select("business_id", "checkin_dates").dropDuplicates(["business_id", "checkin_dates"])


def checkin_events(checkin: DataFrame) -> DataFrame:
    """One row per check-in item: business_id, raw_item (trimmed), checkin_ts (NULL if invalid).

    NULL strings give no rows and '' one empty item; repeated items stay.
    """
    items = distinct_checkin_rows(checkin).select(
        "business_id", F.explode(packed_items(F.col("checkin_dates"))).alias("raw_item")
    )
    return items.withColumn("checkin_ts", parse_checkin_time(F.col("raw_item")))


def checkin_counts(checkin: DataFrame) -> DataFrame:
    """Per business with a checkins row: the number of items over its distinct rows.

    Repeated rows are recognised by a SHA-256 digest of the packed string,
    so the deduplication shuffle moves a digest and an item count per row
    instead of strings that can hold a busy business's whole history.
    """
    rows = checkin.select(
        "business_id",
        F.sha2(F.col("checkin_dates"), 256).alias("_digest"),
        F.length("checkin_dates").alias("_chars"),
        packed_item_count(F.col("checkin_dates")).alias("_items"),
    ).dropDuplicates(["business_id", "_digest", "_chars"])
    return rows.groupBy("business_id").agg(
        F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("checkin_count")
    )


def checkins_per_year(events: DataFrame) -> DataFrame:
    """Check-ins per year of the item time; invalid items form the NULL year."""
    return events.groupBy(F.year("checkin_ts").alias("year")).agg(F.count(F.lit(1)).alias("count"))


def checkins_per_hour(events: DataFrame) -> DataFrame:
    """Check-ins per hour 0-23 (absent hours missing); invalid items form the NULL hour, last."""
    return (
        events.groupBy(F.hour("checkin_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("hour").asc_nulls_last())
    )


def checkins_per_city(counts: DataFrame, business: DataFrame) -> DataFrame:
    """Check-ins per city of known businesses, busiest first; the NULL city counts 0."""
    joined = counts.join(business.select("business_id", "city"), "business_id")
    return (
        joined.groupBy("city")
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("city").isNotNull(), F.col("checkin_count")).otherwise(0)), F.lit(0)
            ).cast("bigint").alias("cnt")
        )
        .orderBy(F.col("cnt").desc(), F.col("city").asc_nulls_last())
    )


def checkins_per_business(counts: DataFrame, business: DataFrame) -> DataFrame:
    """Known businesses with at least one checkins row, busiest first."""
    return (
        counts.join(business.select("business_id", "name"), "business_id")
        .select("business_id", "name", "checkin_count")
        .orderBy(F.col("checkin_count").desc(), "business_id")
    )


def business_profile(business: DataFrame, counts: DataFrame) -> DataFrame:
    """Every business with its stored figures and its check-in count (0 without rows)."""
    return business.select("business_id", "name", "city", "stars", "review_count").join(
        counts, "business_id", "left"
    ).select(
        "business_id", "name", "city", "stars", "review_count",
        F.coalesce("checkin_count", F.lit(0)).cast("bigint").alias("checkin_count"),
    )


def top_merchants_per_city(profile: DataFrame, k: int = 5) -> DataFrame:
    """Top k per city by review_count, then stars, then check-ins (all descending), then id."""
    order = [
        F.col("review_count").desc_nulls_last(),
        F.col("stars").desc_nulls_last(),
        F.col("checkin_count").desc_nulls_last(),
        F.col("business_id").asc(),
    ]
    return top_k_per_group(profile, ["city"], order, k).select(
        "city", "business_id", "name", "stars", "review_count", "checkin_count",
        F.col("rank").cast("int").alias("rank"),
    )


def checkin_weekday_hour(events: DataFrame) -> DataFrame:
    """Valid check-ins per (weekday, hour): the weekly traffic heatmap. Monday is day 1."""
    valid = events.where(F.col("checkin_ts").isNotNull())
    return (
        valid.groupBy(
            F.date_format("checkin_ts", "EEEE").alias("day_of_week"),
            (F.weekday("checkin_ts") + 1).alias("day_order"),
            F.hour("checkin_ts").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("checkins"))
        .orderBy("day_order", "hour")
    )
