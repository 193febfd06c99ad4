"""Storage step: raw extracts loaded into typed tables, unusable rows quarantined.

Each loader reads a raw file with its declared schema, splits rows into
accepted and rejected (with a reason), and leaves the writing to the caller
or to ``store_loaded`` so the same logic serves batch loads and tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.packed import nonempty_items


@dataclass
class Loaded:
    """Accepted rows and rejected rows (the rejected ones carry a ``reason`` column)."""

    accepted: DataFrame
    rejected: DataFrame


def _blank(c: Column) -> Column:
    return c.isNull() | ~c.rlike(r"\S")


def load_businesses(raw: DataFrame) -> Loaded:
    """Typed business rows, one per business_id.

    Rejected: blank business_id; stars NULL or outside 1..5; and every row of
    a business_id whose accepted rows disagree in any column. Identical
    repeated rows collapse to one. Accepted rows are returned unchanged.
    """
    reason = (
        F.when(_blank(F.col("business_id")), "blank business_id")
        .when(F.col("stars").isNull(), "missing stars")
        .when(~F.col("stars").between(1.0, 5.0), "stars out of range")
    )
    tagged = raw.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates()
    versions = valid.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("business_id")))
    accepted = versions.where(F.col("_versions") == 1).drop("_versions")
    conflicting = versions.where(F.col("_versions") > 1).drop("_versions").withColumn(
        "reason", F.lit("conflicting rows for business_id")
    )
    rejected = tagged.where(F.col("reason").isNotNull()).unionByName(conflicting)
    return Loaded(accepted, rejected)


def elite_years(c: Column) -> Column:
    """Elite years from the packed list: four-digit items, and '20' followed by '20' as 2020."""
    items = nonempty_items(c)
    years = F.transform(
        items,
        lambda x, i: F.when(x.rlike("^[0-9]{4}$"), x.cast("int")).when(
            (x == "20") & (F.try_element_at(items, (i + 2).cast("int")) == "20"), F.lit(2020)
        ),
    )
    return F.array_sort(F.array_distinct(F.filter(years, lambda y: y.isNotNull())))


def load_reviewers(raw: DataFrame) -> Loaded:
    """Member rows with friend ids and elite years unpacked into arrays.

    Rows without a user_id are rejected; identical repeated rows collapse.
    friend_ids: trimmed, non-empty, distinct, sorted; ids of unknown members stay.
    """
    tagged = raw.withColumn("reason", F.when(_blank(F.col("user_id")), "blank user_id"))
    kept = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates()
    accepted = kept.select(
        "user_id", "user_name", "user_since", "user_review_count", "user_fans",
        F.array_sort(F.array_distinct(nonempty_items(F.col("user_friends")))).alias("friend_ids"),
        elite_years(F.col("user_elite")).alias("elite_years"),
    )
    return Loaded(accepted, tagged.where(F.col("reason").isNotNull()))


def load_search_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id (retries are identical rows), with request_day for partitioning."""
    return raw.dropDuplicates(["request_id"]).withColumn("request_day", F.to_date("requested_at"))
