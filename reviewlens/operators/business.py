"""Business rankings and counts over the business table.

Names, cities, states and category strings are compared exactly: case,
spaces and accents matter, and a city name shared by two states is one group.
Every ranking breaks ties by the group value ascending with NULL last, so
results are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.packed import nonempty_items
from reviewlens.functions.ranking import top_k

# Cuisines of the restaurant reports, in the order the first-match rule tries them.
CUISINES = ("Chinese", "American", "Mexican")


def _ranked(df: DataFrame, key: str, metric: str, k: int) -> DataFrame:
    return top_k(df, k, [F.col(metric).desc(), F.col(key).asc_nulls_last()])


def top_merchants(business: DataFrame, k: int = 20) -> DataFrame:
    """Names with the most locations; a NULL name counts 0."""
    agg = business.groupBy("name").agg(F.count("name").alias("name_count"))
    return _ranked(agg, "name", "name_count", k)


def top_cities(business: DataFrame, k: int = 10) -> DataFrame:
    """Cities with the most businesses; NULL city is a group."""
    agg = business.groupBy("city").agg(F.count(F.lit(1)).alias("merchant_count"))
    return _ranked(agg, "city", "merchant_count", k)


def top_states(business: DataFrame, k: int = 5) -> DataFrame:
    agg = business.groupBy("state").agg(F.count(F.lit(1)).alias("merchant_count"))
    return _ranked(agg, "state", "merchant_count", k)


def top_merchant_ratings(business: DataFrame, k: int = 20) -> DataFrame:
    """Most common names with the unweighted mean of their locations' stars."""
    agg = business.groupBy("name").agg(
        F.count(F.lit(1)).alias("merchant_count"), F.avg("stars").alias("avg_rating")
    )
    return _ranked(agg, "name", "merchant_count", k)


def top_rated_cities(business: DataFrame, k: int = 10) -> DataFrame:
    """Highest mean stars per city, ranked on the mean rounded to 6 places."""
    agg = business.groupBy("city").agg(F.avg("stars").alias("avg_rating"))
    return top_k(
        agg, k, [F.round("avg_rating", 6).desc(), F.col("city").asc_nulls_last()]
    )


def distinct_categories(business: DataFrame, per_label: bool = False) -> DataFrame:
    """Number of distinct non-NULL category strings (or single labels with per_label)."""
    if per_label:
        labels = business.select(F.explode(nonempty_items(F.col("categories"))).alias("categories"))
        return labels.agg(F.count_distinct("categories").alias("unique_categories"))
    return business.agg(F.count_distinct("categories").alias("unique_categories"))


def top_categories(business: DataFrame, k: int = 10, per_label: bool = False) -> DataFrame:
    """Most frequent whole category strings; NULL is a group and '' another."""
    src = business
    if per_label:
        src = business.select(F.explode(nonempty_items(F.col("categories"))).alias("categories"))
    agg = src.groupBy("categories").agg(F.count(F.lit(1)).alias("category_count"))
    return _ranked(agg, "categories", "category_count", k)


def five_star_merchants(business: DataFrame, k: int = 20) -> DataFrame:
    """Names with the most locations whose stored rating is exactly 5."""
    agg = (
        business.where(F.col("stars") == 5.0)
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("five_star_count"))
    )
    return _ranked(agg, "name", "five_star_count", k)


def _restaurants(business: DataFrame) -> DataFrame:
    return business.where(F.col("categories").contains("Restaurants"))


def _prefix(cuisine: str) -> str:
    return cuisine.lower().split()[0]


def cuisine_counts(business: DataFrame, cuisines: Sequence[str] = CUISINES) -> DataFrame:
    """One row: restaurants per cuisine by case-sensitive substring; overlaps count in each."""
    cats = F.col("categories")
    return _restaurants(business).agg(
        *[
            F.sum(F.when(cats.contains(c), 1).otherwise(0)).cast("bigint").alias(f"{_prefix(c)}_count")
            for c in cuisines
        ]
    )


def cuisine_review_totals(business: DataFrame, cuisines: Sequence[str] = CUISINES) -> DataFrame:
    """One row: stored review_count summed per cuisine (the review table is not read)."""
    cats = F.col("categories")
    return _restaurants(business).agg(
        *[
            F.sum(F.when(cats.contains(c), F.col("review_count")).otherwise(0))
            .cast("bigint")
            .alias(f"{_prefix(c)}_reviews")
            for c in cuisines
        ]
    )


def cuisine_rating_distribution(
    business: DataFrame, cuisines: Sequence[str] = CUISINES
) -> DataFrame:
    """Restaurants per (first matching cuisine, stars); unmatched ones form a NULL type."""
    cats = F.col("categories")
    kind = None
    for c in cuisines:
        kind = F.when(cats.contains(c), F.lit(c)) if kind is None else kind.when(cats.contains(c), F.lit(c))
    return (
        _restaurants(business)
        .groupBy(kind.alias("restaurant_type"), F.col("stars"))
        .agg(F.count(F.lit(1)).alias("rating_count"))
        .orderBy(F.col("restaurant_type").asc_nulls_first(), "stars")
    )


def category_label_stats(business: DataFrame) -> DataFrame:
    """Per single category label (split on commas, trimmed): businesses, mean stars, stored reviews.

    The per-label view of the category reports, where 'A, B' and 'B, A' both
    count for A and for B. Busiest labels first, ties by label.
    """
    labels = business.select(
        F.explode(F.array_distinct(nonempty_items(F.col("categories")))).alias("label"), "stars", "review_count"
    )
    return labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("stars").alias("avg_stars"),
        F.sum("review_count").cast("bigint").alias("total_review_count"),
    ).orderBy(F.col("businesses").desc(), "label")
