"""Totals at several levels, ratings by attribute, and reviewers that chains share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.ranking import top_k

SKETCH_SIZE = 14  # logarithm of the ids a sketch keeps: a standard error of 0.8 percent


def review_totals_by_level(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Reviews, mean stars, reviewers and businesses overall, per state and per city, each by year and over all years.

    Reviews of a member for a business within a year are added up first; one
    pass over those rows gives all levels. ``level`` tells a total from the
    group of a missing state or city.
    """
    rows = reviews.join(business.select(F.col("business_id").alias("rev_business_id"), "state", "city"), "rev_business_id")
    rows = rows.groupBy("state", "city", F.year("rev_date").alias("year"), "rev_user_id", "rev_business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rev_stars").alias("stars"), F.count("rev_stars").alias("rated")
    )
    levels = [[], ["state"], ["state", "city"]]
    level = F.when(F.grouping("city") == 0, "city").when(F.grouping("state") == 0, "state").otherwise("all")
    return rows.groupingSets([[F.col(c) for c in [*keys, *year]] for keys in levels for year in ([], ["year"])], "state", "city", "year").agg(
        level.alias("level"), F.sum("n").alias("reviews"), (F.sum("stars") / F.sum("rated")).alias("avg_stars"),
        F.countDistinct("rev_user_id").alias("reviewers"), F.countDistinct("rev_business_id").alias("businesses"),
    ).select("level", "state", "city", "year", "reviews", "avg_stars", "reviewers", "businesses")


def _attributes(text: Column) -> Column:
    """The named values of a JSON object, or null if it is none."""
    whole = F.trim(text).startswith("{") & F.try_parse_json(text).isNotNull()
    return F.when(whole, F.from_json(text, "map<string,string>"))


def unreadable_attributes(business: DataFrame) -> DataFrame:
    """(business_id, attributes) of texts that are neither blank nor a JSON object."""
    text = F.col("attributes")
    return business.where(text.rlike(r"\S") & _attributes(text).isNull()).select("business_id", "attributes")


def attribute_values(business: DataFrame) -> DataFrame:
    """(business_id, stars, attribute, value) with values in lower case and without the marks of code literals.

    None, null and empty texts are no value, nor are nested lists and objects.
    """
    pairs = business.select("business_id", "stars", F.explode(_attributes(F.col("attributes"))).alias("attribute", "raw"))
    value = F.lower(F.regexp_replace(F.trim("raw"), r"""(?s)^[uU]?(['"])(.*)\1$""", "$2"))
    return pairs.select("business_id", "stars", "attribute", value.alias("value")).where(
        ~F.col("value").isin("none", "null") & F.col("value").rlike(r"\S") & ~F.col("value").rlike(r"^\s*[\[{]")
    )


def attribute_ratings(business: DataFrame) -> DataFrame:
    """Businesses and mean stars for each value of each attribute, beside those of the attribute as a whole."""
    values = attribute_values(business).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("businesses"), F.sum("stars").alias("stars"), F.count("stars").alias("rated")
    )
    whole = values.groupBy("attribute").agg((F.sum("stars") / F.sum("rated")).alias("attribute_avg_stars"))
    return values.join(whole, "attribute").select(
        "attribute", "value", "businesses", (F.col("stars") / F.col("rated")).alias("avg_stars"), "attribute_avg_stars"
    )


def largest_chains(business: DataFrame, k: int = 20) -> DataFrame:
    """The names that most businesses carry."""
    counts = business.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("name").asc()]).select("name")


def reviewer_sketches(reviews: DataFrame, business: DataFrame, chains: DataFrame) -> DataFrame:
    """(name, month, reviewers): a sketch of who reviewed each chain in each month."""
    shops = business.join(chains, "name", "left_semi").select(F.col("business_id").alias("rev_business_id"), "name")
    months = reviews.join(shops, "rev_business_id").select("name", F.trunc("rev_date", "month").alias("month"), "rev_user_id")
    return months.groupBy("name", "month").agg(F.theta_sketch_agg("rev_user_id", SKETCH_SIZE).alias("reviewers"))


def shared_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimates for every pair of chains, per year and for all time: members who reviewed either, and both.

    Sketches are merged over the months of a period. There is one row for each
    chain and period, so their pairs are few.
    """
    periods = F.explode(F.array(F.year("month").cast("string"), F.lit("all"))).alias("period")
    merged = sketches.select("name", periods, "reviewers").groupBy("period", "name").agg(F.theta_union_agg("reviewers", SKETCH_SIZE).alias("reviewers"))
    a = merged.select("period", F.col("name").alias("name_a"), F.col("reviewers").alias("_a"))
    b = merged.select("period", F.col("name").alias("name_b"), F.col("reviewers").alias("_b"))
    return a.join(b, "period").where(F.col("name_a") < F.col("name_b")).select(
        "period", "name_a", "name_b", F.theta_sketch_estimate(F.theta_union("_a", "_b", SKETCH_SIZE)).alias("either"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared"),
    )
