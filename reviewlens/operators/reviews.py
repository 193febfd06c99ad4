"""Review volume, votes, ratings and reconciliation against stored figures.

Every function here takes *current* reviews (see ``feed.current_reviews``).
Where a result needs business or member attributes, reviews are aggregated
per business or member first and joined afterwards: the join then moves one
row per key instead of one row per review, and a business that holds a large
share of all reviews no longer skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.ranking import top_k
from reviewlens.operators.feed import current_reviews



def reviews_per_year(reviews: DataFrame) -> DataFrame:
    return (
        reviews.groupBy(F.year("rev_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy("year")
    )


def review_vote_totals(reviews: DataFrame) -> DataFrame:
    """One row of vote sums; NULLs when there are no reviews."""
    return reviews.agg(
        F.sum("rev_useful").cast("bigint").alias("total_useful"),
        F.sum("rev_funny").cast("bigint").alias("total_funny"),
        F.sum("rev_cool").cast("bigint").alias("total_cool"),
    )


def user_reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Every (member, year) with its review count, by year then count descending."""
    return (
        reviews.groupBy("rev_user_id", F.year("rev_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy("year", F.col("review_count").desc(), "rev_user_id")
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star value; the NULL group counts 0 because only non-NULL stars count."""
    return (
        reviews.groupBy(F.col("rev_stars").alias("rating"))
        .agg(F.count("rev_stars").alias("count"))
        .orderBy("rating")
    )


def ratings_per_weekday(reviews: DataFrame) -> DataFrame:
    """Reviews per weekday of rev_date, Monday = 1 to Sunday = 7."""
    return (
        reviews.groupBy(
            F.date_format("rev_date", "EEEE").alias("day_of_week"),
            (F.weekday("rev_date") + 1).alias("day_order"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("day_order")
    )


def five_star_businesses(reviews: DataFrame, business: DataFrame, k: int = 10) -> DataFrame:
    """Businesses with the most five-star reviews; unknown businesses drop before ranking."""
    counts = (
        reviews.where(F.col("rev_stars") == 5)
        .groupBy("rev_business_id")
        .agg(F.count(F.lit(1)).alias("five_star_count"))
    )
    joined = counts.join(
        business.select("business_id", "name"),
        counts["rev_business_id"] == business["business_id"],
    ).select("business_id", "name", "five_star_count")
    return top_k(joined, k, [F.col("five_star_count").desc(), F.col("business_id").asc()])


def _per_business(reviews: DataFrame, *extra) -> DataFrame:
    return reviews.groupBy("rev_business_id", *extra).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("rev_stars").cast("double").alias("stars_sum"),
        F.count("rev_stars").alias("stars_n"),
    )


def reviews_per_city_year(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Reviews, mean stars and reviewed businesses per (city, year) of known businesses."""
    per = _per_business(reviews, F.year("rev_date").alias("year"))
    joined = per.join(
        business.select("business_id", "city"),
        per["rev_business_id"] == business["business_id"],
    )
    return joined.groupBy("city", "year").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        (F.sum("stars_sum") / F.sum("stars_n")).alias("avg_stars"),
        F.count(F.lit(1)).alias("businesses_reviewed"),
    )


def city_rating_trend(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Mean stars per city and quarter, with the change from the quarter directly before."""
    quarter = F.to_date(F.date_trunc("quarter", "rev_date"))
    per = (
        reviews.where(F.col("rev_stars").isNotNull())
        .groupBy("rev_business_id", quarter.alias("quarter"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rev_stars").alias("stars"))
    )
    trend = (
        per.join(business.select(F.col("business_id").alias("rev_business_id"), "city"), "rev_business_id")
        .groupBy("city", "quarter")
        .agg(F.sum("n").cast("bigint").alias("reviews"), (F.sum("stars") / F.sum("n")).alias("avg_stars"))
    )
    by_city = Window.partitionBy("city").orderBy("quarter")
    follows = F.lag("quarter").over(by_city) == F.add_months("quarter", -3)
    change = F.when(follows, F.col("avg_stars") - F.lag("avg_stars").over(by_city))
    return trend.select("city", "quarter", "reviews", "avg_stars", change.alias("change"))


def member_cohort_retention(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Share of each sign-up year's members who wrote a review in each later year."""
    active = reviews.select(F.col("rev_user_id").alias("user_id"), F.year("rev_date").alias("activity_year")).distinct()
    joined = users.select("user_id", F.year("user_since").alias("join_year"))
    members = joined.groupBy("join_year").agg(F.count(F.lit(1)).alias("members"))
    counts = active.join(joined, "user_id").groupBy("join_year", "activity_year").agg(F.count(F.lit(1)).alias("active_members"))
    last = reviews.agg(F.max(F.year("rev_date")).alias("last"))
    years = members.join(F.broadcast(last), F.col("last") > F.col("join_year")).select(
        "join_year", "members", F.explode(F.sequence(F.col("join_year") + 1, F.col("last"))).alias("activity_year")
    )
    found = F.coalesce("active_members", F.lit(0)).cast("bigint")
    return years.join(counts, ["join_year", "activity_year"], "left").select(
        "join_year", "activity_year", "members", found.alias("active_members"), (found / F.col("members")).alias("retention")
    )


def monthly_business_trend(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Monthly reviews and mean stars per known business, with a rolling 3-month count.

    The rolling window covers this calendar month and the two before it; it
    is a range over a month number, so months without reviews add 0.
    """
    month = F.trunc("rev_date", "month")
    per = _per_business(reviews, month.alias("month"))
    known = per.join(
        business.select(F.col("business_id").alias("rev_business_id")), "rev_business_id", "left_semi"
    )
    month_no = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("rev_business_id").orderBy(month_no).rangeBetween(-2, 0)
    return known.select(
        F.col("rev_business_id").alias("business_id"),
        "month",
        F.col("reviews").cast("bigint").alias("reviews"),
        (F.col("stars_sum") / F.col("stars_n")).alias("avg_stars"),
        F.sum("reviews").over(w).cast("bigint").alias("rolling_3m_reviews"),
    )


def business_scorecard(reviews: DataFrame, business: DataFrame, checkin_counts: DataFrame) -> DataFrame:
    """Stored business figures beside figures computed from reviews and check-ins.

    ``checkin_counts`` has one row per business: (business_id, checkin_count).
    """
    per = reviews.groupBy("rev_business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rev_stars").alias("avg_review_stars"),
        F.count_distinct("rev_user_id").alias("reviewers"),
        F.max("rev_date").alias("last_review_at"),
    )
    b = business.select("business_id", "name", "stars", "review_count")
    return (
        b.join(per, b["business_id"] == per["rev_business_id"], "left")
        .join(checkin_counts, "business_id", "left")
        .select(
            "business_id",
            "name",
            F.col("stars").alias("stored_stars"),
            F.col("review_count").alias("stored_review_count"),
            F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
            "avg_review_stars",
            F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers"),
            "last_review_at",
            F.coalesce("checkin_count", F.lit(0)).cast("bigint").alias("checkin_count"),
        )
    )


def star_rating_reconciliation(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Stored stars against the mean of current review stars, rounded to half stars (halves up)."""
    per = (
        reviews.where(F.col("rev_stars").isNotNull())
        .groupBy("rev_business_id")
        .agg(F.avg("rev_stars").alias("computed_mean"))
    )
    computed = F.floor(F.col("computed_mean") * 2 + 0.5) / 2
    return (
        business.select("business_id", F.col("stars").alias("stored_stars"))
        .join(per, F.col("business_id") == F.col("rev_business_id"))
        .select(
            "business_id",
            "stored_stars",
            "computed_mean",
            computed.cast("double").alias("computed_stars"),
            (F.col("stored_stars") == computed).alias("matches"),
            (F.col("stored_stars") - F.col("computed_mean")).alias("diff"),
        )
    )


def member_stats_reconciliation(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Stored member review count and average stars against the current reviews."""
    per = reviews.groupBy("rev_user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rev_stars").alias("average_stars")
    )
    u = users.select(
        "user_id",
        F.col("user_review_count").alias("stored_review_count"),
        F.col("user_average_stars").alias("stored_average_stars"),
    )
    n = F.coalesce("reviews", F.lit(0)).cast("bigint")
    return u.join(per, u["user_id"] == per["rev_user_id"], "left").select(
        "user_id",
        "stored_review_count",
        "stored_average_stars",
        n.alias("reviews"),
        "average_stars",
        (F.col("stored_review_count") - n).alias("count_gap"),
    )


def orphan_review_report(reviews: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Current reviews whose business or author is in no table, with what is missing.

    Ids are unique in both tables, so the joins need no deduplication, which
    would keep Spark from splitting a hot business or member.
    """
    b = business.select(F.col("business_id").alias("rev_business_id"), F.lit(True).alias("_b"))
    u = users.select(F.col("user_id").alias("rev_user_id"), F.lit(True).alias("_u"))
    r = reviews.select("review_id", "rev_user_id", "rev_business_id")
    flagged = r.join(b, "rev_business_id", "left").join(u, "rev_user_id", "left")
    nb, nu = F.col("_b").isNull(), F.col("_u").isNull()
    missing = F.when(nb & nu, "both").when(nb, "business").when(nu, "user")
    return flagged.where(nb | nu).select(
        "review_id", "rev_user_id", "rev_business_id", missing.alias("missing")
    )


def first_reviews_by_id(feed: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` current reviews in review_id order: a reproducible capped input.

    Takes the raw feed. The n-th smallest distinct review_id is found from
    the id column alone; only feed rows at or below it (a filter that reaches
    the Parquet scan) are deduplicated, so the full rows of the rest of the
    feed never enter a shuffle.
    """
    ids = feed.select("review_id").distinct()
    bound = top_k(ids, n, [F.col("review_id").asc()]).agg(F.max("review_id")).scalar()
    head = feed.where(F.col("review_id") <= bound)
    return top_k(current_reviews(head), n, [F.col("review_id").asc()])


def review_feed_latency(feed: DataFrame, late_days: int = 30) -> DataFrame:
    """Delay between writing a review and its first delivery, per month of first delivery.

    Takes the raw feed. A review's first delivery is its smallest loaded_at
    and its date the rev_date of that first version. Per month: reviews
    first delivered, how many arrived more than ``late_days`` days late, and
    the mean and largest delay in days.
    """
    first = feed.groupBy("review_id").agg(
        F.min("loaded_at").alias("first_loaded"),
        F.min_by("rev_date", "loaded_at").alias("rev_date"),
    )
    delay = F.datediff(F.to_date("first_loaded"), F.to_date("rev_date"))
    return (
        first.select(F.trunc("first_loaded", "month").alias("load_month"), delay.alias("_delay"))
        .groupBy("load_month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum(F.when(F.col("_delay") > late_days, 1).otherwise(0)).cast("bigint").alias("late_reviews"),
            F.avg("_delay").alias("avg_delay_days"),
            F.max("_delay").alias("max_delay_days"),
        )
        .orderBy("load_month")
    )
