"""How the activity of businesses runs through time: bursts, peaks of cities, and runs of active months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.running import running_sums, week_of

RECENT_DAYS = 30
USUAL_MONTHS = 12


def first_deliveries(feed: DataFrame) -> DataFrame:
    """(business_id, delivered_at, stars) of each review, as it first arrived."""
    first = F.min(F.struct("loaded_at", "rev_business_id", "rev_stars")).alias("first")
    return feed.groupBy("review_id").agg(first).select(
        F.col("first.rev_business_id").alias("business_id"), F.col("first.loaded_at").alias("delivered_at"), F.col("first.rev_stars").alias("stars")
    )


def burst_alerts(deliveries: DataFrame, least: int = 5, times: float = 3.0) -> DataFrame:
    """The start of each burst of reviews: (business_id, alerted_at, recent_reviews, usual_reviews, avg_stars).

    A business is in a burst when the reviews of the last 30 days are at least
    ``least`` and more than ``times`` those of a usual month, the mean of the
    twelve before. Bursts that follow each other within 30 days are one.

    Each delivery enters the recent reviews, passes to the earlier ones after
    30 days, and leaves those a year later, so running sums give both counts
    at every delivery.
    """
    days = lambda n: F.expr(f"INTERVAL {n} DAYS")
    at, one = F.col("delivered_at"), F.lit(1)
    rated = F.when(F.col("stars").isNotNull(), 1).otherwise(0)
    stars = F.coalesce("stars", F.lit(0))
    step = lambda at, new, recent, usual, rated, stars: F.struct(
        at.alias("at"), F.lit(new).alias("new"), F.lit(recent).alias("recent"), F.lit(usual).alias("usual"), rated.alias("rated"), stars.alias("stars")
    )
    gone = at + days(RECENT_DAYS)
    steps = F.inline(F.array(
        step(at, 1, 1, 0, rated, stars), step(gone, 0, -1, 1, -rated, -stars),
        step(at + days(RECENT_DAYS * (USUAL_MONTHS + 1)), 0, 0, -1, rated * 0, stars * 0),
    ))
    values = ["recent", "usual", "rated", "stars"]
    changes = deliveries.select("business_id", steps).groupBy("business_id", "at").agg(
        F.max("new").alias("new"), *[F.sum(v).cast("long").alias(v) for v in values]
    )
    state = running_sums(changes, "business_id", ["at"], week_of("at"), values)
    usual = F.col("usual") / float(USUAL_MONTHS)
    bursts = state.where((F.col("new") == one) & (F.col("recent") >= least) & (F.col("recent") > times * usual))
    # Of the burst times in a span of 30 days only the first can start a burst, and only the last can continue into the next span.
    span = F.floor(F.datediff("at", F.lit("1970-01-01").cast("date")) / RECENT_DAYS)
    firsts = bursts.groupBy("business_id", span.alias("span")).agg(
        F.min(F.struct("at", "recent", "usual", "rated", "stars")).alias("first"), F.max("at").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("business_id").orderBy("span"))
    return (
        firsts.withColumn("before", before)
        .where(F.col("before").isNull() | (F.col("before") + days(RECENT_DAYS) < F.col("first.at")))
        .select("business_id", "first.*")
        .select(
            "business_id", F.col("at").alias("alerted_at"), F.col("recent").alias("recent_reviews"), usual.alias("usual_reviews"),
            F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_stars"),
        )
    )


def city_business_peaks(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Per city, the most businesses active at the same moment, and the first such moment.

    A business is active from its first to its last review, both included. A
    sweep over the beginnings and ends of these spans counts who is active.
    """
    spans = reviews.groupBy(F.col("rev_business_id").alias("business_id")).agg(F.min("rev_date").alias("start"), F.max("rev_date").alias("end"))
    spans = spans.join(business.select("business_id", "city"), "business_id")
    # An end counts after the beginnings at the same moment.
    step = lambda at, ends, change: F.struct(F.col(at).alias("at"), F.lit(ends).alias("ends"), F.lit(change).alias("active"))
    changes = spans.select("city", F.inline(F.array(step("start", 0, 1), step("end", 1, -1))))
    changes = changes.groupBy("city", "at", "ends").agg(F.sum("active").alias("active"), F.count(F.lit(1)).alias("n"))
    active = running_sums(changes, "city", ["at", "ends"], week_of("at"), ["active"]).where("ends = 0")
    peaks = active.groupBy("city").agg(F.sum("n").alias("businesses"), F.max("active").alias("peak"), F.min(F.struct((-F.col("active")).alias("minus"), "at")).alias("first"))
    return peaks.select("city", "businesses", F.col("peak").alias("peak_businesses"), F.col("first.at").alias("peak_at"))


def business_review_streaks(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Each business's longest run of calendar months with a review in every one; of equal runs the latest.

    Months are reduced to one row for each business first. Within a run the
    month's number and its rank among the business's active months grow together.
    """
    months = reviews.select(F.col("rev_business_id").alias("business_id"), F.trunc("rev_date", "month").alias("month")).distinct()
    rank = F.row_number().over(Window.partitionBy("business_id").orderBy("month"))
    run = (F.year("month") * 12 + F.month("month") - rank).alias("run")
    runs = months.select("business_id", "month", run).groupBy("business_id", "run").agg(
        F.count(F.lit(1)).alias("months"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    best = runs.groupBy("business_id").agg(F.max(F.struct("months", "last_month", "first_month")).alias("best"), F.sum("months").alias("active_months"))
    return best.join(business.select("business_id", "name"), "business_id").select(
        "business_id", "name", "best.months", "best.first_month", "best.last_month", "active_months"
    )
