"""Member analytics over the reviewer table: sign-up cohorts and leaderboards.

A member's cohort is the calendar year of ``user_since``. Counters such as
``user_review_count`` are the stored values, not counts of the review table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.ranking import top_k
from reviewlens.sources.tables import COMPLIMENTS



def _year():
    return F.year("user_since")


def _elite():
    return F.col("user_elite").isNotNull() & (F.col("user_elite") != "")


def users_joined_per_year(users: DataFrame) -> DataFrame:
    return (
        users.groupBy(_year().alias("joining_year"))
        .agg(F.count(F.lit(1)).alias("user_count"))
        .orderBy("joining_year")
    )


def top_reviewers(users: DataFrame, k: int = 20) -> DataFrame:
    """Highest stored review counts; namesakes stay separate rows."""
    return top_k(
        users.select("user_id", "user_name", "user_review_count"),
        k,
        [F.col("user_review_count").desc_nulls_last(), F.col("user_id").asc()],
    )


def top_users_by_fans(users: DataFrame, k: int = 20) -> DataFrame:
    return top_k(
        users.select("user_id", "user_name", "user_fans"),
        k,
        [F.col("user_fans").desc_nulls_last(), F.col("user_id").asc()],
    )


def elite_share_per_year(users: DataFrame) -> DataFrame:
    """Elite (any non-empty user_elite) and regular ('') members over all members of a cohort.

    A NULL user_elite is neither elite nor regular but stays in the denominator.
    """
    elite = F.sum(F.when(_elite(), 1).otherwise(0)).cast("bigint")
    return (
        users.groupBy(_year().alias("join_year"))
        .agg(
            elite.alias("elite_count"),
            F.sum(F.when(F.col("user_elite") == "", 1).otherwise(0)).cast("bigint").alias("regular_count"),
            (elite / F.count(F.lit(1))).alias("elite_ratio"),
        )
        .orderBy("join_year")
    )


def silent_share_per_year(users: DataFrame) -> DataFrame:
    """Members with user_review_count = 0, per cohort, and their share."""
    silent = F.sum(F.when(F.col("user_review_count") == 0, 1).otherwise(0)).cast("bigint")
    return (
        users.groupBy(_year().alias("join_year"))
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            silent.alias("silent_users"),
            (silent / F.count(F.lit(1))).alias("silent_user_ratio"),
        )
        .orderBy("join_year")
    )


def yearly_activity(users: DataFrame, checkin_per_year: DataFrame) -> DataFrame:
    """Cohort totals beside the check-ins made in that calendar year.

    ``checkin_per_year`` has columns (year, count) over valid check-in times.
    ``total_tips`` adds up the 11 compliment counters per member; a member with
    any NULL counter adds nothing. Check-in years without a cohort are absent.
    """
    tips = None
    for c in COMPLIMENTS:
        col = F.col(f"user_compliment_{c}")
        tips = col if tips is None else tips + col
    cohorts = users.groupBy(_year().alias("join_year")).agg(
        F.count_distinct("user_id").alias("new_users"),
        F.sum("user_review_count").cast("bigint").alias("total_reviews"),
        F.sum(F.when(_elite(), 1).otherwise(0)).cast("bigint").alias("elite_users"),
        F.sum(tips).cast("bigint").alias("total_tips"),
    )
    checkins = checkin_per_year.where(F.col("year").isNotNull()).select(
        F.col("year").alias("join_year"), F.col("count").alias("total_checkins")
    )
    return (
        cohorts.join(checkins, "join_year", "left")
        .select(
            "join_year", "new_users", "total_reviews", "elite_users", "total_tips",
            F.coalesce("total_checkins", F.lit(0)).cast("bigint").alias("total_checkins"),
        )
        .orderBy("join_year")
    )
