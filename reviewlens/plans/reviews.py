"""Review, rating and reconciliation jobs over the current reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import checkins as checkin_ops
from reviewlens.operators import reviews as ops
from reviewlens.plans.common import CURRENT_REVIEWS_SQL, report_counts_sql, reviews_now, table, write_result_tables

REVIEWS_PER_YEAR_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT CAST(year(rev_date) AS INTEGER) AS year, count(*) AS review_count
FROM current_reviews GROUP BY 1 ORDER BY 1
"""

REVIEW_VOTE_TOTALS_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT CAST(sum(rev_useful) AS BIGINT) AS total_useful, CAST(sum(rev_funny) AS BIGINT) AS total_funny,
       CAST(sum(rev_cool) AS BIGINT) AS total_cool
FROM current_reviews
"""

USER_REVIEWS_PER_YEAR_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT rev_user_id, CAST(year(rev_date) AS INTEGER) AS year, count(*) AS review_count
FROM current_reviews GROUP BY 1, 2 ORDER BY year, review_count DESC, rev_user_id
"""

RATING_DISTRIBUTION_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT rev_stars AS rating, count(rev_stars) AS count FROM current_reviews GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

RATINGS_PER_WEEKDAY_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT dayname(rev_date) AS day_of_week, CAST(isodow(rev_date) AS INTEGER) AS day_order, count(*) AS count
FROM current_reviews GROUP BY 1, 2 ORDER BY 2
"""

FIVE_STAR_BUSINESSES_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT b.business_id, b.name, c.n AS five_star_count
FROM (SELECT rev_business_id, count(*) AS n FROM current_reviews WHERE rev_stars = 5 GROUP BY 1) c
JOIN businesses b ON b.business_id = c.rev_business_id
ORDER BY five_star_count DESC, b.business_id LIMIT 10
"""

REVIEWS_PER_CITY_YEAR_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT b.city, CAST(year(r.rev_date) AS INTEGER) AS year, count(*) AS reviews,
       avg(r.rev_stars) AS avg_stars, count(DISTINCT r.rev_business_id) AS businesses_reviewed
FROM current_reviews r JOIN businesses b ON b.business_id = r.rev_business_id
GROUP BY 1, 2
"""

MONTHLY_BUSINESS_TREND_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
m AS (
    SELECT r.rev_business_id AS business_id, CAST(date_trunc('month', r.rev_date) AS DATE) AS month,
           count(*) AS reviews, avg(r.rev_stars) AS avg_stars
    FROM current_reviews r WHERE r.rev_business_id IN (SELECT business_id FROM businesses)
    GROUP BY 1, 2
)
SELECT business_id, month, reviews, avg_stars,
       CAST(sum(reviews) OVER (PARTITION BY business_id ORDER BY year(month) * 12 + month(month)
                               RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3m_reviews
FROM m
"""

STAR_RATING_RECONCILIATION_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
m AS (SELECT rev_business_id, avg(rev_stars) AS computed_mean FROM current_reviews
      WHERE rev_stars IS NOT NULL GROUP BY 1)
SELECT b.business_id, b.stars AS stored_stars, m.computed_mean,
       floor(m.computed_mean * 2 + 0.5) / 2 AS computed_stars,
       b.stars = floor(m.computed_mean * 2 + 0.5) / 2 AS matches,
       b.stars - m.computed_mean AS diff
FROM businesses b JOIN m ON m.rev_business_id = b.business_id
"""

MEMBER_STATS_RECONCILIATION_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
m AS (SELECT rev_user_id, count(*) AS n, avg(rev_stars) AS a FROM current_reviews GROUP BY 1)
SELECT u.user_id, u.user_review_count AS stored_review_count, u.user_average_stars AS stored_average_stars,
       coalesce(m.n, 0) AS reviews, m.a AS average_stars,
       u.user_review_count - coalesce(m.n, 0) AS count_gap
FROM reviewers u LEFT JOIN m ON m.rev_user_id = u.user_id
"""

ORPHAN_REVIEW_REPORT_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
f AS (
    SELECT review_id, rev_user_id, rev_business_id,
           rev_business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL) AS nb,
           rev_user_id NOT IN (SELECT user_id FROM reviewers WHERE user_id IS NOT NULL) AS nu
    FROM current_reviews
)
SELECT review_id, rev_user_id, rev_business_id,
       CASE WHEN nb AND nu THEN 'both' WHEN nb THEN 'business' ELSE 'user' END AS missing
FROM f WHERE nb OR nu
"""

FIRST_REVIEWS_BY_ID_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT review_id, rev_user_id, rev_business_id, rev_stars, rev_date, rev_useful, rev_funny,
       rev_cool, rev_text, loaded_at
FROM current_reviews ORDER BY review_id LIMIT 10000
"""

BUSINESS_SCORECARD_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
rows AS (SELECT DISTINCT business_id, checkin_dates FROM checkins),
counts AS (SELECT business_id, CAST(coalesce(sum(len(string_split(checkin_dates, ','))), 0) AS BIGINT) AS checkin_count
           FROM rows GROUP BY 1),
per AS (SELECT rev_business_id, count(*) AS n, avg(rev_stars) AS a, count(DISTINCT rev_user_id) AS u,
               max(rev_date) AS last_review_at FROM current_reviews GROUP BY 1)
SELECT b.business_id, b.name, b.stars AS stored_stars, b.review_count AS stored_review_count,
       coalesce(per.n, 0) AS reviews, per.a AS avg_review_stars, coalesce(per.u, 0) AS reviewers,
       per.last_review_at, coalesce(c.checkin_count, 0) AS checkin_count
FROM businesses b LEFT JOIN per ON per.rev_business_id = b.business_id
LEFT JOIN counts c ON c.business_id = b.business_id
"""

REVIEW_FEED_LATENCY_SQL = """
WITH f AS (
    SELECT review_id, min(loaded_at) AS first_loaded, arg_min(rev_date, loaded_at) AS rev_date
    FROM reviews GROUP BY 1
), d AS (
    SELECT CAST(date_trunc('month', first_loaded) AS DATE) AS load_month,
           datediff('day', CAST(rev_date AS DATE), CAST(first_loaded AS DATE)) AS delay
    FROM f
)
SELECT load_month, count(*) AS reviews, CAST(sum(CASE WHEN delay > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_reviews,
       avg(delay) AS avg_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1 ORDER BY 1
"""

RATING_REPORT_JOB_SQL = report_counts_sql(
    {
        "rating_distribution": RATING_DISTRIBUTION_SQL,
        "ratings_per_weekday": RATINGS_PER_WEEKDAY_SQL,
        "five_star_businesses": FIVE_STAR_BUSINESSES_SQL,
    }
)


def reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reviews_per_year(reviews_now(spark, folder, ["rev_date"]))


def review_vote_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.review_vote_totals(reviews_now(spark, folder, ["rev_useful", "rev_funny", "rev_cool"]))


def user_reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.user_reviews_per_year(reviews_now(spark, folder, ["rev_user_id", "rev_date"]))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rating_distribution(reviews_now(spark, folder, ["rev_stars"]))


def ratings_per_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ratings_per_weekday(reviews_now(spark, folder, ["rev_date"]))


def five_star_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return ops.five_star_businesses(
        reviews_now(spark, folder, ["rev_business_id", "rev_stars"]), table(spark, folder, "businesses")
    )


CITY_RATING_TREND_SQL = f"""
WITH {CURRENT_REVIEWS_SQL},
trend AS (
    SELECT city, CAST(date_trunc('quarter', rev_date) AS DATE) AS quarter,
           count(*) AS reviews, avg(rev_stars) AS avg_stars
    FROM current_reviews JOIN businesses ON rev_business_id = business_id
    WHERE rev_stars IS NOT NULL GROUP BY 1, 2
)
SELECT a.city, a.quarter, a.reviews, a.avg_stars, a.avg_stars - b.avg_stars AS change
FROM trend a LEFT JOIN trend b
  ON a.city IS NOT DISTINCT FROM b.city AND b.quarter = a.quarter - INTERVAL 3 MONTH"""

MEMBER_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_REVIEWS_SQL},
active AS (SELECT DISTINCT rev_user_id, year(rev_date) AS y FROM current_reviews),
cohorts AS (SELECT year(user_since) AS join_year, count(*) AS members FROM reviewers GROUP BY 1),
years AS (SELECT unnest(range(2000, (SELECT max(y) + 1 FROM active))) AS y)
SELECT CAST(join_year AS INT) AS join_year, CAST(years.y AS INT) AS activity_year, members,
       coalesce(n, 0) AS active_members, coalesce(n, 0) / members AS retention
FROM cohorts JOIN years ON years.y > join_year
LEFT JOIN (
    SELECT year(user_since) AS joined, y, count(*) AS n
    FROM active JOIN reviewers ON rev_user_id = user_id GROUP BY 1, 2
) AS found ON joined = join_year AND found.y = years.y"""


def city_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ops.city_rating_trend(
        reviews_now(spark, folder, ["rev_business_id", "rev_date", "rev_stars"]),
        table(spark, folder, "businesses"),
    )


def member_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return ops.member_cohort_retention(
        reviews_now(spark, folder, ["rev_user_id", "rev_date"]), table(spark, folder, "reviewers")
    )


def reviews_per_city_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reviews_per_city_year(
        reviews_now(spark, folder, ["rev_business_id", "rev_date", "rev_stars"]),
        table(spark, folder, "businesses"),
    )


def monthly_business_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ops.monthly_business_trend(
        reviews_now(spark, folder, ["rev_business_id", "rev_date", "rev_stars"]),
        table(spark, folder, "businesses"),
    )


def business_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return ops.business_scorecard(
        reviews_now(spark, folder, ["rev_business_id", "rev_user_id", "rev_stars", "rev_date"]),
        table(spark, folder, "businesses"),
        checkin_ops.checkin_counts(table(spark, folder, "checkins")),
    )


def star_rating_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.star_rating_reconciliation(
        reviews_now(spark, folder, ["rev_business_id", "rev_stars"]), table(spark, folder, "businesses")
    )


def member_stats_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.member_stats_reconciliation(
        reviews_now(spark, folder, ["rev_user_id", "rev_stars"]), table(spark, folder, "reviewers")
    )


def orphan_review_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orphan_review_report(
        reviews_now(spark, folder, ["review_id", "rev_user_id", "rev_business_id"]),
        table(spark, folder, "businesses"),
        table(spark, folder, "reviewers"),
    )


def first_reviews_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return ops.first_reviews_by_id(table(spark, folder, "reviews"))


def review_feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    return ops.review_feed_latency(table(spark, folder, "reviews"))


def rating_report_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write star distribution, weekday pattern and five-star leaders as tables."""
    reviews = reviews_now(spark, folder, ["rev_business_id", "rev_stars", "rev_date"]).cache()
    results = {
        "rating_distribution": ops.rating_distribution(reviews),
        "ratings_per_weekday": ops.ratings_per_weekday(reviews),
        "five_star_businesses": ops.five_star_businesses(reviews, table(spark, folder, "businesses")),
    }
    try:
        return write_result_tables(spark, results, database)
    finally:
        reviews.unpersist()
