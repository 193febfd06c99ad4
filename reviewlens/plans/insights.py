"""Jobs on what stands out: businesses, times, attributes and shared reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import activity, insights, standout
from reviewlens.plans.checkins import CHECKIN_ITEMS_SQL, business_profile
from reviewlens.plans.common import CURRENT_REVIEWS_SQL, result_table_name, reviews_now, table
from reviewlens.session import run_folder
from reviewlens.sources.stores import catalog_store

STANDOUT_BUSINESSES_SQL = f"""WITH {CHECKIN_ITEMS_SQL},
p AS (SELECT b.city, b.business_id, b.name, b.stars, b.review_count, coalesce(c.checkin_count, 0) AS checkin_count
      FROM businesses b LEFT JOIN counts c USING (business_id))
SELECT * FROM p WHERE NOT EXISTS (
    SELECT 1 FROM p q WHERE q.city IS NOT DISTINCT FROM p.city
    AND q.stars >= p.stars AND q.review_count >= p.review_count AND q.checkin_count >= p.checkin_count
    AND (q.stars > p.stars OR q.review_count > p.review_count OR q.checkin_count > p.checkin_count))
"""

CITY_BUSINESS_PEAKS_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
s AS (SELECT b.business_id, any_value(b.city) AS city, min(r.rev_date) AS start, max(r.rev_date) AS stop
      FROM current_reviews r JOIN businesses b ON b.business_id = r.rev_business_id GROUP BY 1),
a AS (SELECT s.city, s.start, count(*) AS active FROM (SELECT DISTINCT city, start FROM s) s
      JOIN s o ON o.city IS NOT DISTINCT FROM s.city AND s.start BETWEEN o.start AND o.stop GROUP BY 1, 2),
p AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY city ORDER BY active DESC, start) = 1)
SELECT n.city, n.businesses, p.active AS peak_businesses, p.start AS peak_at
FROM (SELECT city, count(*) AS businesses FROM s GROUP BY 1) n JOIN p ON p.city IS NOT DISTINCT FROM n.city
"""

BUSINESS_REVIEW_STREAKS_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
m AS (SELECT DISTINCT rev_business_id AS business_id, CAST(date_trunc('month', rev_date) AS DATE) AS month FROM current_reviews),
r AS (SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY business_id ORDER BY month) AS run FROM m),
g AS (SELECT business_id, count(*) AS months, min(month) AS first_month, max(month) AS last_month FROM r GROUP BY business_id, run)
SELECT b.business_id, b.name, g.months, g.first_month, g.last_month,
       CAST(sum(g.months) OVER (PARTITION BY b.business_id) AS BIGINT) AS active_months
FROM g JOIN businesses b USING (business_id)
QUALIFY row_number() OVER (PARTITION BY b.business_id ORDER BY g.months DESC, g.last_month DESC) = 1
"""

REVIEW_TOTALS_BY_LEVEL_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
r AS (SELECT b.state, b.city, CAST(year(c.rev_date) AS INTEGER) AS year, c.* FROM current_reviews c
      JOIN businesses b ON b.business_id = c.rev_business_id)
SELECT CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(state) = 0 THEN 'state' ELSE 'all' END AS level,
       state, city, year, count(*) AS reviews, avg(rev_stars) AS avg_stars,
       count(DISTINCT rev_user_id) AS reviewers, count(DISTINCT rev_business_id) AS businesses
FROM r GROUP BY GROUPING SETS ((), (year), (state), (state, year), (state, city), (state, city, year))
HAVING count(*) > 0
"""

ATTRIBUTE_RATINGS_SQL = """WITH k AS (
    SELECT stars, attributes, unnest(json_keys(attributes)) AS attribute FROM businesses
    WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'),
v AS (SELECT stars, attribute, lower(regexp_replace(trim(json_extract_string(attributes, '$."' || attribute || '"')), '^[uU]?''(.*)''$', '\\1')) AS value FROM k)
SELECT attribute, value, count(*) AS businesses, avg(stars) AS avg_stars,
       sum(sum(stars)) OVER (PARTITION BY attribute) / sum(count(stars)) OVER (PARTITION BY attribute) AS attribute_avg_stars
FROM v WHERE value NOT IN ('none', 'null') AND regexp_matches(value, '\\S') AND NOT regexp_matches(value, '^\\s*[\\[{]')
GROUP BY attribute, value
"""


def standout_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's businesses that no other one there beats in review count, stars and check-ins at once."""
    return standout.standout_businesses(business_profile(spark, folder))


def city_business_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many businesses each city had in activity at its peak, and when."""
    return activity.city_business_peaks(reviews_now(spark, folder, ["rev_business_id", "rev_date"]), table(spark, folder, "businesses"))


def business_review_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each business's longest run of months with reviews in every month."""
    return activity.business_review_streaks(reviews_now(spark, folder, ["rev_business_id", "rev_date"]), table(spark, folder, "businesses"))


def review_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Review totals overall, per state and per city, each by year and over all years."""
    reviews = reviews_now(spark, folder, ["rev_business_id", "rev_user_id", "rev_date", "rev_stars"])
    return insights.review_totals_by_level(reviews, table(spark, folder, "businesses")).where("reviews > 0")


def attribute_ratings(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Mean stars for every value of every business attribute; unreadable attributes go to a table of their own."""
    business = table(spark, folder, "businesses")
    catalog_store(insights.unreadable_attributes(business), result_table_name(database, "unreadable_attributes"))
    return insights.attribute_ratings(business)


def chain_shared_reviewers(spark: SparkSession, folder: str, sketches: str | None = None) -> DataFrame:
    """Estimates of the reviewers that the largest chains share, per year and for all time.

    One sketch for each chain and month is stored at ``sketches``, a new folder
    in the shared one by default; every period is answered from those alone.
    """
    business, sketches = table(spark, folder, "businesses"), sketches or run_folder(spark, "reviewer_sketches")
    reviews = reviews_now(spark, folder, ["rev_business_id", "rev_user_id", "rev_date"])
    insights.reviewer_sketches(reviews, business, insights.largest_chains(business)).write.parquet(sketches)
    return insights.shared_reviewers(spark.read.parquet(sketches))
