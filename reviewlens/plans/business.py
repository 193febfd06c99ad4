"""Business report: rankings and counts over the business table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import business as ops
from reviewlens.plans.common import report_counts_sql, table, write_result_tables

TOP_MERCHANTS_SQL = """
SELECT name, count(name) AS name_count FROM businesses
GROUP BY name ORDER BY name_count DESC, name ASC NULLS LAST LIMIT 20
"""

TOP_CITIES_SQL = """
SELECT city, count(*) AS merchant_count FROM businesses
GROUP BY city ORDER BY merchant_count DESC, city ASC NULLS LAST LIMIT 10
"""

TOP_STATES_SQL = """
SELECT state, count(*) AS merchant_count FROM businesses
GROUP BY state ORDER BY merchant_count DESC, state ASC NULLS LAST LIMIT 5
"""

TOP_MERCHANT_RATINGS_SQL = """
SELECT name, count(*) AS merchant_count, avg(stars) AS avg_rating FROM businesses
GROUP BY name ORDER BY merchant_count DESC, name ASC NULLS LAST LIMIT 20
"""

TOP_RATED_CITIES_SQL = """
SELECT city, avg(stars) AS avg_rating FROM businesses
GROUP BY city ORDER BY round(avg(stars), 6) DESC, city ASC NULLS LAST LIMIT 10
"""

DISTINCT_CATEGORIES_SQL = """
SELECT count(DISTINCT categories) AS unique_categories FROM businesses
"""

TOP_CATEGORIES_SQL = """
SELECT categories, count(*) AS category_count FROM businesses
GROUP BY categories ORDER BY category_count DESC, categories ASC NULLS LAST LIMIT 10
"""

FIVE_STAR_MERCHANTS_SQL = """
SELECT name, count(*) AS five_star_count FROM businesses WHERE stars = 5.0
GROUP BY name ORDER BY five_star_count DESC, name ASC NULLS LAST LIMIT 20
"""

CUISINE_COUNTS_SQL = """
SELECT CAST(sum(CASE WHEN contains(categories, 'Chinese') THEN 1 ELSE 0 END) AS BIGINT) AS chinese_count,
       CAST(sum(CASE WHEN contains(categories, 'American') THEN 1 ELSE 0 END) AS BIGINT) AS american_count,
       CAST(sum(CASE WHEN contains(categories, 'Mexican') THEN 1 ELSE 0 END) AS BIGINT) AS mexican_count
FROM businesses WHERE contains(categories, 'Restaurants')
"""

CUISINE_REVIEW_TOTALS_SQL = """
SELECT CAST(sum(CASE WHEN contains(categories, 'Chinese') THEN review_count ELSE 0 END) AS BIGINT) AS chinese_reviews,
       CAST(sum(CASE WHEN contains(categories, 'American') THEN review_count ELSE 0 END) AS BIGINT) AS american_reviews,
       CAST(sum(CASE WHEN contains(categories, 'Mexican') THEN review_count ELSE 0 END) AS BIGINT) AS mexican_reviews
FROM businesses WHERE contains(categories, 'Restaurants')
"""

CUISINE_RATING_DISTRIBUTION_SQL = """
SELECT CASE WHEN contains(categories, 'Chinese') THEN 'Chinese'
            WHEN contains(categories, 'American') THEN 'American'
            WHEN contains(categories, 'Mexican') THEN 'Mexican' END AS restaurant_type,
       stars, count(*) AS rating_count
FROM businesses WHERE contains(categories, 'Restaurants')
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

CATEGORY_LABEL_STATS_SQL = """
WITH l AS (
    SELECT DISTINCT business_id, stars, review_count,
           regexp_replace(unnest(string_split(categories, ',')), '^\\s+|\\s+$', '', 'g') AS label
    FROM businesses
)
SELECT label, count(*) AS businesses, avg(stars) AS avg_stars, CAST(sum(review_count) AS BIGINT) AS total_review_count
FROM l WHERE label <> '' GROUP BY label ORDER BY businesses DESC, label
"""

BUSINESS_REPORT_JOB_SQL = report_counts_sql(
    {
        "top_merchants": TOP_MERCHANTS_SQL,
        "top_cities": TOP_CITIES_SQL,
        "top_states": TOP_STATES_SQL,
        "top_merchant_ratings": TOP_MERCHANT_RATINGS_SQL,
        "top_rated_cities": TOP_RATED_CITIES_SQL,
        "distinct_categories": DISTINCT_CATEGORIES_SQL,
        "top_categories": TOP_CATEGORIES_SQL,
        "five_star_merchants": FIVE_STAR_MERCHANTS_SQL,
        "cuisine_counts": CUISINE_COUNTS_SQL,
        "cuisine_review_totals": CUISINE_REVIEW_TOTALS_SQL,
        "cuisine_rating_distribution": CUISINE_RATING_DISTRIBUTION_SQL,
    }
)


def _b(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "businesses")


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_merchants(_b(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_cities(_b(spark, folder))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_states(_b(spark, folder))


def top_merchant_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_merchant_ratings(_b(spark, folder))


def top_rated_cities(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_rated_cities(_b(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_categories(_b(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_categories(_b(spark, folder))


def five_star_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return ops.five_star_merchants(_b(spark, folder))


def cuisine_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cuisine_counts(_b(spark, folder))


def cuisine_review_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cuisine_review_totals(_b(spark, folder))


def cuisine_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cuisine_rating_distribution(_b(spark, folder))


def category_label_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.category_label_stats(_b(spark, folder))


def business_results(business: DataFrame) -> dict[str, DataFrame]:
    """All eleven business results with default parameters, by query name."""
    return {
        "top_merchants": ops.top_merchants(business),
        "top_cities": ops.top_cities(business),
        "top_states": ops.top_states(business),
        "top_merchant_ratings": ops.top_merchant_ratings(business),
        "top_rated_cities": ops.top_rated_cities(business),
        "distinct_categories": ops.distinct_categories(business),
        "top_categories": ops.top_categories(business),
        "five_star_merchants": ops.five_star_merchants(business),
        "cuisine_counts": ops.cuisine_counts(business),
        "cuisine_review_totals": ops.cuisine_review_totals(business),
        "cuisine_rating_distribution": ops.cuisine_rating_distribution(business),
    }


def business_report_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write every business result as a table named after its query; one row per table.

    The business table is cached while the eleven results, which all scan
    the same few columns, are written; the returned counts read the written
    tables.
    """
    business = _b(spark, folder).cache()
    try:
        return write_result_tables(spark, business_results(business), database)
    finally:
        business.unpersist()
