"""Search jobs over the search log: radius, embedding and keyword search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import search as ops
from reviewlens.plans.common import CURRENT_REVIEWS_SQL, reviews_now, table

SEARCH_TO_REVIEW_CONVERSION_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
q AS (SELECT DISTINCT request_id, user_id, requested_at, client FROM search_requests WHERE user_id IS NOT NULL),
m AS (
    SELECT q.request_id, q.requested_at, q.client, min(c.rev_date) AS review_at
    FROM q LEFT JOIN current_reviews c ON c.rev_user_id = q.user_id
        AND c.rev_date > q.requested_at AND c.rev_date <= q.requested_at + INTERVAL 30 DAY
    GROUP BY 1, 2, 3
)
SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month, client, count(*) AS requests,
       count(review_at) AS followed, count(review_at) / count(*) AS conversion,
       avg((epoch_us(review_at) - epoch_us(requested_at)) / 86400e6) AS avg_days
FROM m GROUP BY 1, 2
"""

KEYWORD_SEARCH_SQL = """
WITH q AS (
    SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query_text), '\\p{L}+')) AS term
    FROM (SELECT DISTINCT * EXCLUDE (query_embedding) FROM search_requests)
), b AS (
    SELECT DISTINCT business_id, stars,
           unnest(regexp_extract_all(lower(concat_ws(' ', name, categories)), '\\p{L}+')) AS term
    FROM businesses
), s AS (
    SELECT q.request_id, b.business_id, b.stars, count(*) AS score FROM q JOIN b ON q.term = b.term
    GROUP BY 1, 2, 3
)
SELECT request_id, business_id, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, stars DESC NULLS LAST, business_id) AS rank
    FROM s
) WHERE rank <= 5
"""

NEARBY_BUSINESSES_SQL = """
WITH r AS (
    SELECT DISTINCT request_id, latitude, longitude, coalesce(radius_km, 5.0) AS radius
    FROM search_requests
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
), b AS (
    SELECT business_id, latitude, longitude FROM businesses
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
), d AS (
    SELECT r.request_id, b.business_id, r.radius,
           2 * 6371.0088 * asin(least(1.0, sqrt(
               pow(sin((radians(b.latitude) - radians(r.latitude)) / 2), 2)
               + cos(radians(r.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(r.longitude)) / 2), 2)))) AS distance_km
    FROM r, b
)
SELECT request_id, business_id, distance_km, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, business_id) AS rank
    FROM d WHERE distance_km <= radius
) WHERE rank <= 5
"""

EMBEDDING_SEARCH_SQL = """
WITH q0 AS (
    SELECT DISTINCT ON (request_id) request_id, CAST(query_embedding AS DOUBLE[]) AS v
    FROM search_requests WHERE query_embedding IS NOT NULL
), b0 AS (
    SELECT business_id, CAST(embedding AS DOUBLE[]) AS v FROM business_embeddings WHERE embedding IS NOT NULL
), q AS (
    SELECT request_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM q0
), b AS (
    SELECT business_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM b0
), s AS (
    SELECT q.request_id, b.business_id,
           list_sum(list_transform(list_zip(q.v, b.v), lambda p: p[1] * p[2])) / (q.norm * b.norm) AS similarity
    FROM q, b WHERE q.norm > 0 AND b.norm > 0
)
SELECT request_id, business_id, similarity, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 6) DESC, business_id) AS rank FROM s
) WHERE rank <= 5
"""


def nearby_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return ops.nearby_businesses(table(spark, folder, "search_requests"), table(spark, folder, "businesses"))


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    return ops.embedding_search(
        table(spark, folder, "search_requests"), table(spark, folder, "business_embeddings")
    )


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    return ops.keyword_search(table(spark, folder, "search_requests"), table(spark, folder, "businesses"))


def search_to_review_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return ops.search_to_review_conversion(
        table(spark, folder, "search_requests"), reviews_now(spark, folder, ["rev_user_id", "rev_date"])
    )
