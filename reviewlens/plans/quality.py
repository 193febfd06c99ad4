"""Approximate review statistics and the star-rating classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import approx, classify
from reviewlens.plans.common import CURRENT_REVIEWS_SQL, reviews_now

FREQUENT_WORDS_APPROX_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
t AS (SELECT unnest(regexp_split_to_array(lower(rev_text), '\\s+')) AS word FROM current_reviews
      WHERE rev_text IS NOT NULL),
c AS (SELECT word, count(*) AS approx_count FROM t WHERE word <> '' GROUP BY 1)
SELECT word, approx_count FROM c WHERE approx_count >= 0.005 * (SELECT sum(approx_count) FROM c)
"""


def distinct_reviewers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_reviewers_approx(reviews_now(spark, folder, ["rev_business_id", "rev_user_id"]))


def review_length_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.review_length_quantiles_approx(reviews_now(spark, folder, ["rev_date", "rev_text"]))


def frequent_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.frequent_words_approx(reviews_now(spark, folder, ["rev_text"]))


def review_star_classifier(spark: SparkSession, folder: str) -> DataFrame:
    labelled = classify.labelled_reviews(reviews_now(spark, folder, ["review_id", "rev_text", "rev_stars"]))
    return classify.predict_stars(classify.fit_star_classifier(labelled), labelled)
