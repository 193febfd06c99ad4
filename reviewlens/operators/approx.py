"""Approximate aggregates: bounded memory per group, whatever the group's size.

* distinct reviewers per business: HyperLogLog sketches
  (``hll_sketch_agg``), bounded memory per business, exact for few reviewers, merged
  map-side, so the hottest business costs no more than any other.
* review length quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with rank error below 1/accuracy.
* frequent words: counts are combined map-side and only words at or above
  the support threshold are kept; the total token count is a scalar
  subquery, not a value pulled through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import whitespace_tokens


def distinct_reviewers_approx(reviews: DataFrame, log_size: int = 12) -> DataFrame:
    """Estimated distinct reviewers per business from sketches of 2 ** ``log_size`` cells."""
    return reviews.groupBy("rev_business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("rev_user_id", log_size)).cast("double").alias("approx_reviewers")
    )


def review_length_quantiles_approx(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year of rev_date: text count and approximate median and 90th percentile of text length."""
    texts = reviews.where(F.col("rev_text").isNotNull()).select(
        F.year("rev_date").alias("year"), F.length("rev_text").alias("_len")
    )
    q = F.percentile_approx("_len", [0.5, 0.9], accuracy)
    return texts.groupBy("year").agg(F.count(F.lit(1)).alias("n_texts"), q.alias("_q")).select(
        "year", "n_texts", F.col("_q")[0].cast("int").alias("p50_chars"), F.col("_q")[1].cast("int").alias("p90_chars")
    )


def frequent_words_approx(reviews: DataFrame, support: float = 0.005) -> DataFrame:
    """Words making up at least ``support`` of all white-space tokens, with their counts.

    The reported counts are exact, which satisfies any error allowance of
    the approximate form.
    """
    counts = (
        reviews.select(F.explode(whitespace_tokens(F.col("rev_text"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(support) * total)
