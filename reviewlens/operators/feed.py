"""The review feed: deliveries, re-deliveries and edits reduced to current reviews.

The feed may deliver a review several times: exact re-deliveries and edited
versions carrying the same ``review_id`` and a later ``loaded_at``. Every
review analysis reads the *current* version of each review.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVIEW_COLUMNS = [
    "review_id", "rev_user_id", "rev_business_id", "rev_stars", "rev_date",
    "rev_useful", "rev_funny", "rev_cool", "rev_text", "loaded_at",
]


def current_reviews(reviews: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per review_id, the row with the greatest loaded_at (copies count once).

    Only ``columns`` (plus the two key columns) travel through the shuffle, so
    a query that needs the review date alone never reads the text. The
    row_number filter is planned as a partial WindowGroupLimit before the
    exchange and a final one after it: re-deliveries are dropped map-side.
    """
    cols = list(columns) if columns is not None else list(REVIEW_COLUMNS)
    keep = list(dict.fromkeys(["review_id", "loaded_at", *cols]))
    w = Window.partitionBy("review_id").orderBy(F.col("loaded_at").desc())
    return (
        reviews.select(*keep)
        .withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .select(*cols)
    )


def review_history(feed: DataFrame) -> DataFrame:
    """Every delivered version of each review with its period of validity; copies of a version count once.

    The rows valid at a time are the review table as it stood then:
    ``valid_from <= t and (valid_to is null or valid_to > t)``.
    """
    versions = feed.repartition("review_id").dropDuplicates(["review_id", "loaded_at"])
    w = Window.partitionBy("review_id").orderBy("loaded_at")
    return versions.select(
        "review_id",
        F.row_number().over(w).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
        "rev_user_id", "rev_business_id", "rev_stars",
        (F.col("rev_stars") - F.lag("rev_stars").over(w)).alias("stars_change"),
        "rev_date", "rev_useful", "rev_funny", "rev_cool", "rev_text",
    )
