"""Review text jobs: word rankings, the word-cloud sample and terms, the word graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import reviews as review_ops
from reviewlens.operators import text as ops
from reviewlens.plans import reviews as review_plans
from reviewlens.plans.common import CURRENT_REVIEWS_SQL, report_counts_sql, reviews_now, table, write_result_tables
from reviewlens.session import ensure_checkpoint_dir

TOP_WORDS_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(rev_text, ' ')) AS word FROM current_reviews WHERE rev_text IS NOT NULL)
GROUP BY word ORDER BY count DESC, word LIMIT 20
"""

TOP_POSITIVE_WORDS_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(rev_text, ' ')) AS word FROM current_reviews
      WHERE rev_text IS NOT NULL AND rev_stars > 3)
GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

TOP_NEGATIVE_WORDS_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(rev_text), '\\s+')) AS word FROM current_reviews
      WHERE rev_text IS NOT NULL AND rev_stars <= 3)
WHERE word <> ''
GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

REVIEW_TEXT_SAMPLE_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT review_id, substr(rev_text, 1, 500) AS rev_text FROM current_reviews
WHERE rev_text IS NOT NULL
  AND CAST(('0x' || substr(md5('42:' || review_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
"""

DESCRIPTIVE_TERMS_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
tokens AS (SELECT unnest(regexp_extract_all(lower(rev_text), '\\p{{L}}+')) AS word FROM current_reviews),
counts AS (SELECT word, count(*) AS count FROM tokens
           WHERE word IN (SELECT word FROM word_tags WHERE tag IN ('NN', 'NNS', 'JJ', 'JJR', 'JJS'))
           GROUP BY word ORDER BY count DESC, word LIMIT 200)
SELECT word, count, count / max(count) OVER () AS weight FROM counts
"""

WORD_ASSOCIATION_EDGES_SQL = f"""WITH {CURRENT_REVIEWS_SQL},
t AS (SELECT review_id, regexp_extract_all(lower(rev_text), '\\p{{L}}+') AS toks FROM current_reviews),
p AS (SELECT toks[i] AS a, toks[i + 1] AS b FROM t, range(1, len(toks)) r(i) WHERE len(toks) >= 2)
SELECT least(a, b) AS word_a, greatest(a, b) AS word_b, count(*) AS weight FROM p GROUP BY 1, 2
"""

REVIEW_REPORT_JOB_SQL = report_counts_sql(
    {
        "reviews_per_year": review_plans.REVIEWS_PER_YEAR_SQL,
        "review_vote_totals": review_plans.REVIEW_VOTE_TOTALS_SQL,
        "user_reviews_per_year": review_plans.USER_REVIEWS_PER_YEAR_SQL,
        "top_words": TOP_WORDS_SQL,
        "top_positive_words": TOP_POSITIVE_WORDS_SQL,
        "top_negative_words": TOP_NEGATIVE_WORDS_SQL,
        "review_text_sample": REVIEW_TEXT_SAMPLE_SQL,
        "descriptive_terms": DESCRIPTIVE_TERMS_SQL,
        "word_association_edges": WORD_ASSOCIATION_EDGES_SQL,
    }
)


def _text(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    return reviews_now(spark, folder, ["rev_text", *extra])


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_words(_text(spark, folder))


def top_positive_words(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_positive_words(_text(spark, folder, ["rev_stars"]))


def top_negative_words(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_negative_words(_text(spark, folder, ["rev_stars"]))


def review_text_sample(spark: SparkSession, folder: str) -> DataFrame:
    return ops.review_text_sample(_text(spark, folder, ["review_id"]))


def descriptive_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ops.descriptive_terms(_text(spark, folder), table(spark, folder, "word_tags"))


def word_association_edges(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_association_edges(_text(spark, folder))


def review_report_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write the nine review results as tables; one row per table.

    Current reviews are computed once and checkpointed to the shared folder,
    so the nine results share one deduplication instead of repeating it.
    """
    ensure_checkpoint_dir(spark)
    reviews = reviews_now(spark, folder).checkpoint(eager=True)
    lexicon = table(spark, folder, "word_tags")
    results = {
        "reviews_per_year": review_ops.reviews_per_year(reviews),
        "review_vote_totals": review_ops.review_vote_totals(reviews),
        "user_reviews_per_year": review_ops.user_reviews_per_year(reviews),
        "top_words": ops.top_words(reviews),
        "top_positive_words": ops.top_positive_words(reviews),
        "top_negative_words": ops.top_negative_words(reviews),
        "review_text_sample": ops.review_text_sample(reviews),
        "descriptive_terms": ops.descriptive_terms(reviews, lexicon),
        "word_association_edges": ops.word_association_edges(reviews),
    }
    return write_result_tables(spark, results, database)
