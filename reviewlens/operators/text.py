"""Word statistics of review text: word rankings, word-cloud terms and the word graph.

All functions take current reviews. Tokens are produced per row by array
functions and exploded; counting is a partial-then-final hash aggregation, so
a very frequent word is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.hashing import unit_hash
from reviewlens.functions.ranking import top_k
from reviewlens.functions.text import adjacent_pairs, letter_tokens, space_tokens, whitespace_tokens

# Part-of-speech tags kept in the word cloud: nouns and adjectives.
DESCRIPTIVE_TAGS = ("NN", "NNS", "JJ", "JJR", "JJS")


def _word_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _ranked_words(tokens: DataFrame, k: int, stop_words: Sequence[str] | None = None) -> DataFrame:
    if stop_words:
        tokens = tokens.where(~F.col("word").isin(list(stop_words)))
    return top_k(_word_counts(tokens), k, [F.col("count").desc(), F.col("word").asc()])


def top_words(
    reviews: DataFrame, k: int = 20, stop_words: Sequence[str] | None = None, tokenizer=space_tokens
) -> DataFrame:
    """Most frequent tokens; by default split on single spaces with case and punctuation kept.

    ``tokenizer`` maps the text column to an array of tokens (see
    ``functions.text``); ``stop_words`` are left out of the counts.
    """
    tokens = reviews.select(F.explode(tokenizer(F.col("rev_text"))).alias("word"))
    return _ranked_words(tokens, k, stop_words)


def top_positive_words(
    reviews: DataFrame, k: int = 10, threshold: int = 3, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """``top_words`` over reviews with more than ``threshold`` stars."""
    return top_words(reviews.where(F.col("rev_stars") > threshold), k, stop_words)


def top_negative_words(
    reviews: DataFrame, k: int = 10, threshold: int = 3, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """Lower-cased white-space tokens of reviews with at most ``threshold`` stars."""
    neg = reviews.where(F.col("rev_stars") <= threshold)
    return top_words(neg, k, stop_words, whitespace_tokens)


def review_text_sample(
    reviews: DataFrame, fraction: float = 0.1, max_chars: int = 500, seed: int = 42
) -> DataFrame:
    """A reproducible hash sample of reviews with text, each text cut to ``max_chars`` characters."""
    keep = unit_hash(seed, F.col("review_id")) < F.lit(fraction)
    return reviews.where(F.col("rev_text").isNotNull() & keep).select(
        "review_id", F.substring("rev_text", 1, max_chars).alias("rev_text")
    )


def descriptive_terms(
    reviews: DataFrame,
    lexicon: DataFrame,
    k: int = 200,
    tags: Sequence[str] = DESCRIPTIVE_TAGS,
) -> DataFrame:
    """Word-cloud data: counts of nouns and adjectives with weight = count / largest count.

    Tokens are counted first and matched to the (word, tag) lexicon
    afterwards, so the lexicon join sees one row per distinct word.
    """
    counts = _word_counts(reviews.select(F.explode(letter_tokens(F.col("rev_text"))).alias("word")))
    words = lexicon.where(F.col("tag").isin(list(tags))).select("word")
    kept = counts.join(words, "word", "left_semi")
    top = top_k(kept, k, [F.col("count").desc(), F.col("word").asc()])
    # ``top`` holds at most k rows in one partition already, so a window over
    # all of it costs nothing and avoids evaluating the counts a second time.
    return top.select(
        "word", "count", (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight")
    )


def word_association_edges(reviews: DataFrame, min_weight: int = 1) -> DataFrame:
    """Undirected counts of adjacent letter tokens within a review; self-edges kept."""
    pairs = reviews.select(F.explode(adjacent_pairs(letter_tokens(F.col("rev_text")))).alias("p"))
    a, b = F.col("p.0"), F.col("p.1")
    return (
        pairs.groupBy(F.least(a, b).alias("word_a"), F.greatest(a, b).alias("word_b"))
        .agg(F.count(F.lit(1)).alias("weight"))
        .where(F.col("weight") >= min_weight)
    )
