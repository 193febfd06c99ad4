"""Star rating from review text: a reproducible train/hold-out split and a text classifier.

The model is a Spark ML pipeline (letter-run tokens, hashed term counts,
IDF weighting, L1-regularised multinomial logistic regression), so fitting and scoring are
distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.hashing import unit_hash


def labelled_reviews(reviews: DataFrame, seed: int = 42, train: float = 0.8) -> DataFrame:
    """Current reviews with stars and non-blank text, tagged 'train' or 'test' by md5 of review_id."""
    return reviews.where(
        F.col("rev_stars").isNotNull() & F.col("rev_text").isNotNull() & F.col("rev_text").rlike(r"\S")
    ).select(
        "review_id", "rev_text", F.col("rev_stars").cast("int").alias("rev_stars"),
        F.when(unit_hash(seed, F.col("review_id")) < train, "train").otherwise("test").alias("split"),
    )


def star_pipeline(
    features: int = 1 << 14, iterations: int = 50, reg: float = 0.01, l1_share: float = 1.0
) -> Pipeline:
    """Letter-run tokens -> hashed term counts -> IDF -> multinomial logistic regression.

    The default penalty is pure L1: most words in reviews say nothing about
    the rating, and the sparse model keeps the ones that do.
    """
    tokens = RegexTokenizer(inputCol="rev_text", outputCol="_tokens", pattern=r"\p{L}+", gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=2)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=iterations, regParam=reg,
        elasticNetParam=l1_share, family="multinomial",
    )
    return Pipeline(stages=[tokens, tf, idf, model])


def fit_star_classifier(labelled: DataFrame) -> PipelineModel:
    train = labelled.where(F.col("split") == "train").withColumn("label", F.col("rev_stars").cast("double"))
    return star_pipeline().fit(train)


def predict_stars(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """(review_id, predicted_stars) for the hold-out rows."""
    test = labelled.where(F.col("split") == "test")
    return model.transform(test).select("review_id", F.col("prediction").cast("int").alias("predicted_stars"))
