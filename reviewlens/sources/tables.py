"""Declared schemas of the raw extracts and the readers that use them.

Tables live as Parquet files named ``<table>.parquet`` in one folder. Readers
take that folder as an argument. Declaring the schema means a file with a
drifted type fails at read time instead of producing wrong numbers later.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()

BUSINESSES = T.StructType(
    [
        T.StructField("business_id", S),
        T.StructField("name", S),
        T.StructField("address", S),
        T.StructField("city", S),
        T.StructField("state", S),
        T.StructField("postal_code", S),
        T.StructField("latitude", D),
        T.StructField("longitude", D),
        T.StructField("stars", D),
        T.StructField("review_count", L),
        T.StructField("is_open", I),
        T.StructField("attributes", S),
        T.StructField("categories", S),
    ]
)

COMPLIMENTS = [
    "hot", "more", "profile", "cute", "list", "note",
    "plain", "cool", "funny", "writer", "photos",
]

REVIEWERS = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("user_name", S),
        T.StructField("user_review_count", L),
        T.StructField("user_since", TS),
        T.StructField("user_useful", L),
        T.StructField("user_funny", L),
        T.StructField("user_cool", L),
        T.StructField("user_elite", S),
        T.StructField("user_friends", S),
        T.StructField("user_fans", L),
        T.StructField("user_average_stars", D),
    ]
    + [T.StructField(f"user_compliment_{c}", L) for c in COMPLIMENTS]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", S),
        T.StructField("rev_user_id", S),
        T.StructField("rev_business_id", S),
        T.StructField("rev_stars", I),
        T.StructField("rev_date", TS),
        T.StructField("rev_useful", L),
        T.StructField("rev_funny", L),
        T.StructField("rev_cool", L),
        T.StructField("rev_text", S),
        T.StructField("loaded_at", TS),
    ]
)

CHECKINS = T.StructType(
    [T.StructField("business_id", S), T.StructField("checkin_dates", S)]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("user_id", S),
        T.StructField("query_text", S),
        T.StructField("latitude", D),
        T.StructField("longitude", D),
        T.StructField("radius_km", D),
        T.StructField("requested_at", TS),
        T.StructField("client", S),
        T.StructField("query_embedding", T.ArrayType(T.FloatType())),
    ]
)

BUSINESS_EMBEDDINGS = T.StructType(
    [
        T.StructField("business_id", S),
        T.StructField("model_version", S),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

WORD_TAGS = T.StructType([T.StructField("word", S), T.StructField("tag", S)])

SCHEMAS: Mapping[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "reviews": REVIEWS,
    "checkins": CHECKINS,
    "search_requests": SEARCH_REQUESTS,
    "business_embeddings": BUSINESS_EMBEDDINGS,
    "word_tags": WORD_TAGS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog, by bare or qualified name."""
    return spark.table(name)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def bounded_scan(df: DataFrame, key: str, n: int = 10000) -> DataFrame:
    """The first ``n`` rows by ``key``: a reproducible capped input for trials."""
    return df.orderBy(key).limit(n)
