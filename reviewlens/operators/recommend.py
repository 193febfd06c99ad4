"""Business recommendation by non-negative matrix factorisation (ALS).

The chain is: interactions -> dense integer ids -> reproducible train/test
split -> ALS factors -> top-k businesses per member -> decoded and named
recommendations -> explanation prompts.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.blocks import paired_blocks
from reviewlens.functions.hashing import unit_hash
from reviewlens.functions.products import sparse_products
from reviewlens.functions.ranking import top_k, top_k_per_group
from reviewlens.functions.text import letter_tokens
from reviewlens.session import ensure_checkpoint_dir

# The Pandas functions below run in Python workers; shipping them by value
# means executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_BLOCKS = 64  # into which businesses are cut by the length of their factors

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def interactions(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """One (member, business, rating) triple per current review with stars of a known business.

    Repeated reviews of one business by a member stay separate rows.
    """
    known = business.select(F.col("business_id").alias("rev_business_id"))
    return (
        reviews.where(F.col("rev_stars").isNotNull())
        .join(known, "rev_business_id", "left_semi")
        .select(
            "review_id",
            F.col("rev_user_id").alias("user_id"),
            F.col("rev_business_id").alias("business_id"),
            F.col("rev_stars").cast("int").alias("rating"),
        )
    )


def dense_index_by(values: DataFrame, side: str, column: str) -> DataFrame:
    """Number the distinct non-NULL ``column`` values 0..n-1 in ascending order, separately per ``side``.

    The (side, id) pairs are range-partitioned and sorted once; every row gets
    its partition and position from ``monotonically_increasing_id``; the
    sorted result is checkpointed so partition boundaries cannot change
    between the two uses below. Per (partition, side) sizes - a table with at
    most partitions x sides rows - give every run of ids its offset. Nothing
    is gathered into one task and no id passes through the driver.
    """
    ensure_checkpoint_dir(values.sparkSession)
    tagged = (
        values.select(F.col(side).alias("side"), F.col(column).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .orderBy("side", "id")
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    )
    runs = tagged.groupBy("side", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy("side").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "side", "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # offsets has at most (partitions x sides) rows: a size bound, so broadcast is safe.
    return tagged.join(F.broadcast(offsets), ["side", "_part"]).select(
        "side", "id", (F.col("_offset") + F.col("_local") - F.col("_first")).cast("int").alias("index")
    )


def dense_index(values: DataFrame, column: str) -> DataFrame:
    """Number the distinct non-NULL values of ``column`` 0..n-1 in ascending order: (id, index)."""
    return dense_index_by(values.withColumn("_side", F.lit("")), "_side", column).select("id", "index")


def id_index(inter: DataFrame) -> DataFrame:
    """Dense indexes of member ids and business ids: (side, id, index), both sides in one pass."""
    sides = inter.select(F.lit("user").alias("_side"), F.col("user_id").alias("_id")).unionByName(
        inter.select(F.lit("business").alias("_side"), F.col("business_id").alias("_id"))
    )
    return dense_index_by(sides, "_side", "_id")


def side_map(index: DataFrame, side: str, id_col: str, index_col: str) -> DataFrame:
    return index.where(F.col("side") == side).select(
        F.col("id").alias(id_col), F.col("index").alias(index_col)
    )


def indexed_interactions(inter: DataFrame, index: DataFrame) -> DataFrame:
    return (
        inter.join(side_map(index, "user", "user_id", "user_index"), "user_id")
        .join(side_map(index, "business", "business_id", "business_index"), "business_id")
        .select("review_id", "user_id", "business_id", "rating", "user_index", "business_index")
    )


def split_column(seed: int = 42, train: float = 0.8) -> Column:
    """'train' when the md5 bucket of (member, business) is below ``train``, else 'test'."""
    return F.when(unit_hash(seed, F.col("user_id"), F.col("business_id")) < train, "train").otherwise("test")


def train_test_split(inter: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Reproducible 80/20 split; all interactions of a (member, business) pair share a side."""
    return inter.withColumn("split", split_column(seed, train))


def als_estimator(
    rank: int = 10, reg: float = 0.1, iterations: int = 10, seed: int = 42, blocks: int = 10
) -> ALS:
    return ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        regParam=reg,
        maxIter=iterations,
        seed=seed,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        userCol="user_index",
        itemCol="business_index",
        ratingCol="rating",
    )


def fit_als(
    train: DataFrame, rank: int = 10, reg: float = 0.1, iterations: int = 10, seed: int = 42, blocks: int | None = None
) -> ALSModel:
    """Explicit-feedback, non-negative ALS on (user_index, business_index, rating).

    Each side is trained in ``blocks`` tasks: by default as many as the
    cluster runs at once, and 10 at least.
    """
    ensure_checkpoint_dir(train.sparkSession)
    blocks = blocks or max(10, train.sparkSession.sparkContext.defaultParallelism)
    data = train.select("user_index", "business_index", F.col("rating").cast("float").alias("rating"))
    return als_estimator(rank, reg, iterations, seed, blocks).fit(data)


def als_factors(model: ALSModel, index: DataFrame) -> DataFrame:
    """Factor vectors as rows: (side, id, factor, value)."""
    def side(frame: DataFrame, name: str) -> DataFrame:
        ids = side_map(index, name, "id", "_index")
        return frame.join(ids, frame["id"] == ids["_index"]).select(
            F.lit(name).alias("side"), ids["id"], F.posexplode("features").alias("factor", "value")
        )

    return side(model.userFactors, "user").unionByName(side(model.itemFactors, "business")).select(
        "side", "id", F.col("factor").cast("int"), F.col("value").cast("float")
    )


def _best_businesses(k: int, slice_rows: int = 4096):
    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_index": [], "business_index": [], "rating": []})
        items = items.sort_values("business_index")
        ids, factors = items["business_index"].to_numpy(), np.stack(items["features"]).astype(np.float64)
        own = np.stack(users["features"]).astype(np.float64)
        ratings, places = np.zeros((len(users), 0), np.float32), np.zeros((len(users), 0), np.int64)
        for i in range(0, len(items), slice_rows):
            new = (own @ factors[i : i + slice_rows].T).astype(np.float32)
            ratings = np.concatenate([ratings, new], axis=1)
            places = np.concatenate([places, np.broadcast_to(np.arange(i, i + new.shape[1]), new.shape)], axis=1)
            # The items are in index order, which a stable sort keeps among equal ratings.
            order = np.argsort(-ratings, axis=1, kind="stable")[:, :k]
            ratings, places = np.take_along_axis(ratings, order, 1), np.take_along_axis(places, order, 1)
        return pd.DataFrame({
            "user_index": np.repeat(users["user_index"].to_numpy(), ratings.shape[1]),
            "business_index": ids[places.reshape(-1)],
            "rating": ratings.reshape(-1),
        })

    return best


def _length(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def reachable_blocks(users: DataFrame, found: DataFrame, longest: list[float], k: int) -> DataFrame:
    """(user_index, features, block) of further blocks of businesses that could enter a member's best ``k``.

    ``longest`` holds the greatest factor length of each block, in falling
    order. No rating exceeds the product of both lengths, so a member whose
    k-th rating in ``found`` is above that has no use for a block.
    """
    floor = found.where(F.col("rank") == k).select("user_index", (F.col("rating").cast("double") * (1 - 1e-5)).alias("_floor"))
    reach = F.size(F.filter(F.array(*map(F.lit, longest)), lambda bound: bound * F.col("_length") >= F.coalesce("_floor", F.lit(0.0))))
    return (
        users.withColumn("_length", _length("features")).join(floor, "user_index", "left")
        .withColumn("_reach", reach).where("_reach > 1")
        .select("user_index", "features", F.explode(F.sequence(F.lit(1), F.col("_reach") - 1)).alias("block"))
    )


def best_products(users: DataFrame, items: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
    """(user_index, business_index, rating, rank): each member's k highest inner products, ties by the lower index.

    Businesses are cut into blocks by the length of their factors. All members
    are compared with the longest ones first, and with a further block only if
    its lengths allow a rating among their best so far.
    """
    items = items.withColumn("_length", _length("features")).checkpoint(eager=True)
    blocks = min(MOST_BLOCKS, max(1, math.ceil(items.count() / block_rows)))
    cuts = items.approxQuantile("_length", [1 - i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    block = sum((F.when(F.col("_length") < cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    items = items.withColumn("block", block)
    longest = {r["block"]: r["longest"] for r in items.groupBy("block").agg(F.max("_length").alias("longest")).collect()}
    items, order = items.drop("_length"), [F.col("rating").desc(), F.col("business_index").asc()]
    schema = "user_index int, business_index int, rating float"
    first = items.where("block = 0").drop("block")
    found = paired_blocks(users, first, "user_index", "business_index", block_rows).applyInPandas(_best_businesses(k), schema)
    found = top_k_per_group(found, ["user_index"], order, k)
    if len(longest) <= 1:
        return found
    found, bounds, bound = found.checkpoint(eager=True), [], 0.0
    for b in range(blocks - 1, -1, -1):  # a block may be empty where many lengths are equal
        bound = max(bound, longest.get(b, 0.0))
        bounds.insert(0, bound)
    shares = max(1, math.ceil(users.count() / block_rows))
    more = reachable_blocks(users, found, bounds, k).withColumn("_users", F.pmod(F.xxhash64("user_index"), F.lit(shares))).checkpoint(eager=True)
    wanted = more.select(F.col("_users").alias("_for"), F.col("block").alias("_of")).distinct()
    there = items.join(wanted, F.col("block") == F.col("_of")).drop("block")
    better = more.groupBy("_users", "block").cogroup(there.groupBy("_for", "_of")).applyInPandas(_best_businesses(k), schema)
    return top_k_per_group(found.drop("rank").unionByName(better), ["user_index"], order, k)


def als_recommendations(model: ALSModel, k: int = 5, block_rows: int = 2048) -> DataFrame:
    """Best k businesses per trained member by predicted rating: (user_index, business_index, rating).

    Equal ratings go by the lower business index, also at the k-th place,
    which Spark's own ``recommendForAllUsers`` leaves open.
    """
    users = model.userFactors.withColumnRenamed("id", "user_index")
    items = model.itemFactors.withColumnRenamed("id", "business_index")
    ensure_checkpoint_dir(users.sparkSession)
    return best_products(users, items, k, block_rows).drop("rank")


def holdout_rmse(model: ALSModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: hold-out pairs scored, model RMSE and the RMSE of predicting the train mean."""
    mean = train.agg(F.avg("rating")).scalar()
    scored = model.transform(test.select("user_index", "business_index", "rating"))
    err = (F.col("prediction") - F.col("rating")) ** 2
    base = (mean - F.col("rating")) ** 2
    return scored.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.avg(err)).alias("rmse"),
        F.sqrt(F.avg(base)).alias("baseline_rmse"),
    )


def named_recommendations(
    scores: DataFrame, index: DataFrame, users: DataFrame, business: DataFrame
) -> DataFrame:
    """Decode indexes and add names; members or businesses missing from their tables drop."""
    return (
        scores.join(side_map(index, "user", "user_id", "user_index"), "user_index")
        .join(side_map(index, "business", "business_id", "business_index"), "business_index")
        .join(business.select("business_id", "name"), "business_id")
        .join(users.select("user_id", "user_name"), "user_id")
        .select("user_id", "business_id", "user_name", "name", "rating")
    )


def top_recommendation_per_user(named: DataFrame, limit: int = 20) -> DataFrame:
    """Each member's best business (ties by business_id), then the ``limit`` best picks overall."""
    best = top_k_per_group(
        named, ["user_id"], [F.col("rating").desc(), F.col("business_id").asc()], 1
    ).select(
        "user_id", "user_name", F.col("name").alias("top_recommended_business"), "business_id", "rating"
    )
    return top_k(best, limit, [F.col("rating").desc(), F.col("user_id").asc()])


# Our wording of the request sent to a language model; every field is filled
# from the tables and NULL fields read 'unknown'.
PROMPT_TEMPLATE = (
    "Member %s has been recommended the business %s. "
    "Its categories are: %s. It is rated %s stars. Its listed attributes are: %s. "
    "In two or three sentences, explain why this business suits the member."
)


def explanation_prompts(pairs: DataFrame, business: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One prompt per (member, business) pair whose business is known. No remote call is made."""
    def field(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("unknown"))

    b = business.select("business_id", "name", "categories", "stars", "attributes")
    return pairs.select("user_id", "business_id").join(b, "business_id").select(
        "user_id",
        "business_id",
        F.format_string(
            template,
            field(F.col("user_id")),
            field(F.col("name")),
            field(F.col("categories")),
            field(F.col("stars")),
            field(F.col("attributes")),
        ).alias("prompt"),
    )


def keyword_recommendations(reviews: DataFrame, business: DataFrame, terms: int = 20, k: int = 5) -> DataFrame:
    """Match the key terms of a member's positive reviews with those of every business's reviews.

    A business document is all letter tokens of its current reviews;
    weight(t) = count of t * ln(N / df(t)) with N the number of reviewed
    businesses and df(t) the businesses whose document has t. Businesses and
    member profiles (reviews with at least 4 stars, weighted with the same N
    and df) keep their ``terms`` heaviest terms; the score is the cosine of
    the kept vectors. Each member gets the k best businesses they never
    reviewed. Terms of weight 0 change neither dot products nor norms and
    are left out. Members and businesses meet in blocks, which pass on only
    each member's best, so pairs that share a term are never shuffled.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    known = reviews.join(
        business.select(F.col("business_id").alias("rev_business_id")), "rev_business_id", "left_semi"
    )
    # The text is tokenised and counted once; every later step reads this
    # table. Reviews without tokens keep one row with a NULL term, so the
    # reviewed businesses and (member, business) pairs are all present.
    counted = (
        known.select(
            "rev_user_id", "rev_business_id",
            (F.col("rev_stars") >= 4).alias("_positive"),
            F.explode_outer(letter_tokens(F.col("rev_text"))).alias("term"),
        )
        .groupBy("rev_user_id", "rev_business_id", "_positive", "term")
        .agg(F.count("term").alias("_n"))
        .checkpoint(eager=True)
    )
    n_docs = counted.agg(F.count_distinct("rev_business_id")).scalar()
    term_rows = counted.where(F.col("term").isNotNull())
    doc_tf = term_rows.groupBy("rev_business_id", "term").agg(F.sum("_n").alias("_tf"))
    # Spark can split a very common term in a join with a written table, but not with an aggregate.
    idf = doc_tf.groupBy("term").agg(F.log(n_docs / F.count(F.lit(1))).alias("_idf"))
    idf = idf.withColumn("key", F.monotonically_increasing_id()).checkpoint(eager=True)

    def kept(tf: DataFrame, owner: str) -> DataFrame:
        weighted = tf.join(idf, "term").select(F.col(owner).alias("id"), "term", "key", (F.col("_tf") * F.col("_idf")).alias("w"))
        top = top_k_per_group(weighted, ["id"], [F.col("w").desc(), F.col("term").asc()], terms, "_r")
        norm = F.sqrt(F.sum(F.col("w") ** 2).over(Window.partitionBy("id")))
        units = top.where(F.col("w") > 0).select("id", "key", (F.col("w") / norm).alias("w"))
        return units.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("key", "w"))).alias("entries"))

    b_vec = kept(doc_tf, "rev_business_id").checkpoint(eager=True)
    u_tf = (
        term_rows.where(F.col("_positive"))
        .groupBy(F.col("rev_user_id").alias("user_id"), "term")
        .agg(F.sum("_n").alias("_tf"))
    )
    reviewed = counted.groupBy(F.col("rev_user_id").alias("id")).agg(F.collect_set("rev_business_id").alias("skip"))
    u_vec = kept(u_tf, "user_id").join(reviewed, "id").checkpoint(eager=True)
    scored = sparse_products(u_vec, b_vec, k, decimals=6).select(
        F.col("id").alias("user_id"), F.col("partner").alias("business_id"), F.col("product").alias("score")
    )
    return top_k_per_group(
        scored, ["user_id"], [F.round("score", 6).desc(), F.col("business_id").asc()], k
    ).select("user_id", "business_id", "score", F.col("rank").cast("int"))
