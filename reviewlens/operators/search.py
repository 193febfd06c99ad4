"""Search: nearest businesses within a radius, embedding similarity and keyword matching.

Requests are deduplicated by request_id first (client retries repeat a
request exactly).
"""

from __future__ import annotations

import sys
from functools import reduce
import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.blocks import paired_blocks
from reviewlens.functions.ranking import top_k_per_group
from reviewlens.functions.skew import chunked_join
from reviewlens.functions.text import letter_tokens
from reviewlens.session import ensure_checkpoint_dir, run_folder

# The Pandas functions below run in Python workers; shipping them by value
# means executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_KM = 6371.0088
DEFAULT_RADIUS_KM = 5.0
WIDEN = 10.0
MOST_BLOCKS = 32  # into which requests and businesses are cut for the embedding search
# Finest grid cell edge, in km of chord length; level L has edges FINEST * 2^L.
FINEST_CELL_KM = 0.5
GRID_LEVELS = 16  # 0.5 km * 2^15 exceeds the Earth's diameter: the top level holds everything


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def _valid_point(lat: str = "latitude", lon: str = "longitude"):
    la, lo = F.col(lat), F.col(lon)
    return (
        la.isNotNull() & lo.isNotNull()
        & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
        & ~((la == 0.0) & (lo == 0.0))
    )


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance on a sphere of radius EARTH_RADIUS_KM."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _unit_vector(lat: str, lon: str):
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def _business_cells(business: DataFrame) -> DataFrame:
    """Every valid business once per grid level, with its cell at that level."""
    bx, by, bz = _unit_vector("latitude", "longitude")
    levels = F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS - 1))).alias("level")
    b = business.where(_valid_point()).select(
        "business_id",
        F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
        bx.alias("_x"), by.alias("_y"), bz.alias("_z"), levels,
    )
    edge = F.lit(FINEST_CELL_KM / EARTH_RADIUS_KM) * F.pow(F.lit(2.0), F.col("level"))
    return b.select(
        "business_id", "b_lat", "b_lon", "level",
        F.floor(F.col("_x") / edge).alias("cx"),
        F.floor(F.col("_y") / edge).alias("cy"),
        F.floor(F.col("_z") / edge).alias("cz"),
    )


def _within(requests: DataFrame, cells: DataFrame, reach: str) -> DataFrame:
    """(request_id, business_id, distance_km) for every business within ``reach`` km of a request.

    ``requests`` has request_id, r_lat, r_lon, _x, _y, _z and the ``reach``
    column. A request uses the finest level whose cells are at least as wide
    as its reach (as a chord) and is joined with the 3x3x3 cells around it.
    """
    half_turn = math.pi * EARTH_RADIUS_KM
    # Chord length of the reach, with a small margin against rounding; a
    # reach beyond half the circumference covers the whole sphere.
    chord = F.when(F.col(reach) >= half_turn, F.lit(2.0)).otherwise(
        2 * F.sin(F.greatest(F.col(reach), F.lit(0.0)) / (2 * EARTH_RADIUS_KM))
    ) * 1.000001 + 1e-12
    level = F.least(
        F.lit(GRID_LEVELS - 1),
        F.greatest(F.lit(0), F.ceil(F.log2(chord / F.lit(FINEST_CELL_KM / EARTH_RADIUS_KM)))),
    ).cast("int")
    edge = F.lit(FINEST_CELL_KM / EARTH_RADIUS_KM) * F.pow(F.lit(2.0), F.col("level"))
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    probes = (
        requests.withColumn("level", level)
        .withColumn("_dx", F.explode(around))
        .withColumn("_dy", F.explode(around))
        .withColumn("_dz", F.explode(around))
        .select(
            "request_id", "r_lat", "r_lon", reach, "level",
            (F.floor(F.col("_x") / edge) + F.col("_dx")).alias("cx"),
            (F.floor(F.col("_y") / edge) + F.col("_dy")).alias("cy"),
            (F.floor(F.col("_z") / edge) + F.col("_dz")).alias("cz"),
        )
    )
    # A dense area (many businesses and many requests in the same cells) is
    # chunked so no task holds a hot cell's whole product.
    return chunked_join(
        probes, cells, ["level", "cx", "cy", "cz"], "request_id", "business_id"
    ).select(
        "request_id", "business_id", reach,
        haversine_km(F.col("r_lat"), F.col("r_lon"), F.col("b_lat"), F.col("b_lon")).alias("distance_km"),
    ).where(F.col("distance_km") <= F.col(reach)).drop(reach)


def nearby_businesses(
    requests: DataFrame,
    business: DataFrame,
    k: int = 5,
    default_radius_km: float = DEFAULT_RADIUS_KM,
    probe_km: float = 1.0,
) -> DataFrame:
    """The k nearest businesses within each located request's radius.

    Points are placed on 3-D unit vectors, which has no poles or date line to
    special-case, and matched through a multi-level grid (see ``_within``);
    the exact haversine distance filters and ranks the candidates.

    The search widens step by step. Every request first looks within
    ``probe_km`` (or its radius, if smaller). A request that finds at least k
    businesses there has its exact answer, because its k-th nearest business
    cannot be farther than the k-th one found. Only the others look again,
    ``WIDEN`` times as far, up to their radius. In a dense city, and for a wide
    radius, that keeps a request's candidates to its surroundings.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    cells = _business_cells(business).checkpoint(eager=True)
    rx, ry, rz = _unit_vector("latitude", "longitude")
    radius = F.coalesce(F.col("radius_km"), F.lit(default_radius_km))
    r = distinct_requests(requests).where(_valid_point()).select(
        "request_id",
        F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"),
        radius.alias("radius"),
        rx.alias("_x"), ry.alias("_y"), rz.alias("_z"),
    )
    pending = r.checkpoint(eager=True)
    farthest, reach, answers = pending.agg(F.max("radius")).first()[0] or 0.0, probe_km, []
    while True:
        near = _within(pending.withColumn("_reach", F.least("radius", F.lit(reach))), cells, "_reach").checkpoint(eager=True)
        if reach >= farthest:
            answers.append(near)
            break
        enough = near.groupBy("request_id").agg(F.count(F.lit(1)).alias("_found")).where(F.col("_found") >= k)
        small = pending.where(F.col("radius") <= reach).select("request_id")
        settled = enough.select("request_id").unionByName(small).distinct()
        answers.append(near.join(settled, "request_id", "left_semi"))
        pending = pending.join(settled, "request_id", "left_anti").checkpoint(eager=True)
        reach *= WIDEN
    cand = reduce(DataFrame.unionByName, answers)
    return top_k_per_group(
        cand, ["request_id"], [F.col("distance_km").asc(), F.col("business_id").asc()], k
    ).select("request_id", "business_id", "distance_km", F.col("rank").cast("int"))


_SCORED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def _block_top_k(k: int, rows: int = 256, width: int = 1024):
    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"request_id": [], "business_id": [], "similarity": []})
        right = right.sort_values("business_id")
        q = np.stack(left["vec"].to_numpy()).astype(np.float64)
        c = np.stack(right["vec"].to_numpy()).astype(np.float64)
        q /= np.linalg.norm(q, axis=1, keepdims=True)
        c /= np.linalg.norm(c, axis=1, keepdims=True)
        rough_q, rough_c, found = q.astype(np.float32), c.astype(np.float32), []
        for i in range(0, len(q), rows):
            # The k-th best of the first businesses is a floor for all others. They are compared in single
            # precision first, and the few that may reach the floor again in double precision.
            sims = q[i : i + rows] @ c[:width].T
            floor = np.partition(sims, -k, axis=1)[:, -k] - 1e-5 if sims.shape[1] >= k else np.full(len(sims), -2.0)
            near = [np.nonzero(sims >= floor[:, None])]
            for j in range(width, len(c), width):
                r, b = np.nonzero(rough_q[i : i + rows] @ rough_c[j : j + width].T >= floor[:, None].astype(np.float32))
                near.append((r, b + j))
            r, b = (np.concatenate(x) for x in zip(*near))
            exact = np.einsum("ij,ij->i", q[r + i], c[b])
            order = np.lexsort((b, -np.round(exact, 6), r))
            r, b, exact = r[order], b[order], exact[order]
            best = np.arange(len(r)) - np.searchsorted(r, r) < k
            found.append((r[best] + i, b[best], exact[best]))
        r, b, exact = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"request_id": left["request_id"].to_numpy()[r], "business_id": right["business_id"].to_numpy()[b], "similarity": exact})

    return score


def embedding_search(
    requests: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """Top-k businesses per request by cosine similarity of 32-value embeddings.

    Exact search compares every request with every business vector. The
    work is cut into (request block, business block) cells, at most
    ``MOST_BLOCKS`` blocks a side; each cell multiplies slices of bounded size
    inside a cogrouped Pandas function that returns only its k best per
    request, and a final per-request top-k merges the cells.
    """
    def norm_ok(c):
        return F.aggregate(c, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x) > 0

    q = distinct_requests(requests).where(
        F.col("query_embedding").isNotNull() & norm_ok(F.col("query_embedding"))
    ).select("request_id", F.col("query_embedding").alias("vec"))
    c = vectors.where(F.col("embedding").isNotNull() & norm_ok(F.col("embedding"))).select(
        "business_id", F.col("embedding").alias("vec")
    )
    partial = paired_blocks(q, c, "request_id", "business_id", block_rows, MOST_BLOCKS).applyInPandas(_block_top_k(k), _SCORED)
    return top_k_per_group(
        partial, ["request_id"], [F.round("similarity", 6).desc(), F.col("business_id").asc()], k
    ).select("request_id", "business_id", "similarity", F.col("rank").cast("int"))


def keyword_search(requests: DataFrame, business: DataFrame, k: int = 5) -> DataFrame:
    """Top-k businesses per request by the number of query words found in name and categories.

    Words are lower-cased runs of Unicode letters. Every distinct set of query
    words is searched once, by an equi-join on the word (chunked, since a
    common word is in many sets and businesses), and its requests share the
    answer.
    """
    asked = distinct_requests(requests).select(
        "request_id", F.array_join(F.array_sort(F.array_distinct(letter_tokens(F.col("query_text")))), " ").alias("words")
    )
    q_terms = asked.select("words").distinct().select("words", F.explode(F.split("words", " ")).alias("term"))
    text = F.concat_ws(" ", F.col("name"), F.col("categories"))
    b_terms = business.select(
        "business_id", "stars", F.explode(F.array_distinct(letter_tokens(text))).alias("term")
    )
    scores = (
        chunked_join(q_terms, b_terms, "term", "words", "business_id")
        .groupBy("words", "business_id", "stars")
        .agg(F.count(F.lit(1)).alias("score"))
    )
    order = [F.col("score").desc(), F.col("stars").desc_nulls_last(), F.col("business_id").asc()]
    best = top_k_per_group(scores, ["words"], order, k)
    # Read back from files, so that Spark can split the requests of a very common query.
    folder = run_folder(requests.sparkSession, "keyword_search")
    best.write.parquet(folder)
    return asked.join(requests.sparkSession.read.schema(best.schema).parquet(folder), "words").select(
        "request_id", "business_id", F.col("score").cast("bigint"), F.col("rank").cast("int")
    )


def search_to_review_conversion(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per month and client, how many signed-in searches the member followed by a review within 30 days.

    Requests and reviews of a member are read backwards in time, so that the
    last review seen is the next one after a request. Members are cut into
    spans of 30 days, which need only the first review of the span after them;
    a very active member is thereby spread over many tasks.
    """
    span = F.floor(F.datediff("at", F.lit("1970-01-01").cast("date")) / 30)
    asked = distinct_requests(requests).where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("requested_at").alias("at"), "client", F.lit(None).cast("timestamp_ntz").alias("review_at")
    ).withColumn("span", span)
    written = reviews.select(F.col("rev_user_id").alias("user_id"), F.col("rev_date").alias("at")).withColumn("span", span)
    first = written.groupBy("user_id", "span").agg(F.min("at").alias("at")).withColumn("span", F.col("span") - 1)
    answers = written.unionByName(first).withColumn("review_at", F.col("at"))
    # A review at the very time of a request does not follow it, so requests come first.
    w = Window.partitionBy("user_id", "span").orderBy(F.col("at").desc(), F.col("review_at").asc_nulls_first())
    after = F.last("review_at", ignorenulls=True).over(w)
    seen = asked.unionByName(answers, allowMissingColumns=True).select("at", "client", "review_at", after.alias("next"))
    wait = F.when(F.col("next") <= F.col("at") + F.expr("INTERVAL 30 DAYS"), F.col("next") - F.col("at"))
    days = sum(F.extract(F.lit(unit), wait) / F.lit(size) for unit, size in
               (("DAY", 1.0), ("HOUR", 24.0), ("MINUTE", 1440.0), ("SECOND", 86400.0)))
    return (
        seen.where(F.col("review_at").isNull())
        .select(F.trunc("at", "month").alias("month"), "client", days.alias("_days"))
        .groupBy("month", "client")
        .agg(F.count(F.lit(1)).alias("requests"), F.count("_days").alias("followed"), F.avg("_days").alias("avg_days"))
        .select("month", "client", "requests", "followed",
                (F.col("followed") / F.col("requests")).alias("conversion"), "avg_days")
    )
