"""What keeps jobs within their means on large tables: few batches, no broadcasts, no shuffled pairs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.blocks import paired_blocks
from reviewlens.operators import recommend, search
from reviewlens.sources.tables import SEARCH_REQUESTS
from reviewlens.streaming.search_log import run_hourly_search_counts
from reviewlens.streaming.search_sessions import run_search_sessions

RATINGS = [(f"u{i % 37:02}", f"b{i * i % 11}", float(1 + i % 5)) for i in range(90)]


def _shuffles_after_products(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.split("MapInArrow")[0].count("Aggregate") if "MapInArrow" in plan else -1


def test_keyword_matches_are_not_shuffled_as_pairs(spark):
    texts = [("u1", "b1", 5, "pizza pasta"), ("u2", "b2", 5, "pizza wine"), ("u3", "b3", 2, "tea")]  # made up
    reviews = spark.createDataFrame(texts, "rev_user_id string, rev_business_id string, rev_stars int, rev_text string")
    business = reviews.select(F.col("rev_business_id").alias("business_id"))
    found = recommend.keyword_recommendations(reviews, business)
    assert _shuffles_after_products(found) == 1  # each member's best, not the terms of a pair
    assert [(r["user_id"], r["business_id"], r["rank"]) for r in found.orderBy("user_id").collect()] == [("u1", "b2", 1), ("u2", "b1", 1)]


def test_blocks_can_be_few(spark):
    ids = spark.range(200)
    cells = paired_blocks(ids, ids, "id", "id", 10, 3).applyInPandas(lambda a, b: pd.DataFrame({"n": [len(a) * len(b)]}), "n long")
    assert sorted(r["n"] > 0 for r in cells.collect()) == [True] * 9


def test_embedding_search_finds_the_best_beyond_the_first_slice():
    rng = np.random.default_rng(5)
    q, c = rng.normal(size=(20, 8)), rng.normal(size=(90, 8))
    c[70:80] = c[:10]  # equally similar ones go by id
    found = search._block_top_k(5, rows=7, width=16)(
        pd.DataFrame({"request_id": range(20), "vec": list(q)}), pd.DataFrame({"business_id": [f"b{i:02}" for i in range(90)], "vec": list(c)})
    )
    sims = (q / np.linalg.norm(q, axis=1)[:, None]) @ (c / np.linalg.norm(c, axis=1)[:, None]).T
    want = [(i, f"b{j:02}") for i in range(20) for j in sorted(range(90), key=lambda j: (-round(sims[i, j], 6), j))[:5]]
    assert list(zip(found["request_id"], found["business_id"])) == want


@pytest.mark.parametrize("run, checkpoint", [(run_hourly_search_counts, "requests_checkpoint"), (run_search_sessions, "checkpoint")])
def test_waiting_search_logs_are_read_in_one_batch(spark, run, checkpoint):
    root = tempfile.mkdtemp(prefix="searches-", dir="/tmp")
    at = dt.datetime(2022, 3, 1, 10)
    for i in range(3):
        row = (i, "u1", "pizza", None, None, None, at + dt.timedelta(days=i), "ios", None)
        spark.createDataFrame([row], SEARCH_REQUESTS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    run(spark, f"{root}/landing", f"{root}/state").collect()
    sources = [f for f in os.listdir(f"{root}/state/{checkpoint}/sources/0") if not f.startswith(".")]
    assert len(sources) == 1
