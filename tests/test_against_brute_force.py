"""Queries without a SQL form, checked against plain-Python computations on the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import approx
from reviewlens.operators import search as search_ops
from reviewlens.plans import quality
from reviewlens.plans.common import reviews_now
from reviewlens.sources.tables import read_table
from tests.conftest import data_dir

SF = "sf0.01"


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _edges(folder):
    users = _pd(folder, "reviewers")
    edges = set()
    for uid, packed in zip(users["user_id"], users["user_friends"]):
        if packed is None:
            continue
        for item in packed.split(","):
            item = item.strip()
            if item and item != uid:
                edges.add((uid, item))
    return edges, set(users["user_id"])


def _pagerank(edges, iterations=10, d=0.85):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(iterations):
        dangling = sum(rank[v] for v in nodes if v not in out)
        incoming = defaultdict(float)
        for a, targets in out.items():
            for b in targets:
                incoming[b] += rank[a] / len(targets)
        rank = {v: (1 - d) / n + d * (incoming[v] + dangling / n) for v in nodes}
    return rank


def _ratings(folder):
    rev = _pd(folder, "reviews").sort_values("loaded_at").drop_duplicates("review_id", keep="last")
    known = set(_pd(folder, "businesses")["business_id"])
    rev = rev[rev["rev_stars"].notna() & rev["rev_business_id"].isin(known)]
    return rev.groupby(["rev_user_id", "rev_business_id"])["rev_stars"].mean().to_dict()


def test_embedding_search_matches_numpy(spark):
    path = data_dir(SF)
    req = _pd(path, "search_requests").drop_duplicates("request_id")
    emb = _pd(path, "business_embeddings")
    emb = emb[emb["embedding"].notna()]
    mat = np.stack(emb["embedding"].to_numpy()).astype(np.float64)
    keep = np.linalg.norm(mat, axis=1) > 0
    mat, ids = mat[keep], emb["business_id"].to_numpy()[keep]
    mat /= np.linalg.norm(mat, axis=1, keepdims=True)
    expected = {}
    for rid, vec in zip(req["request_id"], req["query_embedding"]):
        if vec is None:
            continue
        q = np.asarray(vec, dtype=np.float64)
        if np.linalg.norm(q) == 0:
            continue
        sims = mat @ (q / np.linalg.norm(q))
        order = sorted(range(len(ids)), key=lambda i: (-round(sims[i], 6), ids[i]))[:5]
        for rank, i in enumerate(order, 1):
            expected[(int(rid), ids[i])] = rank
    got_df = search_ops.embedding_search(
        read_table(spark, path, "search_requests"), read_table(spark, path, "business_embeddings"), block_rows=40
    )
    got = {(r["request_id"], r["business_id"]): r["rank"] for r in got_df.collect()}
    assert got == expected


def test_approximate_statistics_within_bounds(spark):
    path = data_dir(SF)
    cur = reviews_now(spark, path, ["rev_business_id", "rev_user_id", "rev_text", "rev_date"]).cache()
    exact = {r[0]: r[1] for r in cur.groupBy("rev_business_id").agg(F.count_distinct("rev_user_id")).collect()}
    est = {r[0]: r[1] for r in approx.distinct_reviewers_approx(cur).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)

    lengths = defaultdict(list)
    for r in cur.where(F.col("rev_text").isNotNull()).select(F.year("rev_date"), F.length("rev_text")).collect():
        lengths[r[0]].append(r[1])
    for r in approx.review_length_quantiles_approx(cur).collect():
        xs = sorted(lengths[r["year"]])
        assert r["n_texts"] == len(xs)
        for q, v in ((0.5, r["p50_chars"]), (0.9, r["p90_chars"])):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - q * len(xs)) for p in positions) <= 0.01 * len(xs) + 1

    counts = Counter(
        w for row in cur.select("rev_text").collect() if row[0] is not None for w in row[0].lower().split()
    )
    n = sum(counts.values())
    got = {r["word"]: r["approx_count"] for r in approx.frequent_words_approx(cur).collect()}
    assert {w for w, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[w] >= 0.004 * n and counts[w] <= c <= counts[w] + 0.001 * n for w, c in got.items())
    cur.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_star_classifier_beats_majority(spark, folder):
    path = data_dir(folder)
    preds = quality.review_star_classifier(spark, path)
    cur = reviews_now(spark, path, ["review_id", "rev_stars"])
    scored = preds.join(cur, "review_id")
    n = scored.count()
    acc = scored.where(F.col("predicted_stars") == F.col("rev_stars")).count() / n
    from reviewlens.operators.classify import labelled_reviews
    lab = labelled_reviews(reviews_now(spark, path, ["review_id", "rev_text", "rev_stars"]))
    major = lab.where("split = 'train'").groupBy("rev_stars").count().orderBy(F.desc("count")).first()[0]
    base = scored.where(F.col("rev_stars") == major).count() / n
    assert n >= 300 and acc >= base + 0.05


def test_nearby_probe_radius_does_not_change_results(spark):
    path = data_dir(SF)
    req = read_table(spark, path, "search_requests")
    biz = read_table(spark, path, "businesses")
    from tests.conftest import rows_of

    results = [rows_of(search_ops.nearby_businesses(req, biz, probe_km=p)) for p in (0.001, 1.0, 50.0)]
    assert results[0] == results[1] == results[2]
    assert len(results[0]) > 0
