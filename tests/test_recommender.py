"""Recommended businesses and members: order among equal ratings, names, and recall of the similar members."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pytest

from reviewlens.functions import meetings
from reviewlens.operators import recommend as ops


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_equal_businesses_go_by_index_also_across_blocks(spark, block_rows):
    users = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "id int, features array<float>")
    items = spark.createDataFrame(
        [(i, [2.0, 1.0]) for i in reversed(range(50))] + [(50, [2.0, 3.0])], "id int, features array<float>"
    )
    found = ops.als_recommendations(SimpleNamespace(userFactors=users, itemFactors=items), 5, block_rows)
    got = {}
    for r in found.orderBy("user_index", "rating", ascending=[True, False]).collect():
        got.setdefault(r["user_index"], set()).add(r["business_index"])
    assert got == {0: {0, 1, 2, 3, 4}, 1: {50, 0, 1, 2, 3}, 2: {50, 0, 1, 2, 3}}


def test_blocks_of_businesses_that_cannot_reach_the_best_are_skipped(spark):
    rng = np.random.default_rng(4)
    people = rng.random((60, 4)).astype(np.float32)
    shops = (rng.random((900, 4)) * rng.pareto(2, (900, 1))).astype(np.float32)
    users, items = (
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], f"{name} int, features array<float>")
        for rows, name in ((people, "user_index"), (shops, "business_index"))
    )
    ratings = (people.astype(float) @ shops.astype(float).T).astype(np.float32)
    want = {(u, int(b)) for u, row in enumerate(ratings) for b in np.lexsort((np.arange(900), -row))[:5]}
    found = ops.best_products(users, items, 5, block_rows=50)
    assert {(r.user_index, r.business_index) for r in found.collect()} == want
    lengths = np.sort(np.sqrt((shops.astype(float) ** 2).sum(axis=1)))[::-1]
    further = ops.reachable_blocks(users, found, [float(x) for x in lengths[::50]], 5).count()
    assert further < 0.3 * 60 * 17


@pytest.mark.parametrize("at_once", [20, 1 << 19])
def test_best_products_of_rows_that_meet(spark, monkeypatch, at_once):
    """Rows meet by offered keys and groups; their products count all keys."""
    monkeypatch.setattr(meetings, "AT_ONCE", at_once)
    rng = random.Random(3)
    rows = []
    for i in range(70):
        keys = sorted(rng.sample(range(25), rng.choice([0, 1, 3, 6])))
        rows.append((i, keys, [rng.choice([0.5, 1.0, 2.0]) for _ in keys], [rng.random() < 0.3 for _ in keys], rng.sample(range(9), 2)))
    table = spark.createDataFrame(rows, "id int, keys array<int>, weights array<double>, offered array<boolean>, groups array<int>")
    want = set()
    for i, keys, weights, _, groups in rows:
        mine, found = dict(zip(keys, weights)), []
        for j, others, theirs, offered, met in rows[:60]:
            common = [mine[b] * w for b, w in zip(others, theirs) if b in mine]
            meet = any(b in mine and o for b, o in zip(others, offered)) or set(groups) & set(met)
            if i != j and common and meet:
                found.append((-sum(common), j))
        want |= {(i, j, -product) for product, j in sorted(found)[:4]}
    got = meetings.best_met_products(table, table.where("id < 60"), 4).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
