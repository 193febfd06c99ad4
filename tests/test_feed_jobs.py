"""The review upsert and the streaming jobs on small feeds built here, including a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from reviewlens.sources.stores import compact_upserted, read_upserted, upsert_latest
from reviewlens.sources.tables import REVIEWS, SEARCH_REQUESTS
from reviewlens.streaming.review_feed import apply_review_feed, run_daily_review_counts
from reviewlens.streaming.search_log import run_hourly_search_counts


def _row(review_id, business, stars, day, loaded, text="ok"):
    return {
        "review_id": review_id, "rev_user_id": "u", "rev_business_id": business, "rev_stars": stars,
        "rev_date": dt.datetime(2020, 1, day, 12), "rev_useful": 0, "rev_funny": 0, "rev_cool": 0,
        "rev_text": text, "loaded_at": dt.datetime(2021, 1, 1) + dt.timedelta(hours=loaded),
    }


# Increments of a feed: an edit of r1 moving it to another business and day,
# a re-delivery, a late edit with NULL stars and an out-of-order old version.
INCREMENTS = [
    [_row("r1", "b1", 5, 1, 0), _row("r2", "b1", 3, 1, 1), _row("r3", "b2", 4, 2, 2)],
    [_row("r1", "b2", 1, 2, 5, "edited"), _row("r2", "b1", 3, 1, 1)],
    [_row("r3", "b2", None, 2, 9, "edited twice"), _row("r4", "b3", 2, 3, 10)],
    [_row("r3", "b2", 4, 2, 3, "stale copy")],
]

EXPECTED_CURRENT = {"r1": ("b2", 1), "r2": ("b1", 3), "r3": ("b2", None), "r4": ("b3", 2)}


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _deliver(spark, rows, landing):
    spark.createDataFrame(rows, REVIEWS).coalesce(1).write.mode("append").parquet(landing)


def test_upsert_is_idempotent_and_order_free(spark):
    root = _scratch()
    batches = [spark.createDataFrame(rows, REVIEWS) for rows in INCREMENTS]
    for order, name in (((0, 1, 2, 3), "a"), ((3, 2, 1, 0), "b")):
        for i in order:
            upsert_latest(batches[i], f"{root}/{name}", "review_id", "loaded_at")
    upsert_latest(batches[1], f"{root}/a", "review_id", "loaded_at")
    for name in ("a", "b"):
        got = {r["review_id"]: (r["rev_business_id"], r["rev_stars"]) for r in read_upserted(spark, f"{root}/{name}", "review_id", "loaded_at").collect()}
        assert got == EXPECTED_CURRENT


def test_upsert_writes_only_the_batch_and_survives_a_half_written_one(spark):
    root = _scratch()
    first, second = (spark.createDataFrame(rows, REVIEWS) for rows in INCREMENTS[:2])
    upsert_latest(first, f"{root}/t", "review_id", "loaded_at")
    before = {f: os.stat(f"{root}/t/{f}").st_mtime_ns for f in os.listdir(f"{root}/t") if f.startswith("part")}
    # As after a crash: part of the second batch arrived, then the batch is applied again.
    upsert_latest(second.limit(1), f"{root}/t", "review_id", "loaded_at")
    upsert_latest(second, f"{root}/t", "review_id", "loaded_at")
    assert before.items() <= {f: os.stat(f"{root}/t/{f}").st_mtime_ns for f in os.listdir(f"{root}/t")}.items()
    assert spark.read.parquet(f"{root}/t").count() == first.count() + 1 + second.count()
    compact = compact_upserted(spark, f"{root}/t", f"{root}/compact", "review_id", "loaded_at")
    assert sorted((r["review_id"], r["rev_stars"]) for r in compact.collect()) == [("r1", 1), ("r2", 3), ("r3", 4)]


def test_feed_survives_stop_and_restart(spark):
    root = _scratch()
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    for rows in INCREMENTS[:2]:
        _deliver(spark, rows, landing)
    first = apply_review_feed(spark, landing, table, ckpt, files_per_batch=1)
    assert first.count() == 3
    for rows in INCREMENTS[2:]:
        _deliver(spark, rows, landing)
    final = apply_review_feed(spark, landing, table, ckpt, files_per_batch=1)
    got = {r["review_id"]: (r["rev_business_id"], r["rev_stars"]) for r in final.collect()}
    assert got == EXPECTED_CURRENT
    commits = os.listdir(f"{ckpt}/commits")
    assert len([c for c in commits if not c.startswith(".")]) == len(INCREMENTS)


def test_daily_counts_retract_edits(spark):
    root = _scratch()
    landing = f"{root}/landing"
    for rows in INCREMENTS[:2]:
        _deliver(spark, rows, landing)
    run_daily_review_counts(spark, landing, f"{root}/counts", f"{root}/checkpoint")
    for rows in INCREMENTS[2:]:
        _deliver(spark, rows, landing)
    result = run_daily_review_counts(spark, landing, f"{root}/counts", f"{root}/checkpoint")
    got = {(r["rev_business_id"], str(r["review_day"])): (r["reviews"], r["avg_stars"]) for r in result.collect()}
    assert got == {
        ("b1", "2020-01-01"): (1, 3.0),
        ("b2", "2020-01-02"): (2, 1.0),
        ("b3", "2020-01-03"): (1, 2.0),
    }


def test_versions_compare_without_a_time_zone(spark):
    """02:30 does not exist on that day in New York, and must not pass 03:10."""
    root = _scratch()
    early, late = _row("r1", "b1", 1, 1, 0), _row("r1", "b1", 5, 1, 0)
    early["loaded_at"], late["loaded_at"] = dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 10)
    _deliver(spark, [early], f"{root}/landing")
    _deliver(spark, [late], f"{root}/landing")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        counts = run_daily_review_counts(spark, f"{root}/landing", f"{root}/counts", f"{root}/checkpoint", 1)
        assert [(r["reviews"], r["avg_stars"]) for r in counts.collect()] == [(1, 5.0)]
        assert "Python" not in counts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_search_counts_drop_retries(spark):
    root = _scratch()
    landing = f"{root}/landing"
    t = dt.datetime(2022, 3, 1, 10, 15)

    def req(i, user, minutes, lat=None, client="ios"):
        return (i, user, "pizza", lat, 1.0 if lat is not None else None, None,
                t + dt.timedelta(minutes=minutes), client, None)

    feeds = [
        [req(1, "u1", 0, 40.0), req(1, "u1", 0, 40.0), req(2, "u1", 10), req(3, None, 20, 41.0)],
        [req(4, "u2", 70), req(5, "u1", 5, client="web"), req(2, "u1", 10)],
    ]
    for rows in feeds:
        spark.createDataFrame(rows, SEARCH_REQUESTS).coalesce(1).write.mode("append").parquet(landing)
    result = run_hourly_search_counts(spark, landing, f"{root}/state")
    got = {(str(r["hour_start"]), r["client"]): (r["requests"], r["signed_in_users"], r["located_requests"])
           for r in result.collect()}
    assert got == {
        ("2022-03-01 10:00:00", "ios"): (3, 1, 2),
        ("2022-03-01 11:00:00", "ios"): (1, 1, 0),
        ("2022-03-01 10:00:00", "web"): (1, 1, 0),
    }


def test_partitioned_store_replaces_only_loaded_days(spark):
    from reviewlens.sources.stores import store_partitioned

    root = _scratch()
    first = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2")], "id int, v string, day string")
    store_partitioned(first, f"{root}/t", ["day"])
    second = spark.createDataFrame([(3, "c", "d2")], "id int, v string, day string")
    again = store_partitioned(second, f"{root}/t", ["day"])
    assert sorted((r["id"], r["day"]) for r in again.collect()) == [(1, "d1"), (3, "d2")]
    assert sorted((r["id"], r["day"]) for r in store_partitioned(second, f"{root}/t", ["day"]).collect()) == [(1, "d1"), (3, "d2")]
