"""Standout businesses, activity through time, attributes, chains, sessions and alerts on small hand-built tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.running import running_sums
from reviewlens.operators import activity, insights, standout
from reviewlens.streaming.review_alerts import run_burst_alerts
from reviewlens.streaming.search_sessions import joined, run_search_sessions

START = datetime(2020, 1, 1)
PROFILE = "city string, business_id string, name string, stars double, review_count bigint, checkin_count bigint"


def test_standout_businesses_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["Big", "Big", "Big", "big", "", None]), f"b{i}", None, rng.randrange(2, 11) / 2, rng.randrange(40), rng.randrange(40)) for i in range(1500)
    ]
    rows += [("Big", f"twin{i}", "T", 5.0, 39, 20) for i in range(3)]

    def beats(a, b):
        return a[0] == b[0] and a != b and all(x >= y for x, y in zip(a[3:], b[3:])) and a[3:] != b[3:]

    want = {r[1] for r in rows if not any(beats(o, r) for o in rows)}
    found = standout.standout_businesses(spark.createDataFrame(rows, PROFILE).repartition(6))
    assert {r.business_id for r in found.collect()} == want


def test_a_huge_city_is_pruned_before_it_meets_in_one_task(spark):
    rng = random.Random(2)
    points = {(rng.randrange(1000), rng.randrange(2, 11) / 2, rng.randrange(1000)) for _ in range(20_000)}
    kept = list(standout.unbeaten(points))
    assert len(kept) < 100 and set(standout.unbeaten(kept)) == set(kept)


def test_running_sums_over_chunks_equal_plain_ones(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", None]), rng.randrange(300), rng.randrange(-3, 4)) for _ in range(800)]
    found = running_sums(spark.createDataFrame(rows, "g string, at int, n long"), "g", ["at"], F.floor(F.col("at") / 20), ["n"]).collect()
    want = sorted((str(g), at, sum(n for h, t, n in rows if h == g and t <= at)) for g, at, _ in rows)
    assert sorted((str(r.g), r["at"], r.n) for r in found) == want



def test_city_peaks_touch_at_the_same_moment(spark):
    day = lambda n: START + timedelta(days=n)
    reviews = [("a", day(0)), ("a", day(10)), ("b", day(10)), ("b", day(20)), ("c", day(400)), ("x", day(5)), ("d", day(10))]
    reviews = spark.createDataFrame(reviews, "rev_business_id string, rev_date timestamp_ntz")
    towns = spark.createDataFrame([("a", "T"), ("b", "T"), ("c", "T"), ("d", None)], "business_id string, city string")
    found = {r.city: tuple(r)[1:] for r in activity.city_business_peaks(reviews, towns).collect()}
    assert found == {"T": (3, 2, day(10)), None: (1, 1, day(10))}


def test_streaks_cross_years_and_ties_go_to_the_latest(spark):
    months = {"a": [(2019, 11), (2019, 12), (2020, 1), (2020, 1), (2021, 3)], "b": [(2019, 1), (2019, 3)]}
    reviews = [(b, datetime(y, m, 5)) for b, run in months.items() for y, m in run]
    reviews = spark.createDataFrame(reviews, "rev_business_id string, rev_date timestamp_ntz")
    names = spark.createDataFrame([("a", "A"), ("b", None), ("c", "C")], "business_id string, name string")
    found = {r.business_id: (r.months, str(r.first_month), str(r.last_month), r.active_months) for r in activity.business_review_streaks(reviews, names).collect()}
    assert found == {"a": (3, "2019-11-01", "2020-01-01", 4), "b": (1, "2019-03-01", "2019-03-01", 2)}


def test_attributes_are_cleaned_and_unreadable_ones_quarantined(spark):
    texts = [
        """{"WiFi": "u'Free'", "Open": true, "Seats": 4}""", """{"WiFi": "'free'", "Open": "None", "Hours": {"mon": 1}}""", """{"WiFi": "free", "Tags": ["x"]}""",
        """{"WiFi": null, "Open": ""}""", None, "  ", "{broken", "[1, 2]", '"text"',
    ]
    table = spark.createDataFrame([(str(i), float(i), t) for i, t in enumerate(texts)], "business_id string, stars double, attributes string")
    found = {(r.attribute, r.value): (r.businesses, r.avg_stars, r.attribute_avg_stars) for r in insights.attribute_ratings(table).collect()}
    assert found == {("WiFi", "free"): (3, 1.0, 1.0), ("Open", "true"): (1, 0.0, 0.0), ("Seats", "4"): (1, 0.0, 0.0)}
    assert {r.business_id for r in insights.unreadable_attributes(table).collect()} == {"6", "7", "8"}


def test_shared_reviewers_are_close_for_large_chains_and_exact_for_small_ones(spark):
    ids = spark.range(90_000)
    big = ids.select(F.when(F.col("id") < 60_000, "a").otherwise("b").alias("rev_business_id"), (F.col("id") % 50_000).cast("string").alias("rev_user_id"))
    small = ids.limit(900).select(F.lit("c").alias("rev_business_id"), F.col("id").cast("string").alias("rev_user_id"))
    reviews = big.unionByName(small).withColumn("rev_date", F.lit(START))
    names = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "business_id string, name string")
    sketches = insights.reviewer_sketches(reviews, names, insights.largest_chains(names))
    found = {(r.period, r.name_a, r.name_b): (r.either, r.shared) for r in insights.shared_reviewers(sketches).collect()}
    exact = {("A", "B"): (50_000, 30_000), ("A", "C"): (50_000, 900), ("B", "C"): (30_900, 0)}
    for (a, b), (either, shared) in exact.items():
        assert found["all", a, b] == found["2020", a, b]
        assert abs(found["all", a, b][0] - either) <= 0.05 * either and abs(found["all", a, b][1] - shared) <= 0.05 * either


def test_sessions_join_in_any_order():
    points = [(0, 1), (9, 2), (19, 3), (30, 4)]
    sessions = [[t, t, 1, [f"q{n}"], ["web"]] for t, n in points]
    want = [[0, 9, 2, ["q1", "q2"], ["web"]], [19, 19, 1, ["q3"], ["web"]], [30, 30, 1, ["q4"], ["web"]]]
    assert joined(sessions, 10) == joined(reversed(sessions), 10) == want


REQUEST = (
    "request_id bigint, user_id string, query_text string, latitude double, longitude double, radius_km double, "
    "requested_at timestamp_ntz, client string, query_embedding array<float>"
)


def test_late_searches_join_two_sessions_across_restarts(spark, tmp_path):
    day = lambda n: START + timedelta(days=n)
    request = lambda i, user, at, text="Tea ", client="web": (i, user, text, None, None, None, at, client, None)
    batches = [
        [request(1, "a", day(0)), request(1, "a", day(0)), request(2, None, day(0)), request(3, "b", day(0), None)],
        [request(4, "a", day(30.5), "cake"), request(1, "a", day(0))],
        [request(5, "a", day(29.8), " tea", "ios"), request(6, "b", day(30))],  # late, between the two sessions of a
        [request(7, "a", day(200)), request(8, "c", day(200))],
        [request(9, "b", day(400))],
    ]
    for batch in batches:
        spark.createDataFrame(batch, REQUEST).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        found = run_search_sessions(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
    rows = {(r.user_id, r.started_at): tuple(r)[2:] for r in found.collect()}
    assert rows == {
        ("a", day(0)): (day(30.5), 3, 2, 2), ("a", day(200)): (day(200), 1, 1, 1), ("b", day(0)): (day(0), 1, 0, 1),
        ("b", day(30)): (day(30), 1, 1, 1), ("b", day(400)): (day(400), 1, 1, 1), ("c", day(200)): (day(200), 1, 1, 1),
    }
    held = spark.read.format("statestore").option("operatorId", 0).load(str(tmp_path / "state/checkpoint"))
    assert {r.key[0] for r in held.select("key").collect()} == {"b"}  # the others' sessions are over


@pytest.mark.parametrize("cuts", [[], [3], [5, 6, 12]])
def test_alerts_are_the_same_after_any_restarts(spark, tmp_path, cuts):
    day = lambda n: START + timedelta(days=n)
    times = [("a", d) for d in (0, 100, 200, 201, 202, 203, 204, 225, 226, 300)] + [("b", 300), ("b", 301)]
    rows = [(f"r{i}", "u", b, i % 5 + 1 if i else None, day(d), 0, 0, 0, "", day(d)) for i, (b, d) in enumerate(times)]
    rows += [("r0", "u", "a", 1, day(0), 0, 0, 0, "edited", day(302 + n)) for n in range(6)]  # edits are no new reviews
    columns = "review_id string, rev_user_id string, rev_business_id string, rev_stars int, rev_date timestamp_ntz, rev_useful bigint, rev_funny bigint, rev_cool bigint, rev_text string, loaded_at timestamp_ntz"
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], columns).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        alerts = run_burst_alerts(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
    assert [tuple(r) for r in alerts.collect()] == [("a", day(204), 5, 2 / 12, 3.0)]
