"""Hand-built inputs with odd rows: ties, NULLs, blanks, junk items, repeated keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlens.operators import business, checkins, feed, recommend, text, users
from reviewlens.sources import loaders
from reviewlens.sources.tables import BUSINESSES, CHECKINS, REVIEWERS, REVIEWS


def _business(spark, rows):
    full = [
        {f.name: r.get(f.name) for f in BUSINESSES.fields}
        for r in rows
    ]
    return spark.createDataFrame(full, BUSINESSES)


def _reviews(spark, rows):
    base = dt.datetime(2020, 1, 1)
    full = []
    for i, r in enumerate(rows):
        row = {f.name: None for f in REVIEWS.fields}
        row.update(review_id=f"r{i}", rev_date=base, loaded_at=base, rev_useful=0, rev_funny=0, rev_cool=0)
        row.update(r)
        full.append(row)
    return spark.createDataFrame(full, REVIEWS)


def _users(spark, rows):
    full = [{f.name: r.get(f.name) for f in REVIEWERS.fields} for r in rows]
    return spark.createDataFrame(full, REVIEWERS)


def test_top_merchants_ties_and_null_name(spark):
    b = _business(spark, [
        {"business_id": "1", "name": "b", "stars": 4.0},
        {"business_id": "2", "name": "a", "stars": 3.0},
        {"business_id": "3", "name": None, "stars": 5.0},
        {"business_id": "4", "name": None, "stars": 5.0},
    ])
    assert [tuple(r) for r in business.top_merchants(b, 2).collect()] == [("a", 1), ("b", 1)]
    counts = {r["name"]: r["merchant_count"] for r in business.top_merchant_ratings(b).collect()}
    assert counts[None] == 2
    nulls = [r for r in business.top_merchants(b).collect() if r["name"] is None]
    assert nulls[0]["name_count"] == 0


def test_categories_whole_strings_and_labels(spark):
    b = _business(spark, [
        {"business_id": "1", "categories": "A, B"},
        {"business_id": "2", "categories": "B, A"},
        {"business_id": "3", "categories": "A"},
        {"business_id": "4", "categories": None},
    ])
    assert business.distinct_categories(b).first()[0] == 3
    assert business.distinct_categories(b, per_label=True).first()[0] == 2


def test_cuisines_overlap_and_first_match(spark):
    b = _business(spark, [
        {"business_id": "1", "categories": "Restaurants, Mexican, Latin American", "stars": 4.0, "review_count": 10},
        {"business_id": "2", "categories": "Restaurants, Thai", "stars": 3.0, "review_count": 5},
        {"business_id": "3", "categories": "Mexican", "stars": 3.0, "review_count": 7},
    ])
    assert tuple(business.cuisine_counts(b).first()) == (0, 1, 1)
    assert tuple(business.cuisine_review_totals(b).first()) == (0, 10, 10)
    dist = {(r[0], r[1]): r[2] for r in business.cuisine_rating_distribution(b).collect()}
    assert dist == {("American", 4.0): 1, (None, 3.0): 1}


def test_cuisines_without_restaurants_give_nulls(spark):
    b = _business(spark, [{"business_id": "1", "categories": "Bars"}])
    assert tuple(business.cuisine_counts(b).first()) == (None, None, None)


def test_elite_share_and_null_tips(spark):
    since = dt.datetime(2019, 5, 1)
    u = _users(spark, [
        {"user_id": "a", "user_since": since, "user_elite": "2019", "user_review_count": 0,
         **{f"user_compliment_{c}": 1 for c in ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos"]}},
        {"user_id": "b", "user_since": since, "user_elite": "", "user_review_count": 3},
        {"user_id": "c", "user_since": since, "user_elite": None, "user_review_count": 0},
    ])
    row = users.elite_share_per_year(u).first()
    assert (row["elite_count"], row["regular_count"]) == (1, 1)
    assert abs(row["elite_ratio"] - 1 / 3) < 1e-12
    empty = spark.createDataFrame([], "year int, count bigint")
    act = users.yearly_activity(u, empty).first()
    assert act["total_tips"] == 11 and act["total_checkins"] == 0 and act["new_users"] == 3


def test_checkin_items_counts_and_junk(spark):
    c = spark.createDataFrame(
        [("b1", "2020-01-01 23:00:00, junk"), ("b1", "2020-01-01 23:00:00, junk"), ("b2", ""), ("b3", None),
         ("b4", "2020-02-30 10:00:00,2020-1-5 3:00:00, 2021-06-01 07:15:00")],
        CHECKINS,
    )
    events = checkins.checkin_events(c)
    assert events.count() == 2 + 1 + 3
    hours = {r["hour"]: r["count"] for r in checkins.checkins_per_hour(events).collect()}
    assert hours == {23: 1, 7: 1, None: 4}
    counts = {r["business_id"]: r["checkin_count"] for r in checkins.checkin_counts(c).collect()}
    assert counts == {"b1": 2, "b2": 1, "b3": 0, "b4": 3}
    b = _business(spark, [{"business_id": i, "name": i} for i in ["b1", "b2", "b3", "b9"]])
    profile = {r["business_id"]: r["checkin_count"] for r in checkins.business_profile(b, checkins.checkin_counts(c)).collect()}
    assert profile == {"b1": 2, "b2": 1, "b3": 0, "b9": 0}


def test_current_reviews_take_latest_version(spark):
    r = _reviews(spark, [
        {"review_id": "x", "rev_stars": 1, "loaded_at": dt.datetime(2020, 1, 1)},
        {"review_id": "x", "rev_stars": 5, "loaded_at": dt.datetime(2021, 1, 1)},
        {"review_id": "x", "rev_stars": 5, "loaded_at": dt.datetime(2021, 1, 1)},
        {"review_id": "y", "rev_stars": 2},
    ])
    cur = {row["review_id"]: row["rev_stars"] for row in feed.current_reviews(r).collect()}
    assert cur == {"x": 5, "y": 2}


def test_word_tokenizers(spark):
    r = _reviews(spark, [
        {"rev_text": "Good  good.", "rev_stars": 5},
        {"rev_text": "Slow service", "rev_stars": 3},
        {"rev_text": None, "rev_stars": 1},
    ])
    top = {row["word"]: row["count"] for row in text.top_words(r).collect()}
    assert top == {"Good": 1, "": 1, "good.": 1, "Slow": 1, "service": 1}
    neg = {row["word"] for row in text.top_negative_words(r).collect()}
    assert neg == {"slow", "service"}
    pos = {row["word"] for row in text.top_positive_words(r).collect()}
    assert "Slow" not in pos


def test_word_edges_count_adjacent_pairs(spark):
    r = _reviews(spark, [{"rev_text": "a b a a"}, {"rev_text": "b"}, {"rev_text": "Ça, ça!"}])
    edges = {(x["word_a"], x["word_b"]): x["weight"] for x in text.word_association_edges(r).collect()}
    assert edges == {("a", "b"): 2, ("a", "a"): 1, ("ça", "ça"): 1}


def test_text_sample_cuts_and_skips_null(spark):
    r = _reviews(spark, [{"rev_text": "é" * 600}, {"rev_text": None}])
    rows = text.review_text_sample(r, fraction=1.0).collect()
    assert len(rows) == 1 and len(rows[0]["rev_text"]) == 500


def test_dense_index_is_a_bijection_over_many_partitions(spark):
    ids = spark.range(0, 5000, numPartitions=16).select(F.format_string("id%05d", "id").alias("user_id"))
    idx = recommend.dense_index(ids.repartition(8), "user_id").collect()
    by_id = sorted((r["id"], r["index"]) for r in idx)
    assert [i for _, i in by_id] == list(range(5000))


def test_load_reviewers_unpacks_lists(spark):
    u = _users(spark, [
        {"user_id": "u1", "user_friends": "u3, u2,u2, ", "user_elite": "2019,20,20,x,2018"},
        {"user_id": " ", "user_friends": "u1"},
        {"user_id": "u2", "user_friends": None, "user_elite": ""},
    ])
    loaded = loaders.load_reviewers(u)
    rows = {r["user_id"]: r for r in loaded.accepted.collect()}
    assert rows["u1"]["friend_ids"] == ["u2", "u3"]
    assert rows["u1"]["elite_years"] == [2018, 2019, 2020]
    assert rows["u2"]["friend_ids"] == [] and rows["u2"]["elite_years"] == []
    assert loaded.rejected.count() == 1


def test_load_businesses_rejects_conflicts(spark):
    b = _business(spark, [
        {"business_id": "a", "name": "x", "stars": 4.0},
        {"business_id": "a", "name": "x", "stars": 4.0},
        {"business_id": "b", "name": "x", "stars": 4.0},
        {"business_id": "b", "name": "y", "stars": 4.0},
        {"business_id": "c", "stars": 6.0},
        {"business_id": "", "stars": 3.0},
    ])
    loaded = loaders.load_businesses(b)
    assert [r["business_id"] for r in loaded.accepted.collect()] == ["a"]
    reasons = sorted(r["reason"] for r in loaded.rejected.collect())
    assert reasons == ["blank business_id", "conflicting rows for business_id", "conflicting rows for business_id", "stars out of range"]


def test_explanation_prompt_fills_unknown(spark):
    b = _business(spark, [{"business_id": "b1", "name": "Café", "stars": None, "categories": "Bars", "attributes": "{'x': 'y'}"}])
    pairs = spark.createDataFrame([("u1", "b1"), ("u1", "b2")], "user_id string, business_id string")
    rows = recommend.explanation_prompts(pairs, b).collect()
    assert len(rows) == 1
    p = rows[0]["prompt"]
    assert "u1" in p and "Café" in p and "Bars" in p and "unknown" in p and "{'x': 'y'}" in p


def test_scans_and_views(spark):
    from reviewlens.sources.tables import bounded_scan, catalog_scan, sql_over_views

    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    assert [r[0] for r in bounded_scan(df, "k", 2).collect()] == [1, 2]
    got = sql_over_views(spark, {"numbers": df}, "SELECT sum(k) AS s FROM numbers").first()[0]
    assert got == 6
    df.write.mode("overwrite").saveAsTable("scan_check")
    assert catalog_scan(spark, "scan_check").count() == 3
