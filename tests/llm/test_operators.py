"""The text preparation operators against brute force, round trips and held-out rows, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from reviewlens.llm import leaks, neighbours, pieces, repeats, secrets, similar, tokens, toxicity, urls
from tests.conftest import data_dir

DOCUMENT = "doc_id long, text string, lang string, source string, leak string, rep string"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with two columns whose names the operators use inside."""
    rows = [(i, t, (langs or {}).get(i), f"s{i % 4}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


ODD = [None, "", " \n", "...", "a", "É", words(300, 1), words(300, 1), "x" * 50_000]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_leaks_marks_windows_and_merges_window_sets(spark):
    item, short = words(14, 2), "Only four Words, here"
    docs = documents(spark, [*ODD, f"aa {item} bb", "so only four words here ends", item.upper(), words(9, 3)])
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (1, item), (None, "")], "item_id long, text string")
    found = leaks.with_leaks(docs, bench, into="hits")
    rows = by_id(found.select("doc_id", "hits.n_hit", "hits.items"), "n_hit", "items")
    assert rows[9] == (14, ["1"]) and rows[10] == (4, ["2"])
    assert rows[11] == (14, ["1"]) and rows[12] == (0, []) and all(rows[i] == (0, []) for i in range(9))
    parts = leaks.with_leaks(docs, bench, max_windows=40, into="hits")
    assert by_id(parts.select("doc_id", "hits"), "hits") == by_id(found.select("doc_id", "hits"), "hits")
    cleaned = by_id(leaks.without_leaks(docs, bench), "text")
    assert 9 not in cleaned and 10 not in cleaned and cleaned[6] == ODD[6] and cleaned[0] is None
    assert leaks.with_leaks(docs, bench.limit(0), into="hits").where("hits.n_hit > 0").count() == 0


def test_similarity_join_equals_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD)
    for seed in range(12):
        base = words(120, 100 + seed).split()
        texts.append(" ".join(base))
        for _ in range(seed % 4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    found = by_id(similar.similar_documents(documents(spark, texts)), "class_id", "n_links")

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w and text != "..." else set()

    sets = [grams(t) for t in texts]
    for i, own in enumerate(sets):
        links = [j for j, x in enumerate(sets) if j != i and own and x and len(own & x) >= 0.8 * len(own | x)]
        assert found[i] == (min([i, *links]), len(links))
    assert similar.similar_documents(documents(spark, texts).limit(0)).count() == 0


def test_many_near_copies_are_compared_by_what_differs(spark):
    base = words(200, 3).split()
    texts = [" ".join([*base[: i % 180], f"new{i}", *base[i % 180 + 1 :]]) for i in range(900)]
    texts += [" ".join(base[:100] + words(100, 7).split())]
    found = by_id(similar.similar_documents(documents(spark, texts)), "class_id", "n_links")
    assert found == {**{i: (0, 899) for i in range(900)}, 900: (900, 0)}
    columns = {"rep": range(900), "root": [0] * 900, "blocks": [3] * 900, "side": [0] * 900, "copies": [1] * 900}
    batch = pa.RecordBatch.from_pydict({**columns, "text": texts[:900], "hub": texts[:1] * 900})
    sent = pa.Table.from_batches(similar._apart_from_hub([batch]))
    assert set(sent["size"].to_pylist()) == {196}
    assert max(map(len, sent["apart"].to_pylist())) <= 12  # at most five 5-grams of each text hold a changed word, and the hub has one itself


def test_repeated_passages_across_documents_only(spark):
    passage = words(60, 5)
    texts = [*ODD, f"{words(70, 6)} {passage}", f"{passage} {words(80, 7)}", f"{words(49, 8)} {words(30, 9)}", words(49, 8)]
    texts.append(" ".join([words(55, 10)] * 2))
    rows = {(r.doc_id, r.start, r.end, r.earlier) for r in repeats.repeated_passages(documents(spark, texts)).collect()}
    assert rows == {(6, 0, 300, False), (7, 0, 300, True), (9, 70, 130, False), (10, 0, 60, True)}


def words_in_repeats(texts):
    """(document, word) of every run of 50 words that several documents have, from all runs."""
    having = {}
    for i, text in enumerate(texts):
        w = text.split()
        for s in range(len(w) - 49):
            having.setdefault(tuple(w[s : s + 50]), []).append((i, s))
    return {(i, s + j) for places in having.values() if len({i for i, _ in places}) > 1 for i, s in places for j in range(50)}


@pytest.mark.parametrize("common", [repeats.COMMON, 5])
def test_passages_around_a_notice_that_many_documents_have(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    notice, left, right = words(45, 50), words(12, 51).split(), words(12, 52).split()
    texts = []
    for i in range(300):
        # Pairs of documents share up to 12 words before and after the notice, others only on one side.
        before, after = {7: (10, 0), 207: (10, 0), 90: (3, 3), 250: (3, 3), 91: (4, 0), 92: (0, 4)}.get(i, (0, 0))
        head, tail = [words(20, 1000 + i), *left[12 - before :]], [*right[:after], words(20, 2000 + i)]
        texts.append(" ".join([*head, notice, *tail] if i % 3 == 0 or before or after else [*head, *tail]))
    many = spark.newSession()
    many.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    many.conf.set("spark.sql.shuffle.partitions", "40")
    found = repeats.repeated_passages(documents(many, texts)).collect()
    marked, true = {(r.doc_id, k) for r in found for k in range(r.start, r.end)}, words_in_repeats(texts)
    assert {i for i, _ in true} == {7, 207, 90, 250}
    assert marked == true


def test_dropping_later_copies_leaves_the_first_of_each_passage(spark):
    p, q, r = words(60, 60), words(70, 61), words(80, 62).split()
    texts = [words(20, 63), p, f"{p} {q}", q, " ".join(r[:60]), " ".join(r), " ".join(r[20:])]
    found = {(x.doc_id, x.start, x.end, x.earlier) for x in repeats.repeated_passages(documents(spark, texts)).collect()}
    assert found == {
        (1, 0, 60, False), (2, 0, 60, True), (2, 60, 130, False), (3, 0, 70, True),
        (4, 0, 60, False), (5, 0, 20, True), (5, 20, 80, False), (6, 0, 60, True),
    }


def test_secrets_by_owner(spark):
    shared, own = "AKIA" + "EXAMPLE" * 2, "Zk3" * 10  # made up for the test
    texts = [f"key {shared} end" for _ in range(5)] + [f"é password = {own}", f"id {own[::-1]}x", None, "", "token: short"]
    found = by_id(secrets.document_candidates(documents(spark, texts)), "secrets")
    assert [(s.kind, s.start, s.end, s.copied) for s in found[0]] == [("access", 4, 22, True)]
    assert [(s.kind, s.start, s.end, s.copied) for s in found[5]] == [("assign", 2, 43, False)]
    assert [s.kind for s in found[6]] == ["owned"] and not (found[7] or found[8] or found[9])
    hidden = by_id(secrets.without_secrets(documents(spark, texts)), "text")
    assert hidden[0] == texts[0] and hidden[5] == "é <secret>" and hidden[7] is None


def test_values_in_very_many_documents_of_one_owner_are_copied(spark):
    key, path, own = "AKIA" + "SAMPLE" * 2, "docs/v2/" + "guide" * 5, "Qw7" * 10  # made up for the test
    texts = [f"key {key} see {path}" if i % 4 == 0 else None for i in range(100)] + [f"token = {own}", None, None, None] * 3
    docs = documents(spark, texts)
    found = by_id(secrets.document_candidates(docs), "secrets")
    assert [(s.kind, s.copied) for s in found[0]] == [("access", True)]
    assert [(s.kind, s.copied) for s in found[100]] == [("assign", False)]
    hidden = by_id(secrets.without_secrets(docs), "text")
    assert hidden[0] == texts[0] and hidden[100] == "<secret>"


def test_url_rules_nest(spark):
    pages = [None, "no url", "http://A.Example.com/en/x?q", "http://www.example.com/en/", "http://badexample.com/en/", "x://b.net/es/", "x://net", "x://q.org/"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    rules = spark.createDataFrame([*urls.CRAWL_RULES, (None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(table, rules).collect()}
    assert found == {
        0: (None, "allow"), 1: (None, "allow"), 2: ("example.com/en/", "block"), 3: ("www.example.com/en/", "allow"),
        4: ("com/", "allow"), 5: ("net/es/", "block"), 6: (None, "allow"), 7: (None, "allow"),
    }


def test_neighbours_reach_recall_and_skip_bad_vectors(spark):
    rng = np.random.default_rng(6)
    good = rng.normal(size=(600, 16)).round(3)
    good[300:330] = good[300]
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 600, 100):
        gap = np.sqrt(((good - good[q]) ** 2).sum(axis=1))
        gap[q] = np.inf
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert len(own) == 10
        hits += len(set(own) & set(np.lexsort((np.arange(600), gap))[:10].tolist()))
    assert len(found) == 60 and hits >= 54
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_token_files_and_pieces_round_trip(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, "a  b\n  c\t d!\x1c e", "it's 　<s> <|endoftext|> 日本 😀", "»x“.  "]
    docs = documents(spark, texts)
    tokenizer, model = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    tokens.write_token_files(docs, tokenizer, str(tmp_path / "files"))
    found, before = by_id(tokens.read_token_files(spark, str(tmp_path / "files")), "start", "ids"), 0
    for i, text in enumerate(texts):
        ids = [*tokens.Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i][0] == before and np.frombuffer(found[i][1], "<u4").tolist() == ids
        before += len(ids)
    coded = docs.select("doc_id", "text", pieces.encoded(F.col("text"), model).alias("ids"))
    assert coded.where(~pieces.agrees_with_library(F.col("text"), F.col("ids"), model)).count() == 0
    back = by_id(coded.select("doc_id", pieces.decoded(F.col("ids"), model).alias("back")), "back")
    assert all(back[i] == (text or "") for i, text in enumerate(texts))


@pytest.fixture(scope="module")
def two_languages():
    rng = random.Random(8)
    alphabets = {"aa": ["ka", "to", "mi", "ru"], "bb": ["zel", "vorn", "ux", "pli"]}
    return [(lang, " ".join("".join(rng.choices(alphabets[lang], k=3)) for _ in range(40))) for lang in ("aa", "bb") for _ in range(60)]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    texts = [words(60, 1000 + i).split() for i in range(600)]
    bad = {i for i in range(600) if i % 3 == 0}
    for i in bad:
        for _ in range(4):
            texts[i][rng.randrange(60)] = rng.choice(["zorgish", "zorgly"])  # made-up insults
    docs = documents(spark, [" ".join(t) for t in texts] + [None, ""])
    labels = spark.createDataFrame([(i, int(i in bad) if i % 7 else None) for i in range(480)], "doc_id long, toxic int")
    scorer = toxicity.fit_scorer(docs, labels)
    found = by_id(docs.select("doc_id", toxicity.toxicity_of(F.col("text"), scorer).alias("score")), "score")
    right = [(found[i] >= toxicity.THRESHOLD) == (i in bad) for i in range(480, 600)]
    assert sum(right) >= 0.9 * len(right) and found[600] == found[601] == 0
    assert toxicity.fit_scorer(docs, labels.where("toxic = 0")) is None


def test_digests_of_queries_match_their_outputs(spark, tmp_path):
    documents(spark, ["password: abcdefgh1", None]).write.parquet(str(tmp_path / "documents.parquet"))
    row = by_id(secrets.document_secrets(spark, str(tmp_path)), "n_assign", "base_sha256", "spans")
    assert row[0] == (1, hashlib.sha256(b"assign:0:19").hexdigest(), "assign:0:19")
    assert row[1] == (0, hashlib.sha256(b"").hexdigest(), "")


def test_repeated_passages_of_a_whole_table(spark):
    """Every word of every shared run of 50 words, and no other, on real tables."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    ids, texts = zip(*[(r.doc_id, " ".join(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", r.text or "")).translate(lower)) for r in docs.collect()])
    spans = repeats.repeated_passages(docs).collect()
    assert {(r.doc_id, k) for r in spans for k in range(r.start, r.end)} == {(ids[i], k) for i, k in words_in_repeats(texts)}
