"""Manifest, likelihood and hard negatives against plain computations, and rows with repeated or null ids."""

from __future__ import annotations

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import functions as F
from reviewlens.llm import leaks, likelihood, manifest, negatives, neighbours, pieces, secrets, similar, tokens, urls
from tests.llm.test_operators import ODD, by_id, documents, words


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def test_manifest_equals_a_plain_tree(spark):
    parts = {None: 1, "": 2, "a": 200, "é": 10, "b": 9, "d": 27, "c": 82}
    rows = [(p, i, digest(str(p), str(i)), digest("new" if i % 2 else str(p), str(i))) for p, n in parts.items() for i in range(n)]
    table = spark.createDataFrame(rows, "part string, id long, leaf string, received string")
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: levels([digest(str(p), str(i)) for i in range(parts[p])]) for p in order}
    top = levels([trees[p][-1][0] for p in order])
    found = {r.leaf: r for r in manifest.checked_rows(table, levels=1).collect()}
    assert len(found) == len(rows)
    for part, i, leaf, received in rows:
        beside, now = [], received
        for tree, at in ((trees[part], i), (top, order.index(part))):
            for nodes in tree[:-1]:
                run = at - at % 3
                beside += nodes[run:at] + nodes[at + 1 : run + 3]
                now, at = digest(*nodes[run:at], now, *nodes[at + 1 : run + 3]), at // 3
        r = found[leaf]
        assert (r.subroot, r.root, r.proof_sha256, r.folded_root) == (trees[part][-1][0], top[-1][0], digest(*beside), now)
        assert r.verified == (received == leaf)
    assert manifest.checked_rows(table.limit(0)).count() == 0


def test_row_digest_tells_nulls_from_empty_values(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (None, "é")], "a long, b string")
    found = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest("1:1", "-"), digest("1:1", "0:"), digest("-", "2:é")]


def test_likelihood_counts_and_normalised_probabilities(spark):
    texts = [*ODD, *["one two\x1cthree One  two three"] * 30, "never seen before"]
    found = by_id(likelihood.scored_texts(documents(spark, texts), F.col("doc_id") < 30), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for t in texts]
    count = Counter(w for t in tokens[:30] for w in t)
    total = sum(count.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t)
        assert found[i][:3] == (len(t), sum(count[w] > 0 for w in t), total) and math.isclose(found[i][3], base)
        assert found[i][4] < 0
    texts = documents(spark, texts).select("text")
    model = likelihood.fit_model(texts, likelihood.word_counts(texts))
    near, far, total = model.tables
    some = np.random.default_rng(1).integers(0, likelihood.CLASSES, (50, 2))
    sums = np.exp(near[some[:, 0]] + far[some[:, 1]] - total[some[:, 0], some[:, 1]][:, None]).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-3)


def test_likelihood_learns_the_order_of_words(spark):
    rng = np.random.default_rng(2)
    letters = "abcdefghijklmnop"
    follow = {x: letters[(i * 5 + 3) % 16] for i, x in enumerate(letters)}

    def text():
        out = [letters[rng.integers(16)]]
        for _ in range(400):
            out.append(follow[out[-1]] if rng.random() < 0.9 else letters[rng.integers(16)])
        return " ".join(x * 3 for x in out)

    docs = documents(spark, [text() for _ in range(600)])
    found = likelihood.scored_texts(docs, F.col("doc_id") < 500).where("doc_id >= 500").collect()
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 8)).round(1) + 0.5
    vectors[100:180] = vectors[100]  # ties
    labels = rng.integers(0, 3, 500)
    rows = [(i, int(labels[i]), vectors[i].tolist()) for i in range(500)]
    odd = [(600, None, [1.0] * 8), (700, 1, None), (800, 1, [None] + [1.0] * 7), (900, 1, [float("nan")] * 8), (1000, 1, [1.0]), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, label int, embedding array<double>")
    found = {tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()}
    whole, ids, want = np.floor(vectors * 256).astype(int), np.arange(500), set()
    for a in range(0, 500, 50):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want |= {(a, int(p), n + 1, int(i), int(score[p]), int(score[i])) for n, i in enumerate(fit[:10])}
    assert found == want
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_repeated_and_null_ids(spark):
    few = spark.createDataFrame([(i, [float(v), 1.0]) for i, v in ((0, 0), (0, 0), (1, 1), (1, 1), (2, 2), (3, 9))], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3]

    text, near = words(100, 70), words(100, 70) + " end"
    rows = [(1, text), (1, text), (2, near), (2, near), (None, text), (3, words(90, 71))]
    docs = spark.createDataFrame([(i, t, None, "s", "x", "y") for i, t in rows], "doc_id long, text string, lang string, source string, leak string, rep string")
    assert by_id(similar.similar_documents(docs), "class_id", "n_links") == {1: (1, 1), 2: (1, 1), 3: (3, 0)}
    assert similar.without_near_copies(docs).count() == 2

    held = ["password = Qw8Qw8Qw8", "and token: Zx9Zx9Zx9Zx9", "api_key=Lk7Lk7Lk7Lk7"]  # made up for the test
    docs = spark.createDataFrame([(i, t, "s") for i, t in zip((None, 5, 5), held)], "doc_id long, text string, source string")
    assert {r.text for r in secrets.without_secrets(docs).collect()} == {"<secret>", "and <secret>"}


def test_secrets_take_time_in_proportion_to_candidates():
    def seconds(n):
        text = "\n".join(f"{hashlib.md5(str(i).encode()).hexdigest()} File{i}/{'Ab9' * 9}" for i in range(n))
        start = time.process_time()
        assert len(secrets.find_secrets(text)) == 2 * n
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 25 * seconds(4_000) + 0.5


def test_secrets_leaks_and_rules_equal_brute_force_on_whole_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    patterns = {
        "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32),
    }
    for row in secrets.document_secrets(spark, folder).collect():
        spans = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, n)) in enumerate(patterns.items()) for m in re.finditer(p, texts[row.doc_id]) if len(m[1]) >= n]
        assert row.base_sha256 == digest(",".join(s for _, _, s in sorted(spans)))

    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = split(item.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item.item_id))
    for row in leaks.benchmark_leaks(spark, folder).collect():
        w, hit, items = split(texts[row.doc_id]), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(w), len(hit), len(items), digest(",".join(sorted(items))))

    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    for row in urls.page_verdicts(spark, folder).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[row.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(h + p), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.host, row.path, row.rule) == (host, path, max(fit)[1] if fit else None)
        assert not fit or row.verdict == max(fit)[2]


def test_encoded_documents_equal_the_libraries_on_a_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in pieces.document_pieces(spark, folder).collect():
        ids = model.encode(texts[row.doc_id], add_eos=True)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(model.decode(ids)))
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = by_id(tokens.document_tokens(spark, folder), "start", "n_tokens", "ids_crc32"), 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
