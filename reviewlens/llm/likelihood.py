"""How likely texts are under a language model of the corpus, a log-bilinear neural network.

The model predicts each word from the two before it: their vectors add up to a
prediction, whose product with a word's own vector, and the word's bias, is its
score. It learns by noise-contrastive estimation, telling the words of the
corpus from words drawn by frequency alone, so that training never sums over
the vocabulary. All training texts are read, in rounds of growing size: in each
round every task trains a copy of the model on its texts, and the copies are
averaged by the number of their tokens, rows of the model in parallel.

Frequent words have vectors of their own. The others share those of their
ending (their last two bytes) and are told apart by how often the corpus has
them. With two context words, the sum over the vocabulary is a product of two
matrices, so every token's probability is normalised exactly by a table that is
worked out once.

Words are runs without spaces, A-Z lower-cased, known by 64-bit codes; each text
has an end token. Counts cover every word of every training text. Those of the
``COUNTED`` most frequent words go with the model, the others are joined.

Cases: a null text is an empty one, which has only the end token; rows with a
null or repeated id are scored one by one; without training texts all words are
unseen, and the model is that of a single unseen word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.groups import group_bounds, whole_groups
from reviewlens.llm.storage import read_table, written
from reviewlens.llm.words import NOT_SPACE, small_batches, split_words

OWN = 1792  # frequent words with a vector of their own, the end token among them
ENDINGS = 256
CLASSES = OWN + ENDINGS
COUNTED = 1 << 18
SIZE = 32  # of a vector
BATCH = 8192  # tokens in a step of training
NOISE = 64  # words drawn for each step
RATE = 0.05
ROUNDS = (1, 4, 11)  # sixteenths of the training texts
END = np.uint64(1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and endings of the tokens of all texts, and where each text begins."""
    words = split_words(texts, NOT_SPACE)
    ends = words.first[1:]
    last, before = words.data[words.end - 1], words.data[np.maximum(words.end - 2, words.start)]
    ending = (before.astype(np.int64) * 37 + last) % ENDINGS
    first = words.first + np.arange(len(words.first))
    return np.insert(words.code, ends, END), np.insert(ending, ends, 0), first


@dataclass(frozen=True)
class Model:
    """Vocabulary and parameters; words are sorted by code."""

    code: np.ndarray  # of the most frequent words
    count: np.ndarray
    of_class: np.ndarray  # class of each of these words: its own or that of its ending
    total: int  # training tokens
    distinct: int
    mass: np.ndarray  # for each class the sum of count + 1 over its words, and 1 for an unseen word
    seen: np.ndarray  # tokens of each class
    near: np.ndarray  # (classes, SIZE): vectors of the word before
    far: np.ndarray  # of the word before that one
    word: np.ndarray
    bias: np.ndarray

    def known(self, code: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 unless among the most frequent) and class of tokens."""
        at = np.minimum(np.searchsorted(self.code, code), max(0, len(self.code) - 1))
        found = self.code[at] == code if len(self.code) else np.zeros(len(code), bool)
        if not len(self.code):
            return np.zeros(len(code), np.int64), OWN + ending
        return np.where(found, self.count[at], 0), np.where(found, self.of_class[at], OWN + ending)

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each word after each near and each far one, and the logarithm of their sum for both."""
        near = self.near @ self.word.T + self.bias
        far = self.far @ self.word.T
        top, other = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        return near, far, np.log(np.exp(near - top) @ np.exp(far - other).T) + top + other.T


def _contexts(of_class: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of the word before each token and of the one before that; texts begin after end tokens."""
    near, far = np.roll(of_class, 1), np.roll(of_class, 2)
    near[first[:-1]] = far[first[:-1]] = end
    second = first[:-1][np.diff(first) > 1] + 1
    far[second] = end
    return near, far


def _add(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add rows to those of ``total`` at places that may repeat."""
    order = np.argsort(at.astype(np.int16), kind="stable")
    bounds = group_bounds(at[order])[:-1]
    total[at[order][bounds]] += np.add.reduceat(rows[order], bounds)


class Trainer:
    """Steps of noise-contrastive estimation on one copy of the model."""

    def __init__(self, model: Model, seed: int):
        self.rng = np.random.default_rng(seed)
        self.values = {n: getattr(model, n).copy() for n in ("near", "far", "word", "bias")}
        self.slopes = {n: np.full(len(v), 1e-2, np.float32) for n, v in self.values.items()}
        chance = (model.seen + 1) / (model.seen + 1).sum()
        self.chance, self.log_noise = np.cumsum(chance), np.log(NOISE * chance).astype(np.float32)

    def step(self, near: np.ndarray, far: np.ndarray, word: np.ndarray) -> None:
        v = self.values
        noise = np.minimum(np.searchsorted(self.chance, self.rng.random(NOISE)), CLASSES - 1)
        guess = v["near"][near] + v["far"][far]
        own, other = v["word"][word], v["word"][noise]
        right = np.einsum("nd,nd->n", guess, own) + v["bias"][word] - self.log_noise[word]
        wrong = guess @ other.T + (v["bias"][noise] - self.log_noise[noise])
        up = 1 / (1 + np.exp(np.minimum(right, 30)))  # how much the word's own score should rise
        down = 1 / (1 + np.exp(np.minimum(-wrong, 30)))
        slope = {n: np.zeros_like(x) for n, x in v.items()}
        toward = up[:, None] * own - down @ other
        _add(slope["near"], near, toward)
        _add(slope["far"], far, toward)
        _add(slope["word"], word, up[:, None] * guess)
        np.add.at(slope["word"], noise, -(down.T @ guess))
        slope["bias"] += np.bincount(word, up, CLASSES).astype(np.float32)
        np.add.at(slope["bias"], noise, -down.sum(axis=0))
        for n, x in slope.items():
            x /= math.sqrt(len(word))
            size = self.slopes[n]
            size += np.square(x).mean(axis=1) if x.ndim > 1 else np.square(x)
            v[n] += RATE * x / (np.sqrt(size)[:, None] if x.ndim > 1 else np.sqrt(size))


def _train(model: Model):
    """Rows of the model (part, trained) after one pass over a task's texts, weighted by its tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        trainer, tokens = Trainer(model, context.partitionId() if context else 0), 0
        end = int(model.known(np.array([END]), np.array([0]))[1][0])
        for batch in batches:
            for part in small_batches(batch.column(0)):
                code, ending, first = _tokens(part)
                word = model.known(code, ending)[1]
                near, far = _contexts(word, first, end)
                order = trainer.rng.permutation(-(-len(word) // BATCH))
                for i in order * BATCH:
                    trainer.step(near[i : i + BATCH], far[i : i + BATCH], word[i : i + BATCH])
                tokens += len(word)
        if tokens:
            rows = np.concatenate([trainer.values["near"], trainer.values["far"], trainer.values["word"], trainer.values["bias"][:, None].repeat(SIZE, 1)])
            parts = np.split(rows * np.float64(tokens), len(rows) // ENDINGS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int64()), pa.array([tokens] * len(parts), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["part", "tokens", "trained"],
            )

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each part of the model over all tasks."""
    part, total, tokens = None, 0, 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([(total / tokens).tobytes()], pa.binary())], ["part", "trained"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                if part is not None:
                    yield done()
                part, total, tokens = row["part"], 0, 0
            total, tokens = total + np.frombuffer(row["trained"]), tokens + row["tokens"]
    if part is not None:
        yield done()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch.column(0)):
            code, ending, _ = _tokens(part)
            code, first, count = np.unique(code, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(ending[first]), pa.array(count)], ["code", "ending", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """(code, ending, n) of every word of a column of texts."""
    found = texts.mapInArrow(_count, "code long, ending long, n long")
    return written(found.groupBy("code").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "counts")


def _untrained(counts: DataFrame) -> Model:
    """A model that knows how frequent words are, but nothing of their order."""
    most = counts.orderBy(F.desc("n"), "code").limit(COUNTED).toArrow()
    code, n = most["code"].to_numpy().view(np.uint64), most["n"].to_numpy()
    of_class = OWN + most["ending"].to_numpy()
    own = np.arange(len(code)) < OWN - 1
    own[code == END] = True
    of_class[own] = np.arange(own.sum())
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    seen, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    seen[OWN + sums["ending"].to_numpy()], words[OWN + sums["ending"].to_numpy()] = sums["n"].to_numpy(), sums["words"].to_numpy()
    total, distinct = int(seen.sum()), int(words.sum())
    endings = OWN + most["ending"].to_numpy()[own]
    np.subtract.at(seen, endings, n[own])
    np.subtract.at(words, endings, 1)
    seen[of_class[own]] = n[own]
    order, rng = np.argsort(code), np.random.default_rng(5)
    vectors = lambda: (rng.normal(size=(CLASSES, SIZE)) * 0.1).astype(np.float32)
    return Model(
        code[order], n[order], of_class[order], total, distinct, seen + words + 1.0, seen, vectors() * 0, vectors() * 0, vectors(),
        np.log((seen + 1) / (seen + 1).sum()).astype(np.float32),
    )


def fit_model(texts: DataFrame, counts: DataFrame) -> Model:
    """The model after one pass over all ``texts``."""
    model, turn, low = _untrained(counts), F.pmod(F.xxhash64(texts.columns[0]), F.lit(sum(ROUNDS))), 0
    for share in ROUNDS:
        some = texts.where((turn >= low) & (turn < low + share))
        low += share
        copies = some.mapInArrow(_train(model), "part long, tokens long, trained binary")
        parts = copies.repartition("part").sortWithinPartitions("part").mapInArrow(_average, "part long, trained binary").orderBy("part").collect()
        if parts:
            near, far, word, bias = np.concatenate([np.frombuffer(p["trained"]) for p in parts]).reshape(4, CLASSES, SIZE).astype(np.float32)
            model = replace(model, near=near, far=far, word=word, bias=bias[:, 0].copy())
    return model


def _score(model: Model):
    """For each text the sums over its frequent words, and rows for its other words."""
    log_mass = np.where(np.arange(CLASSES) < OWN, 0, np.log10(model.mass))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        near_score, far_score, log_sum = model.tables
        end = int(model.known(np.array([END]), np.array([0]))[1][0])
        for batch in batches:
            done = 0
            for part in small_batches(batch.column("text")):
                code, ending, first = _tokens(part)
                count, word = model.known(code, ending)
                near, far = _contexts(word, first, end)
                score = (near_score[near, word] + far_score[far, word] - log_sum[near, far]) / math.log(10) - log_mass[word]
                common = np.log10(count + 1.0)
                score += np.where(word < OWN, 0, common)
                key, n, others = row + np.arange(len(part)), np.diff(first), np.flatnonzero(count == 0)
                sums = [np.add.reduceat(x, first[:-1]) for x in (count > 0, common, score.astype(float))]
                texts = [pa.array(key), batch.column("doc_id").slice(done, len(part)), pa.nulls(len(part), pa.int64()), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays([*texts, pa.array(sums[0], pa.int64()), pa.array(sums[1]), pa.array(sums[2])], NAMES)
                owner = key[np.searchsorted(first, others, side="right") - 1]
                for i in range(0, len(others), 100_000):
                    own, codes = owner[i : i + 100_000], code[others[i : i + 100_000]].view(np.int64)
                    empty = [pa.nulls(len(own), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.nulls(len(own), pa.int64()), pa.array(codes), *empty], NAMES)
                row, done = row + len(part), done + len(part)

    return run


NAMES = ["row", "doc_id", "code", "n_tokens", "n_known", "common", "score"]
SCORED = "row long, doc_id long, code long, n_tokens long, n_known long, common double, score double"


def scored_texts(documents: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each document.

    The model learns from the texts of the rows where ``training`` is true.
    ``base_score`` is the logarithm (base 10) of the text's probability by word
    frequencies alone, ``score`` that by the model; ``n_known`` counts tokens
    that the training texts have.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    texts = documents.where(training).select(text)
    counts = word_counts(texts)
    model = fit_model(texts, counts)
    found = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(_score(model), SCORED), "scores")
    rare = found.where("code is not null").select("row", "code").join(counts.select("code", "n"), "code")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rare"))
    more, added = F.coalesce("more", F.lit(0)), F.coalesce("rare", F.lit(0.0))
    return found.where("code is null").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("common") + added - F.col("n_tokens") * math.log10(model.total + model.distinct + 1)).alias("base_score"),
        (F.col("score") + added).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document by a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = scored_texts(docs, ~held_out())
    return found.withColumn("held_out", held_out()).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
