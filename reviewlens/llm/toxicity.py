"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as the sum of a word vector and of the vectors of its
character 4-grams, so that spellings never seen as words still tell something.
The network reads windows of ``WINDOW`` words that overlap by half and cover
the whole text; attention weighs the words of a window, and a document scores
as its worst window.

It is trained on the Spark driver from a bounded sample of labelled documents,
about ``toxic_documents`` with label 1 and three times as many with label 0,
chosen by a hash of their id, none longer than ``MAX_TRAINING_CHARS``. Labels are known only for documents,
so later rounds of training take as toxic just the windows of a toxic document
that score highest so far.

Cases: texts that are null or have no words score 0, as does every text if the
sample lacks toxic documents; rows with a null label teach nothing; repeated
rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.recurrent import Adam, backward, forward, initial
from reviewlens.llm.storage import read_table
from reviewlens.llm.words import WORD_BYTE, Words, small_batches, split_words

HALF = 16  # words from one window to the next
WINDOW = 2 * HALF
HIDDEN = 8
SIZE = 8  # values of a word's vector
WORD_ROWS, GRAM_ROWS = 1 << 14, 1 << 14
BATCH = 1024
DECAY = 0.004
MAX_TRAINING_CHARS = 20_000
THRESHOLD = 0.7


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the character 4-grams of all words, and where each word's begin; 0 stands beyond a word."""
    inside = WORD_BYTE[words.data]
    data = np.zeros(len(words.data) + 3, dtype=np.uint32)
    data[1:-2] = words.data * inside
    code = np.zeros(len(words.data), dtype=np.uint32)
    for k in range(4):
        code = code * np.uint32(0x01000193) + data[k : k + len(code)]
    code = code[inside] * np.uint32(0x9E3779B1) >> np.uint32(18)
    return code.astype(np.intp), np.cumsum(words.end - words.start) - (words.end - words.start)


def _slots(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words dealt to rows of HALF slots, -1 where none, and each row's text.

    Rows k and k + 1 make a window. Every text ends with a row of -1, and so no
    window that begins in a row with words reaches into the next text.
    """
    count = np.diff(first)
    rows = -(-count // HALF) + 1
    text = np.repeat(np.arange(len(count)), rows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    slots = place[:, None] * HALF + np.arange(HALF)
    return np.where(slots < count[text][:, None], slots + first[text][:, None], -1), text


class WindowScorer:
    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = {
            "words": initial(rng, SIZE, WORD_ROWS),
            "grams": initial(rng, SIZE, GRAM_ROWS),
            "gates": initial(rng, 2, 3 * HIDDEN, SIZE),
            "shift": np.zeros((2, 3 * HIDDEN, 1), dtype=np.float32),
            "recurrent": initial(rng, 2, 3 * HIDDEN, HIDDEN),
            "attend": initial(rng, 2, HIDDEN),
            "out": initial(rng, 2, HIDDEN),
            "bias": np.full(1, -1, dtype=np.float32),
        }

    def _vectors(self, codes: np.ndarray, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
        """(SIZE, words) from the words' codes and 4-grams."""
        out = np.take(self.weights["words"], (codes & np.uint64(WORD_ROWS - 1)).astype(np.intp), 1)
        for row, table in zip(out, self.weights["grams"]):
            if len(row):
                row += np.add.reduceat(table[grams], at)
        return out

    def _pool(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of windows, attention and pooled states; there: (WINDOW, batch), false beyond the text."""
        both = np.stack([states[:, 0], states[::-1, 1]], axis=1)
        attention = np.einsum("dh,tdhn->tn", self.weights["attend"], both)
        attention = np.exp(attention - attention.max(axis=0)) * there
        attention /= np.maximum(attention.sum(axis=0), 1e-30)
        pooled = np.einsum("tn,tdhn->dhn", attention, both)
        score = np.einsum("dh,dhn->n", self.weights["out"], pooled) * 4 + self.weights["bias"]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30))), attention, pooled

    def score_windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The score of each window, and its text."""
        slots, text = _slots(words.first)
        gates = self.weights["gates"] @ self._vectors(words.code, *_grams(words)) + self.weights["shift"]
        gates = np.concatenate([gates, np.broadcast_to(self.weights["shift"], (2, 3 * HIDDEN, 1))], axis=2)
        gates = np.take(gates, slots.T, axis=2)  # (2, 3 * HIDDEN, HALF, rows)
        score = np.zeros(len(text))
        for i in range(0, len(text) - 1, BATCH):
            j = min(i + BATCH, len(text) - 1)
            ahead = [gates[0, :, t % HALF, i + t // HALF : j + t // HALF] for t in range(WINDOW)]
            back = [gates[1, :, t % HALF, i + t // HALF : j + t // HALF] for t in range(WINDOW - 1, -1, -1)]
            states = forward((np.stack(x) for x in zip(ahead, back)), self.weights["recurrent"])
            there = np.concatenate([slots[i:j].T, slots[i + 1 : j + 1].T]) >= 0
            score[i:j] = self._pool(states, there)[0]
        real = slots[:, 0] >= 0
        return score[real], text[real]

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        score, text = self.score_windows(split_words(texts))
        np.maximum.at(out, text, score)
        return out

    def _learn(self, adam: Adam, words: Words, grams: np.ndarray, at: np.ndarray, slots: np.ndarray, labels: np.ndarray) -> None:
        """One step on a batch of windows; slots: (WINDOW, batch)."""
        there = slots >= 0
        used = slots[there]
        length = (words.end - words.start)[used]
        own_at = np.cumsum(length) - length
        own = grams[np.arange(length.sum()) + np.repeat(at[used] - own_at, length)]
        codes = (words.code[used] & np.uint64(WORD_ROWS - 1)).astype(np.intp)
        vectors = np.zeros((SIZE, *slots.shape), dtype=np.float32)
        vectors[:, there] = self._vectors(words.code[used], own, own_at)
        gates = np.einsum("dgs,stn->tdgn", self.weights["gates"], vectors, optimize=True) + self.weights["shift"]
        gates[:, 1] = gates[::-1, 1].copy()
        trace: list = []
        states = forward(gates, self.weights["recurrent"], trace)
        score, attention, pooled = self._pool(states, there)
        error = ((score - labels) / len(labels)).astype(np.float32)
        both = np.stack([states[:, 0], states[::-1, 1]], axis=1)
        on_pooled = self.weights["out"][:, :, None] * error * 4
        pull = np.einsum("dhn,tdhn->tn", on_pooled, both)
        pull = attention * (pull - (attention * pull).sum(axis=0))
        change = attention[:, None, None] * on_pooled + pull[:, None, None] * self.weights["attend"][:, :, None]
        change[:, 1] = change[::-1, 1].copy()
        inputs, recurrent = backward(change, states, self.weights["recurrent"], trace)
        inputs[:, 1] = inputs[::-1, 1].copy()
        on_vectors = np.einsum("dgs,tdgn->stn", self.weights["gates"], inputs, optimize=True)[:, there]
        adam.apply({
            "words": np.stack([np.bincount(codes, x, WORD_ROWS) for x in on_vectors]).astype(np.float32),
            "grams": np.stack([np.bincount(own, np.repeat(x, length), GRAM_ROWS) for x in on_vectors]).astype(np.float32),
            "gates": np.einsum("tdgn,stn->dgs", inputs, vectors, optimize=True),
            "shift": inputs.sum(axis=(0, 3))[:, :, None],
            "recurrent": recurrent,
            "attend": np.einsum("tn,tdhn->dh", pull, both),
            "out": np.einsum("dhn,n->dh", pooled, error) * 4,
            "bias": error.sum(keepdims=True),
        })
        for table in ("words", "grams"):  # rare words must not be learned by heart
            self.weights[table] *= np.float32(1 - DECAY)

    def fit(self, texts: list[str], toxic: np.ndarray, rounds: int = 8, rate: float = 0.01, seed: int = 5) -> None:
        rng, adam = np.random.default_rng(seed), Adam(self.weights, rate)
        words = split_words(pa.array(texts, pa.string()))
        grams, at = _grams(words)
        slots, text = _slots(words.first)
        begins = np.flatnonzero(slots[:, 0] >= 0)
        bad = toxic[text[begins]]
        for r in range(rounds):
            if r:  # of toxic documents, only the two highest windows count as toxic from now on
                parts = small_batches(pa.array(texts, pa.string()), 1 << 20)
                score = np.concatenate([self.score_windows(split_words(part))[0] for part in parts])
                order = np.lexsort((-score, text[begins]))
                ranked = text[begins][order]
                rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
                top = order[(rank < 2) & bad[order]]
                clean = np.flatnonzero(~bad)
                hard = clean[np.argsort(-score[clean])[: 3 * len(top)]]
                some = np.concatenate([top, hard, rng.permutation(clean)[: 6 * len(top)]])
            else:
                some = np.arange(len(begins))
            for part in np.array_split(rng.permutation(some), max(16, len(some) // 256)):
                rows = begins[part]
                self._learn(adam, words, grams, at, np.concatenate([slots[rows].T, slots[rows + 1].T]), bad[part])


def fit_scorer(documents: DataFrame, labels: DataFrame, toxic_documents: int = 600) -> WindowScorer | None:
    """A network trained on a sample of ``documents`` (doc_id, text) by ``labels`` (doc_id, toxic)."""
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if set(counts) != {0, 1}:
        return None
    unit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, toxic_documents / counts[1]).otherwise(3 * toxic_documents / counts[0])
    chosen = {r["doc_id"]: r["toxic"] for r in labels.where(unit < share).collect()}
    texts = documents.where(F.col("doc_id").isin(list(chosen)) & (F.length("text") <= MAX_TRAINING_CHARS))
    rows = texts.select("doc_id", "text").collect()
    toxic = np.array([chosen[r["doc_id"]] == 1 for r in rows], dtype=bool)
    if not toxic.any():
        return None
    scorer = WindowScorer()
    scorer.fit([r["text"] for r in rows], toxic)
    return scorer


def toxicity_of(text: Column, scorer: WindowScorer | None) -> Column:
    """Score from 0 to 1 of a text column."""
    if scorer is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [scorer.score(part) for part in small_batches(texts, 1 << 20)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; one in three is held out from training, by a checksum of its id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, folder, "documents")
    scorer = fit_scorer(documents.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
