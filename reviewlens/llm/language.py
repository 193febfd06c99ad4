"""Language identification with a bidirectional gated recurrent network over UTF-8 bytes.

The network labels every byte of a text with a probability for each language;
the mean over all bytes is the document's. Texts are read in pieces of
``STEPS`` bytes, so long texts cost time but not memory.

It is trained on the Spark driver from a bounded sample: about
``documents_per_language`` labelled documents for each language, chosen by a
hash of their id, and ``pieces`` short pieces of each, spread over its text.

Cases: a text that is null or has no letter gets ``und`` and score 0; so does
every text if no row is labelled. Rows with a null language teach nothing.
Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.recurrent import Adam, backward, forward, initial
from reviewlens.llm.storage import read_table
from reviewlens.llm.words import bytes_of, small_batches

STEPS = 64
HIDDEN = 8
NOTHING = 256  # the symbol after the end of a text
BATCH = 1024
UNKNOWN = "und"
GUESS = "struct<lang_pred:string,score:double>"


class ByteLabeller:
    """Weights of the network, and the languages in the order of its outputs."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {
            "table": initial(rng, 2, 3 * HIDDEN, NOTHING + 1) * np.float32(8),
            "recurrent": initial(rng, 2, 3 * HIDDEN, HIDDEN),
            "out": initial(rng, 2, len(languages), HIDDEN),
            "bias": np.zeros((len(languages), 1), dtype=np.float32),
        }

    def _inputs(self, pieces: np.ndarray) -> Iterator[np.ndarray]:
        """Each step's gate inputs of both directions; pieces: (steps, batch)."""
        step = np.empty((2, 3 * HIDDEN, pieces.shape[1]), dtype=np.float32)
        for ahead, back in zip(pieces, pieces[::-1]):
            np.take(self.weights["table"][0], ahead, 1, out=step[0], mode="clip")
            np.take(self.weights["table"][1], back, 1, out=step[1], mode="clip")
            yield step

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        """(steps, languages, batch), from both directions' states at the same byte."""
        out = self.weights["out"]
        scores = out[0] @ states[:, 0] + out[1] @ states[::-1, 1] + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def fit(self, pieces: np.ndarray, labels: np.ndarray, rounds: int = 6, rate: float = 0.02, seed: int = 7) -> None:
        """pieces: (examples, steps) of bytes; labels: the index of each one's language."""
        rng, adam = np.random.default_rng(seed), Adam(self.weights, rate)
        for _ in range(rounds):
            order = rng.permutation(len(pieces))
            for some in np.array_split(order, max(1, len(order) // 256)):
                x, trace = pieces[some].T, []
                states = forward(self._inputs(x), self.weights["recurrent"], trace)
                error = self._probabilities(states)
                error[:, labels[some], np.arange(len(some))] -= 1
                error *= (x != NOTHING)[:, None] / np.float32(max(1, np.sum(x != NOTHING)))
                out = self.weights["out"]
                change = np.stack([out[0].T @ error, (out[1].T @ error)[::-1]], axis=1)
                inputs, recurrent = backward(change, states, self.weights["recurrent"], trace)
                table = np.zeros_like(self.weights["table"])
                hot = np.eye(NOTHING + 1, dtype=np.float32)
                for d, bytes_ in enumerate((x, x[::-1])):
                    table[d] = inputs[:, d].transpose(1, 0, 2).reshape(3 * HIDDEN, -1) @ hot[bytes_.reshape(-1)]
                adam.apply({
                    "table": table,
                    "recurrent": recurrent,
                    "out": np.stack([
                        (error @ states[:, 0].transpose(0, 2, 1)).sum(0), (error @ states[::-1, 1].transpose(0, 2, 1)).sum(0),
                    ]),
                    "bias": error.sum(axis=(0, 2))[:, None],
                })

    def label(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities over all bytes of each text: (texts, languages)."""
        data, offsets = bytes_of(texts)
        size = np.diff(offsets)
        count = -(-size // STEPS)
        owner = np.repeat(np.arange(len(size)), count)
        begin = offsets[owner] + STEPS * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
        length = np.minimum(STEPS, offsets[owner + 1] - begin)
        data = np.concatenate([data, np.zeros(STEPS, np.uint8)])
        total = np.zeros((len(size), len(self.languages)))
        step = np.arange(STEPS)[:, None]
        for i in range(0, len(owner), BATCH):
            some = slice(i, i + BATCH)
            inside = step < length[some]
            pieces = np.where(inside, data[begin[some] + step], np.intp(NOTHING))
            found = self._probabilities(forward(self._inputs(pieces), self.weights["recurrent"]))
            sums = np.einsum("tcn,tn->cn", found, inside.astype(np.float32))
            for c, row in enumerate(sums):
                total[:, c] += np.bincount(owner[some], row, len(size))
        return total / np.maximum(1, size)[:, None]


def _sample(labelled: DataFrame, per_language: int, pieces: int) -> list:
    """Rows (lang, text) of short pieces; what comes to the driver has a fixed bound per language."""
    chosen = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    counts = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(per_language / n)) for k, n in counts.items()])
    unit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = chosen.where(unit < share)
    room = F.greatest(F.lit(0), F.length("text") - STEPS)
    place = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.pmod(F.xxhash64("doc_id", i), room + 1).cast("int") + 1
    ))
    return (
        chosen.select("lang", "text", place.alias("at"))
        .select("lang", F.substring("text", F.col("at"), F.lit(STEPS)).alias("text"))
        .collect()
    )


def fit_labeller(labelled: DataFrame, documents_per_language: int = 400, pieces: int = 5) -> ByteLabeller | None:
    """A network trained on a sample of ``labelled`` (doc_id, text, lang); None if nothing is labelled."""
    rows = _sample(labelled, documents_per_language, pieces)
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    examples = np.full((len(rows), STEPS), NOTHING)
    for row, r in zip(examples, rows):
        raw = r["text"].encode()[:STEPS]
        row[: len(raw)] = list(raw)
    labeller = ByteLabeller(languages)
    labeller.fit(examples, np.array([languages.index(r["lang"]) for r in rows]))
    return labeller


def language_of(text: Column, labeller: ByteLabeller | None) -> Column:
    """Struct of the predicted language and its probability for a text column."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if labeller is None:
        return nothing

    @F.arrow_udf(GUESS)
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(labeller.languages, dtype=object)
        for texts in batches:
            found = np.concatenate([np.zeros((0, len(names))), *map(labeller.label, small_batches(texts))])
            best = found.argmax(axis=1)
            score = np.clip(found.max(axis=1), 0, 1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Otherwise a filter on the result would work it out a second time.
    return F.when(text.rlike(r"\p{L}"), guess.asNondeterministic()(text)).otherwise(nothing)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one document in four is held out from training, by a checksum of its id."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labeller = fit_labeller(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), labeller).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
