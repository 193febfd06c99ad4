"""SentencePiece encoding and decoding for vocabularies of the merge type (BPE with byte fallback).

A text starts as single characters. An agenda holds every pair of neighbours
that together are a piece, best score first and then leftmost; the first is
merged and its new neighbours are added, until no pair is left. Merges cannot
cross from a word to the space before the next one, so each distinct word of a
batch is worked out once: all short ones together, each taking the first pair of
its agenda in every step. Common words are remembered until the task ends.

The result equals that of the sentencepiece library, which normalises the text
before and decodes the ids afterwards; ``agrees_with_library`` checks that on
any table.

Cases: a null text is an empty one, whose only id is the end id; characters
outside the vocabulary become the ids of their bytes; names of control symbols
in a text are ordinary text.
"""

from __future__ import annotations

import heapq
import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import cache
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType

from reviewlens.llm.storage import read_table
from reviewlens.llm.words import release_memory, small_batches

SPACE = "▁"
REMEMBERED = 1_000_000  # characters of words that a task remembers, about
SHORT = 48  # characters of the longest words that are merged together and remembered
TOGETHER = 32_768  # words merged together
NONE = np.int64(1) << 62


def _word_pattern(pieces: Iterable[str]) -> str:
    """A pattern that cuts a text only where no piece reaches across.

    That is around characters that no longer piece holds, before spaces after
    other characters, and between letters and the marks that never follow one.
    """
    pairs = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
    if any(b == SPACE and a != SPACE for a, b in pairs):
        return "(?s).+"
    joined = {c for pair in pairs for c in pair}
    alone = re.escape("".join(chr(c) for c in range(1, 128) if chr(c) not in joined))
    marks = re.escape("".join(sorted(set(string.punctuation) & joined - {b for a, b in pairs if a.isalnum()})))
    return f"{SPACE}*[^\\W_{alone}]+(?=[{marks}{SPACE}{alone}]|$)|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]"


class PieceEncoder:
    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        self.library = lib = library
        ids = range(lib.vocab_size())
        self.byte_ids = [i for i in ids if lib.is_byte(i)]
        if len(self.byte_ids) != 256 or any(map(lib.is_unused, ids)):
            raise ValueError("the vocabulary needs all 256 byte pieces and no unused ones")
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.packed = {lib.id_to_piece(i): np.int32(i).tobytes() for i in plain}
        self.order = {lib.id_to_piece(i): -lib.get_score(i) for i in plain}
        self.word = re.compile(_word_pattern(self.order))
        self._number_symbols(lib)
        self.known: dict[str, bytes] = {}

    def _number_symbols(self, lib: sentencepiece.SentencePieceProcessor) -> None:
        """Number characters and pieces, and note what each pair of them merges to, in order of score.

        Pairs of equal score share their rank, so that the leftmost goes first.
        """
        names = list(dict.fromkeys([*sorted({c for piece in self.order for c in piece}), *self.order]))
        number = {name: i for i, name in enumerate(names)}
        self.symbols = len(names)
        self.piece_of = np.array([lib.piece_to_id(n) if n in self.order else -1 for n in names], np.int32)
        self.of_character = np.full(0x110000, -1, np.int32)
        for name in names:
            if len(name) == 1:
                self.of_character[ord(name)] = number[name]
        rank = {score: i for i, score in enumerate(sorted(set(self.order.values())))}
        pairs = sorted(
            (number[piece[:i]] * self.symbols + number[piece[i:]], rank[score], number[piece])
            for piece, score in self.order.items() for i in range(1, len(piece)) if piece[:i] in number and piece[i:] in number
        )
        columns = np.array(pairs, np.int64).reshape(-1, 3).T
        self.pair, self.rank, self.merged = np.append(columns[0], NONE), np.append(columns[1], 0), np.append(columns[2], 0)

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair of symbols in the table of pairs, or -1."""
        code = left.astype(np.int64) * self.symbols + right
        at = np.searchsorted(self.pair, code)
        return np.where((self.pair[at] == code) & (left >= 0) & (right >= 0), at, -1)

    def _merge_together(self, words: list[str]) -> list[bytes]:
        """The ids of many short words: in each step every word merges the first pair of its agenda."""
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        word, symbol = np.repeat(np.arange(len(words)), size), self.of_character[characters]
        place = np.arange(len(symbol))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        pair = np.full(len(symbol), -1)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pair[inside] = self._ranked(symbol[inside], symbol[inside + 1])
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            agenda = np.where(pair >= 0, self.rank[pair] * len(symbol) + np.arange(len(symbol)), NONE)
            best = np.minimum.reduceat(agenda, first)
            going = best < NONE
            if not going.all():  # words without a pair are done
                stays = np.repeat(going, np.diff(first, append=len(symbol)))
                done.append((place[~stays], symbol[~stays]))
                left = np.cumsum(stays) - 1
                at = left[best[going] % len(symbol)]
                word, symbol, place, pair = word[stays], symbol[stays], place[stays], pair[stays]
            else:
                at = best % len(symbol)
            if not len(symbol):
                break
            symbol[at] = self.merged[pair[at]]
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            word, symbol, place, pair = word[kept], symbol[kept], place[kept], pair[kept]
            last = np.append(word[1:] != word[:-1], True)[at]
            pair[at] = -1
            pair[at[~last]] = self._ranked(symbol[at[~last]], symbol[at[~last] + 1])
            before = at[(at > 0) & (word[at - 1] == word[at])] - 1
            pair[before] = self._ranked(symbol[before], symbol[before + 1])
        place, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        place, ids = place[order], self.piece_of[symbol[order]]
        ends = np.searchsorted(place, np.cumsum(size)).tolist()
        ids[symbol[order] < 0] = -1
        packed, odd = ids.tobytes(), set(np.searchsorted(ends, np.flatnonzero(ids < 0), side="right").tolist())
        return [self._merge(words[i]) if i in odd else packed[4 * a : 4 * b] for i, (a, b) in enumerate(zip([0, *ends], ends))]

    def _merge(self, word: str) -> bytes:
        """The ids of any word, as 32-bit integers."""
        order, parts, size = self.order, list(word), len(word)
        begins = list(range(-1, size))  # where the part that ends at a place begins
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map(add, parts, parts[1:])) if pair in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            left = parts[i]
            j = i + len(left)
            if not left or j >= size or left + parts[j] != pair:
                continue  # one of the two has been merged since
            parts[i], parts[j], end = pair, "", i + len(pair)
            begins[end] = i
            if end < size and (longer := pair + parts[end]) in order:
                heapq.heappush(agenda, (order[longer], i, longer))
            if i and (longer := parts[begins[i]] + pair) in order:
                heapq.heappush(agenda, (order[longer], begins[i], longer))
        packed = self.packed.get
        return b"".join([packed(part) or self._spelled(part) for part in parts if part])

    def _spelled(self, part: str) -> bytes:
        """The ids of the bytes of a character that is no piece."""
        return np.array([self.byte_ids[b] for b in part.encode()], np.int32).tobytes()

    def encode(self, texts: list[str]) -> pa.Array:
        """Lists of ids, each with the end id."""
        end = np.array([self.library.eos_id()], np.int32).tobytes()
        cut = [self.word.findall(t) for t in self.library.normalize(texts)]
        known, new = self.known, set().union(*cut).difference(self.known)
        if sum(map(len, known)) > REMEMBERED:
            known = self.known = {}
            new = set().union(*cut)
        short = [w for w in new if len(w) <= SHORT]
        long = {w: self._merge(w) for w in new if len(w) > SHORT}
        for i in range(0, len(short), TOGETHER):
            some = short[i : i + TOGETHER]
            known.update(zip(some, self._merge_together(some)))
        found = known | long if long else known
        rows = [b"".join([*map(found.__getitem__, words), end]) for words in cut]
        offsets = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


@cache
def _library(name: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))


@cache
def _encoder(name: str) -> PieceEncoder:
    return PieceEncoder(_library(name))


def _shipped(spark: SparkSession, path: str) -> str:
    """The model's name on all executors, which each fetch it once."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encoded(text: Column, model: str) -> Column:
    """The piece ids of a text column, with the end id."""
    name = _shipped(SparkSession.active(), model)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_encoder(name).encode(part.to_pylist()) for part in small_batches(texts, 1 << 20)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        _encoder(name).known = {}  # workers live on after the task
        release_memory()

    return encode(F.coalesce(text.cast("string"), F.lit("")))


def decoded(ids: Column, model: str) -> Column:
    """The text of a column of piece ids."""
    name = _shipped(SparkSession.active(), model)

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            out = []
            for i in range(0, len(rows), 256):
                out += _library(name).decode(rows.slice(i, 256).to_pylist(), num_threads=1)
            yield pa.array(out, pa.string())
        release_memory()

    return decode(ids)


def agrees_with_library(text: Column, ids: Column, model: str) -> Column:
    """Whether ids are those that the sentencepiece library gives for the text."""
    name = _shipped(SparkSession.active(), model)

    @F.arrow_udf(BooleanType())
    def check(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, rows in batches:
            own = _library(name).encode(texts.to_pylist(), add_eos=True, num_threads=1)
            yield pa.array([a == b for a, b in zip(own, rows.to_pylist())], pa.bool_())

    return check(F.coalesce(text.cast("string"), F.lit("")), ids)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) of each document."""
    return documents.select("doc_id", encoded(F.col("text"), model).alias("ids"))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: how many ids, and digests of the ids and of the decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_documents(read_table(spark, folder, "documents"), model)
    return found.select("doc_id", "ids", decoded(F.col("ids"), model).alias("text")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
