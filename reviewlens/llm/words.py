"""Words of whole texts as numpy arrays, shared by the operators that compare word sequences.

A word is a maximal run of ASCII letters and digits and of characters beyond
ASCII, with A-Z lower-cased. Those are classes of UTF-8 bytes, so an Arrow
batch of texts is split without making a Python string for each word. Words
and runs of words are known by 64-bit codes: equal words have equal codes, and
callers that need certainty compare the bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
WORD_BYTE = np.zeros(256, dtype=bool)
for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    WORD_BYTE[low:high] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

# One random odd number for each byte, so that a word's code depends on every byte and its place.
BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 18
BATCH_BYTES = 4 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS = _powers(BASE, BLOCK_BYTES * 2)
INVERSES = _powers(pow(BASE, -1, 2**64), BLOCK_BYTES * 2)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly, so that any of their bits can pick a bucket."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch: text t has the words first[t] to first[t + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts, A-Z lower-cased
    offsets: np.ndarray  # where each text begins in data, and the end
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def sequence(self, i: int, n: int) -> bytes:
        """The n words from word i on, joined by spaces."""
        return b" ".join(self.data[self.start[k] : self.end[k]].tobytes() for k in range(i, i + n))


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a null is an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, of: np.ndarray = WORD_BYTE) -> Words:
    """The words of texts: runs of those bytes that are true in ``of``."""
    raw, offsets = bytes_of(texts)
    word = np.zeros(len(raw) + 1, dtype=bool)
    word[:-1] = of[raw]
    data = LOWER[raw]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    begins[offsets] = word[offsets]
    cut = offsets[offsets > 0] - 1
    ends[cut] = word[cut]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, _codes(data, start, end))


def _codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial codes of the words from running sums over blocks of the bytes."""
    codes = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, side="right")))
        a, b = int(start[i]), int(end[j - 1])
        powers, inverses = POWERS, INVERSES
        if b - a > len(powers):  # a single word longer than a block
            powers = _powers(BASE, b - a)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODE[data[a:b]] * powers[: b - a], out=sums[1:])
        codes[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * inverses[start[i:j] - a]
        i = j
    return mix(codes)


def sequence_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of the n words that begin at each word; the last n - 1 words begin none."""
    total = max(0, len(codes) - n + 1)
    out = np.zeros(total, dtype=np.uint64)
    for j in range(n if total else 0):
        out *= np.uint64(BASE)
        out += codes[j : j + total]
    return mix(out)


def sequence_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Words from which n words fit into the same text, in order."""
    fits = np.zeros(int(first[-1]) + 1, dtype=np.int64)
    room = np.diff(first) >= n
    np.add.at(fits, first[:-1][room], 1)
    np.add.at(fits, first[1:][room] - n + 1, -1)
    return np.flatnonzero(np.cumsum(fits)[:-1])


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)


def small_batches(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Slices of a batch with about ``most`` bytes each; a longer text stands alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + most, side="right")))
        yield texts.slice(i, j - i)
        i = j
    release_memory()
