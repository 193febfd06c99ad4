"""Token ids of a corpus in compact files, in ascending order of document id.

Texts are encoded with a byte-level BPE vocabulary of the tokenizers library.
The ids are stored in patched frame-of-reference blocks of ``BLOCK`` ids: the
block's minimum is subtracted, each rest is packed into as many bits as a high
percentile of the rests needs, and the few that need more are stored whole in
an exception list. An index of where the blocks begin lets a reader unpack any
of them alone.

A file holds whole documents, about ``FILE_IDS`` ids. Files are the rows of a
Parquet table (part, before, payload), so that any store that Spark writes to
can hold them and a repeated task replaces its own. In order of part and
before they follow each other; ``before`` counts the ids ahead in the same part.

Payload, little-endian: ``HEADER``; the document ids (int64); how many ids each
has (int64); the block starts and the end (int64, from the first block); blocks.
Block: ``BLOCK_HEADER``; packed rests; exceptions' places (uint16) and rests (uint32).

Cases: null and empty texts have just the end id; documents with a null id are
left out; repeated documents are stored as often as they come.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.memo import Memo
from reviewlens.llm.storage import read_table
from reviewlens.llm.words import small_batches
from reviewlens.session import run_folder

BLOCK = 1024
FILE_IDS = 1 << 20
PERCENTILE = 98
END_ID = 2
HEADER = struct.Struct("<4sIQQ")  # name of the format, ids in a block, documents, ids
BLOCK_HEADER = struct.Struct("<IBxH")  # minimum, bits, exceptions
NAME = b"PFR1"
FILE = "part int, before long, n_ids long, payload binary"

# White space as the vocabulary's split pattern has it. It never joins what stands before white
# space with what follows, nor letters with the marks below, so that texts can be cut there.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PART = re.compile(rf" ?[{LETTERS}]+(?=[ ,.;:\n])|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
ONE_WORD = re.compile(rf" ?[{LETTERS}]+")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BpeEncoder:
    """Encodes texts part by part, and each distinct part once while it is in use."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.known = Memo(self._encode)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, part: str) -> bytes:
        if ONE_WORD.fullmatch(part):  # the split pattern would leave it whole
            found = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.letters))
            return np.array([t.id for t in found], np.uint32).tobytes()
        return self._plain(part)

    def encode(self, text: str, end: bytes) -> bytes:
        if any(name in text for name in self.special):
            return self._plain(text) + end
        return b"".join([*map(self.known.__getitem__, PART.findall(text)), end])

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()


@cache
def _encoder(name: str) -> BpeEncoder:
    return BpeEncoder(SparkFiles.get(name))


def pack(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """One file from its documents' ids in order."""
    blocks: list[bytes] = []
    for low in range(0, len(ids), BLOCK * 64):
        some = ids[low : low + BLOCK * 64].astype(np.uint32)
        full = np.concatenate([some, np.full(-len(some) % BLOCK, some[-1])]).reshape(-1, BLOCK)
        least = full.min(axis=1)
        rest = full - least[:, None]
        bits = np.frexp(np.percentile(rest, PERCENTILE, axis=1, method="higher").astype(np.float64))[1]
        for width in np.unique(bits):
            bits_of = np.flatnonzero(bits == width)
            packed = np.packbits((rest[bits_of][:, :, None] >> np.arange(width, dtype=np.uint32) & 1).astype(np.uint8).reshape(len(bits_of), -1), axis=1)
            large = rest[bits_of] >> np.uint32(width) > 0 if width < 32 else np.zeros((len(bits_of), BLOCK), bool)
            for k, row, much in zip(bits_of, packed, large):
                place = np.flatnonzero(much)
                full_block = BLOCK_HEADER.pack(int(least[k]), int(width), len(place)) + row.tobytes()
                blocks.append((low // BLOCK + k, full_block + place.astype("<u2").tobytes() + rest[k, place].astype("<u4").tobytes()))
    data = [block for _, block in sorted(blocks, key=lambda x: x[0])]
    starts = np.cumsum([0, *map(len, data)])
    head = HEADER.pack(NAME, BLOCK, len(doc_ids), len(ids))
    return b"".join([head, *(np.array(x, "<i8").tobytes() for x in (doc_ids, lengths, starts)), *data])


def unpack(payload: bytes, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, how many ids each has, and the ids of blocks first to last (all by default)."""
    name, block, n_docs, n_ids = HEADER.unpack_from(payload)
    if name != NAME:
        raise ValueError("not a file of packed token ids")
    n_blocks = -(-n_ids // block)
    numbers = np.frombuffer(payload, "<i8", 2 * n_docs + n_blocks + 1, HEADER.size)
    doc_ids, lengths, starts = np.split(numbers, [n_docs, 2 * n_docs])
    base = HEADER.size + numbers.nbytes
    out = []
    for start in starts[first : n_blocks if last is None else last]:
        at = base + int(start)
        least, width, n_large = BLOCK_HEADER.unpack_from(payload, at)
        at += BLOCK_HEADER.size
        size = block * width // 8
        packed = np.unpackbits(np.frombuffer(payload, np.uint8, size, at)).reshape(block, width)
        rest = np.zeros((block, 32), np.uint8)
        rest[:, :width] = packed
        rest = np.packbits(rest, axis=1, bitorder="little").view("<u4").ravel()
        at += size
        rest[np.frombuffer(payload, "<u2", n_large, at)] = np.frombuffer(payload, "<u4", n_large, at + 2 * n_large)
        out.append(rest + np.uint32(least))
    ids = np.concatenate([np.zeros(0, np.uint32), *out])
    return doc_ids, lengths, ids[: n_ids - first * block]


def _writer(name: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, end = TaskContext.get().partitionId(), 0, np.array([end_id], np.uint32).tobytes()
        docs: list[int] = []
        rows: list[bytes] = []

        def file() -> pa.RecordBatch:
            lengths = [len(r) // 4 for r in rows]
            payload = pack(docs, lengths, np.frombuffer(b"".join(rows), np.uint32))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "before": before, "n_ids": sum(lengths), "payload": payload}],
                pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("payload", pa.binary())]),
            )

        held = 0
        for batch in batches:
            done = 0
            for texts in small_batches(batch.column("text")):
                for doc, text in zip(batch.column("doc_id").slice(done, len(texts)).to_pylist(), texts.to_pylist()):
                    docs.append(doc)
                    rows.append(_encoder(name).encode(text, end))
                    held += len(rows[-1]) // 4
                    if held >= FILE_IDS:
                        yield file()
                        before, held, docs, rows = before + held, 0, [], []
                done += len(texts)
        if docs:
            yield file()

    return write


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> None:
    """Encode ``documents`` (doc_id, text) and write the files to ``folder``, which must not exist."""
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer)
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    ordered = texts.orderBy("doc_id")
    ordered.mapInArrow(_writer(os.path.basename(tokenizer), end_id), FILE).write.parquet(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, payload in zip(batch.column("before").to_pylist(), batch.column("payload")):
            doc_ids, lengths, ids = unpack(payload.as_buffer())
            ends = np.cumsum(lengths)
            offsets = pa.array(np.concatenate([[0], ends]) * 4, pa.int32())
            raw = pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, offsets.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(before + ends - lengths), raw], ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids): each document's ids as little-endian 32-bit integers, and how many come before."""
    files = spark.read.schema(FILE).parquet(folder)
    # One number for each task that wrote files.
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    ahead, offsets = 0, []
    for row in totals:
        offsets.append((row["part"], ahead))
        ahead += row["n"]
    offsets = spark.createDataFrame(offsets, "part int, ahead long")
    placed = files.join(F.broadcast(offsets), "part").select((F.col("before") + F.col("ahead")).alias("before"), "payload")
    return placed.mapInArrow(_read, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document written to token files and read back: its place, number of ids and their checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = f"{run_folder(spark, 'llm')}/tokens"
    write_token_files(read_table(spark, folder, "documents"), tokenizer, files)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
