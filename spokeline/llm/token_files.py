"""Token ids of a corpus in compressed files, and their reading.

The files are a Parquet table whose rows are stretches of documents in order.
A stretch has one frequency table, counted over all of its ids, and
independent blocks coded with it.  Each block has a checkpoint, the coders'
states at its start, and a checksum of its ids.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from spokeline.llm.batches import pieces
from spokeline.llm.rans import Coder, frequencies

# Ids coded with one table; a longer document is still kept in one stretch.
STRETCH = 2 << 20
BLOCK = 1 << 20
# Words whose ids a Python process keeps; beyond, it starts anew.
CACHED_WORDS = 1_000_000
PUNCTUATION = string.punctuation.encode()

BLOCK_TYPE = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("checkpoint", T.BinaryType()),
    T.StructField("code", T.BinaryType()), T.StructField("crc32", T.LongType())])


class WordTokenizer:
    """Encodes texts word by word and remembers words.

    It needs a tokenizer that drops white space and never joins what white
    space or the end of a run of letters separates.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case ASCII letters usually reach the vocabulary unchanged; then they need no other steps.
        probe = ["the", "tokenizer", "qzxvkj"]
        self.direct = all(self._direct(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in probe)
        self.clear()

    def _direct(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.start, self.length = np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        if len(self.index) > CACHED_WORDS:
            self.clear()
        words, counts = [], []
        for text in texts:
            # Special tokens are told apart by case.
            own = (text if b"<|" in text else text.lower()).split()
            words += own
            counts.append(len(own))
        if new := set(words).difference(self.index):
            self._learn(new)
        ids, length = self._of(words)
        edges = np.r_[0, np.cumsum(length)][np.r_[0, np.cumsum(counts, dtype=np.int64)]]
        return ids, np.diff(edges)

    def _learn(self, new: set[bytes]) -> None:
        # Most new words are known letters with other punctuation after them.
        joined, parts, base = [], [], set()
        for word in new:
            core = word.rstrip(PUNCTUATION)
            if core and core != word and (core.isalpha() or core.decode().isalpha()):
                joined.append(word)
                parts += core, word[len(core):]
            else:
                base.add(word)
        base = base.union(parts).difference(self.index)
        plain = [w for w in base if w.isalpha() and w.islower()] if self.direct else []
        self._add(plain, (self._direct(w.decode()) for w in plain))
        rest = list(base.difference(plain))
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self._add(rest, (got.ids for got in coded))
        ids, length = self._of(parts)
        self._append(joined, ids, length.reshape(-1, 2).sum(1))

    def _of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words, one after the other, and how many each word has."""
        place = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        length = self.length[place]
        ends = np.cumsum(length)
        shift = self.start[place] - (ends - length)
        return self.ids[np.repeat(shift, length) + np.arange(ends[-1] if len(ends) else 0)], length

    def _add(self, words: list[bytes], ids: Iterator[list[int]]) -> None:
        every, ends = [], []
        for own in ids:
            every += own
            ends.append(len(every))
        self._append(words, np.array(every, np.uint32), np.diff(ends, prepend=0).astype(np.int64))

    def _append(self, words: list[bytes], ids: np.ndarray, length: np.ndarray) -> None:
        self.index.update(zip(words, range(len(self.start), len(self.start) + len(words)), strict=True))
        self.start = np.r_[self.start, len(self.ids) + np.cumsum(length) - length]
        self.length, self.ids = np.r_[self.length, length], np.r_[self.ids, ids]


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text", order: list[Column] | None = None) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to ``folder``.

    Documents stand in ascending ``order`` (default: by id, nulls first, equal
    ids by text); an empty ``order`` keeps the order in which ``docs`` is read.
    Null and empty texts have the end id alone.  ``tokenizer_path`` names the
    tokenizer's file on every machine.
    """
    order = [F.col(doc_id), F.xxhash64(text)] if order is None else order
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), *[
        x.alias(f"_order{i}") for i, x in enumerate(order)])
    if order:
        keys = [f"_order{i}" for i in range(len(order))]
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    kind = rows.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("symbols", T.BinaryType()), T.StructField("frequencies", T.BinaryType()),
        T.StructField("blocks", T.ArrayType(BLOCK_TYPE))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        part, first, held, shape = TaskContext.get().partitionId(), 0, 0, to_arrow_schema(schema)
        ids, lengths, names = [], [], []
        words = tokenizer(tokenizer_path)

        def stretch() -> pa.RecordBatch:
            row = {"part": part, "first": first, "doc_ids": pa.concat_arrays(names).to_pylist(),
                   "lengths": np.concatenate(lengths), **code_stretch(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=shape)

        for batch in batches:
            for piece, texts in pieces(batch, "text"):
                got, counts = words.encode(texts)
                got = np.insert(got, np.cumsum(counts), end_id)
                ids.append(got)
                lengths.append(counts + 1)
                names.append(piece["doc_id"])
                held += len(got)
                if held >= STRETCH:
                    yield stretch()
                    first, held = first + held, 0
                    ids, lengths, names = [], [], []
        if ids:
            yield stretch()

    rows.select("doc_id", "text").mapInArrow(run, schema).write.parquet(folder)


def code_stretch(ids: np.ndarray) -> dict:
    """Frequency table and coded blocks of some ids."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    freq = frequencies(counts)
    coder, blocks = Coder(freq), []
    for start in range(0, len(ids), BLOCK):
        block = ids[start:start + BLOCK]
        states, words = coder.encode(block)
        blocks.append({"n": len(block), "checkpoint": states.astype("<u8").tobytes(),
                       "code": words.astype("<u4").tobytes(), "crc32": zlib.crc32(block.astype("<u4").tobytes())})
    return {"symbols": np.diff(symbols, prepend=0).astype("<u4").tobytes(),
            "frequencies": freq[symbols].astype("<u4").tobytes(), "blocks": blocks}


def decode_stretch(symbols: bytes, freq: bytes, blocks: list[dict]) -> np.ndarray:
    """The ids of a stretch, each block checked against its checksum."""
    names = np.cumsum(np.frombuffer(symbols, "<u4"))
    full = np.zeros(int(names[-1]) + 1 if len(names) else 0, np.int64)
    full[names] = np.frombuffer(freq, "<u4")
    coder, out = Coder(full), [np.empty(0, np.uint32)]
    for b in blocks:
        ids = coder.decode(np.frombuffer(b["checkpoint"], "<u8"), np.frombuffer(b["code"], "<u4"), b["n"])
        if zlib.crc32(ids.astype("<u4").tobytes()) != b["crc32"]:
            raise ValueError("a block of token ids doesn't match its checksum")
        out.append(ids)
    return np.concatenate(out)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are the document's ids as little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(folder)
    sizes = table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per partition that was written.
    base = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    kind = table.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("doc_id", kind),
                           T.StructField("offset", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                coded = {c: row[c][0].as_py() for c in ("part", "first", "symbols", "frequencies", "blocks")}
                ids = decode_stretch(coded["symbols"], coded["frequencies"], coded["blocks"]).astype("<u4")
                lengths = row["lengths"].flatten().to_numpy()
                ends = np.cumsum(lengths)
                edges = pa.py_buffer(np.r_[0, 4 * ends].astype(np.int32))
                data = pa.Array.from_buffers(pa.binary(), len(ends), [None, edges, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), coded["part"], np.int32)), row["doc_ids"].flatten(),
                    pa.array(coded["first"] + ends - lengths), pa.array(lengths), data],
                    names=["part", "doc_id", "offset", "n_tokens", "ids"])

    docs = table.mapInArrow(run, schema)
    return docs.join(F.broadcast(base), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")
