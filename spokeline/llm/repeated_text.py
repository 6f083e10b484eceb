"""Remove text that occurs more than once in a corpus, byte by byte.

A byte goes if a string of ``length`` bytes that starts at two or more places
covers it.  To find these strings without sorting every position, texts are
cut at marks that depend on nearby bytes alone.  All strings that start
between two marks share a core; only where a core repeats can they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from spokeline.llm.batches import pieces, with_text_columns
from spokeline.sources.outputs import stored

LENGTH = 400
GRAM, BLOCK = 16, 256
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BYTES = (np.arange(1, 257, dtype=np.uint64) * _A) ^ ((np.arange(1, 257, dtype=np.uint64) * _B) >> np.uint64(31))


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * _A
    out ^= out >> np.uint64(32)
    out += b
    out *= _B
    return out


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        covered += step
    return values


class Prints:
    """Hashes of all short strings of some texts that follow each other."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, self.gap = length, (length - GRAM) // 3
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts, self.ends = np.r_[0, ends[:-1]][:len(texts)], ends
        value, size = _BYTES[np.frombuffer(b"".join(texts), np.uint8)], 1
        self.gram = value[:0]
        while size < BLOCK:
            value = _mix(value[:-size], value[size:]) if len(value) > size else value[:0]
            size *= 2
            if size == GRAM:
                self.gram = value
        self.block = value

    def string(self, start: np.ndarray, length) -> np.ndarray:
        """Hash of the strings of ``length``, from one to three blocks, at each start."""
        middle = _mix(self.block[start], self.block[start + (length - BLOCK) // 2])
        return _mix(middle, self.block[start + length - BLOCK])

    def runs(self) -> tuple[np.ndarray, ...]:
        """``(text, first, n, core, whole)``: starts of strings that share a core, and hashes of it and of all their text."""
        least = _slide(self.gram, self.gap, np.minimum)
        most = _slide(least, self.gap, np.maximum)  # a mark is the least gram of some stretch around it
        marks = np.flatnonzero(most == self.gram[self.gap - 1:self.gap - 1 + len(most)])
        text, first, last, core = [], [], [], []
        for i in np.flatnonzero(self.ends - self.starts >= self.length):
            low, high = self.starts[i], self.ends[i] - self.length
            own = marks[np.searchsorted(marks, low):np.searchsorted(marks, high) + 1]
            text.append(np.full(len(own), i))
            first.append(np.r_[low, own[:-1] + 1])
            last.append(np.minimum(own, high))
            core.append(own)
        if not text:
            return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
        text, first, last, core = (np.concatenate(x) for x in (text, first, last, core))
        n = last - first + 1
        return text, first, n, self.string(core, self.length - self.gap), self.string(first, n + self.length - 1)


def _rows(docs: DataFrame, text: str, work, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, text, 2 << 20):
                yield work(part, texts)

    return docs.mapInArrow(run, schema)


def repeated_starts(docs: DataFrame, text: str, length: int) -> DataFrame:
    """``(_key, _spots)`` for ``docs`` with a ``_key``: the places, from ``start`` on ``n``, where repeated strings start.

    The texts are dealt by key with all columns of ``docs``, so that a join of
    ``docs`` with the result can use the same shuffle.
    """
    def runs(part: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        prints = Prints(texts, length)
        text, first, n, core, whole = prints.runs()
        return pa.RecordBatch.from_arrays([
            part["key"].take(pa.array(text)), pa.array((first - prints.starts[text]).astype(np.int32)),
            pa.array(n.astype(np.int32)), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
            names=["key", "start", "n", "core", "whole"])

    found = _rows(docs.select(F.col("_key").alias("key"), F.col(text).cast("string").alias("text")), "text", runs,
                  "key long, start int, n int, core long, whole long")
    # Sorted by both hashes, so that one shuffle and one sort serve both windows.
    same_core = Window.partitionBy("core").orderBy("whole").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_text = Window.partitionBy("core", "whole")
    place = F.struct("key", "start")
    again = (found.withColumn("total", F.count("*").over(same_core))
             .withColumn("differ", F.min("whole").over(same_core) < F.max("whole").over(same_core)).where("total > 1"))
    # Runs with all their text in common repeat as a whole; one of them stands for all against other runs.
    spots = stored(again.select(
        "key", "start", "n", (F.count("*").over(same_text) > 1).alias("repeated"),
        (F.col("differ") & (F.min(place).over(same_text) == place)).alias("mixed")).where("repeated or mixed"), "repeats")

    # Where the text around a repeated core differs, each string is looked up by itself.
    def strings(part: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        prints = Prints(texts, length)
        spots = part["_spots"]
        n = spots.flatten().field("n").to_numpy()
        text = np.repeat(np.repeat(np.arange(len(texts)), spots.value_lengths().to_numpy()), n)
        start = np.repeat(spots.flatten().field("start").to_numpy() - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return pa.RecordBatch.from_arrays([
            part["_key"].take(pa.array(text)), pa.array(start.astype(np.int32)),
            pa.array(prints.string(prints.starts[text] + start, length).view(np.int64))], names=["key", "start", "string"])

    # Equal rows have equal keys: their spots are listed once, and each row looks them up.
    mixed = _spots_by_key(spots.where("mixed"))
    single = _rows(docs.join(mixed, "_key"), text, strings, "key long, start int, string long").withColumn(
        "count", F.count("*").over(Window.partitionBy("string"))).where("count > 1")
    return _spots_by_key(spots.where("repeated").select("key", "start", "n").union(
        single.select("key", "start", F.lit(1).alias("n"))))


def _spots_by_key(spots: DataFrame) -> DataFrame:
    return spots.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("start", "n")).alias("_spots"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` are the runs of bytes, from ``start`` to before ``end``, that
    repeated strings cover; ``kept`` is what remains, as bytes.  Strings stay
    within a text but may repeat inside it.  Null and empty texts, and those
    shorter than ``length``, lose nothing.  Repeated rows count as copies of
    each other.  ``length`` must be at least 384.
    """
    if length < BLOCK * 3 // 2:
        raise ValueError("strings must have at least 384 bytes")
    keep = keep or docs.columns
    marked = docs.withColumn("_key", F.xxhash64(doc_id, text)).select("_key", *dict.fromkeys([*keep, text]))
    spots = repeated_starts(marked, text, length)

    def make(part: pa.RecordBatch, texts: list[bytes]) -> list[list]:
        lengths = np.array([len(t) for t in texts], np.int64)
        begins = np.cumsum(lengths) - lengths
        spots = part["_spots"]
        first = np.repeat(begins, pc.fill_null(spots.value_lengths(), 0).to_numpy()) + spots.flatten().field("start").to_numpy()
        end = first + spots.flatten().field("n").to_numpy() - 1 + length
        size = int(lengths.sum()) + 1
        gone = np.cumsum(np.bincount(first, minlength=size) - np.bincount(end, minlength=size)) > 0
        removed, kept = [], []
        for begin, data in zip(begins, texts, strict=True):
            own = gone[begin:begin + len(data)]
            turns = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8)))
            removed.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            kept.append(np.frombuffer(data, np.uint8)[~own].tobytes() if len(turns) else data)
        return [[len(t) for t in texts], removed, kept]

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(span)),
              T.StructField("kept", T.BinaryType())]
    return with_text_columns(marked.join(spots, "_key", "left"), text, fields, make, keep, ["_spots"])
