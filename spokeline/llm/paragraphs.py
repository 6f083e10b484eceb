"""Find paragraphs and passages that several documents share.

Lines are compared by MinHash: those that agree in a band of minima are
checked for their exact share of common word sequences, and similar ones form
a class.  Passages inside longer text are found through spans of words that
begin at marks set by nearby words alone, so a long enough shared passage
gives both documents an equal span.  Such spans are then extended, word by
word, to both ends of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spokeline.llm.batches import pieces
from spokeline.operators.components import connected_components
from spokeline.sources.outputs import discard, stored

SHINGLE, SIMILARITY = 5, 0.8
# At similarity 0.8, 999 of 1,000 pairs agree in one of ten bands of three minima.
BANDS, ROWS = 10, 3
# A pass that ties less than one in so many of the lines left apart is the last.
FEW = 20
# A passage of MARK_GAP + SPAN - 1 words that two documents share gives both an equal span, fewer than MARK_GAP words from each end.
MARK_GAP, SPAN = 16, 25
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TURNS = (np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)).reshape(-1, 1) | np.uint64(1)


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` neighbouring word hashes."""
    size = max(0, len(words) - n + 1)
    out = words[:size].copy()
    for i in range(1, n):
        out *= _MIX
        out ^= out >> np.uint64(29)
        out += words[i:size + i]
    return out * _MIX


def _whole(words: np.ndarray) -> np.ndarray:
    """One hash for all the words in their order."""
    placed = (words ^ np.arange(1, len(words) + 1, dtype=np.uint64) * _MIX) * np.uint64(0xD6E8FEB86659FD93)
    return (placed ^ placed >> np.uint64(32)).sum(keepdims=True) * _MIX


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        covered += step
    return values


def span_starts(words: np.ndarray) -> np.ndarray:
    """Where spans begin: each word that is the least of some ``MARK_GAP`` neighbours and has a whole span after it."""
    least = _slide(words * _MIX, MARK_GAP, np.minimum)
    if not len(least):
        return np.empty(0, np.int64)
    full = np.full(MARK_GAP - 1, np.uint64(0))
    marks = np.flatnonzero(_slide(np.r_[full, least, full], MARK_GAP, np.maximum) == words * _MIX)
    return marks[marks + SPAN <= len(words)]


def runs_beside(words: np.ndarray, starts: np.ndarray, after: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """For each length below ``MARK_GAP``: which spans have so many words after (or before) them, the length, and hashes of span and words."""
    run = sequences(words, SPAN)[starts] ^ after.astype(np.uint64)
    for n in range(1, MARK_GAP):
        at = np.where(after, starts + SPAN + n - 1, starts - n)
        inside = np.flatnonzero((at >= 0) & (at < len(words)))
        run, starts, after, at = run[inside], starts[inside], after[inside], at[inside]
        run = (run ^ run >> np.uint64(29)) * _MIX + words[at]
        yield inside, n, run


def _hashed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's lower-cased words, and the place where each line ends."""
    lines = [line.split() for line in text.lower().split(b"\n")]
    words = [w for line in lines for w in line]
    hashes = pd.util.hash_array(np.array(words, object), categorize=False) if words else np.empty(0, np.uint64)
    return hashes, np.cumsum([len(line) for line in lines])


def _bands(words: np.ndarray) -> np.ndarray:
    """A hash for each band of minima over the words' sequences."""
    turned = np.unique(sequences(words, SHINGLE)) * _TURNS
    return sequences((turned ^ turned >> np.uint64(31)).min(1), ROWS)[::ROWS].view(np.int64)


def _row_key(doc_id: str, text: str) -> Column:
    """Tells rows apart whose ids are equal or missing; equal rows need not be."""
    return F.xxhash64(doc_id, text)


def find_units(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(key, doc_id, start, n, unit, bands)``: lines, with their bands, and without any spans and lines below ``SHINGLE`` words; ``unit`` hashes the words."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "text", 2 << 20):
                doc, start, size, unit, bands = [], [], [], [], []
                for i, one in enumerate(texts):
                    words, ends = _hashed(one)
                    spans = span_starts(words)
                    doc += [i] * len(spans)
                    start += spans.tolist()
                    size += [SPAN] * len(spans)
                    unit.append(sequences(words, SPAN)[spans])
                    bands += [None] * len(spans)
                    for low, high in zip(np.r_[0, ends[:-1]], ends, strict=True):
                        if high == low:
                            continue
                        doc.append(i)
                        start.append(int(low))
                        size.append(int(high - low))
                        unit.append(_whole(words[low:high]))
                        bands.append(_bands(words[low:high]) if high - low >= SHINGLE else None)
                rows = pa.array(doc, pa.int64())
                yield pa.RecordBatch.from_arrays([
                    part["key"].take(rows), part["doc_id"].take(rows), pa.array(start, pa.int32()), pa.array(size, pa.int32()),
                    pa.array(np.concatenate([np.empty(0, np.uint64), *unit]).view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64()))], names=["key", "doc_id", "start", "n", "unit", "bands"])

    rows = docs.select(_row_key(doc_id, text).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key long, doc_id {kind}, start int, n int, unit long, bands array<long>")


def similar_lines(docs: DataFrame, units: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Links ``(a, b)`` that tie lines with at least ``SIMILARITY`` of their word sequences in common.

    Two similar lines that share a band always end up in one class.  Most are
    tied in passes that compare each line with two others of its band, other
    ones each time.  Once a pass ties few lines, those still apart are
    compared wherever they may be similar enough.
    """
    lines = units.where("bands is not null").groupBy("unit").agg(
        F.min(F.struct("key", "start", "n", "bands")).alias("at"))
    entries = lines.select("unit", F.posexplode("at.bands")).select("unit", F.xxhash64("pos", "col").alias("band"))
    shared = entries.groupBy("band").count().where("count > 1").select("band")
    entries = stored(entries.join(shared, "band"), "paragraphs")
    wanted = lines.join(entries.select("unit").distinct(), "unit").select("unit", "at.key", "at.start", "at.n")
    spots = wanted.groupBy("key").agg(F.collect_list(F.struct("unit", "start", "n")).alias("spots"))
    texts = docs.select(_row_key(doc_id, text).alias("key"), F.col(text).alias("text")).join(spots, "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, bodies in pieces(batch, "text", 2 << 20):
                names, sets = [], []
                for spots, body in zip(part["spots"].to_pylist(), bodies, strict=True):
                    words, _ = _hashed(body)
                    for s in spots:
                        names.append(s["unit"])
                        sets.append(np.unique(sequences(words[s["start"]:s["start"] + s["n"]], SHINGLE)).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                                 names=["unit", "grams"])

    sets = stored(texts.mapInArrow(cut, "unit long, grams array<long>").dropDuplicates(["unit"]), "paragraphs")
    near, found, turn = [], 1, 0
    apart = entries.withColumn("class", F.col("unit"))
    while found * FEW > 1:
        hubs = F.array(*[pick(F.struct("unit", "class"), F.xxhash64("unit", F.lit(turn))) for pick in (F.min_by, F.max_by)])
        ends = apart.groupBy("band").agg(hubs.alias("hubs")).select("band", F.explode("hubs").alias("hub"))
        pairs = apart.join(ends, "band").where("class <> hub.class").select("unit", F.col("hub.unit").alias("a")).distinct()
        near.append(stored(similar(pairs, sets), "paragraphs"))
        classes = connected_components(reduce(DataFrame.union, near), "a", "b")
        spent, apart = apart, stored(still_apart(entries, classes), "paragraphs")
        discard(spent)
        found, turn = near[-1].count() / max(1, apart.select("unit").distinct().count()), turn + 1
    grams = stored(apart.select("unit", "class").distinct().join(sets, "unit").select(
        "unit", "class", F.explode("grams").alias("gram")), "paragraphs")
    links = stored(reduce(DataFrame.union, near, similar(pairs_apart(grams), sets)), "paragraphs")
    discard(entries, apart, sets, grams, *near)
    return links


def still_apart(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """``(unit, band, class)`` for the bands that hold lines of several ``classes``."""
    named = entries.join(classes, F.col("unit") == F.col("node"), "left").select(
        "unit", "band", F.coalesce("component", "unit").alias("class"))
    mixed = named.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return named.join(mixed.select("band"), "band")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` of ``(a, unit)``, as ``(a, b)``, whose word sequences overlap enough."""
    both = F.size(F.array_intersect("left", "grams"))
    checked = (pairs.join(sets.toDF("a", "left"), "a").join(sets, "unit")
               .select("a", "unit", both.alias("both"), (F.size("left") + F.size("grams")).alias("all")))
    return checked.where(F.col("both") >= SIMILARITY * (F.col("all") - F.col("both"))).select("a", F.col("unit").alias("b"))


def pairs_apart(grams: DataFrame) -> DataFrame:
    """Pairs ``(a, unit)`` of lines that may be similar and are in different classes, from ``(unit, class, gram)``.

    Two similar lines always share one of their rarest word sequences: as many
    as a line can have without the other, and one more.  Lines that are variants
    of one template differ in just these, so they need not be compared.
    """
    known = grams.groupBy("gram").agg(F.count("*").alias("count"), (F.min("class") < F.max("class")).alias("mixed"))
    ordered = grams.join(known, "gram").groupBy("unit", "class").agg(
        F.array_sort(F.collect_list(F.struct("count", "gram", "mixed"))).alias("grams")).withColumn("n", F.size("grams")).withColumn("common", F.size(F.filter("grams", lambda g: g.mixed)))

    def rarest(common: float) -> Column:
        return (F.col("n") - F.ceil(F.col("n") * common - 1e-6) + 1).cast("int")

    # The longer of two lines must share this part of its own sequences, the shorter one more.
    longer = ordered.select("unit", "class", "n", "common", F.explode(F.slice("grams", F.lit(1), rarest(SIMILARITY))).alias("g"))
    shorter = ordered.select("unit", "class", "n", "common", F.explode(
        F.slice("grams", F.lit(1), rarest(2 * SIMILARITY / (1 + SIMILARITY)))).alias("g"))
    a, b = (x.where("g.mixed").withColumn("gram", F.col("g.gram")).drop("g").alias(name)
            for x, name in ((shorter, "a"), (longer, "b")))
    # What two classes share lies within what each line has in common with other classes at all.
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("a.n") + F.col("b.n")) - 1e-6
    may_be = ((F.col("a.class") != F.col("b.class")) & (F.least("a.common", "b.common") >= needed)
              & (F.struct("a.n", "a.unit") < F.struct("b.n", "b.unit")))
    return a.join(b, (F.col("a.gram") == F.col("b.gram")) & may_be).select(
        F.col("a.unit").alias("a"), F.col("b.unit").alias("unit")).distinct()


def passage_ends(docs: DataFrame, spans: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(doc_id, spot)`` for the words before and after shared ``spans`` that documents share as well.

    Only spans at the end of a run of shared spans, in any document, are
    extended; the words between the others are in spans themselves.  As
    elsewhere, the first occurrence stays.
    """
    rows = spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "unit"))).alias("spans"))

    def outer(step: int) -> Column:
        gap = f"abs(get(spans, i + {step}).start - s.start) > {SPAN}"
        return F.expr(f"transform(filter(spans, (s, i) -> coalesce({gap}, true)), s -> struct(s.unit, {step > 0} as after))")

    ends = rows.select(F.explode(F.concat(outer(-1), outer(1))).alias("end")).select("end.*").distinct()
    wanted = spans.select("key", "start", "unit").join(ends, "unit").groupBy("key").agg(
        F.collect_set(F.struct("start", "after")).alias("spots"))
    texts = docs.select(_row_key(doc_id, text).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(wanted, "key")
    kind = docs.schema[doc_id].dataType.simpleString()

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, bodies in pieces(batch, "text", 2 << 20):
                found = [[np.empty(0, np.int64)] * 4 + [np.empty(0, np.uint64)]]
                for i, (spots, body) in enumerate(zip(part["spots"].to_pylist(), bodies, strict=True)):
                    start, after = (np.array([s[c] for s in spots]) for c in ("start", "after"))
                    for inside, n, run in runs_beside(_hashed(body)[0], start, after):
                        start, after = start[inside], after[inside]
                        found.append([np.full(len(run), i), start, after, np.full(len(run), n), run])
                row, start, after, n, run = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(row)), pa.array(start, pa.int32()), pa.array(after.astype(bool)),
                    pa.array(n, pa.int32()), pa.array(run.view(np.int64))], names=["doc_id", "start", "after", "n", "run"])

    runs = stored(texts.mapInArrow(extend, f"doc_id {kind}, start int, after boolean, n int, run long"), "paragraphs")
    place = F.struct("doc_id", "start")
    several = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "NOT first.doc_id <=> last.doc_id").select("run", "first")
    again = F.when(~place.eqNullSafe(F.col("first")), F.col("n"))
    found = runs.join(several, "run").groupBy("doc_id", "start", "after").agg(
        F.max("n").alias("all"), F.coalesce(F.max(again), F.lit(0)).alias("again"))

    def spot(low: str, high: str, removed: bool) -> Column:
        edge = F.col("start") + SPAN
        return F.struct(F.when(F.col("after"), edge + F.col(low)).otherwise(F.col("start") - F.col(high)).alias("start"),
                        F.when(F.col("after"), edge + F.col(high)).otherwise(F.col("start") - F.col(low)).alias("end"),
                        F.lit(removed).alias("removed"))

    both = F.array(spot("none", "again", True), spot("again", "all", False))
    return found.withColumn("none", F.lit(0)).select("doc_id", F.explode(both).alias("spot")).where("spot.start < spot.end")


def shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_removed`` and ``passages``.

    ``passages`` are the lines and runs of words it shares with others, from
    ``start`` to before ``end``, in order of their start; ``removed`` is false for
    the first occurrence in the corpus, which stays.  ``class_id`` is the smallest id
    of all documents that are tied to it by shared passages, over others if need be.  Lines of
    fewer than ``SHINGLE`` words are shared only if they are equal.  Inside longer lines, passages
    of ``MARK_GAP + SPAN - 1`` words or more are found whole, and none below ``SPAN`` words.  What
    repeats only inside one document is left alone.  Rows with equal ids, or without an id, count as one document.
    """
    units = stored(find_units(docs, doc_id, text), "paragraphs")
    links = similar_lines(docs, units, doc_id, text)
    classes = stored(connected_components(links, "a", "b"), "paragraphs")
    # Only lines with a similar one need a class; all others are their own.
    named = units.withColumn("span", F.expr(f"bands IS NULL AND n = {SPAN}")).drop("bands").join(
        classes, F.col("unit") == F.col("node"), "left").select(
        "key", "doc_id", "start", "n", "span", F.coalesce("component", "unit").alias("class"))
    place = F.struct("doc_id", "start")
    several = named.groupBy("class").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.min("doc_id").alias("hub")).where(
        "NOT first.doc_id <=> last.doc_id").select("class", "first", "hub")
    spots = stored(named.join(several, "class").select(
        "key", "doc_id", "hub", "start", "span", "class", F.struct("start", (F.col("start") + F.col("n")).alias("end"),
                                  (~place.eqNullSafe(F.col("first"))).alias("removed")).alias("spot")), "paragraphs")
    discard(units, links, classes)
    tied = connected_components(spots.select("doc_id", "hub").distinct(), "doc_id", "hub")
    ends = passage_ends(docs, spots.where("span").select("key", "start", F.col("class").alias("unit")), doc_id, text)
    every = spots.select("doc_id", "spot").unionByName(ends).unionByName(docs.select(F.col(doc_id).alias("doc_id")).distinct(), allowMissingColumns=True)
    passages = every.groupBy("doc_id").agg(F.count(F.when(F.col("spot.removed"), 1)).alias("n_removed"),
                                           F.array_sort(F.collect_set("spot")).alias("passages"))
    return passages.join(tied, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"), "n_removed", "passages")
