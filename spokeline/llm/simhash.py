"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint sums up the word shingles of a text in 64 bits; near copies
differ in few bits.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from spokeline.llm.batches import with_text_columns
from spokeline.operators.components import connected_components
from spokeline.sources.outputs import stored

BITS = 64
# Fingerprints in one index at most; fuller groups are split by further bits.
GROUP_ROWS = 4096
FAN_OUT = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of one text: bit b is set if most shingle hashes have it set; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        digest, join = xxhash.xxh64_intdigest, b" ".join
        hashes = [digest(join(s), 42) for s in zip(*(words[i:] for i in range(shingle)), strict=False)]
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = np.array(hashes[start:start + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3,
                      keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` (the 64 bits as a signed integer) of each whole text."""
    def make(_: pa.RecordBatch, texts: list[bytes]) -> list:
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]

    return with_text_columns(docs, text, [T.StructField("fingerprint", T.LongType())], make, keep)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``component_id``, the smallest document id among all that links reach.

    Words are runs of non-space characters, A-Z lower-cased.  A text of fewer
    words than a shingle is one shingle; null, empty and blank texts have
    fingerprint 0 and are linked like any other.  Null ids never name a
    component: its id is null only if no member has one.  Equal texts and
    repeated rows fall together.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    kept = list(dict.fromkeys([doc_id, *(docs.columns if keep is None else keep)]))
    marked = stored(with_fingerprints(docs, text, shingle, kept).drop("component_id"), "simhash")
    prints = stored(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("least")), "simhash")
    links = stored(linked_fingerprints(spark, prints.select("fingerprint"), max_bits), "simhash")
    parts = connected_components(links, "a", "b")
    # Only fingerprints with a link need a component; the others stand alone.
    grouped = prints.join(parts, prints.fingerprint == parts.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    names = grouped.join(named, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(*[c for c in marked.columns if c != "fingerprint"],
                                                    "fingerprint", "component_id")


def linked_fingerprints(spark: SparkSession, prints: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` that tie together all distinct fingerprints at most ``max_bits`` bits apart.

    Up to ``group_rows`` fingerprints are searched through one Gray-order
    index.  More are spread over many: cut into ``max_bits + 1`` runs of bits,
    two such fingerprints agree in at least one run.  Each fingerprint
    therefore joins one group per run, by as many of the run's bits as make
    the groups small enough on average.  Groups that are still too full are
    split by whole runs of the bits left over; every split fixes more bits, so
    a group of distinct fingerprints always becomes small enough.  Within a
    group, links that already follow from others are left out.
    """
    rows = prints.select(F.lit(0).cast("long").alias("key"), F.col("fingerprint").alias("rest"), "fingerprint")
    width, done, count = BITS, [], prints.count()
    if count > group_rows:
        rows, width = _split(rows, width, max_bits, (2 * count // group_rows).bit_length())
        while width > max_bits:
            heavy = stored(rows.groupBy("key").count().where(F.col("count") > group_rows).select("key"), "simhash")
            if heavy.isEmpty():
                break
            done.append(rows.join(heavy, "key", "left_anti").select("key", "fingerprint"))
            rows, width = _split(rows.join(heavy, "key", "left_semi"), width, max_bits, width)
    done.append(rows.select("key", "fingerprint"))
    schema = "a long, b long"
    out = spark.createDataFrame([], schema)
    for part in done:
        out = out.union(part.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_group_links, max_bits=max_bits), schema))
    return out.distinct()


def _split(rows: DataFrame, width: int, max_bits: int, bits: int) -> tuple[DataFrame, int]:
    """Each row once per run of its ``width`` remaining bits, keyed by the value of up to ``bits`` bits of the run; the new width."""
    runs = max_bits + 1
    size = min(bits, width // runs)
    options = []
    for i in range(runs):
        low = width * i // runs
        high = low + size
        value = F.shiftrightunsigned("rest", low).bitwiseAND((1 << size) - 1)
        below = F.col("rest").bitwiseAND((1 << low) - 1)
        above = F.shiftleft(F.shiftrightunsigned("rest", high), low) if high < BITS else F.lit(0).cast("long")
        options.append(F.struct(F.xxhash64("key", F.lit(i), value).alias("key"),
                                above.bitwiseOR(below).alias("rest")))
    split = rows.select("fingerprint", F.explode(F.array(*options)).alias("x"))
    return split.select("x.key", "x.rest", "fingerprint"), width - size


def _group_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of each group of rows with one key; the rows come sorted by key."""
    left_key, left = np.empty(0, np.int64), np.empty(0, np.uint64)

    def emit(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = links_in_groups(key, prints, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for batch in batches:
        key = np.concatenate([left_key, batch.column(0).to_numpy()])
        prints = np.concatenate([left, batch.column(1).to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last group may go on
        if whole:
            yield emit(key[:whole], prints[:whole])
        left_key, left = key[whole:], prints[whole:]
    if len(left):
        yield emit(left_key, left)


def links_in_groups(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``key``, found through an index of its fingerprints."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    found = [(prints[:0], prints[:0])]
    for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
        found.append(GrayIndex(prints[start:start + size]).spanning_links(max_bits))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order.

    Neighbours in this order share most bits.  Each node holds the bits that
    all fingerprints below it have in common and its parent has not; a search
    adds up the differences on the way down and drops a node, with all below
    it, as soon as they exceed the limit.
    """

    def __init__(self, prints: np.ndarray):
        self.prints = prints[np.argsort(gray_rank(prints), kind="stable")]
        full = np.full(len(prints), np.uint64(0xFFFFFFFFFFFFFFFF))
        levels = [(self.prints, full)]
        while len(levels[-1][0]) > FAN_OUT:
            value, mask = levels[-1]
            starts = np.arange(0, len(value), FAN_OUT)
            ones = np.bitwise_and.reduceat(value & mask, starts)
            zeros = np.bitwise_and.reduceat(~value & mask, starts)
            levels.append((ones, ones | zeros))
        self.levels = []
        above = None
        for value, mask in reversed(levels):
            own = mask if above is None else mask & ~np.repeat(above, FAN_OUT)[:len(mask)]
            self.levels.append((value, own))
            above = mask

    def search(self, queries: np.ndarray, max_bits: int, alive: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``(query, position)`` for every indexed fingerprint within ``max_bits`` of a query.

        ``alive`` has one flag array per level; nodes without it are passed over.
        """
        top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        spent = np.zeros(len(node), np.uint8)
        for depth, (value, mask) in enumerate(self.levels):
            if depth:
                query, spent = np.repeat(query, FAN_OUT), np.repeat(spent, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < len(value)
                query, node, spent = query[inside], node[inside], spent[inside]
            if alive is not None:
                live = alive[depth][node]
                query, node, spent = query[live], node[live], spent[live]
            spent = spent + np.bitwise_count((queries[query] ^ value[node]) & mask[node])
            near = spent <= max_bits
            query, node, spent = query[near], node[near], spent[near]
        return query, node

    def spanning_links(self, max_bits: int, block: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """One link for each fingerprint that is reached from another, enough to tie every component together."""
        waiting = np.zeros(len(self.prints), bool)
        for start in range(0, len(self.prints), block):
            query, node = self.search(self.prints[start:start + block], max_bits)
            waiting[node[node != query + start]] = True
        a, b = [self.prints[:0]], [self.prints[:0]]
        for seed in np.flatnonzero(waiting):
            if not waiting[seed]:
                continue
            waiting[seed] = False
            frontier = np.array([seed])
            while len(frontier):
                now, frontier = frontier[:block], frontier[block:]
                query, node = self.search(self.prints[now], max_bits, self._alive(waiting))
                node, first = np.unique(node, return_index=True)
                a.append(self.prints[now[query[first]]])
                b.append(self.prints[node])
                waiting[node] = False
                frontier = np.concatenate([frontier, node])
        return np.concatenate(a), np.concatenate(b)

    def _alive(self, waiting: np.ndarray) -> list[np.ndarray]:
        flags = [waiting]
        while len(flags) < len(self.levels):
            flags.append(np.logical_or.reduceat(flags[-1], np.arange(0, len(flags[-1]), FAN_OUT)))
        return flags[::-1]
