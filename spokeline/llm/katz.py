"""A Katz backoff bigram model over words, counted and evaluated in partitioned tables.

A word's probability after another comes from the pair's discounted count; a
pair that was never seen backs off to the word's own discounted count, and an
unseen word to the mass that the discounts of all words set free.  The backoff
weights make the probabilities after every history sum to one.

Words travel as 64-bit hashes.  Documents are cut into chunks, and the distinct
word pairs of each chunk into buckets, so that all counts of a pair meet in one
bucket.  Each chunk gets back the counts of its pairs and words, and the backoff
weights of the histories in texts that the model did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from spokeline.llm.batches import pieces
from spokeline.sources.outputs import stored

# Counts up to this one are discounted.
DISCOUNTED = 5
# Most frequent words, whose counts all tasks know, so that their pairs can go to different buckets.
FREQUENT = 50_000
CHUNK_TOKENS = 1 << 20
BUCKET_TOKENS = 1 << 20
START = 0
END = b"\n"
# Mass, in occurrences, that each history keeps for unseen words besides its discounts.
SPARE = 0.5


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed, with their first bytes together, then their second ones and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of an end after each text, and how many each text has."""
    tokens, counts = [], []
    for text in texts:
        own = text.lower().split()
        own.append(END)
        tokens += own
        counts.append(len(own))
    return pd.util.hash_array(np.array(tokens, object), categorize=False), np.array(counts)


def discounts(ones: dict[int, int]) -> np.ndarray:
    """Good-Turing discount ratios by count, from how many things have each count.

    Where these numbers fall too unevenly for a ratio between 0 and 1, a
    constant is taken off the count instead.
    """
    n = [0] + [ones.get(r, 0) for r in range(1, DISCOUNTED + 2)]
    out = np.ones(DISCOUNTED + 1)
    cut = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    less = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    for r in range(1, DISCOUNTED + 1):
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut < 1 else 0.0
        out[r] = ratio if 0 < ratio < 1 else (r - less) / r
    return out


def discounted(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, ratios[np.minimum(counts, DISCOUNTED)], 1.0)


class Words:
    """Size of the training text, discounts and the counts of its most frequent words."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.sum("n"), F.count("*")).first()
        self.tokens, self.distinct = total[0] or 0, total[1]
        few = counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
        self.ratios = discounts({r[0]: r[1] for r in few})
        kept = sum(r[0] * r[1] * (1 - self.ratios[r[0]]) for r in few if r[0] <= DISCOUNTED)
        self.unseen = (kept + SPARE) / (self.tokens + SPARE)
        top = sorted(counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
        self.top = np.array([r[0] for r in top], np.int64).view(np.uint64)
        order = np.argsort(self.top)
        self.top, self.counts = self.top[order], np.array([r[1] for r in top], np.int64)[order]
        end = counts.where(F.col("word") == int(token_hashes([b""])[0].view(np.int64)[0])).first()
        self.texts = end["n"] if end else 0

    def place(self, words: np.ndarray) -> np.ndarray:
        """Place among the most frequent words, or -1."""
        if not len(self.top):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.top, words), len(self.top) - 1)
        return np.where(self.top[at] == words, at, -1)

    def count(self, place: np.ndarray, other: np.ndarray | int) -> np.ndarray:
        """Counts of frequent words by their place, and ``other`` for the rest."""
        return np.where(place >= 0, np.r_[self.counts, 0][place], other)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of a word with each count, without a history; 0 stands for all unseen words together."""
        return np.where(counts > 0, discounted(counts, self.ratios) / (self.tokens + SPARE), self.unseen)


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``(word, n)`` over the texts, words as hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, texts in pieces(batch, text):
                held.append(token_hashes(texts)[0])
                size += len(held[-1])
                if size >= CHUNK_TOKENS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pairs_by_bucket(names: np.ndarray, token: np.ndarray, lengths: np.ndarray, words: Words,
                    buckets: int) -> tuple[np.ndarray, ...]:
    """``(word, history, edges, pair)``: distinct pairs in order of their buckets, where each bucket begins, and the pair of each token."""
    pairs, pair = np.unique(token << 32 | histories(token, lengths), return_inverse=True)
    word, history = pairs >> 32, pairs & 0xFFFFFFFF
    # All pairs of a word share a bucket, unless they would fill much of it.  Then its count is known without them.
    ways = 1 + words.count(words.place(names), 0).astype(np.uint64) * np.uint64(4) // np.uint64(BUCKET_TOKENS)
    way = (names * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33))[history] % ways[word]
    key = names[word] ^ way * np.uint64(0x9E3779B97F4A7C15)
    bucket = ((key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    return word[order], history[order], edges, place[pair]


def chunk_pairs(docs: DataFrame, doc_id: str, text: str, learn: str, words: Words, buckets: int) -> DataFrame:
    """One row per chunk and bucket with its distinct word pairs, and one per chunk, in a negative bucket of its own, with its documents.

    ``n`` counts a pair in the training texts of the chunk.  A ``history`` is
    the place of a frequent word, from 1 on, or 0 for the next one in ``rare``.
    The documents are places in ``names``, the chunk's words; ``asked`` are
    the histories in texts that are not for training.
    """
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField("bucket", T.LongType()), T.StructField("chunk", T.LongType()),
        T.StructField("word", T.BinaryType()), T.StructField("history", T.BinaryType()),
        T.StructField("rare", T.BinaryType()), T.StructField("n", T.BinaryType()),
        T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("names", T.BinaryType()), T.StructField("token", T.BinaryType()),
        T.StructField("asked", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        shape, chunk = to_arrow_schema(schema), TaskContext.get().partitionId() << 24
        held, size = [], 0

        def split() -> Iterator[pa.RecordBatch]:
            token, lengths, learned = (np.concatenate([h[i] for h in held]) for i in (0, 1, 2))
            names, token, often = np.unique(token, return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")  # small numbers for most tokens take less room
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(1, len(order) + 1)
            names, token = np.r_[np.uint64(START), names[order]], rank[token]
            word, history, edges, pair = pairs_by_bucket(names, token, lengths, words, buckets)
            learned = np.repeat(learned, lengths)
            n = np.bincount(pair, learned, len(word)).astype(np.uint32)
            asked = names[np.unique(histories(token, lengths)[learned == 0])]
            ids = pa.concat_arrays([h[3] for h in held]).to_pylist()
            yield pa.RecordBatch.from_pylist([{
                "bucket": -1 - chunk, "chunk": chunk, "doc_ids": ids, "lengths": lengths, "names": names.tobytes(),
                "token": packed(token.astype(np.uint32)), "asked": asked.view(np.int64)}], schema=shape)
            code = (words.place(names) + 1).astype(np.uint16)[history]
            word, history = names[word], names[history]
            parts = [(int(b), slice(edges[b], edges[b + 1])) for b in np.flatnonzero(np.diff(edges))]
            yield pa.RecordBatch.from_pylist([{
                "bucket": b, "chunk": chunk, "word": word[own].tobytes(), "history": packed(code[own]),
                "rare": history[own][code[own] == 0].tobytes(), "n": packed(n[own])} for b, own in parts], schema=shape)

        for batch in batches:
            for part, texts in pieces(batch, text):
                token, lengths = token_hashes(texts)
                learned = part[learn].to_numpy(zero_copy_only=False).astype(np.int64)
                held.append((token, lengths, learned, part[doc_id]))
                size += len(token)
                if size >= CHUNK_TOKENS:
                    yield from split()
                    held, size, chunk = [], 0, chunk + 1
        if held:
            yield from split()

    return docs.select(doc_id, text, learn).mapInArrow(run, schema)


def histories(token: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The place of the word before each one; 0, that of ``START``, for the first of a text."""
    before = np.roll(token, 1)
    before[np.cumsum(lengths) - lengths] = 0
    return before


def count_pairs(table: DataFrame, words: Words) -> DataFrame:
    """The chunks' own rows of ``table``, and from each bucket two more kinds of rows.

    One per chunk has ``counts``, those of its pairs in all training texts, and
    ``alone``, those of their words unless frequent.  One per ``history`` has
    the number of words that follow it, in ``uses``, of those that do so once
    (``times_1``), twice and so on, and in ``seen`` the probability of all that
    follow it, without a history.
    """
    sums = ["uses", *[f"times_{r}" for r in range(1, DISCOUNTED + 2)]]
    own = [table.schema[c] for c in ("bucket", "chunk", "doc_ids", "lengths", "names", "token", "asked")]
    schema = T.StructType([*own, T.StructField("counts", T.BinaryType()), T.StructField("alone", T.BinaryType()),
                           *[T.StructField(c, T.LongType()) for c in ("history", *sums)], T.StructField("seen", T.DoubleType())])

    def run(rows: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_schema

        none = to_arrow_schema(schema).empty_table()
        if rows["bucket"][0].as_py() < 0:
            return pa.concat_tables([none, rows.select([f.name for f in own])], promote_options="default")
        word, rare = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint64) for c in ("word", "rare"))
        code, n = (np.concatenate([unpacked(x, kind) for x in rows[c].to_pylist()])
                   for c, kind in (("history", np.uint16), ("n", np.uint32)))
        history = np.r_[np.uint64(0), words.top][code]
        history[code == 0] = rare
        names, word = np.unique(word, return_inverse=True)
        before, history = np.unique(history, return_inverse=True)
        pairs, pair = np.unique(word << 32 | history, return_inverse=True)
        total = np.bincount(pair, n, len(pairs)).astype(np.int64)
        place = words.place(names)
        found = np.bincount(word, n, len(names)).astype(np.int64)
        count, alone = words.count(place, found), np.where(place >= 0, 0, found)[word]
        edges = np.r_[0, np.cumsum(pc.binary_length(rows["word"]).to_numpy() // 8)]
        parts = list(zip(edges[:-1], edges[1:], strict=True))
        back = pa.table({"bucket": rows["bucket"], "chunk": rows["chunk"],
                         "counts": pa.array([packed(total[pair[a:b]]) for a, b in parts], pa.binary()),
                         "alone": pa.array([packed(alone[a:b]) for a, b in parts], pa.binary())})
        learned = total > 0
        total, at = total[learned], (pairs & 0xFFFFFFFF)[learned]
        some = np.flatnonzero(np.bincount(at, minlength=len(before)))
        seen = np.bincount(at, words.probability(count[pairs[learned] >> 32]), len(before))
        uses = np.bincount(at, total, len(before)).astype(np.int64)
        by_history = {"history": before.view(np.int64)[some], "seen": seen[some], "uses": uses[some]} | {
            f"times_{r}": np.bincount(at[total == r], minlength=len(before))[some] for r in range(1, DISCOUNTED + 2)}
        return pa.concat_tables([none, back, pa.table(by_history)], promote_options="default")

    return table.groupBy("bucket").applyInArrow(run, schema)


def backoff_weights(table: DataFrame, words: Words, ratios: np.ndarray) -> DataFrame:
    """``(word, backoff)`` for all words that something follows in the training texts, and for ``START``."""
    freed = sum(F.col(f"times_{r}") * float(r * (1 - ratios[r])) for r in range(1, DISCOUNTED + 1))
    found = table.where("history is not null").groupBy(F.col("history").alias("word")).agg(
        F.sum("uses").alias("n"), F.sum(freed).alias("freed"), F.sum("seen").alias("seen"))
    left = 1 - F.least("seen", F.lit(float(1 - words.unseen)))
    return found.select("word", ((F.col("freed") + SPARE) / (F.col("n") + SPARE) / left).alias("backoff"))


def score_texts(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of those with ``learn`` true.

    Words are runs of non-space characters with A-Z lower-cased; every text
    ends with one more token, so null and empty texts have that alone.
    Returns per row of ``docs``: ``doc_id``, ``learn``, ``n_tokens``,
    ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (add-one unigrams) and ``score``.  A null ``learn`` counts
    as false; without any training text all tokens are unseen.
    """
    docs = docs.select(doc_id, F.col(text).cast("string").alias(text), F.coalesce(learn, F.lit(False)).alias(learn))
    counts = stored(word_counts(docs.where(F.col(learn)), text), "katz")
    words = Words(counts)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 + size // (6 * BUCKET_TOKENS)  # a word and its space take about six bytes
    table = stored(count_pairs(chunk_pairs(docs, doc_id, text, learn, words, buckets), words), "katz")
    few = table.agg(*[F.sum(f"times_{r}") for r in range(1, DISCOUNTED + 2)]).first()
    ratios = discounts({r: n or 0 for r, n in enumerate(few, 1)})

    schema = T.StructType([
        T.StructField(doc_id, docs.schema[doc_id].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])

    def score(rows: pa.Table) -> pa.Table:
        chunk = rows.filter(pc.is_valid(rows["lengths"]))
        lengths = chunk["lengths"].combine_chunks().flatten().to_numpy()
        names = np.frombuffer(chunk["names"][0].as_py(), np.uint64)
        token = unpacked(chunk["token"][0].as_py(), np.uint32).astype(np.int64)
        pair = pairs_by_bucket(names, token, lengths, words, buckets)[-1]
        answers = rows.filter(pc.is_valid(rows["counts"])).select(["bucket", "counts", "alone"]).sort_by("bucket")
        n, alone = (np.concatenate([unpacked(x, np.int64) for x in answers[c].to_pylist()])[pair] for c in ("counts", "alone"))
        alone = words.count(words.place(names)[token], alone)
        before = np.roll(alone, 1)
        before[np.cumsum(lengths) - lengths] = words.texts
        own, order = rows.filter(pc.is_valid(rows["word"])), np.argsort(names)
        backoff = np.ones(len(names))
        backoff[order[np.searchsorted(names[order], own["word"].to_numpy().view(np.uint64))]] = own["backoff"].to_numpy()
        history = histories(token, lengths)
        p = np.where(n > 0, discounted(n, ratios) / (before + SPARE), backoff[history] * words.probability(alone))
        base = np.log10((alone + 1) / (words.tokens + words.distinct + 1))
        known, base, full = (np.add.reduceat(x, np.cumsum(lengths) - lengths) for x in ((alone > 0).astype(np.int64), base, np.log10(p)))
        return pa.Table.from_arrays([chunk["doc_ids"].combine_chunks().flatten(), *map(pa.array, (lengths, known, base, full))],
                                    names=schema.names)

    chunks = table.where("lengths is not null").select("chunk", "doc_ids", "lengths", "names", "token")
    answers = table.where("counts is not null").select("chunk", "bucket", "counts", "alone")
    asked = table.where("asked is not null").select("chunk", F.explode("asked").alias("word"))
    weights = asked.join(stored(backoff_weights(table, words, ratios), "katz"), "word").select("chunk", "word", "backoff")
    parts = chunks.unionByName(answers, True).unionByName(weights, True)
    return parts.groupBy("chunk").applyInArrow(score, schema).select(
        doc_id, "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score", "score")
