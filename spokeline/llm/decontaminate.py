"""Find passages of benchmark items in documents by winnowing.

Every ``span`` consecutive words have a fingerprint: the least hash among
their ``gram``-word sequences.  Equal spans have equal fingerprints, so a
document shares no span with an item unless it shares a fingerprint.  Shared
fingerprints are extended to whole spans, whose words are then compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from spokeline.llm.batches import with_text_columns

SPAN, GRAM = 13, 5
# Bytes of item text that one pass over the documents compares with.
BLOCK_BYTES = 16 << 20

# Words are runs of digits, letters a-z and all characters outside ASCII.
_WORD = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_CLEAN = bytes(b if b in _WORD else 0x20 for b in bytes(range(256)).lower())
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(_CLEAN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash per word, the same all through one Python process."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive words."""
    n = max(0, len(hashes) - length + 1)
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= _MIX
        out ^= out >> np.uint64(29)
        out += hashes[i:n + i]
    return out


def fingerprints(hashes: np.ndarray, span: int, gram: int) -> np.ndarray:
    """The fingerprint of every ``span`` consecutive words."""
    least, covered, width = sequence_hashes(hashes, gram), 1, span - gram + 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    return least


class ItemIndex:
    """The spans of some items, by length, fingerprint and words."""

    def __init__(self, items: list[tuple[object, bytes]], span: int = SPAN, gram: int = GRAM):
        self.gram = gram
        self.spans: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
        found = defaultdict(list)
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            length = min(span, len(words))
            found[length].append(self._marks(word_hashes(words), length))
            for i in range(len(words) - length + 1):
                self.spans[length][tuple(words[i:i + length])].add(item)
        self.marks = {length: np.unique(np.concatenate(x)) for length, x in found.items()}

    def _marks(self, hashes: np.ndarray, length: int) -> np.ndarray:
        return fingerprints(hashes, length, min(self.gram, length))

    def search(self, words: list[bytes], ends: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """``(first word, length, items)`` of every span found; ``ends`` are where the documents end."""
        hashes = word_hashes(words)
        for length, known in self.marks.items():
            marks = self._marks(hashes, length)
            # Neighbouring spans mostly share their fingerprint, so each run is looked up once.
            runs = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]]) if len(marks) else np.empty(0, int)
            place = np.minimum(np.searchsorted(known, marks[runs]), len(known) - 1)
            hit = np.flatnonzero(known[place] == marks[runs])
            spans, stops = self.spans[length], np.append(runs, len(marks))
            for run in hit:
                for start in range(stops[run], stops[run + 1]):
                    items = spans.get(tuple(words[start:start + length]))
                    if items and ends[np.searchsorted(ends, start, side="right")] >= start + length:
                        yield start, length, items


def _marker(items: list[tuple[object, bytes]], span: int, gram: int, earlier: bool):
    """A function that finds the items' spans in texts and adds them to what earlier passes found."""
    index: list[ItemIndex] = []

    def mark(part: pa.RecordBatch, texts: list[bytes]) -> list[list]:
        if not index:  # hashes differ between Python processes
            index.append(ItemIndex(items, span, gram))
        words, ends = [], []
        for text in texts:
            words += words_of(text)
            ends.append(len(words))
        ends = np.array(ends)
        edge, found = np.zeros(len(words) + 1, np.int64), [set() for _ in texts]
        for start, length, names in index[0].search(words, ends):
            edge[start] += 1
            edge[start + length] -= 1
            found[np.searchsorted(ends, start, side="right")] |= names
        begins = np.r_[0, ends[:-1]]
        if earlier:
            for i, (hits, names) in enumerate(zip(part["hits"].to_pylist(), part["items"].to_pylist(), strict=True)):
                found[i] |= set(names)
                for hit in hits:
                    edge[begins[i] + hit["start"]] += 1
                    edge[begins[i] + hit["end"]] -= 1
        inside = np.cumsum(edge) > 0
        hits: list[list] = [[] for _ in texts]
        for i in np.flatnonzero(np.logical_or.reduceat(inside, np.minimum(begins, len(words)))) if len(texts) else ():
            own = np.diff(np.r_[False, inside[begins[i]:ends[i]], False].astype(np.int8))
            hits[i] = [{"start": a, "end": b} for a, b in zip(np.flatnonzero(own == 1), np.flatnonzero(own == -1),
                                                             strict=True)]
        return [ends - begins, hits, [sorted(x - {None}) for x in found]]

    return mark


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", span: int = SPAN, gram: int = GRAM,
                  block_bytes: int = BLOCK_BYTES, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the runs of words, from ``start`` to before ``end``, that lie
    in a span of some item; ``items`` are the ids of those items as sorted
    strings.  An item with fewer than ``span`` words is one span.  Null and
    empty texts have no words and no hits; items with a null id count as hits
    but are not named.  Items are sent to the executors in blocks of about
    ``block_bytes``, one pass over the documents for each.
    """
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n = -(-size // block_bytes) or 1
    fields = [T.StructField("n_words", T.LongType()),
              T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                              T.StructField("end", T.LongType())]))),
              T.StructField("items", T.ArrayType(T.StringType()))]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "hits", "items")]
    out = docs
    for i in range(n):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i).distinct().collect()
        pairs = [(r.id, (r.text or "").encode()) for r in block]
        last = i == n - 1
        carry = kept + ([] if last or text in kept else [text])
        reads = ["hits", "items"] if i else []
        out = with_text_columns(out, text, fields, _marker(pairs, span, gram, i > 0), carry, reads)
    return out
