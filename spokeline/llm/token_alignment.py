"""Alignment of the token ids that two tokenizers give the same text.

Both id sequences are cut where a token of each ends at the same byte.  The
last tokens of such a group are linked; how often two ids are linked over a
corpus tells which id of one vocabulary stands for which of the other.

Two linked tokens end at the same byte, so one is a suffix of the other.  The
number of different links is thus limited by the two vocabularies (by the sum
of their tokens' lengths, about half a million for 50,000 and 32,000 ids)
however large the corpus is, and a table of their counts fits into every task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from spokeline.llm.batches import with_text_columns

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in stretches of at least so many characters, cut at single spaces
# between other characters; neither tokenizer joins what such a space separates.
STRETCH = 1 << 20
CUT = re.compile(r"(?<=\S) (?=\S)")
# The fast encoder's pattern engine overflows on longer runs of white space.
LONG_SPACE = re.compile(r"\s{500000}")
# Tokens take far more memory than their text.
PIECE_BYTES = 1 << 20


def common_ends(a: Sequence[int], b: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each group, how many tokens of ``a`` and of ``b`` stand up to its end.

    ``a`` and ``b`` are lists of the bytes at which tokens end, ascending, with
    the same last byte.  While tokens pair off one to one, each probe compares
    twice as many ends as the one before; after one that differs, probes halve
    until the stretch is used up.  The group after it is walked token by token,
    which gives the shift between the lists for the next stretch.
    """
    i, j, n = 0, 0, len(a)
    # Where each stretch starts on both sides, and its number of groups; the irregular group before it is the first.
    starts, others, lengths = [], [], []
    while i < n:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        start, shift, step = i, j - i, 1
        i += 1
        while i < n and a[i] == b[i + shift]:
            i += 1
            if a[i:i + step] != b[i + shift:i + shift + step]:
                while step := step // 2:
                    if a[i:i + step] == b[i + shift:i + shift + step]:
                        i += step
                break
            i, step = min(i + step, n), 2 * step
        j = i + shift
        starts.append(start)
        others.append(start + shift)
        lengths.append(i - start)
    within = np.arange(sum(lengths)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
    return np.repeat(starts, lengths) + within, np.repeat(others, lengths) + within


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """``text`` cut between words, each piece without the space before it."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizers`` file whose ids follow its merges; control strings are plain text."""

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = sorted(set(range(256)) - set(plain))
        byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ids = {bytes(byte[c] for c in token): model["vocab"][token] for token in [*byte, *merged]}
        if list(ids.values())[256:] != list(range(256, len(ids))):
            raise ValueError(f"ids in {path} don't follow its merges")
        self.tokens = sorted(ids, key=ids.get)
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and the text."""
        return np.concatenate([self._encode(" " + part) for part in stretches(text)])

    def _encode(self, text: str) -> np.ndarray:
        if len(text) > 500_000 and LONG_SPACE.search(text):
            from tokenizers import Tokenizer

            slow = Tokenizer.from_file(self.path)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids)
        return self.encoding.encode_to_numpy(text, disallowed_special=())


class PieceTokenizer:
    """A ``sentencepiece`` model that puts a space before each text and has no piece with a space after another character."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{path} has pieces that go on over a space")
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and the text."""
        return np.concatenate([np.array(self.model.encode(part), np.int64) for part in stretches(text)])


@lru_cache(maxsize=1)
def _tokenizers(path_a: str, path_b: str) -> tuple:
    """Both tokenizers, their tokens' lengths, and all ids as text: those of ``a`` before a comma and
    before a bar, then those of ``b`` before a comma and before a semicolon."""
    a, b = ByteTokenizer(path_a), PieceTokenizer(path_b)
    names = [f"{i}{end}" for t, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(len(t.tokens))]
    return a, b, *(np.array([len(x) for x in t.tokens]) for t in (a, b)), names


def align_text(text: bytes, path_a: str, path_b: str) -> tuple[int, int, int, str, bytes]:
    """Numbers of tokens and groups, the groups as text, and the last ids of each group."""
    a, b, length_a, length_b, names = _tokenizers(path_a, path_b)
    nothing = 0, 0, 0, "", b""
    try:
        decoded = text.decode()
    except UnicodeDecodeError:
        return nothing
    # The byte-level tokens of valid UTF-8 always are its bytes.
    if not text or b"".join(map(b.tokens.__getitem__, (ids_b := b.encode(decoded)).tolist())) != b" " + text:
        return nothing
    ids_a = a.encode(decoded).astype(np.int64)
    left, right = common_ends(np.cumsum(length_a[ids_a]).tolist(), np.cumsum(length_b[ids_b]).tolist())
    # Tokens of both sides in the order of the groups; the last of each side has another mark after it.
    name_a, name_b = ids_a.copy(), ids_b + 2 * len(a.tokens)
    name_a[left - 1] += len(a.tokens)
    name_b[right - 1] += len(b.tokens)
    merged = np.empty(len(ids_a) + len(ids_b), np.int64)
    merged[np.arange(len(ids_a)) + np.repeat(np.r_[0, right[:-1]], np.diff(left, prepend=0))] = name_a
    merged[np.arange(len(ids_b)) + np.repeat(left, np.diff(right, prepend=0))] = name_b
    groups = "".join(map(names.__getitem__, merged.tolist()))[:-1]
    links = np.stack([ids_a[left - 1], ids_b[right - 1]], axis=1)
    return len(ids_a), len(ids_b), len(left), groups, links.astype(np.min_scalar_type(max(len(a.tokens), len(b.tokens)))).tobytes()


def align_tokens(docs: DataFrame, path_a: str, path_b: str, text: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """The tokens of both tokenizers in every whole text, in groups that cover the same bytes.

    ``path_a`` is a byte-level ``tokenizers`` file, ``path_b`` a
    ``sentencepiece`` model, both on every machine.  New columns: ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``groups`` (text such as ``5,7|9;3|4,4``:
    ids of both sides of each group, in order) and ``links`` (the last ids of
    each group, packed for ``link_counts`` and ``score_links``).

    Texts that are null or empty, or from whose tokens one tokenizer can't
    give back the text, have no tokens and no groups.  Repeated rows are
    aligned each for itself.  Long texts are encoded in stretches between
    words, with the ids of the whole text.  An input column named like a new
    one is replaced.
    """
    fields = [*(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups")),
              T.StructField("groups", T.StringType()), T.StructField("links", T.BinaryType())]
    return with_text_columns(docs, text, fields, lambda _, texts: list(zip(*[align_text(t, path_a, path_b) for t in texts], strict=True)),
                             keep=keep, piece_bytes=PIECE_BYTES)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch as ``a << 32 | b``, and where those of each row end."""
    groups, packed = (batch.column(batch.schema.get_field_index(c)) for c in ("n_groups", "links"))
    ends, packed = np.cumsum(groups.to_numpy()), b"".join(packed.to_pylist())
    ids = np.frombuffer(packed, f"u{len(packed) // (2 * ends[-1])}" if packed else "u2").reshape(-1, 2).astype(np.int64)
    return (ids[:, 0] << 32) + ids[:, 1], ends


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, count, best)``: how often two ids are linked; ``best`` if no other ``a`` has more links with ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, count = np.unique(_links(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (links >> 32, links & 0xFFFFFFFF, count)], names=["a", "b", "n"])

    counts = (aligned.select("n_groups", "links").mapInArrow(run, "a long, b long, n long")
              .groupBy("a", "b").agg(F.sum("n").alias("count")))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    ``n_best`` is the number of links whose ids are linked most often for
    their ``b``, ``count_sum`` the sum of the links' counts.  ``counts`` is the
    result of ``link_counts`` over the same rows; it goes to every task, which
    its limited size (see above) allows.
    """
    table = counts.select(F.shiftleft("a", 32) + F.col("b"), "count", "best").toArrow()
    key, count, best = (c.to_numpy() for c in table.columns)
    order = np.argsort(key)
    key, count, best = key[order], count[order], best[order]
    kept = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    schema = T.StructType([aligned.schema[c] for c in kept]
                          + [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, ends = _links(batch)
            place = np.searchsorted(key, links)
            sums = [np.diff(np.r_[0, np.cumsum(x[place], dtype=np.int64)][np.r_[0, ends]]) for x in (best, count)]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(c)) for c in kept]
                                             + [pa.array(s) for s in sums], names=schema.names)

    return aligned.select(*kept, "links").mapInArrow(run, schema)
