"""Judge text quality by how well it compresses with dictionaries of good and of bad text.

A dictionary helps a compressor with text like the one it was built from.  The
difference between the two compressed sizes, per byte of text, is turned into
a probability by logistic calibration on texts that neither dictionary saw.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, types as T

from spokeline.llm.batches import with_text_columns
from spokeline.llm.samples import labelled_texts

DICTIONARY_BYTES = 96 << 10
# Longer texts are compressed in pieces, or they would soon only resemble themselves.
PIECE = 1024
LEVEL = 9
# Bytes that enter a dictionary together.
SEGMENT = 256
# Labelled documents of each class that the model is fitted on.
PER_CLASS = 3000


@dataclass
class CompressionClassifier:
    """Dictionaries of good and bad text, and the calibration of their difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(data)
            words.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        return out

    def difference(self, text: bytes) -> float:
        """Per byte of text, how much larger it is with the bad dictionary than with the good one."""
        good = bad = 0
        for start in range(0, len(text), PIECE):
            part = text[start:start + PIECE]
            good += len(self.compressors[0].compress(part))
            bad += len(self.compressors[1].compress(part))
        return (bad - good) / len(text) if text else 0.0

    def score(self, text: bytes) -> float:
        """Probability that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def fit(texts: list[tuple[int, bytes]]) -> CompressionClassifier:
    """A classifier from ``(1 or 0, text)``; every other text builds dictionaries, the rest calibrate."""
    parts = {y: [t for label, t in texts if label == y] for y in (1, 0)}
    model = CompressionClassifier(*(_dictionary(parts[y][::2]) for y in (1, 0)))
    rest = [(y, model.difference(t)) for y in (1, 0) for t in parts[y][1::2]]
    if not parts[1] or not parts[0] or len({y for y, _ in rest}) < 2:
        share = (len(parts[1]) + 1) / (len(texts) + 2)
        return CompressionClassifier(model.good, model.bad, 0.0, float(np.log(share / (1 - share))))
    y, x = np.array(rest).T
    # Classes weigh the same, so 0.5 lies between them whatever their sizes.
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    scale = x.std() or 1.0
    z, beta = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):  # Newton's method on the slightly penalised likelihood
        p = 1 / (1 + np.exp(-z @ beta))
        grad = z.T @ (weight * (y - p)) - 1e-3 * beta
        beta += np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 1e-3 * np.eye(2), grad)
    return CompressionClassifier(model.good, model.bad, float(beta[0] / scale), float(beta[1]))


def _dictionary(texts: list[bytes]) -> bytes:
    """All the texts if they fit, or else what is most common in them, in all their parts."""
    whole = b"\n".join(texts)
    if len(whole) <= DICTIONARY_BYTES:
        return whole.ljust(8)
    parts = [t[i:i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, parts, k=SEGMENT, d=8, level=LEVEL).as_bytes()


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "label", per_class: int = PER_CLASS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, and ``predicted``, 1 from a half on.

    Learns from at most ``per_class`` documents of each class in ``labels``
    (``label`` 1 good, 0 bad).  Null and empty texts get the score of a text
    that fits both dictionaries alike.  Without examples of both classes every
    text gets the smoothed share of good ones.
    """
    model = fit(labelled_texts(docs, labels, per_class, doc_id, text, label))

    def make(_: pa.RecordBatch, texts: list[bytes]) -> list:
        score = np.array([model.score(t) for t in texts])
        return [score, (score >= 0.5).astype(np.int32)]

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return with_text_columns(docs, text, fields, make, keep)
