"""Language of documents by labelling their words with a linear-chain conditional random field.

Each word is described by its beginnings and endings, the letter sequences in
it and, for common words, itself.  Learned transitions tie neighbours
together, so that code-switched text is labelled in stretches.  The
forward-backward algorithm gives each word's probability of every language.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from spokeline.llm.batches import with_text_columns
from spokeline.llm.samples import labelled_texts

FEATURES = 1 << 16
UNKNOWN = "und"
# Documents of each language that the model is fitted on, and the words taken of each.
PER_LANGUAGE, WORDS_EACH = 500, 200
# Neighbouring words taken together from a longer text.
RUN = 25
# Words in which a word must occur to enter the lexicon.
LEXICON_COUNT = 5
STRETCH, EPOCHS, RATE = 50, 3, 0.3
CACHED_WORDS = 500_000


@dataclass
class LanguageField:
    """Weights of word features and transitions for a list of languages."""

    languages: list[str]
    lexicon: set[str] = field(default_factory=set)
    weights: np.ndarray | None = None
    transitions: np.ndarray | None = None
    known: dict[bytes, int] = field(default_factory=dict)
    emissions: np.ndarray | None = None
    letters: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "emissions": None, "letters": None}

    def features(self, word: str) -> list[int]:
        """Hashed features of a lower-cased word; none without a letter."""
        if not any(map(str.isalpha, word)):
            return []
        names = [f"^{word[:i]}" for i in (1, 2, 3)] + [f"{word[-i:]}$" for i in (1, 2, 3)]
        names += {word[i:i + 3] for i in range(len(word) - 2)} | {f"-{c}" for c in word if c > "\x7f"}
        if word in self.lexicon:
            names.append(f"={word}")
        return [crc32(n.encode()) % FEATURES for n in names]

    def emit(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per word, the score of each language and whether it has a letter."""
        if len(self.known) > CACHED_WORDS or self.emissions is None:
            self.known, n = {}, len(self.languages)
            self.emissions, self.letters = np.empty((0, n), np.float32), np.empty(0, bool)
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            found = [self.features(w.decode().lower()) for w in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            rows = [self.weights[f].sum(0) if f else np.zeros(len(self.languages)) for f in found]
            self.emissions = np.concatenate([self.emissions, np.array(rows, np.float32)])
            self.letters = np.concatenate([self.letters, np.array([bool(f) for f in found])])
        place = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.emissions[place], self.letters[place]

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language that most words of each text have, and their mean probability of it."""
        words = [t.split() for t in texts]
        scores, letters = self.emit([w for own in words for w in own])
        lengths = np.array([len(w) for w in words], np.int64)
        p = marginals(scores, lengths, self.transitions) * letters[:, None]
        edges = np.r_[0, np.cumsum(lengths)]
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(p, 0, dtype=np.float64)])
        counted = np.r_[0, np.cumsum(letters)]
        mean = (total[edges[1:]] - total[edges[:-1]]) / np.maximum(1, counted[edges[1:]] - counted[edges[:-1]])[:, None]
        some = counted[edges[1:]] > counted[edges[:-1]]
        best = mean.argmax(1)
        score = np.clip(np.where(some, mean[np.arange(len(best)), best], 0.0), 0, 1)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)], score


def messages(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each place's own weights of the labels, and what the places up to it and those after it say about them.

    The sequences follow each other in ``scores``; each row may have any scale.
    All sequences are worked through side by side, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    emission = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    step, forward, backward = np.exp(transitions), np.empty_like(emission), np.ones_like(emission)
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(longest), side="left")  # sequences longer than each place
    for t in range(longest):
        at = starts[:alive[t]] + t
        now = emission[at] * (forward[at - 1] @ step if t else 1.0)
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[:alive[t + 1]] + t
        now = (emission[at + 1] * backward[at + 1]) @ step.T
        backward[at] = now / now.sum(1, keepdims=True)
    return emission, forward, backward


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each label at each place, for sequences that follow each other in ``scores``."""
    _, forward, backward = messages(scores, lengths, transitions)
    p = forward * backward
    return p / p.sum(1, keepdims=True) if len(p) else p


def sampled_words(text: str) -> list[str]:
    """At most ``WORDS_EACH`` words: runs of neighbours from all parts of the text."""
    words = text.split()
    if len(words) <= WORDS_EACH:
        return words
    return [w for start in np.linspace(0, len(words) - RUN, WORDS_EACH // RUN).astype(int) for w in words[start:start + RUN]]


def fit(texts: list[tuple[str, bytes]], seed: int = 0) -> LanguageField:
    """Train on ``(language, text)`` by stochastic gradient steps on the likelihood of the word labels.

    The texts are joined in random order into long sequences, so that the
    transitions learn how language changes from word to word.
    """
    model = LanguageField(sorted({language for language, _ in texts}))
    n, rng = len(model.languages), np.random.default_rng(seed)
    model.weights, model.transitions = np.zeros((FEATURES, n), np.float32), np.zeros((n, n))
    texts = [texts[i] for i in rng.permutation(len(texts))]
    words = [(w.lower(), model.languages.index(y)) for y, t in texts for w in sampled_words(t.decode())]
    counts = Counter(w for w, _ in words)
    model.lexicon = {w for w, c in counts.items() if c >= LEXICON_COUNT}
    words = [(f, y) for w, y in words if (f := model.features(w))]
    if n < 2 or not words:
        return model
    stretches = np.arange(len(words) // STRETCH + 1)
    squares = np.full(FEATURES, 1.0)
    for _ in range(EPOCHS):
        for block in np.array_split(rng.permutation(stretches), max(1, len(stretches) // 40)):
            rows = [words[s * STRETCH:(s + 1) * STRETCH] for s in block]
            lengths = np.array([len(r) for r in rows])
            flat = [x for r in rows for x in r]
            if not flat:
                continue
            sizes = np.array([len(f) for f, _ in flat])
            names = np.concatenate([f for f, _ in flat]).astype(np.int64)
            labels = np.array([y for _, y in flat])
            scores = np.add.reduceat(model.weights[names], np.cumsum(sizes) - sizes, axis=0)
            wrong = np.eye(n)[labels] - marginals(scores, lengths, model.transitions)
            squares += np.bincount(names, minlength=FEATURES)
            rate = RATE / np.sqrt(squares[names])
            np.add.at(model.weights, names, (np.repeat(wrong, sizes, 0) * rate[:, None]).astype(np.float32))
            model.transitions += RATE / len(flat) * transition_gradient(scores, labels, lengths, model.transitions)
    return model


def transition_gradient(scores: np.ndarray, labels: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label changes seen less those expected: the likelihood's derivative by each transition."""
    (emission, forward, backward), n = messages(scores, lengths, transitions), len(transitions)
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(lengths)[lengths > 0] - 1] = False  # the last word of a sequence has no next one
    i = np.flatnonzero(inner)
    seen = np.zeros((n, n))
    np.add.at(seen, (labels[i], labels[i + 1]), 1)
    both = forward[i][:, :, None] * np.exp(transitions) * (emission[i + 1] * backward[i + 1])[:, None, :]
    return seen - (both / both.sum((1, 2), keepdims=True)).sum(0)


def identify_languages(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       label: str = "label", per_language: int = PER_LANGUAGE, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    Learns from at most ``per_language`` documents of each language in
    ``labels``, and of each from at most ``WORDS_EACH`` words of all its parts.
    Whole texts are read to predict.  Repeated rows get the same result.  A text without letters, and any text when nothing was
    learned, is ``und`` with score 0.
    """
    model = fit(labelled_texts(docs, labels, per_language, doc_id, text, label))

    def make(_: pa.RecordBatch, texts: list[bytes]) -> list:
        return list(model.predict(texts)) if model.languages else [[UNKNOWN] * len(texts), np.zeros(len(texts))]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_text_columns(docs, text, fields, make, keep)
