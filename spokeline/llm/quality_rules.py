"""Quality rules: text statistics and a hashed n-gram likelihood ratio, in DataFrame functions only.

Documents are compared with two multinomials over hashed n-grams, one counted
in a trusted part of the corpus and one in all of it.  Text that is likelier
in the raw corpus than among trusted documents scores low.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Single words and pairs of neighbours share these buckets.
BUCKETS = 10_000
# Mean log ratio per word, in nats, from which a document is kept.
THRESHOLD = -0.12
# N-grams with the raw corpus's shares that smooth each bucket.
PRIOR = 100


def words_of(text: str) -> Column:
    """The words of a text: runs of other characters than ASCII white space; null has none."""
    inner = F.btrim(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE))


def _with_next(values: str, step: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with the one ``step`` places on; null stands past the end."""
    return F.zip_with(values, F.slice(values, step + 1, F.size(values)), combine)


def _ngrams(words: str, buckets: int) -> Column:
    """Buckets, from 0, of all words and of each word with the next one; the last is paired with the end of the text."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")

    return F.concat(F.transform(words, lambda a: bucket(a)),
                    _with_next(words, 1, lambda a, b: bucket(a, F.lit(" "), b)))


def log_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
               buckets: int = BUCKETS) -> list[float]:
    """Per bucket, log of its share among trusted documents over its share in all of ``docs``.

    All documents are counted, in at most 32,767 ``buckets``.  ``trusted`` has the ids of trusted ones in
    ``doc_id``.  Both shares get ``PRIOR`` further n-grams of the raw corpus, so
    a rare bucket says little.
    """
    target = (trusted.select(F.col(doc_id).alias("_id")).where("_id is not null").distinct()
              .withColumn("_trusted", F.lit(1)))
    words = docs.select(F.col(doc_id).alias("_id"), words_of(text).alias("_words"))
    # Two bytes for each n-gram travel to the ids of trusted documents, and never a text.
    numbered = words.select("_id", _ngrams("_words", buckets).cast("array<smallint>").alias("_buckets"))
    grams = numbered.join(target.hint("merge"), "_id", "left").select("_trusted", F.explode_outer("_buckets").alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("target"))
    counts = [r for r in counts.collect() if r.bucket is not None]  # null: texts without words
    ratios = [0.0] * buckets
    part = sum(r.target for r in counts) / max(1, sum(r.raw for r in counts))
    for r in counts if part else ():
        ratios[r.bucket] = math.log((r.target + PRIOR * part) / ((r.raw + PRIOR) * part))
    return ratios


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_words`` and the counts that the base rules need."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    out = (docs.withColumn("_words", words_of(text))
           .withColumn("n_words", F.size("_words").cast("long"))
           .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
           .withColumn("n_symbols", F.regexp_count(value, F.lit(SYMBOLS)).cast("long"))
           .withColumn("_lines", lines)
           .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    out = out.withColumn("_windows", F.col("_words"))
    for step in (1, 2, 4):  # hashes of 2, 4 and then WINDOW words
        out = out.withColumn("_windows", _with_next("_windows", step, lambda a, b: F.xxhash64(a, b)))
    whole = F.slice("_windows", 1, F.greatest(F.size("_windows") - (WINDOW - 1), F.lit(0)))
    out = out.withColumn("_windows", whole)
    out = out.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    return out.withColumn("n_repeat_words", F.coalesce(_covered("_placed"), F.lit(0)).cast("long")).drop(
        "_lines", "_windows", "_placed")


def _covered(placed: str) -> Column:
    """Words inside windows that occur more than once; ``placed`` has each window's hash and place, sorted."""
    start = F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i"))
    after = F.zip_with(placed, F.slice(placed, 2, F.size(placed)), lambda a, b: F.when(a.h == b.h, a.i))
    before = F.zip_with(F.concat(F.array(start), F.col(placed)), placed, lambda a, b: F.when(a.h == b.h, b.i))
    starts = F.sort_array(F.filter(F.array_union(after, before), lambda i: i.isNotNull()))
    # Each window adds the words up to its end that those before it have not covered.
    first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, first, lambda s, i: F.struct(
        (s.n + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")), lambda s: s.n)


def judge(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
          threshold: float = THRESHOLD, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``log_ratio`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent of its words in repeated windows
    of eight.  Of the others, those whose mean log ratio per word reaches
    ``threshold`` are kept.  Null and empty texts have no words and fail.
    Every row is judged by itself: repeated rows are judged alike, an empty
    table stays empty.  Columns of the input with the names of new ones are
    replaced.
    """
    ratios = log_ratios(docs, trusted, doc_id, text)
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    total = F.aggregate(_ngrams("_words", len(ratios)), F.lit(0.0), lambda s, b: s + F.get(table, b))
    scored = with_statistics(docs, text).withColumn(
        "log_ratio", F.when(F.size("_words") > 0, total / F.size("_words")).otherwise(F.lit(0.0)))
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio")
    kept = [c for c in docs.columns if c.lower() not in (*made, "base_failed", "kept")]
    # A filter on the verdict would otherwise move below and compute everything anew for each use.
    once = scored.select(*kept, F.explode_outer(F.array(F.struct(*made))).alias("_made"))
    return (once.select(*kept, "_made.*")
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)))
