"""Bounded, repeatable samples of documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, doc_id: str = "doc_id", text: str = "text",
                   label: str = "label") -> list[tuple]:
    """``(label, text as UTF-8)`` of up to ``per_label`` documents of each label, those whose ids hash lowest.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are left
    out.  The ids reach the driver first, so only the chosen texts are moved.
    """
    ranked = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("_label")).dropna().distinct().withColumn(
        "_hash", F.xxhash64("_id"))
    # A share of the hashes that holds about twice the documents wanted keeps the ranking small.
    sizes = ranked.groupBy("_label").agg(F.count("*").alias("_size"))
    share = F.pmod("_hash", F.lit(1 << 20)) * F.col("_size") <= 2.0 * (per_label + 50) * (1 << 20)
    order = Window.partitionBy("_label").orderBy(F.pmod("_hash", F.lit(1 << 20)), "_id")
    chosen = (ranked.join(sizes, "_label").where(share).withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= per_label).select("_id", "_label"))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    return [(r[0], r[1].encode()) for r in rows.select("_label", "_text", "_id").orderBy("_id", "_label").toLocalIterator()
            if r[1]]
