"""Corpus preparation over a folder of tables, with production settings.

Each function takes ``(spark, folder)``, where ``folder`` has the Parquet
tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spokeline.llm import (chat_format, compression_classifier, decontaminate, katz, language_crf, mixing, paragraphs,
                           prefix_tree, quality_rules, repeated_text, simhash, token_alignment, token_files)
from spokeline.sources.outputs import run_folder, stored

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of how many."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return contamination(docs, _table(spark, folder, "benchmark")).drop("hits", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the words that spans of items cover; a twentieth or more makes a document contaminated."""
    found = decontaminate.find_passages(docs, benchmark, keep=keep or ["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h.end - h.start)
    return (found.withColumn("n_hit", n_hit).withColumn("n_items", F.size("items").cast("long"))
            .withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written to compressed files and read back: place, number and checksum of each."""
    return encode_and_read(_table(spark, folder, "documents"), None)


def encode_and_read(docs: DataFrame, order: list | None) -> DataFrame:
    spark = docs.sparkSession
    files = run_folder(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, files, path, END_ID, order=order)
    return token_files.read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents, and which of them pass the quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, trusted_documents(spark, folder)).drop("text")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3, keep=["doc_id"])
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of text in random order to which all sources contribute equally."""
    return mixing.mix(_table(spark, folder, "documents"))


def _remainder(divisor: int) -> Column:
    """A number below ``divisor`` that depends on the document's id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a third of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_remainder(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = compression_classifier.score_quality(docs, labels, keep=["doc_id"])
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a fifth of the known languages is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    labels = docs.where(_remainder(5) != 0).select("doc_id", F.col("lang").alias("label"))
    found = language_crf.identify_languages(docs.drop("lang"), labels, keep=["doc_id"])
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a backoff model; a seventh of the documents is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_remainder(7) != 2).alias("learn"))
    scored = katz.score_texts(docs, "learn")
    return scored.withColumn("held_out", _remainder(7) == 2)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur more than once."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = repeated_text.remove_repeats(docs, keep=["doc_id"])
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def shared_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share paragraphs or passages with others, and which of these to remove."""
    return paragraphs.shared_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual its matches are in all of them."""
    path_a, path_b = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), path_a, path_b, keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                                 digest.alias("groups_sha256"), "links"), "aligned_tokens")
    return token_alignment.score_links(kept, token_alignment.link_counts(kept))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Shared beginnings of conversations, and the text that computing each of them once would save."""
    return prefix_tree.prefix_tree(turns, conversations).withColumnRenamed("saved_chars", "saved_tokens")


def formatted_chats(records: DataFrame) -> DataFrame:
    """Conversations written in the chat format and read back: checksums of their turns and of the text to learn from."""
    spark, files = records.sparkSession, run_folder(records.sparkSession, "chats")
    chat_format.format_chats(records, keep=["conv_id"]).write.parquet(files)
    read = chat_format.read_chats(spark.read.parquet(files), keep=["conv_id", "chat"])
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned_text").cast("long").alias("loss_chars"),
                       F.sha2("learned_text", 256).alias("loss_sha256"), F.length("chat").cast("long").alias("formatted_chars"))
