"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and encode.

Each stage is a function of ``(spark, docs, folder)``.  ``run`` writes every
stage's result as Parquet and reads it again for the next one, so a lost
executor or a restart never repeats earlier stages within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.llm import mixing, quality_rules, queries, simhash
from spokeline.sources.outputs import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return quality_rules.judge(rows, queries.trusted_documents(spark, folder)).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id; one without an id only if none has one."""
    # Ids may repeat or be missing, so each row also gets a number of its own.
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = docs.select(F.struct("*").alias("row"), name.alias("name"), "text")
    groups = simhash.near_duplicates(rows, "name", shingle=3, max_bits=3, keep=["row"])
    return groups.where("name.number = component_id.number").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return queries.contamination(rows, benchmark, keep=["row"]).where("not contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One epoch of text in random order to which all sources contribute equally."""
    return mixing.mix(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files in the mixture's order, read back: place, number and checksum of each document's ids."""
    return queries.encode_and_read(docs, [])


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the last one's result."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
