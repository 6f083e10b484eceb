"""Loading daily extract files into history tables exactly once, resumable after a stop.

Each landing folder is read as a Structured Streaming file source with the
table's declared schema and written by the Parquet file sink.  The source's
checkpoint records which files were taken in which micro-batch and the
sink's metadata log records which output files were committed, so a run
that is stopped at any point and started again neither skips a file nor
loads one twice.  Every history row carries the path of the file it came
from, which is how loaded files are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.schema import SCHEMAS
from spokeline.sources.snapshots import exists


def load_new_files(spark: SparkSession, table: str, landing: str, history_dir: str,
                   files_per_batch: int | None = None) -> None:
    """Append every file newly landed in ``landing`` to ``history_dir/<table>`` and stop."""
    root = history_dir.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing).withColumn("source_file", F.col("_metadata.file_path"))
    query = (stream.writeStream.format("parquet")
             .option("path", f"{root}/{table}")
             .option("checkpointLocation", f"{root}/_checkpoints/{table}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def history(spark: SparkSession, table: str, history_dir: str) -> DataFrame:
    """The committed history of ``table`` (only files recorded in the sink's log)."""
    return spark.read.parquet(f"{history_dir.rstrip('/')}/{table}")


def load_summary(spark: SparkSession, landings: dict[str, str], history_dir: str) -> DataFrame:
    """Per loaded table: distinct source files and rows in its history."""
    parts = []
    for table in landings:
        if not exists(spark, f"{history_dir.rstrip('/')}/{table}"):
            continue
        parts.append(history(spark, table, history_dir)
                     .agg(F.count_distinct("source_file").alias("files_loaded"),
                          F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(table).alias("table_name"), "files_loaded", "row_count"))
    if not parts:
        return spark.createDataFrame([], "table_name string, files_loaded bigint, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_incremental_load(spark: SparkSession, landings: dict[str, str], history_dir: str) -> DataFrame:
    """Load whatever has newly landed for each table, then summarise the history tables."""
    for table, landing in landings.items():
        load_new_files(spark, table, landing, history_dir)
    return load_summary(spark, landings, history_dir)
