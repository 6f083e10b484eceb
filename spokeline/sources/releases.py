"""Several tables that belong together, published in one step.

A release is a numbered folder with one Parquet table per name.  Its marker
file is written after all tables are complete, and readers only take releases
that have one.  A job that stops between two tables thus leaves the last
release as it was; the next run writes over what it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeline.sources.snapshots import _fs

MARKER = "_PUBLISHED"


def _releases(spark: SparkSession, root: str) -> list[int]:
    fs, folder, jvm = _fs(spark, root)
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    return sorted(int(n.removeprefix("release=")) for n in names
                  if n.startswith("release=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/{MARKER}")))


def publish(spark: SparkSession, root: str, build: Callable[[Callable[[str, DataFrame], DataFrame]], None]) -> str:
    """Publish the tables that ``build`` writes; the new release's folder.

    ``build`` gets a function that writes a table of the release under a name
    and returns it as written, for use in the tables after it.
    """
    root = root.rstrip("/")
    folder = f"{root}/release={max(_releases(spark, root), default=-1) + 1}"

    def write(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    build(write)
    fs, marker, _ = _fs(spark, f"{folder}/{MARKER}")
    fs.create(marker, False).close()
    return folder


def latest_release(spark: SparkSession, root: str) -> str | None:
    """Folder of the last published release, or None."""
    numbers = _releases(spark, root.rstrip("/"))
    return f"{root.rstrip('/')}/release={numbers[-1]}" if numbers else None
