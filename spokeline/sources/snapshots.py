"""Tables kept as numbered snapshots, so a rewrite is never half visible.

Without a transactional table format, a table that is merged into is stored
as ``<root>/v=<n>/`` folders.  A new state is written to the next number;
Spark's file committer writes ``_SUCCESS`` last, and readers take the
highest number that has it.  A job stopped mid-write leaves a folder
without ``_SUCCESS``, which is ignored and overwritten by the rerun.

Listing goes through the Hadoop FileSystem of the path, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Snapshot numbers under ``root`` whose write completed, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def latest_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v={versions[-1]}" if versions else None


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed snapshot, or None when there is none yet."""
    path = latest_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot and return its path.

    The frame may read the previous snapshot: it is written to a new folder,
    never over what it reads.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    path = f"{root.rstrip('/')}/v={(versions[-1] + 1) if versions else 0}"
    df.write.mode("overwrite").parquet(path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """``(path, is_directory)`` of the entries directly in ``folder`` (no recursion)."""
    fs, p, _ = _fs(spark, folder)
    return [(s.getPath().toString(), bool(s.isDirectory())) for s in fs.listStatus(p)]
