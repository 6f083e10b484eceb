"""Where jobs that write tables put them when the caller names no folder.

Results go under the shared folder the cluster names in
``spark.checkpoint.dir``, one fresh subfolder per run, so reruns never
overwrite each other and nothing lands on a machine-local disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spokeline.session import checkpoint_root
from spokeline.sources.snapshots import delete_folder

# Folders of the tables that this process stored and still has.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# How many writes need the setting now, and what it was before the first of them.
_writes, _before, _lock = 0, "false", Lock()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of a query when it ends; afterwards the session is as before."""
    global _writes, _before
    with _lock:
        if not _writes:
            _before = spark.conf.get(FREE_SHUFFLES, "false")
            spark.conf.set(FREE_SHUFFLES, "true")
        _writes += 1
    try:
        yield
    finally:
        with _lock:
            _writes -= 1
            if not _writes:
                spark.conf.set(FREE_SHUFFLES, _before)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/spokeline/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    table instead of computing it again.  Its shuffle files go at once.
    """
    path = run_folder(df.sparkSession, job)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more; other tables stay."""
    for table in tables:
        path = _folders.pop(table, None)
        if path is not None:
            delete_folder(table.sparkSession, path)
