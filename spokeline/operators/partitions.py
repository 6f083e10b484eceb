"""Partitions by key whose size stays the same however large a table gets.

The number of shuffle partitions of a session is fixed, so the rows, and the
memory for sorting and grouping them, would grow with the table in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` partitioned by ``keys``, with about ``rows_per_task`` rows in a partition.

    The rows are counted first, which a stored table answers from its file footers.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(parts, *keys)
