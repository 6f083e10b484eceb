"""spokeline: retail analytics for a chain of bicycle stores, on Spark.

Every analysis is a function ``(spark, folder, **parameters) -> DataFrame``.
``folder`` holds one Parquet file per table (``brands.parquet``,
``store_orders.parquet``, ...).  The result is lazy: nothing runs until the
caller acts on it, so the same code serves a laptop and a large cluster.
"""

from spokeline.sources.tables import RetailTables, open_tables

__all__ = ["RetailTables", "open_tables"]
