"""Jobs that keep tables current as extracts arrive: order upserts and incremental daily revenue.

Both follow the same rule: a batch is merged by recomputing only the keys it
touches and replacing them, never by adding to stored numbers, so rerunning
a batch or merging batches in another order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.measures import SUM_TYPE, line_revenue
from spokeline.operators.current import ORDER_COLUMNS, latest_versions
from spokeline.schema import SCHEMAS
from spokeline.sources.snapshots import committed_versions, exists, read_latest, write_next

ORDER_SCHEMA = SCHEMAS["store_orders"]
LINE_SCHEMA = SCHEMAS["order_items"]


def merge_order_versions(spark: SparkSession, table_root: str, batch: DataFrame, fold_at: float = 0.0) -> DataFrame:
    """Upsert a batch of order versions into the current-orders table at ``table_root``; the orders after it.

    Per order_id the version with the greatest updated_at wins; exact repeats
    collapse; an older version never replaces a newer one.  So a merge is
    idempotent and the order of merges doesn't matter.

    By default each merge writes the whole table as its next snapshot.  With
    ``fold_at``, a batch's newest versions are stored beside the table, and
    folded into it once there are ``fold_at`` times as many as it has orders.
    Many small batches then don't rewrite a large table each.  A merge with
    the default folds in whatever is left.
    """
    root = table_root.rstrip("/")
    table = read_latest(spark, root, ORDER_SCHEMA)
    changes = f"{root}/changes/since={max(committed_versions(spark, root), default=-1)}"
    rows = batch.select(*ORDER_COLUMNS)
    if fold_at:
        write_next(latest_versions(rows, "order_id", "updated_at", ORDER_COLUMNS), changes)
    stored = [f"{changes}/v={v}" for v in committed_versions(spark, changes)]
    if stored:
        waiting = spark.read.schema(ORDER_SCHEMA).parquet(*stored)
        rows = waiting if fold_at else waiting.unionByName(rows)
    small = bool(fold_at) and table is not None and rows.count() < fold_at * table.count()
    if table is not None:
        rows = table.select(*ORDER_COLUMNS).unionByName(rows)
    merged = latest_versions(rows, "order_id", "updated_at", ORDER_COLUMNS)
    if small:
        return merged
    write_next(merged, root)
    return read_latest(spark, root, ORDER_SCHEMA)


def daily_revenue_of(orders: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines and net revenue per (store_id, order_date) of the given current orders."""
    return (lines.select("order_id", line_revenue().alias("revenue"))
            .join(orders.select("order_id", "store_id", "order_date"), "order_id")
            .groupBy("store_id", "order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast(SUM_TYPE).alias("revenue"))
            .join(stores.select("store_id", "store_name"), "store_id", "left")
            .select("store_id", "order_date", "store_name", "lines", "revenue"))


def update_daily_store_revenue(spark: SparkSession, state_dir: str, batch_id: str, orders_batch: DataFrame,
                               lines_batch: DataFrame, stores: DataFrame) -> DataFrame:
    """Apply one batch of order versions and lines to the daily store revenue table.

    Layout under ``state_dir``: ``current_orders`` (snapshots), ``lines/batch=<id>``
    (line history), ``touched/batch=<id>`` (days the batch affects) and
    ``daily`` (snapshots of the result).  Steps, each safe to repeat after a stop:

    1. record the (store, day) keys that the batch's orders held *before* the
       merge, unless already recorded for this batch id;
    2. merge the order versions; store the lines under the batch id;
    3. recompute every recorded or newly held key from all lines of the
       current orders on it, and replace those keys in the daily table.
    """
    root = state_dir.rstrip("/")
    touched_path = f"{root}/touched/batch={batch_id}"
    affected = (orders_batch.select("order_id").unionByName(lines_batch.select("order_id")).distinct())
    if not exists(spark, f"{touched_path}/_SUCCESS"):
        before = read_latest(spark, f"{root}/current_orders", ORDER_SCHEMA)
        keys = (before.join(affected, "order_id", "left_semi").select("store_id", "order_date").distinct()
                if before is not None else spark.createDataFrame([], "store_id bigint, order_date date"))
        keys.write.mode("overwrite").parquet(touched_path)
    current = merge_order_versions(spark, f"{root}/current_orders", orders_batch)
    lines_batch.select(*[f.name for f in LINE_SCHEMA.fields]).write.mode("overwrite").parquet(
        f"{root}/lines/batch={batch_id}")
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{root}/lines")
    keys = (spark.read.parquet(touched_path)
            .unionByName(current.join(affected, "order_id", "left_semi").select("store_id", "order_date"))
            .distinct())
    orders_on_keys = current.join(keys, ["store_id", "order_date"], "left_semi")
    fresh = daily_revenue_of(orders_on_keys, lines, stores)
    old = read_latest(spark, f"{root}/daily")
    table = fresh if old is None else old.join(keys, ["store_id", "order_date"], "left_anti").unionByName(fresh)
    write_next(table, f"{root}/daily")
    return read_latest(spark, f"{root}/daily")
