"""Structured Streaming jobs over extract files as they land in a folder.

Every job reads its landing folder as a file stream with a fixed schema,
records progress in a checkpoint under its state folder and runs with an
``availableNow`` trigger: it processes what has landed, in micro-batches,
and stops; the next run resumes from the checkpoint.  Sinks are written per
micro-batch into a folder named after the batch id (overwrite), or merged by
key, so a batch replayed after a crash replaces its own output and nothing
is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spokeline.functions.measures import SUM_TYPE, line_revenue
from spokeline.operators.current import ORDER_COLUMNS, latest_versions
from spokeline.operators.partitions import spread
from spokeline.plans.audits import LINE_COLUMNS, line_reason
from spokeline.schema import SCHEMAS
from spokeline.sources.snapshots import exists, read_latest, write_next

ORDER_SCHEMA = SCHEMAS["store_orders"]
LINE_SCHEMA = SCHEMAS["order_items"]
REJECTED_SCHEMA = StructType([*LINE_SCHEMA.fields, StructField("reason", StringType())])
ALERT_SCHEMA = ("order_id {0}, store_id {1}, order_date date, required_date date, shipped_date date, days_late int, "
                "alert_time timestamp_ntz").format(*(ORDER_SCHEMA[c].dataType.simpleString() for c in ("order_id", "store_id")))
HOURLY_SCHEMA = (f"store_id {ORDER_SCHEMA['store_id'].dataType.simpleString()}, window_start timestamp, "
                 f"order_id {ORDER_SCHEMA['order_id'].dataType.simpleString()}, versions bigint, completed bigint")


def landing_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files landing in ``folder`` as a stream of ``table`` rows."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything that has landed through ``handler`` and stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler writing each micro-batch to ``folder/batch=<id>``; a replay overwrites it."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def stored_batches(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All rows that micro-batches stored in ``folder``.

    With a declared schema, a batch that was stopped before it wrote any file
    reads as empty; so does a folder that no batch has written to yet.
    """
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")


# ---------------------------------------------------------------- current orders

def stream_orders_current(spark: SparkSession, landing: str, state_dir: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """Keep the current-orders table up to date from order versions landing as files.

    Each micro-batch stores the newest version it holds of each order under
    its batch id, so it writes no more than it read and a replay replaces its
    own output.  After the stream has caught up, the stored versions are
    reduced once to the newest per order and written as the next snapshot.
    """
    root = state_dir.rstrip("/")
    versions, table = f"{root}/order_versions", f"{root}/current_orders"

    def keep_newest(batch: DataFrame, batch_id: int) -> None:
        (latest_versions(spread(batch, "order_id"), "order_id", "updated_at", ORDER_COLUMNS)
         .write.mode("overwrite").parquet(f"{versions}/batch={batch_id}"))

    run_available(landing_stream(spark, landing, "store_orders", files_per_batch),
                  f"{root}/_checkpoints/orders", keep_newest)
    stored = stored_batches(spark, versions, ORDER_SCHEMA)
    write_next(latest_versions(spread(stored, "order_id"), "order_id", "updated_at", ORDER_COLUMNS), table)
    return read_latest(spark, table, ORDER_SCHEMA)


# ---------------------------------------------------------------- hourly activity

def stream_hourly_store_activity(spark: SparkSession, landing: str, state_dir: str,
                                 files_per_batch: int | None = 1) -> DataFrame:
    """Per store and export hour: versions, distinct orders and completed versions.

    Each micro-batch stores its counts per (store, hour, order); the result
    sums versions and completions and counts distinct orders over all stored
    batches.  No watermark drops anything: a row counts in its own hour
    however late it lands.
    """
    root = state_dir.rstrip("/")
    partials = f"{root}/hourly_partials"

    def count(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("store_id", F.window("updated_at", "1 hour").start.alias("window_start"), "order_id")
         .agg(F.count(F.lit(1)).alias("versions"), F.count_if(F.col("order_status") == 4).alias("completed"))
         .write.mode("overwrite").parquet(f"{partials}/batch={batch_id}"))

    run_available(landing_stream(spark, landing, "store_orders", files_per_batch),
                  f"{root}/_checkpoints/hourly", count)
    parts = stored_batches(spark, partials, HOURLY_SCHEMA)
    return (parts.groupBy("store_id", F.col("window_start").cast("timestamp_ntz").alias("window_start"))
            .agg(F.sum("versions").cast("bigint").alias("versions"),
                 F.count_distinct("order_id").alias("distinct_orders"),
                 F.sum("completed").cast("bigint").alias("completed")))


# ---------------------------------------------------------------- late shipment alerts

def stream_late_shipment_alerts(spark: SparkSession, landing: str, state_dir: str,
                                files_per_batch: int | None = 1) -> DataFrame:
    """Alert once per order when a version shows it shipped after its required date.

    Each micro-batch stores the earliest late version it holds of each order
    under its batch id.  After the stream has caught up, the alert table is
    written with one row per order: the earliest late version ever seen.
    """
    root = state_dir.rstrip("/")
    log, table = f"{root}/late_versions", f"{root}/alerts"

    def keep_late(batch: DataFrame, batch_id: int) -> None:
        late = (batch.where(F.col("shipped_date") > F.col("required_date"))
                .withColumn("days_late", F.datediff("shipped_date", "required_date"))
                .withColumn("alert_time", F.col("updated_at").cast("timestamp_ntz")))
        earliest_alerts(late).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    run_available(landing_stream(spark, landing, "store_orders", files_per_batch),
                  f"{root}/_checkpoints/alerts", keep_late)
    write_next(earliest_alerts(stored_batches(spark, log, ALERT_SCHEMA)), table)
    return read_latest(spark, table, ALERT_SCHEMA)


def earliest_alerts(late: DataFrame) -> DataFrame:
    """One row per order of ``late``: its version with the earliest alert time."""
    shown = F.struct("store_id", "order_date", "required_date", "shipped_date", "days_late")
    return (late.groupBy("order_id").agg(F.min_by(shown, "alert_time").alias("v"), F.min("alert_time").alias("alert_time"))
            .select("order_id", "v.*", "alert_time"))


# ---------------------------------------------------------------- lines against orders

def _ingest_orders_and_lines(spark: SparkSession, orders_landing: str, lines_landing: str, root: str,
                             files_per_batch: int | None) -> tuple[DataFrame, DataFrame]:
    """Stream order versions into the current-orders table and lines into a line history."""
    current = stream_orders_current(spark, orders_landing, root, files_per_batch)
    run_available(landing_stream(spark, lines_landing, "order_items", files_per_batch),
                  f"{root}/_checkpoints/lines", batch_writer(f"{root}/lines"))
    lines = stored_batches(spark, f"{root}/lines", LINE_SCHEMA).select(*LINE_COLUMNS)
    return current, lines


def stream_daily_product_units(spark: SparkSession, orders_landing: str, lines_landing: str, state_dir: str,
                               files_per_batch: int | None = 1) -> DataFrame:
    """Lines and units per product and order day, over lines whose order is current.

    A line whose order lands later counts once the order is there; a line
    whose order never lands is left out; an order that moves to another day
    moves its lines with it.
    """
    current, lines = _ingest_orders_and_lines(spark, orders_landing, lines_landing, state_dir.rstrip("/"),
                                              files_per_batch)
    return (spread(lines.select("order_id", "product_id", "quantity"), "order_id")
            .join(current.select("order_id", "order_date"), "order_id")
            .groupBy("product_id", "order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units")))


def stream_customer_spend(spark: SparkSession, orders_landing: str, lines_landing: str, state_dir: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """Running net spend and order count per customer of current orders with lines.

    Totals are rebuilt from the current orders and the line history after
    the streams have caught up, and written as the next snapshot of the
    per-customer table; an order that changed customer counts only for the
    customer of its latest version.
    """
    root = state_dir.rstrip("/")
    current, lines = _ingest_orders_and_lines(spark, orders_landing, lines_landing, root, files_per_batch)
    per_order = (spread(lines, "order_id").groupBy("order_id").agg(F.sum(line_revenue()).alias("spend"))
                 .join(current.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id"),
                       "order_id"))
    totals = per_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                                  F.sum("spend").cast(SUM_TYPE).alias("spend"))
    write_next(totals, f"{root}/customer_spend")
    return read_latest(spark, f"{root}/customer_spend")


# ---------------------------------------------------------------- line quarantine

def stream_order_lines_quarantine(spark: SparkSession, lines_landing: str, products: DataFrame, state_dir: str,
                                  files_per_batch: int | None = 1) -> DataFrame:
    """Validate lines as they land: clean lines to one table, bad lines with a reason to another.

    The product catalog is a static table joined to each micro-batch.
    """
    root = state_dir.rstrip("/")
    catalog = products.select("product_id", F.lit(True).alias("product_known")).distinct()

    def route(batch: DataFrame, batch_id: int) -> None:
        labelled = (batch.join(catalog, "product_id", "left")
                    .select(*LINE_COLUMNS, line_reason(None, F.col("product_known").isNotNull(), None)
                            .alias("reason")))
        labelled.write.mode("overwrite").parquet(f"{root}/_labelled/batch={batch_id}")
        stored = spark.read.parquet(f"{root}/_labelled/batch={batch_id}")
        stored.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{root}/clean/batch={batch_id}")
        stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id}")

    run_available(landing_stream(spark, lines_landing, "order_items", files_per_batch),
                  f"{root}/_checkpoints/quarantine", route)
    clean = stored_batches(spark, f"{root}/clean", LINE_SCHEMA)
    bad = stored_batches(spark, f"{root}/quarantine", REJECTED_SCHEMA)
    return clean.unionByName(bad, allowMissingColumns=True)

