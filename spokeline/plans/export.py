"""Run the retail analyses on one snapshot and write each result as its own table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.plans import baskets, customers, inventory, products, quality, staff, stores, trends
from spokeline.operators.current import current_orders
from spokeline.plans.common import customer_totals, order_line_totals, product_pairs
from spokeline.sources.outputs import discard, run_folder, stored
from spokeline.sources.tables import DIMENSIONS, open_tables


def snapshot_analyses(as_of: dt.date) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The analyses written by an export, by output table name."""
    return {
        "customer_retention": customers.customer_retention,
        "store_retention": customers.store_retention,
        "most_frequent_customers": customers.most_frequent_customers,
        "top_spenders": customers.top_spenders,
        "customer_order_value": customers.customer_order_value,
        "customer_report": partial(customers.customer_report, as_of=as_of),
        "customer_segment_summary": partial(customers.customer_segment_summary, as_of=as_of),
        "annual_store_revenue": stores.annual_store_revenue,
        "top_categories_per_store": stores.top_categories_per_store,
        "order_date_range": stores.order_date_range,
        "delivery_performance": stores.delivery_performance,
        "brand_units": products.brand_units,
        "brand_revenue": products.brand_revenue,
        "brand_discounts": products.brand_discounts,
        "category_discounts": products.category_discounts,
        "product_revenue_per_unit": products.product_revenue_per_unit,
        "unsold_products": products.unsold_products,
        "repeat_order_categories": baskets.repeat_order_categories,
        "product_pairs_by_id": baskets.product_pairs_by_id,
        "product_pairs_by_name": baskets.product_pairs_by_name,
        "ids_with_many_names": quality.ids_with_many_names,
        "names_with_many_ids": quality.names_with_many_ids,
        "duplicate_name_id_lists": quality.duplicate_name_id_lists,
        "stock_value_by_store": inventory.stock_value_by_store,
        "staff_sales_performance": staff.staff_sales_performance,
        "monthly_store_revenue_growth": trends.monthly_store_revenue_growth,
    }


def analysis_results_export(spark: SparkSession, folder: str, output_dir: str | None = None,
                            as_of: dt.date | None = None, concurrent_jobs: int = 4) -> DataFrame:
    """Write every analysis of the snapshot in ``folder`` to ``output_dir/<analysis>`` as Parquet.

    The snapshot is opened once for all analyses, and its current orders
    (latest version per order_id) are collapsed once and written as the
    ``current_orders`` table, which every analysis then reads instead of
    shuffling all order versions again.  So are the totals per order and per
    customer and the counts of product pairs, which several analyses start
    from.  The analyses are independent Spark
    jobs; up to ``concurrent_jobs`` of them are submitted at once from driver
    threads so that small jobs share the executors instead of leaving them
    idle one after another.  Each write is retried by Spark on its own when an
    executor is lost.

    Returns one row per written table with its row count, read back from
    what was written.  ``as_of`` dates the customer report (default: today).
    """
    out = output_dir or run_folder(spark, "analysis_results_export")
    analyses = snapshot_analyses(as_of or dt.date.today())
    t = open_tables(spark, folder)
    current_orders(t.store_orders).write.mode("overwrite").parquet(f"{out}/current_orders")
    t.current = spark.read.parquet(f"{out}/current_orders")
    for name in DIMENSIONS:
        t.table(name)

    def write(name: str) -> str:
        analyses[name](spark, t).write.mode("overwrite").parquet(f"{out}/{name}")
        return name

    makers = {"order_line_totals": order_line_totals, "customer_totals": customer_totals, "product_pairs": product_pairs}
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        made = list(pool.map(lambda make: stored(make(t), "analysis_results_export"), makers.values()))
        t.shared = dict(zip(makers, made, strict=True))
        written = ["current_orders", *pool.map(write, analyses)]
    # The view of the customer report goes on reading the customer totals.
    discard(*[table for name, table in t.shared.items() if name != "customer_totals"])
    t.shared = {}
    parts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.lit(f"{out}/{name}").alias("path"), "row_count")
             for name in written]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
