"""Store analyses: yearly revenue per store, top categories, order dates and delivery.

Lines are first reduced per order (one shuffle by order_id shared with the
orders side), then per store.  The flagship store's share of orders only ever
reaches Spark as map-side partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.measures import cents, line_revenue, percent_cents
from spokeline.plans.common import CURRENT_ORDERS_SQL, REVENUE_SQL, cents_sql, order_line_totals, orders_now
from spokeline.sources.tables import RetailTables, open_tables


def _revenue_by_store_year(t: RetailTables) -> DataFrame:
    orders = orders_now(t, "store_id", "order_date")
    stores = t.table("stores").select("store_id")
    return (order_line_totals(t).join(orders, "order_id").join(stores, "store_id", "left_semi")
            .groupBy(F.year("order_date").alias("year"), "store_id")
            .agg(F.sum("revenue").alias("revenue")))


def annual_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per calendar year and store, in long form.

    One row for every year with at least one line and every store in the
    stores table; 0.00 where a store earned nothing that year.  The year list
    is a scalar subquery over the aggregate, so no cross join is planned.
    """
    t = open_tables(spark, folder)
    per = _revenue_by_store_year(t)
    years = per.select(F.sort_array(F.collect_set("year"))).scalar()
    grid = t.table("stores").select("store_id", "store_name", F.explode(years).alias("year"))
    return (grid.join(per, ["year", "store_id"], "left")
            .select(F.col("year").cast("int"), "store_id", "store_name",
                    F.coalesce(cents("revenue"), F.lit(0).cast("decimal(38,2)")).alias("revenue")))


ANNUAL_STORE_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
per AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, o.store_id, sum({REVENUE_SQL}) AS revenue
  FROM order_items i JOIN cur o USING (order_id) JOIN stores s ON s.store_id = o.store_id
  GROUP BY 1, 2),
years AS (SELECT DISTINCT year FROM per)
SELECT y.year, s.store_id, s.store_name,
       CAST(coalesce(round(p.revenue, 2), 0) AS DECIMAL(38,2)) AS revenue
FROM years y JOIN stores s ON true LEFT JOIN per p ON p.year = y.year AND p.store_id = s.store_id
"""


def annual_store_revenue_wide(spark: SparkSession, folder: str,
                              aliases: dict[int, str] | None = None) -> DataFrame:
    """The same numbers as ``annual_store_revenue``, one revenue column per store.

    ``aliases`` maps store_id to a column name; by default every store gets
    ``store_<id>_revenue``.  The pivot values are passed explicitly so Spark
    does not run a discovery job over the data.
    """
    t = open_tables(spark, folder)
    long = annual_store_revenue(spark, folder)
    if aliases is None:
        ids = [r.store_id for r in t.table("stores").select("store_id").orderBy("store_id").collect()]
        aliases = {i: f"store_{i}_revenue" for i in ids}
    wide = long.groupBy("year").pivot("store_id", list(aliases)).agg(F.first("revenue"))
    return wide.select("year", *[F.coalesce(F.col(str(k)), F.lit(0).cast("decimal(38,2)")).alias(v)
                                 for k, v in aliases.items()]).orderBy("year")


# For stores 1 to 12.
ANNUAL_STORE_REVENUE_WIDE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT year(o.order_date) AS year, {", ".join(
    f"CAST(round(coalesce(sum({REVENUE_SQL}) FILTER (WHERE o.store_id = {n}), 0), 2) AS DECIMAL(38,2)) AS store_{n}_revenue"
    for n in range(1, 13))}
FROM order_items i JOIN cur o USING (order_id) WHERE o.store_id IN (SELECT store_id FROM stores) GROUP BY 1
"""


def top_categories_per_store(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per store, the ``n`` categories with the highest net revenue, ranked 1..n.

    Ties go to the smaller category name; categories whose revenue is NULL rank last.
    """
    t = open_tables(spark, folder)
    products = t.table("products").select("product_id", "category_id")
    lines = t.order_items.select("order_id", "product_id", line_revenue().alias("revenue"))
    per_id = (lines.join(products, "product_id")
              .join(orders_now(t, "store_id"), "order_id")
              .groupBy("store_id", "category_id").agg(F.sum("revenue").alias("revenue")))
    per_name = (per_id.join(t.table("stores").select("store_id", "store_name"), "store_id")
                .join(t.table("categories").select("category_id", "category_name"), "category_id")
                .groupBy("store_name", "category_name").agg(F.sum("revenue").alias("revenue")))
    w = Window.partitionBy("store_name").orderBy(F.desc_nulls_last("revenue"), "category_name")
    return (per_name.withColumn("category_rank", F.row_number().over(w))
            .where(F.col("category_rank") <= n)
            .select("store_name", F.col("category_rank").cast("int"), "category_name",
                    cents("revenue").alias("total_revenue"))
            .orderBy("store_name", "category_rank"))


TOP_CATEGORIES_PER_STORE_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
per AS (
  SELECT s.store_name, c.category_name, sum({REVENUE_SQL}) AS revenue
  FROM order_items i JOIN cur o USING (order_id) JOIN products p ON p.product_id = i.product_id
  JOIN categories c ON c.category_id = p.category_id JOIN stores s ON s.store_id = o.store_id
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_name ORDER BY revenue DESC NULLS LAST, category_name) AS rk
  FROM per)
SELECT store_name, CAST(rk AS INTEGER) AS category_rank, category_name,
       CAST(round(revenue, 2) AS DECIMAL(38,2)) AS total_revenue
FROM ranked WHERE rk <= 5
"""


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date over all order versions."""
    t = open_tables(spark, folder)
    return t.store_orders.agg(F.min("order_date").alias("min_order_date"),
                              F.max("order_date").alias("max_order_date"))


ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date FROM store_orders
"""


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per store name: orders shipped on time, late and without dates, and the late share.

    'Late' means shipped after the required date, 'On Time' on or before it;
    an order with either date missing is an 'In-store Purchase'.
    late_percent = 100 x late / on_time, NULL when nothing was on time.
    """
    t = open_tables(spark, folder)
    o = orders_now(t, "store_id", "shipped_date", "required_date")
    late = F.col("shipped_date") > F.col("required_date")
    on_time = F.col("shipped_date") <= F.col("required_date")
    per_store = o.groupBy("store_id").agg(
        F.count_if(on_time).alias("on_time"), F.count_if(late).alias("late"),
        F.count_if(late.isNull()).alias("in_store_purchase"))
    per_name = (per_store.join(t.table("stores").select("store_id", "store_name"), "store_id")
                .groupBy("store_name").agg(*[F.sum(c).cast("bigint").alias(c)
                                             for c in ("on_time", "late", "in_store_purchase")]))
    return per_name.withColumn("late_percent", percent_cents("late", "on_time"))


DELIVERY_PERFORMANCE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT s.store_name,
       count(*) FILTER (WHERE o.shipped_date <= o.required_date) AS on_time,
       count(*) FILTER (WHERE o.shipped_date > o.required_date) AS late,
       count(*) FILTER (WHERE o.shipped_date IS NULL OR o.required_date IS NULL) AS in_store_purchase,
       {cents_sql("100 * count(*) FILTER (WHERE o.shipped_date > o.required_date)",
                  "count(*) FILTER (WHERE o.shipped_date <= o.required_date)")} AS late_percent
FROM cur o JOIN stores s ON s.store_id = o.store_id
GROUP BY s.store_name
"""
