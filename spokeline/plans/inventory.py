"""Stock analyses: stock value, stock-outs of selling products, dead stock, cover and turnover.

Sales per (store, product) are aggregated from lines of current orders
before they meet the stock table, so the join input is one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.measures import ratio
from spokeline.plans.common import CURRENT_ORDERS_SQL, orders_now
from spokeline.sources.tables import RetailTables, open_tables

RECENT_DAYS = 90


def stock_value_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and category: stocked products, units on hand and their catalog value."""
    t = open_tables(spark, folder)
    products = t.table("products").select("product_id", "category_id", "list_price")
    categories = t.table("categories").select("category_id", "category_name")
    stores = t.table("stores").select("store_id")
    return (t.stocks.join(products, "product_id").join(categories, "category_id", "left")
            .join(stores, "store_id", "left_semi")
            .groupBy("store_id", "category_name")
            .agg(F.count_if(F.col("quantity") > 0).alias("products"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(F.col("quantity") * F.col("list_price")).cast("decimal(38,2)").alias("stock_value")))


STOCK_VALUE_BY_STORE_SQL = """
SELECT s.store_id, c.category_name, count(*) FILTER (WHERE s.quantity > 0) AS products,
       CAST(sum(s.quantity) AS BIGINT) AS units, CAST(sum(s.quantity * p.list_price) AS DECIMAL(38,2)) AS stock_value
FROM stocks s JOIN products p USING (product_id) LEFT JOIN categories c ON c.category_id = p.category_id
WHERE s.store_id IN (SELECT store_id FROM stores)
GROUP BY 1, 2
"""


def recent_units(t: RetailTables, days: int = RECENT_DAYS) -> DataFrame:
    """Units per (store_id, product_id) over lines of current orders in the last ``days`` days.

    The window ends at E, the latest order date over current orders (a scalar
    subquery), and covers E - (days - 1) .. E.
    """
    orders = orders_now(t, "store_id", "order_date")
    end = orders.select(F.max("order_date")).scalar()
    recent = orders.where(F.col("order_date") >= F.date_sub(end, days - 1)).where(F.col("order_date") <= end)
    return (t.order_items.select("order_id", "product_id", "quantity").join(recent, "order_id")
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("recent_units")))


RECENT_UNITS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
e AS (SELECT max(order_date) AS e FROM cur),
recent AS (
  SELECT o.store_id, i.product_id, sum(i.quantity) AS recent_units
  FROM order_items i JOIN cur o USING (order_id), e
  WHERE o.order_date BETWEEN e.e - INTERVAL 89 DAY AND e.e
  GROUP BY 1, 2)
"""


def stock_outs_of_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Products that sold at a store in its last 90 days of orders but have no stock there."""
    t = open_tables(spark, folder)
    stock = t.stocks.select("store_id", "product_id", "quantity", F.lit(True).alias("stock_row"))
    return (recent_units(t).where(F.col("recent_units") > 0)
            .join(stock, ["store_id", "product_id"], "left")
            .where(F.col("quantity").isNull() | (F.col("quantity") == 0))
            .select("store_id", "product_id", F.col("recent_units").cast("bigint"),
                    F.coalesce("quantity", F.lit(0)).cast("int").alias("on_hand"),
                    F.coalesce("stock_row", F.lit(False)).alias("stock_row")))


STOCK_OUTS_OF_SELLERS_SQL = RECENT_UNITS_SQL + """
SELECT r.store_id, r.product_id, CAST(r.recent_units AS BIGINT) AS recent_units,
       CAST(coalesce(s.quantity, 0) AS INTEGER) AS on_hand, s.store_id IS NOT NULL AS stock_row
FROM recent r LEFT JOIN stocks s ON s.store_id = r.store_id AND s.product_id = r.product_id
WHERE r.recent_units > 0 AND coalesce(s.quantity, 0) = 0
"""


def dead_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock on hand at a store for products that store has never sold, with its catalog value."""
    t = open_tables(spark, folder)
    sold = (t.order_items.select("order_id", "product_id")
            .join(orders_now(t, "store_id"), "order_id")
            .select("store_id", "product_id").distinct())
    prices = t.table("products").select("product_id", "list_price")
    return (t.stocks.where(F.col("quantity") > 0)
            .join(sold, ["store_id", "product_id"], "left_anti")
            .join(prices, "product_id", "left")
            .select("store_id", "product_id", "quantity", "list_price",
                    (F.col("quantity") * F.col("list_price")).cast("decimal(21,2)").alias("held_value")))


DEAD_STOCK_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
sold AS (SELECT DISTINCT o.store_id, i.product_id FROM order_items i JOIN cur o USING (order_id))
SELECT s.store_id, s.product_id, s.quantity, p.list_price,
       CAST(s.quantity * p.list_price AS DECIMAL(21,2)) AS held_value
FROM stocks s LEFT JOIN products p USING (product_id)
WHERE s.quantity > 0
  AND NOT EXISTS (SELECT 1 FROM sold x WHERE x.store_id = s.store_id AND x.product_id = s.product_id)
"""


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of sales the stock on hand covers, at the mean daily rate of the last 90 days."""
    t = open_tables(spark, folder)
    rate = F.col("recent_units") / F.lit(float(RECENT_DAYS))
    return (t.stocks.join(recent_units(t), ["store_id", "product_id"], "left")
            .select("store_id", "product_id", F.col("quantity").alias("on_hand"),
                    F.coalesce("recent_units", F.lit(0)).cast("bigint").alias("recent_units"))
            .withColumn("daily_rate", rate)
            .withColumn("cover_days", F.when(F.col("daily_rate") > 0, F.col("on_hand") / F.col("daily_rate"))))


STOCK_COVER_DAYS_SQL = RECENT_UNITS_SQL + """
SELECT s.store_id, s.product_id, s.quantity AS on_hand, CAST(coalesce(r.recent_units, 0) AS BIGINT) AS recent_units,
       coalesce(r.recent_units, 0) / 90.0 AS daily_rate,
       CASE WHEN coalesce(r.recent_units, 0) > 0 THEN s.quantity / (r.recent_units / 90.0) END AS cover_days
FROM stocks s LEFT JOIN recent r ON r.store_id = s.store_id AND r.product_id = s.product_id
"""


def brand_stock_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: units sold in the last calendar year of orders against units now on hand."""
    t = open_tables(spark, folder)
    orders = orders_now(t, "order_date")
    last_year = orders.select(F.max(F.year("order_date"))).scalar()
    products = t.table("products").select("product_id", "brand_id")
    brands = t.table("brands").select("brand_id")
    sold = (t.order_items.select("order_id", "product_id", "quantity")
            .join(orders.where(F.year("order_date") == last_year).select("order_id"), "order_id")
            .join(products, "product_id").join(brands, "brand_id", "left_semi")
            .groupBy("brand_id").agg(F.sum("quantity").alias("units_sold")))
    held = (t.stocks.join(products, "product_id").join(brands, "brand_id", "left_semi")
            .groupBy("brand_id").agg(F.sum("quantity").alias("on_hand")))
    names = t.table("brands").select("brand_id", "brand_name")
    return (sold.join(held, "brand_id", "full").join(names, "brand_id", "left")
            .select("brand_id", "brand_name",
                    F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.coalesce("on_hand", F.lit(0)).cast("bigint").alias("on_hand"))
            .withColumn("turnover", ratio("units_sold", "on_hand")))


BRAND_STOCK_TURNOVER_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
y AS (SELECT max(year(order_date)) AS y FROM cur),
sold AS (
  SELECT p.brand_id, sum(i.quantity) AS units_sold
  FROM order_items i JOIN cur o USING (order_id) JOIN products p ON p.product_id = i.product_id
  JOIN brands b ON b.brand_id = p.brand_id, y
  WHERE year(o.order_date) = y.y GROUP BY 1),
held AS (
  SELECT p.brand_id, sum(s.quantity) AS on_hand
  FROM stocks s JOIN products p USING (product_id) JOIN brands b ON b.brand_id = p.brand_id GROUP BY 1)
SELECT coalesce(sold.brand_id, held.brand_id) AS brand_id, b.brand_name,
       CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold, CAST(coalesce(on_hand, 0) AS BIGINT) AS on_hand,
       CAST(coalesce(units_sold, 0) AS DOUBLE) / NULLIF(coalesce(on_hand, 0), 0) AS turnover
FROM sold FULL JOIN held USING (brand_id) LEFT JOIN brands b ON b.brand_id = coalesce(sold.brand_id, held.brand_id)
"""
