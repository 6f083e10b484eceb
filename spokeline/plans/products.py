"""Brand, category and product analyses over all order lines.

Joins of lines with the catalog carry no hints: Spark broadcasts the catalog
when its size allows, and the lines then stay where they are.  Grouping by
brand or category starts with partial sums in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.measures import (SUM_TYPE, cents, line_discount, line_gross, line_revenue,
                                          money_ratio_cents, ratio)
from spokeline.plans.common import REVENUE_SQL, cents_sql
from spokeline.sources.tables import RetailTables, open_tables


def _lines_with_brand(t: RetailTables) -> DataFrame:
    products = t.table("products").select("product_id", "brand_id")
    brands = t.table("brands").select("brand_id", "brand_name")
    return t.order_items.join(products, "product_id").join(brands, "brand_id")


def _lines_with_category(t: RetailTables) -> DataFrame:
    products = t.table("products").select("product_id", "category_id")
    categories = t.table("categories").select("category_id", "category_name")
    return t.order_items.join(products, "product_id").join(categories, "category_id")


def brand_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per brand name as stored (names differing in case stay apart)."""
    t = open_tables(spark, folder)
    return (_lines_with_brand(t).groupBy("brand_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sales"))
            .orderBy(F.desc_nulls_last("total_quantity_sales"), "brand_name"))


BRAND_UNITS_SQL = """
SELECT b.brand_name, CAST(sum(i.quantity) AS BIGINT) AS total_quantity_sales
FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN brands b ON b.brand_id = p.brand_id
GROUP BY b.brand_name
"""


def brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per brand name, on each line's own price, rounded to cents."""
    t = open_tables(spark, folder)
    return (_lines_with_brand(t).groupBy("brand_name")
            .agg(F.sum(line_revenue()).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "brand_name")
            .select("brand_name", cents("revenue").alias("total_revenue")))


BRAND_REVENUE_SQL = f"""
SELECT b.brand_name, CAST(round(sum({REVENUE_SQL}), 2) AS DECIMAL(38,2)) AS total_revenue
FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN brands b ON b.brand_id = p.brand_id
GROUP BY b.brand_name
"""


def brand_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and money given away as discount, per brand name."""
    t = open_tables(spark, folder)
    return (_lines_with_brand(t).groupBy("brand_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sales"),
                 cents(F.sum(line_discount())).alias("total_discount"))
            .orderBy(F.desc_nulls_last("total_discount"), "brand_name"))


BRAND_DISCOUNTS_SQL = """
SELECT b.brand_name, CAST(sum(i.quantity) AS BIGINT) AS total_quantity_sales,
       CAST(round(sum(i.quantity * i.list_price * i.discount), 2) AS DECIMAL(38,2)) AS total_discount
FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN brands b ON b.brand_id = p.brand_id
GROUP BY b.brand_name
"""


def category_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: line count and smallest, largest and mean discount amount per line.

    The mean is taken exactly and rounded once; rows are ordered by it, descending.
    """
    t = open_tables(spark, folder)
    amount = line_discount()
    return (_lines_with_category(t).groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("total_sales"),
                 cents(F.min(amount)).alias("min_discount"),
                 cents(F.max(amount)).alias("max_discount"),
                 money_ratio_cents(F.sum(amount), F.count(amount)).alias("average_discount"))
            .orderBy(F.desc_nulls_last("average_discount"), "category_name"))


CATEGORY_DISCOUNTS_SQL = f"""
SELECT c.category_name, count(*) AS total_sales,
       CAST(round(min(i.quantity * i.list_price * i.discount), 2) AS DECIMAL(38,2)) AS min_discount,
       CAST(round(max(i.quantity * i.list_price * i.discount), 2) AS DECIMAL(38,2)) AS max_discount,
       {cents_sql("sum(i.quantity * i.list_price * i.discount)", "count(i.quantity * i.list_price * i.discount)")}
         AS average_discount
FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_name
"""


def product_revenue_per_unit(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Net revenue per unit sold, per product id, shown by product name.

    NULL when the product's units add up to 0.  ``n`` keeps the n highest
    (ties by product_id); by default every sold product is listed.
    """
    t = open_tables(spark, folder)
    products = t.table("products").select("product_id", "product_name")
    per = (t.order_items.groupBy("product_id")
           .agg(F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
           .join(products, "product_id")
           .withColumn("revenue_per_unit", money_ratio_cents("revenue", "units"))
           .orderBy(F.desc_nulls_last("revenue_per_unit"), "product_id"))
    if n is not None:
        per = per.limit(n)
    return per.select("product_name", "revenue_per_unit")


PRODUCT_REVENUE_PER_UNIT_SQL = f"""
WITH per AS (
  SELECT i.product_id, sum({REVENUE_SQL}) AS revenue, sum(i.quantity) AS units
  FROM order_items i JOIN products p USING (product_id) GROUP BY i.product_id)
SELECT p.product_name, {cents_sql("per.revenue", "per.units")} AS revenue_per_unit
FROM per JOIN products p USING (product_id)
"""


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products on no order line at all, with their catalog price, by name.

    The line table is reduced to its distinct product ids (partial aggregation
    before the shuffle) before the anti join, so a hot product is one row.
    """
    t = open_tables(spark, folder)
    sold = t.order_items.select("product_id").distinct()
    return (t.products.join(sold, "product_id", "left_anti")
            .select("product_id", "product_name", "list_price")
            .orderBy("product_name", "product_id"))


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, list_price FROM products
WHERE product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
"""


def brand_category_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and net revenue by brand and category, with brand, category and grand subtotals."""
    t = open_tables(spark, folder)
    products = t.table("products").select("product_id", "brand_id", "category_id")
    lines = (t.order_items.select("product_id", line_revenue().alias("revenue"))
             .join(products, "product_id")
             .join(t.table("brands").select("brand_id", "brand_name"), "brand_id")
             .join(t.table("categories").select("category_id", "category_name"), "category_id"))
    gid = F.col("gid")
    level = (F.when(gid == 0, "brand_category").when(gid == 1, "brand")
             .when(gid == 2, "category").otherwise("total"))
    return (lines.cube("brand_name", "category_name")
            .agg(F.grouping_id("brand_name", "category_name").alias("gid"), F.count(F.lit(1)).alias("lines"),
                 F.sum("revenue").cast(SUM_TYPE).alias("revenue"))
            .select(level.alias("level"), "brand_name", "category_name", "lines", "revenue"))


BRAND_CATEGORY_REVENUE_CUBE_SQL = f"""
SELECT CASE grouping(b.brand_name, c.category_name) WHEN 0 THEN 'brand_category' WHEN 1 THEN 'brand'
            WHEN 2 THEN 'category' ELSE 'total' END AS level,
       b.brand_name, c.category_name, count(*) AS lines, CAST(sum({REVENUE_SQL}) AS DECIMAL(38,4)) AS revenue
FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN brands b ON b.brand_id = p.brand_id
JOIN categories c ON c.category_id = p.category_id
GROUP BY CUBE (b.brand_name, c.category_name)
"""


def product_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked within their category by units sold (dense ranks), with unit shares."""
    t = open_tables(spark, folder)
    products = t.table("products").select("product_id", "category_id").where(F.col("category_id").isNotNull())
    per = (t.order_items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
           .join(products, "product_id"))
    by_cat = Window.partitionBy("category_id")
    return per.select(
        "product_id", "category_id", F.col("units").cast("bigint"),
        F.dense_rank().over(by_cat.orderBy(F.desc_nulls_last("units"))).cast("int").alias("unit_rank"),
        ratio(F.col("units"), F.sum("units").over(by_cat)).alias("unit_share"))


PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH per AS (
  SELECT i.product_id, p.category_id, sum(i.quantity) AS units
  FROM order_items i JOIN products p USING (product_id) WHERE p.category_id IS NOT NULL
  GROUP BY i.product_id, p.category_id)
SELECT product_id, category_id, CAST(units AS BIGINT) AS units,
       CAST(dense_rank() OVER (PARTITION BY category_id ORDER BY units DESC NULLS LAST) AS INTEGER) AS unit_rank,
       CAST(units AS DOUBLE) / NULLIF(sum(units) OVER (PARTITION BY category_id), 0) AS unit_share
FROM per
"""


def line_price_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how the prices charged on lines stray from the catalog price."""
    t = open_tables(spark, folder)
    catalog = t.table("products").select("product_id", F.col("list_price").alias("catalog_price"))
    lines = t.order_items.where(F.col("list_price").isNotNull()).select("product_id", "list_price")
    dev = F.abs(F.col("list_price") - F.col("catalog_price"))
    return (lines.join(catalog, "product_id")
            .groupBy("product_id", "catalog_price")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("list_price") != F.col("catalog_price")).alias("off_catalog_lines"),
                 F.min("list_price").alias("min_line_price"),
                 F.max("list_price").alias("max_line_price"),
                 F.try_divide(F.sum("list_price").cast("decimal(28,2)"),
                              F.count(F.lit(1)).cast("decimal(19,0)")).cast("double").alias("mean_line_price"),
                 F.max(dev).cast("decimal(11,2)").alias("max_abs_deviation"))
            .select("product_id", "catalog_price", "lines", "off_catalog_lines", "min_line_price",
                    "max_line_price", "mean_line_price", "max_abs_deviation"))


LINE_PRICE_DEVIATION_SQL = """
SELECT i.product_id, p.list_price AS catalog_price, count(*) AS lines,
       count(*) FILTER (WHERE i.list_price <> p.list_price) AS off_catalog_lines,
       min(i.list_price) AS min_line_price, max(i.list_price) AS max_line_price,
       CAST(sum(i.list_price) AS DOUBLE) / count(*) AS mean_line_price,
       CAST(max(abs(i.list_price - p.list_price)) AS DECIMAL(11,2)) AS max_abs_deviation
FROM order_items i JOIN products p USING (product_id)
WHERE i.list_price IS NOT NULL
GROUP BY i.product_id, p.list_price
"""


def discount_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per discount rate (NULL its own row): lines, units, gross amount and net revenue."""
    t = open_tables(spark, folder)
    return (t.order_items.groupBy("discount")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(line_gross()).cast("decimal(38,2)").alias("gross"),
                 F.sum(line_revenue()).cast(SUM_TYPE).alias("net")))


DISCOUNT_BAND_SUMMARY_SQL = f"""
SELECT discount, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * list_price) AS DECIMAL(38,2)) AS gross,
       CAST(sum({REVENUE_SQL}) AS DECIMAL(38,4)) AS net
FROM order_items i GROUP BY discount
"""
