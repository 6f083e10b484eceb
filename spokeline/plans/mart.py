"""A star schema of sales: one fact table of clean order lines and its dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.measures import CENTS_TYPE, SUM_TYPE, line_discount, line_gross, line_revenue
from spokeline.plans.audits import label_lines
from spokeline.plans.common import CURRENT_ORDERS_SQL, orders_now
from spokeline.plans.people import customer_entity_resolution
from spokeline.sources.outputs import run_folder
from spokeline.sources.releases import publish
from spokeline.sources.tables import RetailTables, open_tables

# Key of the fact table, and the dimension with its rows.
KEYS = {"person_id": "persons", "product_id": "products", "store_id": "stores", "staff_id": "staff", "order_date": "dates"}


def product_dimension(t: RetailTables) -> DataFrame:
    """Products with their brand and category; an id that names no brand or category is NULL."""
    brands = t.table("brands").select(F.col("brand_id").alias("known_brand"), "brand_name")
    categories = t.table("categories").select(F.col("category_id").alias("known_category"), "category_name")
    return (t.table("products").join(brands, F.col("brand_id") == F.col("known_brand"), "left")
            .join(categories, F.col("category_id") == F.col("known_category"), "left")
            .select("product_id", "product_name", "model_year", "list_price", F.col("known_brand").alias("brand_id"),
                    "brand_name", F.col("known_category").alias("category_id"), "category_name"))


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order."""
    days = orders.select(F.explode(F.sequence(F.min("order_date"), F.max("order_date"))).alias("order_date"))
    return days.select("order_date", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
                       F.month("order_date").alias("month"), (F.weekday("order_date") + 1).alias("iso_weekday"))


def fact_table(lines: DataFrame, orders: DataFrame, products: DataFrame, people: DataFrame) -> DataFrame:
    """Accepted order lines with the keys of their order and product and their exact amounts.

    The person joins the orders, not the lines, so a customer with many
    orders is handled once per order.
    """
    placed = orders.join(people, "customer_id", "left").drop("customer_id")
    return (lines.join(placed, "order_id").join(products.select("product_id", "brand_id", "category_id"), "product_id")
            .select("order_id", "item_id", "product_id", "quantity", "order_date", "order_status", "store_id", "staff_id",
                    "person_id", "brand_id", "category_id", line_gross().cast(CENTS_TYPE).alias("gross_amount"),
                    line_discount().cast(SUM_TYPE).alias("discount_amount"), line_revenue().cast(SUM_TYPE).alias("net_revenue")))


def missing_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``(dimension, missing_key, lines)``: keys on fact lines that their dimension lacks; NULL keys name nothing."""
    found = None
    for key, name in KEYS.items():
        lines = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
        lost = lines.join(dimensions[name].select(key), key, "left_anti").select(
            F.lit(name).alias("dimension"), F.col(key).cast("string").alias("missing_key"), "lines")
        found = lost if found is None else found.unionByName(lost)
    return found


def sales_mart_build(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Build and publish the sales mart; returns its fact table.

    Tables of the release: ``sales`` (one row per accepted line),
    ``persons``, ``products``, ``stores``, ``staff``, ``dates``,
    ``quarantine`` (rejected lines with their first reason) and
    ``missing_keys``.  They become visible together: a run that stops before
    the end leaves the release before it in place (see ``sources/releases``).
    By default releases go to a fresh run folder.
    """
    t = open_tables(spark, folder)

    def build(write: Callable[[str, DataFrame], DataFrame]) -> None:
        members = write("person_members", customer_entity_resolution(spark, t))
        # A person's id is the smallest of its customer ids.
        persons = members.where("customer_id = person_id").join(t.customers, "customer_id").select(
            "person_id", "records", "first_name", "last_name", "email", "phone", "street", "city", "state", "zip_code")
        orders = orders_now(t, "customer_id", "order_date", "order_status", "store_id", "staff_id")
        dimensions = {
            "persons": write("persons", persons), "products": write("products", product_dimension(t)),
            "stores": write("stores", t.table("stores")), "staff": write("staff", t.table("staffs")),
            "dates": write("dates", date_dimension(orders))}
        labelled = write("labelled_lines", label_lines(t))
        write("quarantine", labelled.where("reason IS NOT NULL"))
        fact = write("sales", fact_table(labelled.where("reason IS NULL"), orders, dimensions["products"],
                                         members.select("customer_id", "person_id")))
        write("missing_keys", missing_keys(fact, dimensions))

    return spark.read.parquet(f"{publish(spark, output_dir or run_folder(spark, 'sales_mart'), build)}/sales")


# All columns but person_id.
SALES_FACT_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
accepted AS (
  SELECT DISTINCT * FROM order_items
  WHERE quantity > 0 AND list_price IS NOT NULL AND discount BETWEEN 0 AND 1)
SELECT i.order_id, i.item_id, i.product_id, i.quantity, o.order_date, o.order_status, o.store_id, o.staff_id,
       b.brand_id, c.category_id, CAST(i.quantity * i.list_price AS DECIMAL(38,2)) AS gross_amount,
       CAST(i.quantity * i.list_price * i.discount AS DECIMAL(38,4)) AS discount_amount,
       CAST(i.quantity * i.list_price * (1 - i.discount) AS DECIMAL(38,4)) AS net_revenue
FROM accepted i JOIN cur o USING (order_id) JOIN products p ON p.product_id = i.product_id
LEFT JOIN brands b ON b.brand_id = p.brand_id LEFT JOIN categories c ON c.category_id = p.category_id
"""
