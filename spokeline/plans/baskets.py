"""Basket analyses: categories of repeat orders and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.plans.common import CURRENT_ORDERS_SQL, orders_now, product_pairs
from spokeline.sources.tables import RetailTables, open_tables


def first_orders(orders: DataFrame, entity: str = "customer_id") -> DataFrame:
    """order_id of each entity's first order, by order_date then order_id.

    A grouped ``min`` of ``(order_date, order_id)`` with map-side partial
    aggregation, so a very active customer is reduced locally before the
    shuffle instead of being numbered by a window in one task.  NULL entities
    form one group, as in SQL grouping.
    """
    first = orders.groupBy(entity).agg(F.min(F.struct("order_date", "order_id")).alias("first"))
    return first.select(F.col("first.order_id").alias("order_id"))


def repeat_order_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per category over every order except each customer's first.

    Orders are numbered per customer by date, ties by order_id; the first one
    is dropped even when it has no lines.  Orders without customer form one group.
    """
    t = open_tables(spark, folder)
    orders = orders_now(t, "customer_id", "order_date")
    later = orders.select("order_id").join(first_orders(orders), "order_id", "left_anti")
    products = t.table("products").select("product_id", "category_id")
    categories = t.table("categories").select("category_id", "category_name")
    return (t.order_items.select("order_id", "product_id")
            .join(later, "order_id")
            .join(products, "product_id").join(categories, "category_id")
            .groupBy("category_name").agg(F.count(F.lit(1)).alias("total_repeat_sales"))
            .orderBy(F.desc("total_repeat_sales"), "category_name"))


REPEAT_ORDER_CATEGORIES_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
numbered AS (
  SELECT order_id, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n FROM cur)
SELECT c.category_name, count(*) AS total_repeat_sales
FROM numbered o JOIN order_items i USING (order_id) JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE o.n > 1
GROUP BY c.category_name
"""


def _named_pairs(t: RetailTables) -> DataFrame:
    names = t.table("products").select("product_id", "product_name")
    n1 = names.select(F.col("product_id").alias("item1"), F.col("product_name").alias("product1"))
    n2 = names.select(F.col("product_id").alias("item2"), F.col("product_name").alias("product2"))
    return product_pairs(t).join(n1, "item1").join(n2, "item2")


def product_pairs_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """How often two products are on lines of the same order, by product id.

    Every pair of lines counts (a product on two lines of an order counts
    twice) and lines of the same product never pair.  No basket is capped.
    """
    t = open_tables(spark, folder)
    return (_named_pairs(t)
            .select(F.col("item1").alias("product_id1"), "product1", F.col("item2").alias("product_id2"),
                    "product2", F.col("pairs").alias("purchase_frequency"))
            .orderBy(F.desc("purchase_frequency"), "product_id1", "product_id2"))


_PAIRS_CTE = """
WITH pairs AS (
  SELECT a.product_id AS id1, b.product_id AS id2, count(*) AS f
  FROM order_items a JOIN order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2)
"""

PRODUCT_PAIRS_BY_ID_SQL = _PAIRS_CTE + """
SELECT q.id1 AS product_id1, p1.product_name AS product1, q.id2 AS product_id2, p2.product_name AS product2,
       q.f AS purchase_frequency
FROM pairs q JOIN products p1 ON p1.product_id = q.id1 JOIN products p2 ON p2.product_id = q.id2
"""


def product_pairs_by_name(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Pairs of lines of one order grouped by the names of the lower and higher id.

    One name can stand under several ids, so (A, B), (B, A) and (A, A) are
    separate rows.  ``n`` keeps the n most frequent (ties by the two names).
    """
    t = open_tables(spark, folder)
    out = (_named_pairs(t).groupBy("product1", "product2")
           .agg(F.sum("pairs").alias("purchase_frequency"))
           .orderBy(F.desc("purchase_frequency"), "product1", "product2"))
    return out.limit(n) if n is not None else out


PRODUCT_PAIRS_BY_NAME_SQL = _PAIRS_CTE + """
SELECT p1.product_name AS product1, p2.product_name AS product2, CAST(sum(q.f) AS BIGINT) AS purchase_frequency
FROM pairs q JOIN products p1 ON p1.product_id = q.id1 JOIN products p2 ON p2.product_id = q.id2
GROUP BY 1, 2
"""
