"""Intermediate relations shared by several analyses.

Each helper returns a lazy DataFrame with only the columns its callers need,
so Catalyst can prune the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.measures import SUM_TYPE, line_revenue
from spokeline.operators.current import current_orders
from spokeline.operators.pairs import line_pair_counts
from spokeline.sources.tables import RetailTables


def orders_now(t: RetailTables, *columns: str) -> DataFrame:
    """Current orders (latest version per order_id) with the given columns."""
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    if t.current is not None:
        return t.current.select(*cols)
    return current_orders(t.store_orders, cols)


def priced_lines(t: RetailTables, *extra: str) -> DataFrame:
    """All order lines, repeats included, with their net revenue."""
    return t.order_items.select("order_id", *extra, line_revenue().alias("revenue"))


def order_line_totals(t: RetailTables) -> DataFrame:
    """Per order_id present in order_items: line count, units and net revenue.

    Aggregating lines by order before they meet the orders keeps the join input
    small; both sides are hash-partitioned by order_id, so the join reuses the
    aggregate's partitioning.
    """
    if "order_line_totals" in t.shared:
        return t.shared["order_line_totals"]
    return t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )


def customer_totals(t: RetailTables) -> DataFrame:
    """Orders, products, revenue, units and order dates per customer_id, over the lines of current orders.

    Distinct orders and products are counted without multiplying the lines:
    each order becomes one row per product, its totals stand on the first of
    them, and rows are summed per customer and product before they are
    counted per customer.
    """
    if "customer_totals" in t.shared:
        return t.shared["customer_totals"]
    per_order = t.order_items.groupBy("order_id").agg(
        F.collect_set("product_id").alias("products"), F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    rows = (per_order.join(orders_now(t, "customer_id", "order_date"), "order_id")
            .select("customer_id", "order_date", "units", "revenue", F.posexplode_outer("products").alias("nth", "product_id")))

    def once(value: str | int) -> F.Column:
        return F.when(F.coalesce("nth", F.lit(0)) == 0, F.col(value) if isinstance(value, str) else F.lit(value))

    per_product = rows.groupBy("customer_id", "product_id").agg(
        F.count(once(1)).alias("orders"), F.sum(once("revenue")).alias("revenue"), F.sum(once("units")).alias("units"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return per_product.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"), F.sum("revenue").cast(SUM_TYPE).alias("total_revenue"),
        F.sum("units").alias("total_quantity_purchased"), F.count("product_id").alias("total_products"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))


def product_pairs(t: RetailTables) -> DataFrame:
    """``(item1, item2, pairs)``: pairs of lines of one order, for item1 < item2."""
    if "product_pairs" in t.shared:
        return t.shared["product_pairs"]
    return line_pair_counts(t.order_items.select("order_id", "product_id"))


def known_customers(t: RetailTables, counts: DataFrame) -> DataFrame:
    """Keep rows of ``counts`` whose customer_id has a customers row."""
    return counts.join(t.customers.select("customer_id"), "customer_id", "left_semi")


CURRENT_ORDERS_SQL = (
    "cur AS (SELECT * FROM store_orders "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)"
)

REVENUE_SQL = "i.quantity * i.list_price * (1 - i.discount)"


def cents_sql(num: str, den: str) -> str:
    """DuckDB SQL for num / den rounded half up (away from zero) to cents, exactly.

    ``num`` is a decimal of scale 4 or less, ``den`` an integer; NULL when den is 0.
    """
    n = f"CAST(({num}) * 10000 AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"CAST(CASE WHEN {d} = 0 THEN NULL WHEN {n} * sign({d}) >= 0 "
        f"THEN (2 * abs({n}) + 100 * abs({d})) // (200 * abs({d})) "
        f"ELSE -((2 * abs({n}) + 100 * abs({d})) // (200 * abs({d}))) END AS DECIMAL(38,0)) "
        f"* CAST(0.01 AS DECIMAL(3,2))"
    )
