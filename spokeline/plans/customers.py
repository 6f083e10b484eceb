"""Customer analyses: retention, frequency, spend, order value and the customer report.

All of them start from current orders (latest version per order_id) and
aggregate per customer *before* joining the customers table for names, so the
house account or any other very active customer only ever meets Spark as a
partial aggregate, never as one huge join partition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.measures import (SUM_TYPE, cents, exact_sum, line_revenue,
                                          money_ratio_cents, percent_cents, whole_months)
from spokeline.plans.common import (CURRENT_ORDERS_SQL, REVENUE_SQL, cents_sql, customer_totals, known_customers,
                                    order_line_totals, orders_now)
from spokeline.sources.tables import RetailTables, open_tables

REPORT_VIEW = "customer_report"


def _orders_per_customer(t: RetailTables) -> DataFrame:
    """Distinct current orders per known customer (current orders are unique per order_id)."""
    counts = orders_now(t, "customer_id").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return known_customers(t, counts)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who ordered once ('New') against more than once ('Repeat').

    Only orders of registered customers count; customers without orders appear nowhere.
    """
    t = open_tables(spark, folder)
    status = F.when(F.col("orders") > 1, "Repeat").otherwise("New")
    return (_orders_per_customer(t)
            .groupBy(status.alias("customer_status"))
            .agg(F.count(F.lit(1)).alias("amount")))


CUSTOMER_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
per AS (SELECT o.customer_id, count(*) AS n FROM cur o JOIN customers c USING (customer_id) GROUP BY o.customer_id)
SELECT CASE WHEN n > 1 THEN 'Repeat' ELSE 'New' END AS customer_status, count(*) AS amount
FROM per GROUP BY 1
"""


def store_retention(spark: SparkSession, folder: str, order_by: str = "percent") -> DataFrame:
    """Per store name: customers who ordered there once or more, and the repeat share.

    A customer can be New at one store and Repeat at another.  ``order_by`` is
    ``"percent"`` (rounded share, descending) or ``"customers"`` (total, descending).
    """
    t = open_tables(spark, folder)
    per_store = (orders_now(t, "customer_id", "store_id")
                 .groupBy("customer_id", "store_id").agg(F.count(F.lit(1)).alias("orders")))
    per_store = known_customers(t, per_store)
    per_name = (per_store.join(t.table("stores").select("store_id", "store_name"), "store_id")
                .groupBy("customer_id", "store_name").agg(F.sum("orders").alias("orders")))
    repeat = F.col("orders") > 1
    out = per_name.groupBy("store_name").agg(
        F.count_if(repeat).alias("repeat_customers"),
        F.count_if(~repeat).alias("new_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    ).withColumn("percent_repeat_customers", percent_cents("repeat_customers", "total_customers"))
    key = "percent_repeat_customers" if order_by == "percent" else "total_customers"
    return out.orderBy(F.desc(key), "store_name")


STORE_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
per AS (
  SELECT o.customer_id, s.store_name, count(*) AS n
  FROM cur o JOIN customers c USING (customer_id) JOIN stores s ON s.store_id = o.store_id
  GROUP BY o.customer_id, s.store_name)
SELECT store_name,
       count(*) FILTER (WHERE n > 1) AS repeat_customers,
       count(*) FILTER (WHERE n <= 1) AS new_customers,
       count(*) AS total_customers,
       {cents_sql("100 * count(*) FILTER (WHERE n > 1)", "count(*)")} AS percent_repeat_customers
FROM per GROUP BY store_name
"""


def most_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered customer tied at the highest number of current orders."""
    t = open_tables(spark, folder)
    counts = _orders_per_customer(t)
    top = counts.where(F.col("orders") == counts.select(F.max("orders")).scalar())
    return (top.join(t.customers.select("customer_id", "first_name", "last_name"), "customer_id")
            .select("customer_id", "first_name", "last_name", F.col("orders").alias("highest_total_order")))


MOST_FREQUENT_CUSTOMERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
per AS (SELECT o.customer_id, count(*) AS n FROM cur o JOIN customers c USING (customer_id) GROUP BY o.customer_id)
SELECT p.customer_id, c.first_name, c.last_name, p.n AS highest_total_order
FROM per p JOIN customers c USING (customer_id)
WHERE p.n = (SELECT max(n) FROM per)
"""


def _spend_per_customer(t: RetailTables) -> DataFrame:
    """Net spend per customer over the lines of their current orders (customers with a line)."""
    orders = orders_now(t, "customer_id")
    return (order_line_totals(t).join(orders, "order_id")
            .groupBy("customer_id").agg(F.sum("revenue").alias("total")))


def top_spenders(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total net spend (ties: smaller customer_id)."""
    t = open_tables(spark, folder)
    spend = _spend_per_customer(t).join(
        t.customers.select("customer_id", "first_name", "last_name"), "customer_id")
    return (spend.orderBy(F.desc_nulls_last("total"), "customer_id").limit(n)
            .select("customer_id", "first_name", "last_name", cents("total").alias("total_cost")))


TOP_SPENDERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
per AS (
  SELECT o.customer_id, sum({REVENUE_SQL}) AS total
  FROM order_items i JOIN cur o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY o.customer_id)
SELECT p.customer_id, c.first_name, c.last_name, CAST(round(p.total, 2) AS DECIMAL(38,2)) AS total_cost
FROM per p JOIN customers c USING (customer_id)
ORDER BY p.total DESC NULLS LAST, p.customer_id LIMIT 10
"""


def _order_value_base(t: RetailTables) -> DataFrame:
    """Per known customer: current orders (with lines or not), lines and net spend."""
    per_order = orders_now(t, "customer_id").join(order_line_totals(t), "order_id", "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_order"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast(SUM_TYPE).alias("total_cost"),
    )
    return known_customers(t, per_customer)


def _order_value_rows(t: RetailTables, base: DataFrame) -> DataFrame:
    return (base.where(F.col("lines") > 0)
            .join(t.customers.select("customer_id", "first_name", "last_name"), "customer_id")
            .select("customer_id", "first_name", "last_name", "total_order", "total_cost",
                    money_ratio_cents("total_cost", "total_order").alias("average_order_value"))
            .orderBy(F.desc_nulls_last("average_order_value"), "customer_id"))


def customer_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: current orders, total net spend and average order value.

    Orders are counted with or without lines; spend covers all lines of those
    orders.  A customer appears when they have at least one order and one line.
    """
    t = open_tables(spark, folder)
    return _order_value_rows(t, _order_value_base(t))


def frequent_customer_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Order-value rows of the customers tied at the highest order count.

    The maximum is taken over all registered customers with orders, before
    customers without lines are removed, so the result can be empty.
    """
    t = open_tables(spark, folder)
    base = _order_value_base(t)
    top = base.where(F.col("total_order") == base.select(F.max("total_order")).scalar())
    return _order_value_rows(t, top)


_ORDER_VALUE_CTE = f"""
WITH {CURRENT_ORDERS_SQL},
lines AS (SELECT order_id, count(*) AS n_lines, sum({REVENUE_SQL}) AS revenue FROM order_items i GROUP BY order_id),
base AS (
  SELECT o.customer_id, count(*) AS total_order, sum(l.n_lines) AS n_lines, sum(l.revenue) AS total_cost
  FROM cur o LEFT JOIN lines l USING (order_id)
  WHERE o.customer_id IN (SELECT customer_id FROM customers)
  GROUP BY o.customer_id)
"""

CUSTOMER_ORDER_VALUE_SQL = _ORDER_VALUE_CTE + f"""
SELECT b.customer_id, c.first_name, c.last_name, b.total_order, CAST(b.total_cost AS DECIMAL(38,4)) AS total_cost,
       {cents_sql("b.total_cost", "b.total_order")} AS average_order_value
FROM base b JOIN customers c USING (customer_id) WHERE b.n_lines > 0
"""

FREQUENT_CUSTOMER_ORDER_VALUE_SQL = _ORDER_VALUE_CTE + f"""
SELECT b.customer_id, c.first_name, c.last_name, b.total_order, CAST(b.total_cost AS DECIMAL(38,4)) AS total_cost,
       {cents_sql("b.total_cost", "b.total_order")} AS average_order_value
FROM base b JOIN customers c USING (customer_id)
WHERE b.n_lines > 0 AND b.total_order = (SELECT max(total_order) FROM base)
"""


def customer_report_frame(t: RetailTables, as_of: dt.date, min_months: int = 18,
                          vip_revenue: float = 10000) -> DataFrame:
    """The customer report as a DataFrame (see ``customer_report``)."""
    per_customer = customer_totals(t)
    names = t.customers.select(
        "customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"))
    life = whole_months("first_order", "last_order")
    revenue = F.col("total_revenue")
    label = (F.when((F.col("life_span") >= min_months) & (revenue >= F.lit(Decimal(str(vip_revenue)))), "VIP")
             .when(F.col("life_span") >= min_months, "Regular")
             .otherwise("New"))
    return (per_customer.join(names, "customer_id")
            .withColumn("life_span", life)
            .withColumn("recency", whole_months(F.col("last_order"), F.lit(as_of)))
            .select("customer_id", "customer_name", label.alias("customer_label"), "total_orders",
                    "total_revenue", F.col("total_quantity_purchased").cast("bigint"),
                    "total_products", "life_span", "recency",
                    F.try_divide(revenue.cast("double"), F.col("total_orders")).alias("avg_order_value"),
                    F.try_divide(revenue.cast("double"), F.col("life_span")).alias("avg_monthly_spend")))


def customer_report(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                    min_months: int = 18, vip_revenue: float = 10000,
                    view_name: str = REPORT_VIEW) -> DataFrame:
    """Per-customer report of orders, revenue, units, products, life span and recency.

    Covers customers with at least one line on a current order.  The label is
    'VIP' (life span of at least ``min_months`` and revenue of at least
    ``vip_revenue``), 'Regular' (long enough, lower revenue) or 'New'.
    ``recency`` counts whole months up to ``as_of`` (default: today).  The
    report is registered as the temporary view ``view_name`` and read back.
    """
    t = open_tables(spark, folder)
    as_of = as_of or dt.date.today()
    customer_report_frame(t, as_of, min_months, vip_revenue).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def segment_summary_of(report: DataFrame) -> DataFrame:
    return (report.groupBy("customer_label").agg(
        F.count(F.lit(1)).alias("total_customers"),
        cents(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.avg("avg_monthly_spend").alias("avg_monthly_spend"))
        .orderBy(F.desc("total_customers"), "customer_label"))


def customer_segment_summary(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                             min_months: int = 18, vip_revenue: float = 10000,
                             view_name: str = REPORT_VIEW) -> DataFrame:
    """Per customer label: customers, revenue (cents), orders and mean monthly spend.

    Builds the customer report view with the same parameters and reads it.
    """
    customer_report(spark, folder, as_of, min_months, vip_revenue, view_name)
    return segment_summary_of(spark.table(view_name))


def _months_sql(a: str, b: str) -> str:
    return (f"(12 * (year({b}) - year({a})) + month({b}) - month({a}) "
            f"- CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)")


_REPORT_CTE = f"""
WITH {CURRENT_ORDERS_SQL},
agg AS (
  SELECT o.customer_id, count(DISTINCT i.order_id) AS total_orders,
         CAST(sum({REVENUE_SQL}) AS DECIMAL(38,4)) AS total_revenue,
         sum(i.quantity) AS total_quantity_purchased, count(DISTINCT i.product_id) AS total_products,
         min(o.order_date) AS first_order, max(o.order_date) AS last_order
  FROM order_items i JOIN cur o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY o.customer_id),
rep AS (
  SELECT a.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
         a.total_orders, a.total_revenue, CAST(a.total_quantity_purchased AS BIGINT) AS total_quantity_purchased,
         a.total_products, CAST({_months_sql("a.first_order", "a.last_order")} AS BIGINT) AS life_span,
         CAST({_months_sql("a.last_order", "DATE '2019-06-30'")} AS BIGINT) AS recency
  FROM agg a JOIN customers c USING (customer_id)),
report AS (
  SELECT customer_id, customer_name,
         CASE WHEN life_span >= 18 AND total_revenue >= 10000 THEN 'VIP'
              WHEN life_span >= 18 THEN 'Regular' ELSE 'New' END AS customer_label,
         total_orders, total_revenue, total_quantity_purchased, total_products, life_span, recency,
         CAST(total_revenue AS DOUBLE) / total_orders AS avg_order_value,
         CASE WHEN life_span = 0 THEN NULL ELSE CAST(total_revenue AS DOUBLE) / life_span END AS avg_monthly_spend
  FROM rep)
"""

# Reference SQL of the report dated 2019-06-30, with 18 months and 10000 as thresholds.
CUSTOMER_REPORT_SQL = _REPORT_CTE + "SELECT * FROM report"

CUSTOMER_SEGMENT_SUMMARY_SQL = _REPORT_CTE + """
SELECT customer_label, count(*) AS total_customers,
       CAST(round(sum(total_revenue), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(total_orders) AS BIGINT) AS total_orders, avg(avg_monthly_spend) AS avg_monthly_spend
FROM report GROUP BY customer_label
"""
