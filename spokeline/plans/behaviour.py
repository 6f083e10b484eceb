"""Customer behaviour: category mix, RFM scores, cohorts, cross-store shopping and order sequences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.measures import SUM_TYPE, line_revenue, month_start, ratio, whole_months
from spokeline.operators.ranking import global_position
from spokeline.operators.sequence import previous_event
from spokeline.plans.common import CURRENT_ORDERS_SQL, REVENUE_SQL, known_customers, order_line_totals, orders_now
from spokeline.sources.tables import RetailTables, open_tables


def _known_orders(t: RetailTables, *columns: str) -> DataFrame:
    """Current orders whose customer_id has a customers row."""
    return orders_now(t, "customer_id", *columns).join(t.customers.select("customer_id"), "customer_id", "left_semi")


def customer_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and category: net spend, its share of the customer's spend, and the top category."""
    t = open_tables(spark, folder)
    products = t.table("products").select("product_id", "category_id")
    lines = t.order_items.select("order_id", "product_id", line_revenue().alias("revenue")).join(products, "product_id")
    per_id = (lines.join(orders_now(t, "customer_id"), "order_id")
              .groupBy("customer_id", "category_id").agg(F.sum("revenue").alias("revenue")))
    per_id = known_customers(t, per_id)
    per_name = (per_id.join(t.table("categories").select("category_id", "category_name"), "category_id")
                .groupBy("customer_id", "category_name").agg(F.sum("revenue").cast(SUM_TYPE).alias("revenue")))
    customer = Window.partitionBy("customer_id")
    ranked = customer.orderBy(F.desc_nulls_last("revenue"), "category_name")
    total = F.sum("revenue").over(customer)
    return per_name.select("customer_id", "category_name", "revenue",
                           F.when(total != 0, ratio("revenue", total)).alias("share"),
                           (F.row_number().over(ranked) == 1).alias("is_top"))


CUSTOMER_CATEGORY_MIX_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
r AS (
  SELECT o.customer_id, c.category_name, CAST(sum({REVENUE_SQL}) AS DECIMAL(38,4)) AS revenue
  FROM order_items i JOIN cur o USING (order_id) JOIN customers k ON k.customer_id = o.customer_id
  JOIN products p ON p.product_id = i.product_id JOIN categories c ON c.category_id = p.category_id
  GROUP BY 1, 2)
SELECT customer_id, category_name, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY customer_id) AS DOUBLE), 0) AS share,
       row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC NULLS LAST, category_name) = 1 AS is_top
FROM r
"""


def customer_rfm_scores(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 by quintile for every ordering customer.

    Customers are sorted worst first (ties by customer_id); the one at
    position i of N gets 1 + floor(5 i / N).  Positions come from a
    distributed range sort, not a single-task window.
    """
    t = open_tables(spark, folder)
    as_of = as_of or dt.date.today()
    per_order = _known_orders(t, "order_date").join(order_line_totals(t), "order_id", "left")
    base = per_order.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_TYPE).alias("monetary"))
    n = base.select(F.count(F.lit(1))).scalar()
    scored = base
    for score, order in (("r_score", [F.desc("recency_days"), F.asc("customer_id")]),
                         ("f_score", [F.asc("frequency"), F.asc("customer_id")]),
                         ("m_score", [F.asc("monetary"), F.asc("customer_id")])):
        scored = (global_position(scored, order, "_pos")
                  .withColumn(score, (F.floor(F.col("_pos") * 5 / n) + 1).cast("int")).drop("_pos"))
    return scored.select("customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                         "r_score", "f_score", "m_score",
                         F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm"))


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
l AS (SELECT order_id, sum({REVENUE_SQL}) AS revenue FROM order_items i GROUP BY order_id),
b AS (
  SELECT o.customer_id, CAST(DATE '2019-06-30' - max(o.order_date) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(l.revenue), 0) AS DECIMAL(38,4)) AS monetary
  FROM cur o LEFT JOIN l USING (order_id) WHERE o.customer_id IN (SELECT customer_id FROM customers)
  GROUP BY o.customer_id),
p AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1 AS pr,
         row_number() OVER (ORDER BY frequency, customer_id) - 1 AS pf,
         row_number() OVER (ORDER BY monetary, customer_id) - 1 AS pm,
         count(*) OVER () AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * pr / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * pf / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * pm / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * pr / n) AS INTEGER)::VARCHAR || CAST(1 + floor(5 * pf / n) AS INTEGER)::VARCHAR
         || CAST(1 + floor(5 * pm / n) AS INTEGER)::VARCHAR AS rfm
FROM p
"""


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first order, and how many order again in each later month."""
    t = open_tables(spark, folder)
    months = _known_orders(t, "order_date").select("customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (months.join(cohorts, "customer_id")
            .groupBy("cohort_month", whole_months("cohort_month", "month").cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    ratio("active_customers", "cohort_size").alias("retention")))


COHORT_RETENTION_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM cur
      WHERE customer_id IN (SELECT customer_id FROM customers)),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
             count(*) AS active_customers FROM m JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""


def cross_store_customers(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of stores, how many registered customers ordered at both.

    Pairs come from a self-join of distinct (customer, store) rows on the
    customer, so a customer contributes at most (stores choose 2) rows.
    """
    t = open_tables(spark, folder)
    visits = _known_orders(t, "store_id").select("customer_id", "store_id").distinct()
    a = visits.select("customer_id", F.col("store_id").alias("store_a"))
    b = visits.select("customer_id", F.col("store_id").alias("store_b"))
    shared = (a.join(b, "customer_id").where(F.col("store_a") < F.col("store_b"))
              .groupBy("store_a", "store_b").agg(F.count(F.lit(1)).alias("shared_customers")))
    per_store = visits.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    ca = per_store.select(F.col("store_id").alias("store_a"), F.col("n").alias("customers_a"))
    cb = per_store.select(F.col("store_id").alias("store_b"), F.col("n").alias("customers_b"))
    return shared.join(ca, "store_a").join(cb, "store_b").select(
        "store_a", "store_b", "shared_customers", "customers_a", "customers_b")


CROSS_STORE_CUSTOMERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
v AS (SELECT DISTINCT customer_id, store_id FROM cur WHERE customer_id IN (SELECT customer_id FROM customers)),
n AS (SELECT store_id, count(*) AS n FROM v GROUP BY 1)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS shared_customers,
       any_value(na.n) AS customers_a, any_value(nb.n) AS customers_b
FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.store_id < b.store_id
JOIN n na ON na.store_id = a.store_id JOIN n nb ON nb.store_id = b.store_id
GROUP BY 1, 2
"""


def _order_sequence(t: RetailTables, orders: DataFrame) -> DataFrame:
    """Each order with the customer's previous order (by date, then order_id)."""
    return previous_event(orders, "customer_id", "order_date", "order_id")


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Per store of the later order: days between a customer's consecutive orders.

    The median is the lower middle value, computed exactly with
    ``percentile_disc`` (a count per distinct gap, merged map-side).
    """
    t = open_tables(spark, folder)
    seq = _order_sequence(t, _known_orders(t, "order_date", "store_id"))
    gaps = seq.where(F.col("prev_order_id").isNotNull()).withColumn(
        "gap", F.datediff("order_date", "prev_order_date"))
    return (gaps.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_gap_days"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("int").alias("median_gap_days"),
                 F.count_if(F.col("gap") == 0).alias("same_day_gaps")))


REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
k AS (SELECT * FROM cur WHERE customer_id IN (SELECT customer_id FROM customers)),
s AS (SELECT store_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
               AS gap FROM k),
g AS (SELECT store_id, gap, row_number() OVER (PARTITION BY store_id ORDER BY gap) AS r,
             count(*) OVER (PARTITION BY store_id) AS n FROM s WHERE gap IS NOT NULL)
SELECT store_id, count(*) AS gaps, avg(gap) AS mean_gap_days,
       CAST(min(gap) FILTER (WHERE r >= ceil(0.5 * n)) AS INTEGER) AS median_gap_days,
       count(*) FILTER (WHERE gap = 0) AS same_day_gaps
FROM g GROUP BY store_id
"""


def next_order_categories(spark: SparkSession, folder: str) -> DataFrame:
    """After an order in category A, which categories the customer's next order contains.

    Every (category of the earlier order, category of the next order)
    combination of two consecutive orders counts once; share is relative to
    all transitions out of the earlier category.
    """
    t = open_tables(spark, folder)
    orders = orders_now(t, "customer_id", "order_date").where(F.col("customer_id").isNotNull())
    seq = _order_sequence(t, orders).where(F.col("prev_order_id").isNotNull()).select("order_id", "prev_order_id")
    products = t.table("products").select("product_id", "category_id")
    cats = (t.order_items.select("order_id", "product_id").join(products, "product_id")
            .join(t.table("categories").select("category_id", "category_name"), "category_id")
            .select("order_id", "category_name").distinct())
    prev = cats.select(F.col("order_id").alias("prev_order_id"), F.col("category_name").alias("from_category"))
    nxt = cats.select("order_id", F.col("category_name").alias("to_category"))
    counts = (seq.join(prev, "prev_order_id").join(nxt, "order_id")
              .groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("transitions")))
    return counts.withColumn("share", ratio("transitions", F.sum("transitions").over(
        Window.partitionBy("from_category"))))


NEXT_ORDER_CATEGORIES_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
s AS (SELECT order_id, lag(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_id
      FROM cur WHERE customer_id IS NOT NULL),
c AS (SELECT DISTINCT i.order_id, k.category_name FROM order_items i JOIN products p ON p.product_id = i.product_id
      JOIN categories k ON k.category_id = p.category_id),
t AS (SELECT a.category_name AS from_category, b.category_name AS to_category, count(*) AS transitions
      FROM s JOIN c a ON a.order_id = s.prev_id JOIN c b ON b.order_id = s.order_id GROUP BY 1, 2)
SELECT from_category, to_category, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_category) AS share
FROM t
"""
