"""Revenue and operations over time: monthly growth, rolling revenue, shipping delays and baskets.

Windows here run over per-store aggregates (one row per store and month or
day), never over raw lines, so each window partition is small however large
the fact tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.measures import SUM_TYPE, month_start
from spokeline.plans.common import CURRENT_ORDERS_SQL, REVENUE_SQL, order_line_totals, orders_now
from spokeline.sources.tables import RetailTables, open_tables


def _store_daily_revenue(t: RetailTables) -> DataFrame:
    orders = orders_now(t, "store_id", "order_date")
    return (order_line_totals(t).join(orders, "order_id")
            .groupBy("store_id", "order_date").agg(F.sum("revenue").alias("revenue")))


def monthly_store_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per store and month, with month-on-month and year-on-year comparisons.

    Every store gets every month from the first to the last month with any
    line (0 where it sold nothing); the month list is a scalar subquery.
    """
    t = open_tables(spark, folder)
    stores = t.table("stores").select("store_id")
    daily = _store_daily_revenue(t).join(stores, "store_id", "left_semi")
    monthly = daily.groupBy("store_id", month_start("order_date").alias("month")).agg(F.sum("revenue").alias("revenue"))
    bounds = monthly.select(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).scalar()
    grid = stores.select("store_id", F.explode(bounds).alias("month"))
    w = Window.partitionBy("store_id").orderBy("month")
    zero = F.lit(0).cast(SUM_TYPE)
    filled = grid.join(monthly, ["store_id", "month"], "left").select(
        "store_id", "month", F.coalesce(F.col("revenue").cast(SUM_TYPE), zero).alias("revenue"))
    return (filled.withColumn("prev_month_revenue", F.lag("revenue", 1).over(w))
            .withColumn("mom_change", (F.col("revenue") - F.col("prev_month_revenue")).cast(SUM_TYPE))
            .withColumn("yoy_revenue", F.lag("revenue", 12).over(w)))


MONTHLY_STORE_REVENUE_GROWTH_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
m AS (
  SELECT o.store_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum({REVENUE_SQL}) AS revenue
  FROM order_items i JOIN cur o USING (order_id) JOIN stores s ON s.store_id = o.store_id GROUP BY 1, 2),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
g AS (
  SELECT s.store_id, months.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(38,4)) AS revenue
  FROM stores s JOIN months ON true LEFT JOIN m ON m.store_id = s.store_id AND m.month = months.month)
SELECT store_id, month, revenue,
       lag(revenue, 1) OVER w AS prev_month_revenue,
       CAST(revenue - lag(revenue, 1) OVER w AS DECIMAL(38,4)) AS mom_change,
       lag(revenue, 12) OVER w AS yoy_revenue
FROM g WINDOW w AS (PARTITION BY store_id ORDER BY month)
"""


def store_rolling_revenue(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Per store and order day with sales: that day's revenue and the trailing ``days``-day revenue.

    The window counts calendar days (a range frame on the day number), not rows.
    """
    t = open_tables(spark, folder)
    daily = _store_daily_revenue(t).withColumn("_day", F.unix_date("order_date"))
    w = Window.partitionBy("store_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select("store_id", "order_date", F.col("revenue").cast(SUM_TYPE).alias("day_revenue"),
                        F.sum("revenue").over(w).cast(SUM_TYPE).alias("rolling_28d_revenue"))


STORE_ROLLING_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
d AS (
  SELECT o.store_id, o.order_date, sum({REVENUE_SQL}) AS revenue
  FROM order_items i JOIN cur o USING (order_id) GROUP BY 1, 2)
SELECT store_id, order_date, CAST(revenue AS DECIMAL(38,4)) AS day_revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY order_date
            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS rolling_28d_revenue
FROM d
"""


def shipping_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and order year: exact distribution of days from order to shipment.

    Negative delays (shipped before ordered) are counted in bad_dates and left
    out of the statistics.  median is the lower middle value, p90 the smallest
    delay with at least 90 % of delays at or below it; both are exact
    (``percentile_disc`` keeps a count per distinct delay, which merges map-side).
    """
    t = open_tables(spark, folder)
    o = orders_now(t, "store_id", "order_date", "shipped_date").where(F.col("shipped_date").isNotNull())
    delay = F.datediff("shipped_date", "order_date")
    good = F.when(delay >= 0, delay)
    return (o.withColumn("delay", good).withColumn("bad", delay < 0)
            .groupBy("store_id", F.year("order_date").cast("int").alias("year"))
            .agg(F.count("delay").alias("shipped"), F.count_if("bad").alias("bad_dates"),
                 F.avg("delay").alias("mean_delay"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("int").alias("median_delay"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay)").cast("int").alias("p90_delay"),
                 F.max("delay").cast("int").alias("max_delay")))


SHIPPING_DELAY_STATS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
d AS (SELECT store_id, CAST(year(order_date) AS INTEGER) AS year, shipped_date - order_date AS delay
      FROM cur WHERE shipped_date IS NOT NULL),
g AS (SELECT *, row_number() OVER (PARTITION BY store_id, year ORDER BY delay) AS r,
             count(*) OVER (PARTITION BY store_id, year) AS n FROM d WHERE delay >= 0),
s AS (SELECT store_id, year, count(*) AS shipped, avg(delay) AS mean_delay,
             CAST(min(delay) FILTER (WHERE r >= ceil(0.5 * n)) AS INTEGER) AS median_delay,
             CAST(min(delay) FILTER (WHERE r >= ceil(0.9 * n)) AS INTEGER) AS p90_delay,
             CAST(max(delay) AS INTEGER) AS max_delay FROM g GROUP BY 1, 2),
b AS (SELECT store_id, year, count(*) FILTER (WHERE delay < 0) AS bad_dates FROM d GROUP BY 1, 2)
SELECT b.store_id, b.year, coalesce(s.shipped, 0) AS shipped, b.bad_dates, s.mean_delay, s.median_delay,
       s.p90_delay, s.max_delay
FROM b LEFT JOIN s USING (store_id, year)
"""


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, order year and number of lines: orders, units and mean order revenue."""
    t = open_tables(spark, folder)
    per_order = orders_now(t, "store_id", "order_date").join(order_line_totals(t), "order_id", "left")
    lines = F.coalesce("lines", F.lit(0)).cast("int")
    return (per_order.groupBy("store_id", F.year("order_date").cast("int").alias("year"), lines.alias("basket_lines"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 F.sum("revenue").alias("_revenue"))
            .withColumn("mean_order_revenue",
                        F.when(F.col("basket_lines") == 0, F.lit(0.0))
                        .otherwise(F.col("_revenue").cast("double") / F.col("orders")))
            .drop("_revenue"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
l AS (SELECT order_id, count(*) AS n, sum(quantity) AS units, sum({REVENUE_SQL}) AS revenue
      FROM order_items i GROUP BY order_id)
SELECT o.store_id, CAST(year(o.order_date) AS INTEGER) AS year, CAST(coalesce(l.n, 0) AS INTEGER) AS basket_lines,
       count(*) AS orders, CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units,
       CASE WHEN any_value(coalesce(l.n, 0)) = 0 THEN 0.0 ELSE CAST(sum(l.revenue) AS DOUBLE) / count(*) END
         AS mean_order_revenue
FROM cur o LEFT JOIN l USING (order_id)
GROUP BY 1, 2, 3
"""
