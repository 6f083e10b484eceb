"""Orders that were still open at past month ends, as the extracts showed them then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.measures import SUM_TYPE, line_revenue
from spokeline.sources.tables import open_tables

OPEN_STATUSES = (1, 2)


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def month_end_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open and overdue orders of each store at the end of each month, and the value of the open ones.

    An order's last version in a month holds until the month of its next one.
    While it is open, it counts; so each such interval adds to the backlog in
    its first month and takes off in the month after its last.  The running
    sums of these changes are the backlog, without a row per order and month.
    An open order is overdue from the month of its required date on.
    """
    t = open_tables(spark, folder)
    versions = t.store_orders.select("order_id", "store_id", "order_status", "required_date", "updated_at",
                                     _month("updated_at").alias("month"))
    state = F.max_by(F.struct("store_id", "order_status", "required_date"), "updated_at").alias("state")
    following = F.lead("month").over(Window.partitionBy("order_id").orderBy("month"))
    intervals = (versions.groupBy("order_id", "month").agg(state)
                 .select("order_id", "month", "state.*", following.alias("until"))
                 .where(F.col("order_status").isin(*OPEN_STATUSES)))
    zero = F.lit(0).cast(SUM_TYPE)
    values = t.order_items.groupBy("order_id").agg(F.sum(line_revenue()).cast(SUM_TYPE).alias("value"))
    valued = intervals.join(values, "order_id", "left").withColumn("value", F.coalesce("value", zero))

    late = F.greatest("month", _month("required_date"))
    is_late = F.col("required_date").isNotNull() & (F.col("until").isNull() | (late < F.col("until")))

    def change(month: Column, orders: int, overdue: Column | int, value: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(orders).alias("orders"), F.lit(overdue).alias("overdue"),
                        value.cast(SUM_TYPE).alias("value"))

    changes = F.array(change(F.col("month"), 1, 0, F.col("value")),
                      change(F.when(is_late, late), 0, 1, zero),
                      change(F.col("until"), -1, F.when(is_late, -1).otherwise(0), -F.col("value")))
    monthly = (valued.select("store_id", F.explode(changes).alias("c")).where("c.month IS NOT NULL")
               .groupBy("store_id", "c.month")
               .agg(*[F.sum(f"c.{c}").alias(c) for c in ("orders", "overdue", "value")]))

    months = versions.select(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).scalar()
    grid = versions.select("store_id").distinct().select("store_id", F.explode(months).alias("month"))
    so_far = Window.partitionBy("store_id").orderBy("month")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    return grid.join(monthly, ["store_id", "month"], "left").select(
        "store_id", "month", total("orders").cast("bigint").alias("open_orders"),
        total("overdue").cast("bigint").alias("overdue_orders"), total("value").cast(SUM_TYPE).alias("open_value"))


# Month by month, from all versions up to its end.
MONTH_END_ORDER_BACKLOG_SQL = """
WITH bounds AS (SELECT date_trunc('month', min(updated_at)) AS low, date_trunc('month', max(updated_at)) AS high
                FROM store_orders),
months AS (SELECT CAST(unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
latest AS (
  SELECT m.month, max_by(o, o.updated_at) AS o
  FROM months m JOIN store_orders o ON o.updated_at < m.month + INTERVAL 1 MONTH
  GROUP BY m.month, o.order_id),
value AS (SELECT order_id, sum(quantity * list_price * (1 - discount)) AS value FROM order_items GROUP BY 1),
found AS (
  SELECT o.store_id AS store_id, month, count(*) AS open_orders,
         count(*) FILTER (WHERE o.required_date <= last_day(month)) AS overdue_orders, sum(value) AS open_value
  FROM latest LEFT JOIN value ON value.order_id = o.order_id
  WHERE o.order_status IN (1, 2) GROUP BY 1, 2)
SELECT s.store_id, m.month, coalesce(open_orders, 0) AS open_orders, coalesce(overdue_orders, 0) AS overdue_orders,
       CAST(coalesce(open_value, 0) AS DECIMAL(38,4)) AS open_value
FROM (SELECT DISTINCT store_id FROM store_orders) s, months m LEFT JOIN found f ON f.store_id = s.store_id AND f.month = m.month
"""
