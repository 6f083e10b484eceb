"""What each customer will probably spend in the next half-year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.plans.common import order_line_totals, orders_now
from spokeline.sources.outputs import stored
from spokeline.sources.tables import RetailTables, open_tables

HOUSE_ACCOUNT = 1
PERIOD_MONTHS = 6
# Past half-years that the models learn to predict from the time before them.
LEARNED_PERIODS = 3
FEATURES = ["log_spend", "log_orders", "spend_per_period", "orders_per_period", "spend_per_order", "recent_spend",
            "recent_orders", "periods_since"]


def period_spend(t: RetailTables, start: dt.date) -> DataFrame:
    """``(customer_id, period, orders, spend)`` of known customers; period 0 is the half-year just before ``start``."""
    age = 12 * (F.lit(start.year) - F.year("order_date")) + F.lit(start.month) - F.month("order_date") - 1
    orders = orders_now(t, "customer_id", "order_date").where((F.col("order_date") < F.lit(start)) & (F.col("customer_id") != HOUSE_ACCOUNT))
    spend = order_line_totals(t).select("order_id", "revenue")
    return (orders.join(spend, "order_id", "left")
            .groupBy("customer_id", F.floor(age / PERIOD_MONTHS).cast("int").alias("period"))
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("spend"))
            .join(t.customers.select("customer_id"), "customer_id", "left_semi"))


def histories(periods: DataFrame) -> DataFrame:
    """One row per customer and ``lag``: their history up to ``lag`` half-years ago, and the spend in the one after it.

    ``lag`` 0 is the whole history, whose next half-year isn't known.
    """
    def total(column: str, wanted: Column) -> Column:
        return F.coalesce(F.sum(F.when(wanted, F.col(column))), F.lit(0)).cast("double")

    before, recent = F.col("period") >= F.col("lag"), F.col("period") == F.col("lag")
    past = periods.select(F.max("period")).scalar() - F.col("lag") + 1
    sums = (periods.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(LEARNED_PERIODS))))
            .groupBy("customer_id", "lag")
            .agg(total("orders", before).alias("orders"), total("spend", before).alias("spend"),
                 total("orders", recent).alias("recent_orders"), total("spend", recent).alias("recent_spend"),
                 (F.min(F.when(before, F.col("period"))) - F.col("lag")).cast("double").alias("periods_since"),
                 total("spend", F.col("period") == F.col("lag") - 1).alias("next_spend"))
            .where("orders > 0"))
    return sums.select(
        "customer_id", "lag", "next_spend", "recent_orders", "recent_spend", "periods_since",
        F.log1p(F.greatest("spend", F.lit(0))).alias("log_spend"), F.log1p("orders").alias("log_orders"),
        (F.col("spend") / past).alias("spend_per_period"), (F.col("orders") / past).alias("orders_per_period"),
        (F.col("spend") / F.col("orders")).alias("spend_per_order"))


def customer_spend_forecast(spark: SparkSession, folder: str, start: dt.date = dt.date(2018, 7, 1)) -> DataFrame:
    """Expected net spend of each customer in the half-year from ``start``, learned from orders before it.

    Half of the customers buy nothing in a half-year, so two models are
    combined: the chance that a customer buys at all, and what they spend if
    they do.  Both learn from the last three half-years, each seen from
    the time before it.  Customers without an earlier order have no row, nor
    has the house account.  Where nothing can be learned yet, the forecast is
    a customer's mean spend per half-year.
    """
    table = stored(histories(period_spend(open_tables(spark, folder), start)), "spend_histories")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    known, current = rows.where("lag > 0").withColumn("buys", (F.col("next_spend") > 0).cast("double")), rows.where("lag = 0")
    if known.where("buys = 1").isEmpty():
        return current.select("customer_id", F.greatest("spend_per_period", F.lit(0.0)).alias("expected_spend"))
    chance = LogisticRegression(labelCol="buys", regParam=1e-3, probabilityCol="chance").fit(known)
    amount = LinearRegression(labelCol="next_spend", regParam=1.0, predictionCol="amount").fit(known.where("buys = 1"))
    scored = amount.transform(chance.transform(current).drop("prediction", "rawPrediction"))
    expected = vector_to_array("chance")[1] * F.greatest("amount", F.lit(0.0))
    return scored.select("customer_id", expected.alias("expected_spend"))
