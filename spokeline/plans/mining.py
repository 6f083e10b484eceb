"""Frequent product sets and association rules.

Sets of any size are mined with Spark ML's parallel FP-growth, for a threshold
that is a share of all orders.  Rules need pairs only, and their threshold is a
fixed number of orders: in a long history nearly every set of products reaches
it, so the pairs are counted directly instead of mining larger sets too.  A
basket is one order's distinct products.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators.pairs import basket_pair_counts
from spokeline.sources.tables import open_tables


def baskets(order_items: DataFrame) -> DataFrame:
    """``(order_id, items)``: the distinct product ids of each order in order_items."""
    return (order_items.select("order_id", "product_id").distinct()
            .groupBy("order_id").agg(F.collect_list("product_id").alias("items")))


def _frequent(b: DataFrame, min_count: int, n: int) -> DataFrame:
    """Item sets in at least ``min_count`` of the ``n`` baskets.

    FP-growth turns a support fraction back into a count with a ceiling; the
    fraction passed is half a basket below the threshold so that rounding of
    the fraction can never raise the count, and the exact threshold is then
    applied to the integer counts.
    """
    support = max(min_count - 0.5, 0.5) / n if n else 1.0
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=0.0).fit(b)
    return model.freqItemsets.where(F.col("freq") >= min_count)


def frequent_product_sets(spark: SparkSession, folder: str, min_support: float = 0.002) -> DataFrame:
    """Every product set contained in at least ``min_support`` x N order baskets, with its count."""
    t = open_tables(spark, folder)
    b = baskets(t.order_items)
    n = b.count()
    min_count = max(1, math.ceil(Decimal(str(min_support)) * n))
    sets = _frequent(b, min_count, n)
    return sets.select(F.sort_array("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").alias("orders"))


def product_association_rules(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    """Support, confidence and lift of 'order has A, so it has B' for pairs in >= ``min_orders`` baskets.

    Both directions of every frequent pair are listed.
    """
    lines = open_tables(spark, folder).order_items.select("order_id", "product_id")
    n = lines.select("order_id").distinct().count()
    singles = lines.distinct().groupBy(F.col("product_id").alias("product")).agg(F.count(F.lit(1)).alias("orders"))
    pairs = basket_pair_counts(lines).where(F.col("together") >= min_orders)
    both = pairs.select(F.explode(F.array(F.struct(F.col("item1").alias("product_a"), F.col("item2").alias("product_b")),
                                          F.struct(F.col("item2").alias("product_a"), F.col("item1").alias("product_b"))))
                        .alias("rule"), "together").select("rule.*", "together")
    sa = singles.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    sb = singles.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    total = F.lit(float(n))
    return (both.join(sa, "product_a").join(sb, "product_b")
            .select("product_a", "product_b", "together", "orders_a", "orders_b",
                    (F.col("together") / total).alias("support"),
                    (F.col("together") / F.col("orders_a")).alias("confidence"),
                    ((F.col("together") / F.col("orders_a")) / (F.col("orders_b") / total)).alias("lift")))


PRODUCT_ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.together, ca.k AS orders_a, cb.k AS orders_b,
       p.together / n.n AS support, p.together / ca.k AS confidence,
       (p.together / ca.k) / (cb.k / n.n) AS lift
FROM p JOIN c ca ON ca.product_id = p.product_a JOIN c cb ON cb.product_id = p.product_b, n
"""
