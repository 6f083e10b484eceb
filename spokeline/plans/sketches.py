"""Approximate and sampled summaries with stated error bounds.

Each one is a mergeable sketch or a per-row decision, so the work is one
pass with map-side partial aggregation and constant state per group:

* distinct customers per store and month: theta sketches, exact up to their
  nominal size and within a fraction of a percent beyond it;
* order value quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* customer-set similarity of stores: theta sketches, intersected and united per pair;
* heavy hitters: exact per-product counts, whose state is one counter per product;
* stratified sample: a hash of the order id against a per-store probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.measures import SUM_TYPE, month_start
from spokeline.plans.common import order_line_totals, orders_now
from spokeline.sources.tables import open_tables

# log2 of the sketch size for distinct customers: exact up to 16,384 distinct
# values per group, relative standard error about 0.8 % beyond (5 % is six sigma).
DISTINCT_LG_ENTRIES = 14
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000
# log2 of the theta sketch size: 65,536 retained hashes, standard error of a
# Jaccard estimate about 1 / 256.
THETA_LG_ENTRIES = 16


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: exact distinct orders and estimated distinct ordering customers."""
    t = open_tables(spark, folder)
    return (t.store_orders.groupBy("store_id", month_start("order_date").alias("month"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", DISTINCT_LG_ENTRIES))
                 .cast("bigint").alias("approx_customers")))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: approximate median, 90th and 99th percentile of current orders' net value.

    Covers current orders with at least one line; an order whose lines all
    lack a price part is worth 0.  The rank of each returned value is within
    orders / 20,000 of the exact rank.
    """
    t = open_tables(spark, folder)
    values = (order_line_totals(t).join(orders_now(t, "store_id"), "order_id")
              .select("store_id", F.coalesce("revenue", F.lit(0).cast(SUM_TYPE)).alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (values.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("store_id", "orders", *[F.col("q")[i].cast(SUM_TYPE).alias(name)
                                            for i, name in enumerate(("p50", "p90", "p99"))]))


def heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines.

    One pass over the lines counts lines per product (partial counts merge
    map-side, so the hot product is one counter per task); N is the sum of
    those counts, a scalar over the small aggregate.  The counts are exact,
    which is within any error bound.
    """
    t = open_tables(spark, folder)
    counts = t.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.select(F.sum("est_lines")).scalar()
    return (counts.where(F.col("est_lines") >= F.lit(share) * total)
            .select("product_id", "est_lines", (F.col("est_lines") / total).alias("est_share")))


def approx_store_customer_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Jaccard similarity of the customer sets of every two stores with orders.

    One theta sketch per store; for each pair, |A and B| / |A or B| from the
    sketches' intersection and union.  Pairs are listed from the (bounded)
    list of stores with orders, as a scalar array, without a cross join.
    """
    t = open_tables(spark, folder)
    sketches = (t.store_orders.where(F.col("customer_id").isNotNull())
                .groupBy("store_id").agg(F.theta_sketch_agg("customer_id", THETA_LG_ENTRIES).alias("sketch")))
    ordering_stores = t.store_orders.select(F.sort_array(F.collect_set("store_id"))).scalar()
    pairs = (t.store_orders.select("store_id").distinct()
             .select(F.col("store_id").alias("store_a"), F.explode(ordering_stores).alias("store_b"))
             .where(F.col("store_a") < F.col("store_b")))
    a = sketches.select(F.col("store_id").alias("store_a"), F.col("sketch").alias("sa"))
    b = sketches.select(F.col("store_id").alias("store_b"), F.col("sketch").alias("sb"))
    inter = F.theta_sketch_estimate(F.theta_intersection("sa", "sb"))
    union = F.theta_sketch_estimate(F.theta_union("sa", "sb", THETA_LG_ENTRIES))
    return (pairs.join(a, "store_a", "left").join(b, "store_b", "left")
            .select("store_a", "store_b",
                    F.when(F.col("sa").isNull() | F.col("sb").isNull(), F.lit(0.0))
                    .otherwise(F.try_divide(inter.cast("double"), union.cast("double"))).alias("est_jaccard")))


def stratified_order_sample(spark: SparkSession, folder: str, k: int = 1000, seed: int = 17) -> DataFrame:
    """About ``k`` current orders per store, each kept with probability min(1, k / n_store).

    The keep decision is a 64-bit hash of (seed, order_id) mapped to [0, 1),
    so the same seed and input give the same rows whatever the partitioning,
    and a lost task recomputes the same choice.  weight = 1 / probability.
    """
    t = open_tables(spark, folder)
    orders = orders_now(t, "store_id", "customer_id", "order_status", "order_date")
    sizes = orders.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_store"))
    p = F.least(F.lit(1.0), F.lit(float(k)) / F.col("n_store"))
    u = F.xxhash64(F.lit(seed), "order_id").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (orders.join(sizes, "store_id").withColumn("p", p)
            .where(u < F.col("p"))
            .select("order_id", "store_id", "customer_id", "order_status", "order_date",
                    (1.0 / F.col("p")).alias("weight")))
