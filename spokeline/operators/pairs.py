"""Pairs of items that share a basket.

Lines are first collapsed to ``(basket, item, multiplicity)``, so a basket with
the same product on several lines contributes one row per product; the number
of pairs of *lines* for two products is the product of their multiplicities.

A basket's items are dealt into blocks of bounded size, and every two blocks
(and each block with itself) are paired for themselves.  A usual basket is one
block.  A huge one becomes many pairs of blocks, so no list of items gets long.
All of this happens within one partitioning of the lines by basket; only the
counts per pair are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.operators.partitions import spread

# Items of a basket that one task pairs with as many others at a time.
BLOCK_ITEMS = 128


def basket_items(lines: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """``(basket, item, mult)``: lines per item within each basket.

    The lines are hash-partitioned by basket first: that partitioning also
    satisfies the grouping by (basket, item) and the count per basket.
    """
    return spread(lines.select(basket, item), basket).groupBy(basket, item).agg(F.count(F.lit(1)).alias("mult"))


def paired_blocks(lines: DataFrame, basket: str = "order_id", item: str = "product_id",
                  block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(basket, low, high, side, item, mult)``: each item once per pair of blocks (low <= high) it belongs to."""
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(basket)) / block_items)
    items = (basket_items(lines, basket, item).withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64(item), "blocks")))
    return items.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col(basket).alias("basket"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).alias("side"), F.col(item).alias("item"), "mult")


def item_pairs(lines: DataFrame, basket: str = "order_id", item: str = "product_id",
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(item1, item2, pairs)`` with item1 < item2 once per basket that has both: its pairs of lines of the two."""
    entry = F.struct("item", "mult")
    blocks = (paired_blocks(lines, basket, item, block_items).groupBy("basket", "low", "high")
              .agg(F.collect_list(F.when(~F.col("side"), entry)).alias("a"), F.collect_list(F.when(F.col("side"), entry)).alias("b")))
    # Within one block, an item is paired with the higher ones only.
    partners = F.when(F.col("low") < F.col("high"), F.col("b")).otherwise(
        F.filter("a", lambda y: y["item"] > F.col("x.item")))
    return (blocks.select("low", "high", "a", "b", F.explode("a").alias("x"))
            .select("x", F.explode(partners).alias("y"))
            .select(F.least("x.item", "y.item").alias("item1"), F.greatest("x.item", "y.item").alias("item2"),
                    (F.col("x.mult") * F.col("y.mult")).alias("pairs")))


def line_pair_counts(lines: DataFrame, basket: str = "order_id", item: str = "product_id",
                     block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(item1, item2, pairs)`` over all pairs of lines of one basket with item1 < item2."""
    return item_pairs(lines, basket, item, block_items).groupBy("item1", "item2").agg(F.sum("pairs").alias("pairs"))


def basket_pair_counts(lines: DataFrame, basket: str = "order_id", item: str = "product_id",
                       block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(item1, item2, together)``: baskets that hold both items, for item1 < item2."""
    return (item_pairs(lines, basket, item, block_items).groupBy("item1", "item2")
            .agg(F.count(F.lit(1)).alias("together")))
