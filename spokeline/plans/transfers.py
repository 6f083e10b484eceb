"""Stock transfers: surplus units of some stores for the shortages of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.plans.inventory import RECENT_UNITS_SQL, RECENT_DAYS, recent_units
from spokeline.sources.tables import open_tables

COVER_DAYS = 30


def match_lines(balances: DataFrame, item: str, place: str, balance: str) -> DataFrame:
    """``(item, from_<place>, to_<place>, units)``: surplus units matched to missing ones.

    ``balances`` has one row per item and place with the units it has too many
    (above 0) or too few (below 0).  Each side of an item is lined up, largest
    first, equal ones by place, and the nth unit of one line goes to the nth
    of the other.  All ends of both lines are sorted together: between two
    neighbouring ends, every unit comes from the place whose stretch ends next
    on one side and goes to the one whose stretch ends next on the other.  So
    an item costs one row per place, not one per unit or pair of places.
    """
    gives = F.col(balance) > 0
    line = (Window.partitionBy(item, gives).orderBy(F.abs(balance).desc(), place)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = balances.where(F.col(balance) != 0).select(
        item, F.when(gives, F.col(place)).alias("giver"), F.when(~gives, F.col(place)).alias("taker"),
        F.sum(F.abs(balance)).over(line).alias("end"))
    # Two stretches may end at the same unit; the second then has no units.
    order = Window.partitionBy(item).orderBy("end", F.col("giver").isNull())

    def next_end(side: str) -> Column:
        return F.first(side, ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))

    units = F.col("end") - F.lag("end", 1, 0).over(order)
    return (ends.select(item, next_end("giver").alias(f"from_{place}"), next_end("taker").alias(f"to_{place}"), units.alias("units"))
            .where(F.col("units") > 0).dropna(subset=[f"from_{place}", f"to_{place}"]))


def stock_transfer_plan(spark: SparkSession, folder: str, cover_days: int = COVER_DAYS) -> DataFrame:
    """Which units of each product to move from stores with more than they need to stores with less.

    A store needs its recent sales of a product, scaled to ``cover_days`` and
    rounded up to whole units.  Products are planned each for itself, by
    ``match_lines``; what one side lacks stays where it is.
    """
    t = open_tables(spark, folder)
    sold = F.greatest(F.coalesce("recent_units", F.lit(0)), F.lit(0)).cast("bigint")
    # Whole-number division that rounds up.
    need = F.expr("(sold * {days} + {period} - 1) DIV {period}".format(days=int(cover_days), period=RECENT_DAYS))
    balances = (t.stocks.select("store_id", "product_id", "quantity")
                .join(recent_units(t), ["store_id", "product_id"], "full").withColumn("sold", sold)
                .select("store_id", "product_id", (F.coalesce("quantity", F.lit(0)) - need).alias("balance")))
    return match_lines(balances, "product_id", "store_id", "balance").select(
        "product_id", "from_store_id", "to_store_id", F.col("units").cast("bigint").alias("units"))


# Overlaps of the stretches of both lines.
STOCK_TRANSFER_PLAN_SQL = RECENT_UNITS_SQL + """,
balance AS (
  SELECT store_id, product_id, coalesce(quantity, 0) - CAST(ceil(greatest(coalesce(recent_units, 0), 0) * 30 / 90) AS BIGINT) AS b
  FROM stocks FULL JOIN recent USING (store_id, product_id)),
line AS (
  SELECT store_id, product_id, b > 0 AS gives, abs(b) AS units,
         sum(abs(b)) OVER (PARTITION BY product_id, b > 0 ORDER BY abs(b) DESC, store_id ROWS UNBOUNDED PRECEDING) AS line_end
  FROM balance WHERE b <> 0)
SELECT g.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       CAST(least(g.line_end, t.line_end) - greatest(g.line_end - g.units, t.line_end - t.units) AS BIGINT) AS units
FROM line g JOIN line t ON t.product_id = g.product_id AND g.gives AND NOT t.gives
  AND g.line_end > t.line_end - t.units AND t.line_end > g.line_end - g.units
"""
