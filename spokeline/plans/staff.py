"""Staff analyses: sales per staff member and the management tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.measures import SUM_TYPE, ratio
from spokeline.plans.common import CURRENT_ORDERS_SQL, REVENUE_SQL, order_line_totals, orders_now
from spokeline.session import checkpoint_root
from spokeline.sources.outputs import run_folder
from spokeline.sources.tables import open_tables


def staff_sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff member: current orders handled, their net revenue and share of the store's revenue.

    The store total covers all current orders of the staff member's home store
    (from staffs), whoever handled them.
    """
    t = open_tables(spark, folder)
    per_order = orders_now(t, "store_id", "staff_id").join(order_line_totals(t), "order_id", "left")
    per_staff = per_order.groupBy("staff_id").agg(F.count(F.lit(1)).alias("orders"),
                                                  F.sum("revenue").alias("revenue"))
    per_store = per_order.groupBy("store_id").agg(F.sum("revenue").alias("store_revenue"))
    staffs = t.table("staffs").select("staff_id", "store_id", "active")
    zero = F.lit(0).cast(SUM_TYPE)
    return (per_staff.join(staffs, "staff_id").join(per_store, "store_id", "left")
            .select("staff_id", "store_id", "active", "orders",
                    F.coalesce(F.col("revenue").cast(SUM_TYPE), zero).alias("revenue"),
                    F.when(F.col("store_revenue") != 0,
                           ratio(F.coalesce("revenue", zero), "store_revenue")).alias("store_share")))


STAFF_SALES_PERFORMANCE_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
lines AS (SELECT order_id, sum({REVENUE_SQL}) AS revenue FROM order_items i GROUP BY order_id),
po AS (SELECT o.order_id, o.store_id, o.staff_id, l.revenue FROM cur o LEFT JOIN lines l USING (order_id)),
ps AS (SELECT staff_id, count(*) AS orders, sum(revenue) AS revenue FROM po GROUP BY staff_id),
st AS (SELECT store_id, sum(revenue) AS store_revenue FROM po GROUP BY store_id)
SELECT ps.staff_id, s.store_id, s.active, ps.orders, CAST(coalesce(ps.revenue, 0) AS DECIMAL(38,4)) AS revenue,
       CASE WHEN st.store_revenue <> 0 THEN CAST(coalesce(ps.revenue, 0) AS DOUBLE) / CAST(st.store_revenue AS DOUBLE)
       END AS store_share
FROM ps JOIN staffs s USING (staff_id) LEFT JOIN st ON st.store_id = s.store_id
"""


def management_paths(staffs: DataFrame, checkpoint_every: int = 8) -> DataFrame:
    """``(staff_id, path, top_reached)``: the chain of managers from the top down to each person.

    Walks up one management level per iteration with an equi-join on the
    manager id, until every walk has reached a top (NULL manager or a manager
    id naming no staff row) or has run as many steps as there are staff,
    which only happens in a cycle.  A walk that meets a manager already on its
    path stops there and is marked as not reaching a top.  The driver loop runs once per level of
    the tree; the rows never leave the executors.  Lineage is cut with
    ``checkpoint()`` into the shared checkpoint folder every few levels.
    """
    spark = staffs.sparkSession
    checkpoint_root(spark)
    people = staffs.select("staff_id", "manager_id")
    known = people.select(F.col("staff_id").alias("manager_id"), F.lit(True).alias("manager_known"))
    up = (people.join(known, "manager_id", "left")
          .select("staff_id", F.when(F.col("manager_known"), F.col("manager_id")).alias("next_up")))
    walk = up.select("staff_id", F.array("staff_id").alias("path"), "next_up", F.lit(False).alias("cycle"))
    limit = people.count()
    steps = 0
    while steps <= limit and walk.where(F.col("next_up").isNotNull()).limit(1).count() > 0:
        nxt = up.select(F.col("staff_id").alias("next_up"), F.col("next_up").alias("after"))
        moving = F.col("next_up").isNotNull()
        loops = moving & F.array_contains("path", F.col("next_up"))
        step = moving & ~loops
        walk = (walk.join(nxt, "next_up", "left")
                .select("staff_id",
                        F.when(step, F.concat(F.array("next_up"), F.col("path"))).otherwise(F.col("path")).alias("path"),
                        F.when(step, F.col("after")).alias("next_up"),
                        (F.col("cycle") | loops).alias("cycle")))
        steps += 1
        if steps % checkpoint_every == 0:
            walk = walk.checkpoint()
    return walk.select("staff_id", "path", (F.col("next_up").isNull() & ~F.col("cycle")).alias("top_reached"))


def staff_hierarchy(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Per staff member: depth in the management tree, top manager, direct and all reports, chain.

    A NULL manager_id, or one naming no staff row, marks a top.  Staff whose
    chain of managers never reaches a top (a management cycle, or below one)
    get level NULL and are written to ``output_dir/cycles``.
    """
    t = open_tables(spark, folder)
    staffs = t.table("staffs")
    paths = management_paths(staffs)
    ok = F.col("top_reached") & (F.size(F.array_distinct("path")) == F.size("path"))
    tree = paths.select("staff_id", "path", ok.alias("ok"))
    above = (tree.where("ok").select(F.explode(F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))))
                                     .alias("staff_id"))
             .groupBy("staff_id").agg(F.count(F.lit(1)).alias("all_reports")))
    direct = (staffs.where(F.col("manager_id").isNotNull())
              .groupBy(F.col("manager_id").alias("staff_id")).agg(F.count(F.lit(1)).alias("direct_reports")))
    out = (tree.join(direct, "staff_id", "left").join(above, "staff_id", "left")
           .select("staff_id",
                   F.when(F.col("ok"), F.size("path") - 1).cast("int").alias("level"),
                   F.when(F.col("ok"), F.col("path")[0]).alias("top_id"),
                   F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
                   F.coalesce("all_reports", F.lit(0)).cast("bigint").alias("all_reports"),
                   F.when(F.col("ok"), F.array_join(F.col("path").cast("array<string>"), ">")).alias("chain")))
    cycles = out.where(F.col("level").isNull()).select("staff_id")
    cycles.write.mode("overwrite").parquet(f"{output_dir or run_folder(spark, 'staff_hierarchy')}/cycles")
    return out


STAFF_HIERARCHY_SQL = """
WITH RECURSIVE walk(staff_id, cur, path, steps) AS (
  SELECT staff_id, staff_id, [staff_id], 0 FROM staffs
  UNION ALL
  SELECT w.staff_id, s.manager_id, list_prepend(s.manager_id, w.path), w.steps + 1
  FROM walk w JOIN staffs s ON s.staff_id = w.cur
  WHERE s.manager_id IS NOT NULL AND s.manager_id IN (SELECT staff_id FROM staffs)
    AND w.steps < (SELECT count(*) FROM staffs)),
full_path AS (SELECT staff_id, arg_max(path, steps) AS path FROM walk GROUP BY staff_id),
direct AS (SELECT manager_id AS staff_id, count(*) AS n FROM staffs WHERE manager_id IS NOT NULL GROUP BY 1),
below AS (SELECT unnest(path[1:len(path) - 1]) AS staff_id FROM full_path),
allr AS (SELECT staff_id, count(*) AS n FROM below GROUP BY 1)
SELECT f.staff_id, CAST(len(f.path) - 1 AS INTEGER) AS level, f.path[1] AS top_id,
       CAST(coalesce(d.n, 0) AS BIGINT) AS direct_reports, CAST(coalesce(a.n, 0) AS BIGINT) AS all_reports,
       array_to_string(f.path, '>') AS chain
FROM full_path f LEFT JOIN direct d USING (staff_id) LEFT JOIN allr a USING (staff_id)
"""
