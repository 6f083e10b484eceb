"""The building blocks of the analyses, each exposed as a named query over the tables.

Every function returns the relation one step of an analysis works on -- a
projection, a join, an aggregate, a window, a sort or a scalar formula -- so
a wrong number can be traced to the step that made it.  They use the same
helpers as the analyses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.measures import (SUM_TYPE, cents, line_discount, line_gross, line_revenue,
                                          money_ratio_cents, whole_months)
from spokeline.operators.pairs import line_pair_counts
from spokeline.operators.sequence import sequence_number
from spokeline.plans.baskets import first_orders
from spokeline.plans.common import (CURRENT_ORDERS_SQL, REVENUE_SQL, cents_sql, customer_totals, known_customers,
                                    order_line_totals, orders_now)
from spokeline.plans.quality import names_with_many_ids_of
from spokeline.plans.stores import ANNUAL_STORE_REVENUE_WIDE_SQL, annual_store_revenue_wide
from spokeline.schema import TABLE_NAMES
from spokeline.sources.tables import open_tables

# ---------------------------------------------------------------- catalog of tables


def register_tables(spark: SparkSession, folder: str) -> list[str]:
    """Register every table of the snapshot as a temporary view named after it."""
    t = open_tables(spark, folder)
    for name in TABLE_NAMES:
        t.table(name).createOrReplaceTempView(name)
    return list(TABLE_NAMES)


def table_scan(spark: SparkSession, folder: str, name: str = "products") -> DataFrame:
    """All rows of one registered table, read through the catalog."""
    register_tables(spark, folder)
    return spark.table(name)


def create_view(spark: SparkSession, folder: str, name: str = "priced_lines") -> DataFrame:
    """Register the priced order lines as a view, evaluated on each read, and read it."""
    t = open_tables(spark, folder)
    t.order_items.select("*", line_revenue().alias("revenue")).createOrReplaceTempView(name)
    return spark.table(name)


# ---------------------------------------------------------------- projections and predicates


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines projected with their product's brand, columns renamed where they clash."""
    t = open_tables(spark, folder)
    products = t.table("products").select("product_id", "brand_id", F.col("list_price").alias("catalog_price"))
    brands = t.table("brands").select("brand_id", "brand_name")
    return (t.order_items.join(products, "product_id").join(brands, "brand_id")
            .select("product_id", "quantity", F.col("list_price").alias("line_price"), "catalog_price",
                    "discount", "brand_id", "brand_name"))


def line_revenue_step(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its net amount on its own price."""
    return open_tables(spark, folder).order_items.select("*", line_revenue().alias("revenue"))


def line_discount_step(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the money taken off it."""
    return open_tables(spark, folder).order_items.select("*", line_discount().alias("discount_usd"))


def case_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered customer with orders: order count and 'Repeat' or 'New'."""
    t = open_tables(spark, folder)
    counts = known_customers(t, orders_now(t, "customer_id").groupBy("customer_id")
                             .agg(F.count(F.lit(1)).alias("orders")))
    return counts.withColumn("customer_status", F.when(F.col("orders") > 1, "Repeat").otherwise("New"))


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders numbered after each customer's first (the 'number > 1' filter)."""
    t = open_tables(spark, folder)
    orders = orders_now(t, "customer_id", "order_date")
    return orders.join(first_orders(orders), "order_id", "left_anti")


def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose outer-joined line side is NULL: the outer-join form of the unsold check."""
    t = open_tables(spark, folder)
    sold = t.order_items.select("product_id").distinct().withColumn("sold", F.lit(True))
    return (t.products.join(sold, "product_id", "left").where(F.col("sold").isNull())
            .select("product_id", "product_name", "list_price"))


def filter_having(spark: SparkSession, folder: str) -> DataFrame:
    """Name groups kept by a condition on their aggregate (more than one id)."""
    return names_with_many_ids_of(open_tables(spark, folder).products)


def scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose order count equals the maximum, found with an uncorrelated scalar subquery."""
    counts = case_label(spark, folder)
    return counts.where(F.col("orders") == counts.select(F.max("orders")).scalar()).select("customer_id", "orders")


def cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store and category, numbered within the store: the chain behind top categories."""
    t = open_tables(spark, folder)
    products = t.table("products").select("product_id", "category_id")
    per = (t.order_items.select("order_id", "product_id", line_revenue().alias("revenue"))
           .join(products, "product_id").join(orders_now(t, "store_id"), "order_id")
           .groupBy("store_id", "category_id").agg(F.sum("revenue").cast(SUM_TYPE).alias("revenue")))
    w = Window.partitionBy("store_id").orderBy(F.desc_nulls_last("revenue"), "category_id")
    return per.withColumn("category_rank", F.row_number().over(w))


# ---------------------------------------------------------------- joins


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with their registered customer's name (inner equi-join)."""
    t = open_tables(spark, folder)
    return (orders_now(t, "customer_id", "order_date")
            .join(t.customers.select("customer_id", "first_name", "last_name"), "customer_id")
            .select("customer_id", "order_id", "order_date", "first_name", "last_name"))


def join_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of current orders with product, category and store: five tables in one relation."""
    t = open_tables(spark, folder)
    return (t.order_items.join(orders_now(t, "store_id", "order_date"), "order_id")
            .join(t.table("products").select("product_id", "product_name", "category_id"), "product_id")
            .join(t.table("categories").select("category_id", "category_name"), "category_id")
            .join(t.table("stores").select("store_id", "store_name"), "store_id")
            .select("order_id", "item_id", "store_name", "order_date", "product_name", "category_name",
                    "quantity", "list_price", "discount", line_revenue().alias("revenue")))


def join_self_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of lines of one order by product id (id1 < id2), counted, before names are attached."""
    pairs = line_pair_counts(open_tables(spark, folder).order_items.select("order_id", "product_id"))
    return pairs.select(F.col("item1").alias("product_id1"), F.col("item2").alias("product_id2"),
                        F.col("pairs").alias("purchase_frequency"))


def join_left_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with each of its lines, and products without lines kept with NULL line columns.

    An outer join can't split the lines of a product that is on many of them,
    since each part would take the product for unsold.  So sold products come
    from an inner join, and the others from the set of ids on lines.
    """
    t = open_tables(spark, folder)
    products, lines = t.products.select("product_id", "product_name"), t.order_items
    sold = products.join(lines.select("product_id", "order_id", "item_id", "quantity"), "product_id")
    unsold = products.join(lines.select("product_id").distinct(), "product_id", "left_anti")
    return sold.unionByName(unsold, allowMissingColumns=True)


def join_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts and spend per customer, aggregated separately and then joined (no fan-out)."""
    t = open_tables(spark, folder)
    orders = orders_now(t, "customer_id")
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_order"))
    spend = (order_line_totals(t).join(orders, "order_id").groupBy("customer_id")
             .agg(F.sum("revenue").cast(SUM_TYPE).alias("total_cost")))
    return counts.join(spend, "customer_id")


# ---------------------------------------------------------------- aggregations


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Units and net revenue per brand id."""
    t = open_tables(spark, folder)
    return (t.order_items.join(t.table("products").select("product_id", "brand_id"), "product_id")
            .groupBy("brand_id").agg(F.sum("quantity").cast("bigint").alias("units"),
                                     F.sum(line_revenue()).cast(SUM_TYPE).alias("revenue")))


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per category: all rows, and rows with a quantity."""
    t = open_tables(spark, folder)
    return (t.order_items.join(t.table("products").select("product_id", "category_id"), "product_id")
            .groupBy("category_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.count("quantity").alias("lines_with_quantity")))


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and distinct products per customer over the lines of current orders."""
    t = open_tables(spark, folder)
    return customer_totals(t).select("customer_id", F.col("total_orders").alias("orders"), F.col("total_products").alias("products"))


def agg_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date, and smallest and largest line price, per customer."""
    t = open_tables(spark, folder)
    return (t.order_items.select("order_id", "list_price")
            .join(orders_now(t, "customer_id", "order_date"), "order_id")
            .groupBy("customer_id").agg(F.min("order_date").alias("first_order"),
                                        F.max("order_date").alias("last_order"),
                                        F.min("list_price").alias("min_price"),
                                        F.max("list_price").alias("max_price")))


def agg_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean discount amount per line (non-NULL amounts), per category id."""
    t = open_tables(spark, folder)
    amount = line_discount()
    return (t.order_items.join(t.table("products").select("product_id", "category_id"), "product_id")
            .groupBy("category_id").agg(money_ratio_cents(F.sum(amount), F.count(amount)).alias("mean_discount")))


def agg_global(spark: SparkSession, folder: str) -> DataFrame:
    """One row over all order versions: rows, distinct orders, first and last order date."""
    so = open_tables(spark, folder).store_orders
    return so.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                  F.min("order_date").alias("min_order_date"), F.max("order_date").alias("max_order_date"))


def agg_conditional_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per store id: current orders shipped on time, late, and without dates (conditional counts)."""
    t = open_tables(spark, folder)
    o = orders_now(t, "store_id", "shipped_date", "required_date")
    late = F.col("shipped_date") > F.col("required_date")
    return o.groupBy("store_id").agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"),
                                     F.count_if(late.isNull()).alias("no_dates"))


def agg_ordered_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Per product name, every id of a row with that name in numeric order, joined by commas."""
    t = open_tables(spark, folder)
    return (t.products.where(F.col("product_name").isNotNull()).groupBy("product_name")
            .agg(F.array_join(F.sort_array(F.collect_list("product_id")).cast("array<string>"), ",")
                 .alias("product_ids")))


def agg_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Year by store revenue, one column per store (0 where a store sold nothing that year)."""
    return annual_store_revenue_wide(spark, folder)


def agg_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """How many registered customers have each number of current orders (aggregate, then aggregate again)."""
    return (case_label(spark, folder).groupBy("orders")
            .agg(F.count(F.lit(1)).alias("customers")))


# ---------------------------------------------------------------- windows, sorts, limits


def window_rank_in_group(spark: SparkSession, folder: str) -> DataFrame:
    """Products numbered by net revenue within their brand (ties get different numbers, by id)."""
    t = open_tables(spark, folder)
    per = (t.order_items.groupBy("product_id").agg(F.sum(line_revenue()).cast(SUM_TYPE).alias("revenue"))
           .join(t.table("products").select("product_id", "brand_id"), "product_id"))
    w = Window.partitionBy("brand_id").orderBy(F.desc_nulls_last("revenue"), "product_id")
    return per.select("product_id", "revenue", "brand_id", F.row_number().over(w).alias("rank_in_brand"))


def window_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders numbered 1, 2, ... per customer by date, ties by order id."""
    t = open_tables(spark, folder)
    return sequence_number(orders_now(t, "customer_id", "order_date"), "customer_id", "order_date",
                           "order_id", "order_number")


def sort_step(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog sorted by price, highest first, then by id."""
    return open_tables(spark, folder).products.orderBy(F.desc("list_price"), "product_id")


def top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most net revenue (ties by id)."""
    t = open_tables(spark, folder)
    return (t.order_items.groupBy("product_id").agg(F.sum(line_revenue()).cast(SUM_TYPE).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "product_id").limit(k))


# ---------------------------------------------------------------- scalar functions


def fn_round(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per order, exact and rounded half up to cents."""
    totals = order_line_totals(open_tables(spark, folder))
    return totals.select("order_id", F.col("revenue").cast(SUM_TYPE).alias("revenue"),
                         cents("revenue").alias("revenue_cents"))


def fn_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each order's gross amount given away as discount (NULL when the gross is 0)."""
    t = open_tables(spark, folder)
    per = t.order_items.groupBy("order_id").agg(F.sum(line_discount()).alias("discount"),
                                                F.sum(line_gross()).alias("gross"))
    return per.select("order_id", F.try_divide(F.col("discount").cast("double"),
                                               F.col("gross").cast("double")).alias("discount_share"))


def fn_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Customer full names: first, space, last; NULL when either part is NULL."""
    c = open_tables(spark, folder).customers
    return c.select("customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"))


def fn_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year of each current order, as a number and as the text prefix of the date."""
    o = orders_now(open_tables(spark, folder), "order_date")
    return o.select("order_id", F.year("order_date").alias("year"),
                    F.substring(F.col("order_date").cast("string"), 1, 4).alias("year_text"))


def fn_month_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Whole months from each customer's first to last current order."""
    o = orders_now(open_tables(spark, folder), "customer_id", "order_date")
    per = o.groupBy("customer_id").agg(F.min("order_date").alias("first_order"),
                                       F.max("order_date").alias("last_order"))
    return per.withColumn("life_span", whole_months("first_order", "last_order"))


def fn_recency(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Whole months from each customer's last current order to ``as_of`` (default: today)."""
    as_of = as_of or dt.date.today()
    o = orders_now(open_tables(spark, folder), "customer_id", "order_date")
    return (o.groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
            .withColumn("recency", whole_months(F.col("last_order"), F.lit(as_of))))


def fn_date_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Per current order: shipped after (late) or on or before (on time) the required date; NULL without dates."""
    o = orders_now(open_tables(spark, folder), "shipped_date", "required_date")
    return o.select("order_id", (F.col("shipped_date") > F.col("required_date")).alias("late"),
                    (F.col("shipped_date") <= F.col("required_date")).alias("on_time"))


# ---------------------------------------------------------------- reference SQL of the steps

_CUR = ("cur AS (SELECT * FROM store_orders "
        "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)")
_REV = "i.quantity * i.list_price * (1 - i.discount)"
_DISC = "i.quantity * i.list_price * i.discount"
_COUNTS = f"""WITH {_CUR},
counts AS (SELECT o.customer_id, count(*) AS orders FROM cur o
           WHERE o.customer_id IN (SELECT customer_id FROM customers) GROUP BY 1)"""

TABLE_SCAN_SQL = "SELECT * FROM products"
CREATE_VIEW_SQL = f"SELECT i.*, {_REV} AS revenue FROM order_items i"
LINE_REVENUE_STEP_SQL = CREATE_VIEW_SQL
LINE_DISCOUNT_STEP_SQL = f"SELECT i.*, {_DISC} AS discount_usd FROM order_items i"
PROJECT_ALIAS_SQL = """
SELECT i.product_id, i.quantity, i.list_price AS line_price, p.list_price AS catalog_price, i.discount,
       p.brand_id, b.brand_name
FROM order_items i JOIN products p USING (product_id) JOIN brands b ON b.brand_id = p.brand_id
"""
CASE_LABEL_SQL = _COUNTS + """
SELECT customer_id, orders, CASE WHEN orders > 1 THEN 'Repeat' ELSE 'New' END AS customer_status FROM counts
"""
FILTER_COMPARE_SQL = f"""WITH {_CUR},
n AS (SELECT order_id, customer_id, order_date,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS k FROM cur)
SELECT order_id, customer_id, order_date FROM n WHERE k > 1
"""
FILTER_IS_NULL_SQL = """
SELECT p.product_id, p.product_name, p.list_price
FROM products p LEFT JOIN (SELECT DISTINCT product_id FROM order_items) s USING (product_id)
WHERE s.product_id IS NULL
"""
FILTER_HAVING_SQL = """
SELECT product_name, count(DISTINCT product_id) AS id_count FROM products WHERE product_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_id) > 1
"""
SCALAR_SUBQUERY_SQL = _COUNTS + " SELECT customer_id, orders FROM counts WHERE orders = (SELECT max(orders) FROM counts)"
JOIN_INNER_SQL = f"""WITH {_CUR}
SELECT o.customer_id, o.order_id, o.order_date, c.first_name, c.last_name
FROM cur o JOIN customers c USING (customer_id)
"""
JOIN_SELF_PAIRS_SQL = """
SELECT a.product_id AS product_id1, b.product_id AS product_id2, count(*) AS purchase_frequency
FROM order_items a JOIN order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""
JOIN_AGGREGATES_SQL = f"""WITH {_CUR},
c AS (SELECT customer_id, count(*) AS total_order FROM cur GROUP BY 1),
s AS (SELECT o.customer_id, CAST(sum({_REV}) AS DECIMAL(38,4)) AS total_cost
      FROM order_items i JOIN cur o USING (order_id) GROUP BY 1)
SELECT c.customer_id, c.total_order, s.total_cost FROM c JOIN s ON c.customer_id = s.customer_id
"""
AGG_SUM_SQL = f"""
SELECT p.brand_id, CAST(sum(i.quantity) AS BIGINT) AS units, CAST(sum({_REV}) AS DECIMAL(38,4)) AS revenue
FROM order_items i JOIN products p USING (product_id) GROUP BY 1
"""
AGG_COUNT_SQL = """
SELECT p.category_id, count(*) AS lines, count(i.quantity) AS lines_with_quantity
FROM order_items i JOIN products p USING (product_id) GROUP BY 1
"""
AGG_COUNT_DISTINCT_SQL = f"""WITH {_CUR}
SELECT o.customer_id, count(DISTINCT i.order_id) AS orders, count(DISTINCT i.product_id) AS products
FROM order_items i JOIN cur o USING (order_id) GROUP BY 1
"""
AGG_MIN_MAX_SQL = f"""WITH {_CUR}
SELECT o.customer_id, min(o.order_date) AS first_order, max(o.order_date) AS last_order,
       min(i.list_price) AS min_price, max(i.list_price) AS max_price
FROM order_items i JOIN cur o USING (order_id) GROUP BY 1
"""
AGG_GLOBAL_SQL = """
SELECT count(*) AS rows, count(DISTINCT order_id) AS orders, min(order_date) AS min_order_date,
       max(order_date) AS max_order_date FROM store_orders
"""
AGG_CONDITIONAL_COUNT_SQL = f"""WITH {_CUR}
SELECT store_id, count(*) FILTER (WHERE shipped_date <= required_date) AS on_time,
       count(*) FILTER (WHERE shipped_date > required_date) AS late,
       count(*) FILTER (WHERE shipped_date IS NULL OR required_date IS NULL) AS no_dates
FROM cur GROUP BY 1
"""
AGG_ORDERED_CONCAT_SQL = """
SELECT product_name, string_agg(CAST(product_id AS VARCHAR), ',' ORDER BY product_id) AS product_ids
FROM products WHERE product_name IS NOT NULL GROUP BY 1
"""
AGG_TWO_LEVEL_SQL = _COUNTS + " SELECT orders, count(*) AS customers FROM counts GROUP BY 1"
WINDOW_RANK_IN_GROUP_SQL = f"""
WITH r AS (SELECT product_id, CAST(sum({_REV}) AS DECIMAL(38,4)) AS revenue FROM order_items i GROUP BY 1)
SELECT r.product_id, r.revenue, p.brand_id,
       row_number() OVER (PARTITION BY p.brand_id ORDER BY r.revenue DESC NULLS LAST, r.product_id) AS rank_in_brand
FROM r JOIN products p USING (product_id)
"""
WINDOW_ORDER_SEQUENCE_SQL = f"""WITH {_CUR}
SELECT order_id, customer_id, order_date,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS order_number
FROM cur
"""
SORT_STEP_SQL = "SELECT * FROM products"
TOP_K_SQL = f"""
SELECT product_id, CAST(sum({_REV}) AS DECIMAL(38,4)) AS revenue FROM order_items i GROUP BY 1
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
"""
FN_ROUND_SQL = f"""
SELECT order_id, CAST(sum({_REV}) AS DECIMAL(38,4)) AS revenue,
       CAST(round(sum({_REV}), 2) AS DECIMAL(38,2)) AS revenue_cents
FROM order_items i GROUP BY 1
"""
FN_CONCAT_SQL = "SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM customers"
FN_YEAR_SQL = f"""WITH {_CUR}
SELECT order_id, year(order_date) AS year, substr(CAST(order_date AS VARCHAR), 1, 4) AS year_text FROM cur
"""
FN_MONTH_DIFF_SQL = f"""WITH {_CUR},
p AS (SELECT customer_id, min(order_date) AS a, max(order_date) AS b FROM cur GROUP BY 1)
SELECT customer_id, a AS first_order, b AS last_order,
       CAST(12 * (year(b) - year(a)) + month(b) - month(a) - CASE WHEN day(b) < day(a) THEN 1 ELSE 0 END
            AS BIGINT) AS life_span
FROM p
"""
FN_DATE_COMPARE_SQL = f"""WITH {_CUR}
SELECT order_id, shipped_date > required_date AS late, shipped_date <= required_date AS on_time FROM cur
"""

JOIN_SNOWFLAKE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT i.order_id, i.item_id, s.store_name, o.order_date, p.product_name, c.category_name, i.quantity, i.list_price,
       i.discount, {REVENUE_SQL} AS revenue
FROM order_items i JOIN cur o USING (order_id) JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id JOIN stores s ON s.store_id = o.store_id
"""

JOIN_LEFT_OUTER_SQL = """
SELECT p.product_id, p.product_name, i.order_id, i.item_id, i.quantity
FROM products p LEFT JOIN order_items i ON i.product_id = p.product_id
"""

AGG_AVG_SQL = f"""
SELECT p.category_id, {cents_sql("sum(i.quantity * i.list_price * i.discount)", "count(i.quantity * i.list_price * i.discount)")}
       AS mean_discount
FROM order_items i JOIN products p ON p.product_id = i.product_id GROUP BY 1
"""

AGG_PIVOT_SQL = ANNUAL_STORE_REVENUE_WIDE_SQL

CTE_CHAIN_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
per AS (
  SELECT o.store_id, p.category_id, CAST(sum({REVENUE_SQL}) AS DECIMAL(38,4)) AS revenue
  FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN cur o ON o.order_id = i.order_id GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC NULLS LAST, category_id NULLS FIRST) AS category_rank
FROM per
"""

FN_RATIO_SQL = """
SELECT order_id, CAST(sum(quantity * list_price * discount) AS DOUBLE)
       / nullif(CAST(sum(quantity * list_price) AS DOUBLE), 0) AS discount_share
FROM order_items GROUP BY 1
"""

# As of 2019-06-30.
FN_RECENCY_SQL = f"""
WITH {CURRENT_ORDERS_SQL}, o AS (SELECT customer_id, max(order_date) AS last_order FROM cur GROUP BY 1)
SELECT *, CAST((2019 - year(last_order)) * 12 + 6 - month(last_order) - CASE WHEN day(last_order) > 30 THEN 1 ELSE 0 END AS BIGINT)
       AS recency
FROM o
"""
