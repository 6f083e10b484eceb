"""Plans that spread hot keys.  All orders here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from spokeline.operators.pairs import BLOCK_ITEMS, line_pair_counts, paired_blocks
from spokeline.operators.partitions import spread
from spokeline.plans import audits, customers, mining, steps
from spokeline.sources.tables import RetailTables


def test_a_huge_order_is_paired_in_many_small_blocks(spark):
    n = 1500
    lines = spark.range(n).selectExpr("1 AS order_id", "id AS product_id").union(
        spark.createDataFrame([(1, 0), (2, 0), (2, 7), (3, 5)], "order_id long, product_id long"))
    sizes = [r["count"] for r in paired_blocks(lines).groupBy("basket", "low", "high").count().collect()]
    assert len(sizes) > 50 and max(sizes) < 4 * BLOCK_ITEMS
    counts = line_pair_counts(lines).agg(F.count("*"), F.sum("pairs"), F.min(F.col("item2") - F.col("item1"))).first()
    # Product 0 is on two lines of the first order, and once more with product 7 in the second.
    assert counts[:] == (n * (n - 1) // 2, n * (n - 1) // 2 + n - 1 + 1, 1)
    assert line_pair_counts(lines, block_items=10).exceptAll(line_pair_counts(lines)).count() == 0


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_counts_do_not_multiply_lines(spark, sf001):
    for df in (customers.customer_report(spark, sf001, dt.date(2019, 6, 30)), steps.agg_count_distinct(spark, sf001),
               customers.customer_segment_summary(spark, sf001, dt.date(2019, 6, 30))):
        assert "Expand" not in _plan(df)


def test_the_outer_join_of_lines_can_be_split(spark, sf001):
    plan = _plan(steps.join_left_outer(spark, sf001))
    assert "Join Inner" in plan and "LeftOuter" not in plan


def test_partitions_keep_their_size_when_a_table_grows(spark):
    sizes = {n: spread(spark.range(n), "id", rows_per_task=100).rdd.glom().map(len).collect() for n in (2000, 10000)}
    assert {n: len(parts) for n, parts in sizes.items()} == {2000: 20, 10000: 100}
    assert max(sizes[10000]) < 200


def test_pairs_shuffle_lines_only_once(spark):
    lines = spark.range(100).selectExpr("id % 10 AS order_id", "id AS product_id")
    plan = line_pair_counts(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines, and the counts per pair


def test_rules_of_products_that_are_always_bought_together(spark):
    # 40 products in each of 20 orders: 780 pairs reach the threshold, but also 2**40 larger sets.
    lines = spark.range(20).crossJoin(spark.range(40).toDF("product_id")).withColumnRenamed("id", "order_id")
    tables = RetailTables(spark, frames={"order_items": lines.union(lines)})
    rules = mining.product_association_rules(spark, tables)
    assert rules.count() == 40 * 39
    assert rules.distinct().select("together", "orders_a", "orders_b", "support", "confidence", "lift").distinct().collect() == [
        (20, 20, 20, 1.0, 1.0, 1.0)]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rows_with_broken_references_are_not_shuffled_for_a_small_parent(spark):
    lines = spark.createDataFrame([(1, 1), (2, 5), (3, None)], "order_id long, product_id long")
    tables = RetailTables(spark, frames={"order_items": lines, "products": spark.range(1, 3).toDF("product_id")})
    bad = audits._broken_references(tables, "order_items", "product_id", "products", "product_id")
    assert sorted(r.order_id for r in bad.collect()) == [2, 3] and _shuffles(bad) == 0


def test_lines_are_labelled_in_three_shuffles(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Equal lines, their orders and their products; and the two other tables.
        assert _shuffles(audits.label_lines(RetailTables(spark, sf001))) == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
