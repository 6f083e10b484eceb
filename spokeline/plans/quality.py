"""Catalog consistency checks: product ids and names that do not map one to one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.sources.tables import open_tables


def ids_with_many_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids carrying more than one distinct non-NULL name (empty on a clean catalog)."""
    t = open_tables(spark, folder)
    return (t.products.groupBy("product_id")
            .agg(F.count_distinct("product_name").alias("name_count"))
            .where(F.col("name_count") > 1))


IDS_WITH_MANY_NAMES_SQL = """
SELECT product_id, count(DISTINCT product_name) AS name_count FROM products
GROUP BY product_id HAVING count(DISTINCT product_name) > 1
"""


def names_with_many_ids_of(products: DataFrame) -> DataFrame:
    return (products.where(F.col("product_name").isNotNull())
            .groupBy("product_name").agg(F.count_distinct("product_id").alias("id_count"))
            .where(F.col("id_count") > 1))


def names_with_many_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product names, as stored, that stand under more than one product id."""
    t = open_tables(spark, folder)
    return names_with_many_ids_of(t.products)


NAMES_WITH_MANY_IDS_SQL = """
SELECT product_name, count(DISTINCT product_id) AS id_count FROM products
WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(DISTINCT product_id) > 1
"""


def duplicate_name_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """For each name under several ids: every id of a row with that name, ascending, comma separated.

    Ids sort as numbers (9 before 11); an id on two rows appears twice.
    """
    t = open_tables(spark, folder)
    shared = names_with_many_ids_of(t.products).select("product_name")
    rows = t.products.select("product_name", "product_id").join(shared, "product_name", "left_semi")
    return (rows.groupBy("product_name")
            .agg(F.array_join(F.sort_array(F.collect_list("product_id")).cast("array<string>"), ",")
                 .alias("product_ids")))


DUPLICATE_NAME_ID_LISTS_SQL = """
WITH shared AS (
  SELECT product_name FROM products WHERE product_name IS NOT NULL
  GROUP BY product_name HAVING count(DISTINCT product_id) > 1)
SELECT product_name, string_agg(CAST(product_id AS VARCHAR), ',' ORDER BY product_id) AS product_ids
FROM products WHERE product_name IN (SELECT product_name FROM shared)
GROUP BY product_name
"""
