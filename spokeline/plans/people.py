"""Entity resolution of customer records: one person id per group of records of the same person.

Two records are linked when they share a normalised email (trimmed,
lower-cased), or the same normalised full name (accents folded, white space
squeezed, lower-cased) at the same normalised street and zip code.  Linked
records form connected components; each component's person id is its
smallest customer_id.

Each key links its records to the smallest of them, so a key shared by many
records makes no pairs among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.text import email_key, person_key
from spokeline.operators.components import connected_components
from spokeline.sources.tables import open_tables


def record_keys(customers: DataFrame) -> DataFrame:
    """``(customer_id, key)``: the link keys of each record (NULL or empty keys dropped)."""
    mail = email_key("email")
    name = F.concat_ws(" ", person_key("first_name"), person_key("last_name"))
    place = F.concat_ws("|", person_key("street"), F.trim("zip_code"))
    by_mail = customers.select("customer_id", F.concat(F.lit("email:"), mail).alias("key")).where(
        mail.isNotNull() & (mail != ""))
    by_name = customers.where(F.col("last_name").isNotNull() & F.col("street").isNotNull()
                              & F.col("zip_code").isNotNull()).select(
        "customer_id", F.concat(F.lit("name:"), name, F.lit("@"), place).alias("key"))
    return by_mail.unionByName(by_name).distinct()


def connected_labels(keys: DataFrame, ids: DataFrame) -> DataFrame:
    """``(customer_id, person_id)``: smallest id of each record's component."""
    first = keys.groupBy("key").agg(F.min("customer_id").alias("first"))
    groups = connected_components(keys.join(first, "key"), "customer_id", "first")
    return ids.join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))


def customer_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer record: the person id of its group and the size of that group."""
    t = open_tables(spark, folder)
    customers = t.customers
    people = connected_labels(record_keys(customers), customers.select("customer_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "records")
