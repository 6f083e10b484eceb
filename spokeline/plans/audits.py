"""Data-quality audits of the raw extracts: broken references, contradictory orders,
duplicate people and brands, and validation of customers and order lines.

Checks that look for repeated values pre-aggregate by that value first (map
side), so a value shared by a third of all rows is one partial row per task,
never one giant group.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.text import clean_name, email_key, name_key, strip_ws
from spokeline.plans.common import CURRENT_ORDERS_SQL, orders_now
from spokeline.sources.outputs import run_folder
from spokeline.sources.tables import RetailTables, open_tables

# (child table, column, parent table, parent column) for every foreign key.
REFERENCES = (
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("store_orders", "customer_id", "customers", "customer_id"),
    ("store_orders", "store_id", "stores", "store_id"),
    ("store_orders", "staff_id", "staffs", "staff_id"),
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
    ("staffs", "store_id", "stores", "store_id"),
    ("staffs", "manager_id", "staffs", "staff_id"),
    ("stocks", "store_id", "stores", "store_id"),
    ("stocks", "product_id", "products", "product_id"),
)


def _broken_references(t: RetailTables, child: str, col: str, parent: str, pcol: str) -> DataFrame:
    """Rows of ``child`` whose value in ``col`` is NULL or stands in no row of ``parent``.

    One join against the parent's keys: the child is not shuffled when they are few enough to be sent to all tasks.
    """
    return t.table(child).join(t.table(parent).select(F.col(pcol).alias(col)), col, "left_anti")


def referential_integrity_report(spark: SparkSession, folder: str, quarantine_dir: str | None = None,
                                 concurrent_jobs: int = 4) -> DataFrame:
    """Rows whose reference points at nothing, for every foreign key among the retail tables.

    The offending rows of each reference (NULL or unknown value) are written
    to ``quarantine_dir/<table>.<column>`` as Parquet, and counted there; by
    default a fresh run folder under the shared checkpoint root.  The quarantine writes are
    independent jobs; up to ``concurrent_jobs`` run at once.
    """
    t = open_tables(spark, folder)
    out = quarantine_dir or run_folder(spark, "referential_integrity")
    for name in {child for child, *_ in REFERENCES} | {parent for _, _, parent, _ in REFERENCES}:
        t.table(name)

    def check(reference: tuple[str, str, str, str]) -> DataFrame:
        child, col, parent, pcol = reference
        path = f"{out}/{child}.{col}"
        bad = _broken_references(t, child, col, parent, pcol)
        bad.write.mode("overwrite").parquet(path)
        name, zero = F.lit(f"{child}.{col}").alias("reference"), F.lit(0).cast("bigint")
        found = spark.read.schema(bad.schema).parquet(path).agg(
            (F.count(F.lit(1)) - F.count(col)).alias("null_refs"), F.count(col).alias("missing_refs"),
            F.count_distinct(col).alias("missing_distinct"))
        return (t.table(child).agg(F.count(F.lit(1)).alias("rows_checked"))
                .select(name, "rows_checked", *[zero.alias(c) for c in found.columns])
                .unionByName(found.select(name, zero.alias("rows_checked"), *found.columns)))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        parts = list(pool.map(check, REFERENCES))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return (result.groupBy("reference")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("rows_checked", "null_refs", "missing_refs", "missing_distinct")]))


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{k}' AS reference, count(*) AS rows_checked, count(*) FILTER (WHERE {k} IS NULL) AS null_refs,
       count(*) FILTER (WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))
         AS missing_refs,
       count(DISTINCT {k}) FILTER (WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))
         AS missing_distinct
FROM {c}""" for c, k, p, pk in REFERENCES)


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders whose order_id is on no order line."""
    t = open_tables(spark, folder)
    with_lines = t.order_items.select("order_id").distinct()
    return (orders_now(t, "store_id", "order_status", "order_date")
            .join(with_lines, "order_id", "left_anti"))


ORDERS_WITHOUT_LINES_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, store_id, order_status, order_date FROM cur
WHERE order_id NOT IN (SELECT order_id FROM order_items)
"""


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Registered customers on no order version at all."""
    t = open_tables(spark, folder)
    ordering = t.store_orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (t.customers.join(ordering, "customer_id", "left_anti")
            .select("customer_id", "first_name", "last_name", "email"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, first_name, last_name, email FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM store_orders WHERE customer_id IS NOT NULL)
"""

# Rules of order_date_anomalies, in reporting order.
DATE_RULES = ("shipped_before_ordered", "required_before_ordered", "missing_required_date",
              "shipped_but_not_completed", "exported_before_ordered")


def order_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current order and broken date or status rule (an order may break several)."""
    t = open_tables(spark, folder)
    o = orders_now(t, "order_date", "required_date", "shipped_date", "order_status", "updated_at")
    checks = [
        F.col("shipped_date") < F.col("order_date"),
        F.col("required_date") < F.col("order_date"),
        F.col("required_date").isNull(),
        F.col("shipped_date").isNotNull() & (F.col("order_status") != 4),
        F.to_date("updated_at") < F.col("order_date"),
    ]
    broken = F.array(*[F.when(c, F.lit(name)) for name, c in zip(DATE_RULES, checks)])
    return (o.select("*", F.explode(F.array_compact(broken)).alias("rule"))
            .select("order_id", "rule", "order_date", "required_date", "shipped_date", "order_status"))


ORDER_DATE_ANOMALIES_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
r AS (
  SELECT *, 'shipped_before_ordered' AS rule FROM cur WHERE shipped_date < order_date
  UNION ALL SELECT *, 'required_before_ordered' FROM cur WHERE required_date < order_date
  UNION ALL SELECT *, 'missing_required_date' FROM cur WHERE required_date IS NULL
  UNION ALL SELECT *, 'shipped_but_not_completed' FROM cur WHERE shipped_date IS NOT NULL AND order_status <> 4
  UNION ALL SELECT *, 'exported_before_ordered' FROM cur WHERE CAST(updated_at AS DATE) < order_date)
SELECT order_id, rule, order_date, required_date, shipped_date, order_status FROM r
"""


def duplicate_customer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids sharing a normalised (trimmed, lower-cased) email with another id."""
    t = open_tables(spark, folder)
    keyed = (t.customers.select("customer_id", email_key("email").alias("email_key"))
             .where(F.col("email_key").isNotNull() & (F.col("email_key") != "")))
    groups = (keyed.groupBy("email_key")
              .agg(F.count_distinct("customer_id").alias("group_size"), F.min("customer_id").alias("canonical_id"))
              .where(F.col("group_size") > 1))
    return keyed.join(groups, "email_key").select("customer_id", "email_key", "group_size", "canonical_id")


DUPLICATE_CUSTOMER_CANDIDATES_SQL = """
WITH k AS (SELECT customer_id, lower(trim(email)) AS email_key FROM customers
           WHERE email IS NOT NULL AND trim(email) <> ''),
g AS (SELECT email_key, count(DISTINCT customer_id) AS group_size, min(customer_id) AS canonical_id
      FROM k GROUP BY email_key HAVING count(DISTINCT customer_id) > 1)
SELECT k.customer_id, k.email_key, g.group_size, g.canonical_id FROM k JOIN g USING (email_key)
"""


def brand_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Brand names that collide once case, surrounding space and Unicode form are ignored."""
    t = open_tables(spark, folder)
    keyed = t.brands.select("brand_id", "brand_name", name_key("brand_name").alias("name_key"))
    return (keyed.groupBy("name_key")
            .agg(F.sort_array(F.collect_set("brand_id")).alias("brand_ids"),
                 F.sort_array(F.collect_set("brand_name")).alias("names"))
            .where(F.size("brand_ids") > 1))


BRAND_NAME_COLLISIONS_SQL = r"""
WITH k AS (SELECT brand_id, brand_name,
                  lower(regexp_replace(regexp_replace(nfc_normalize(brand_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                    AS name_key
           FROM brands)
SELECT name_key, list_sort(list_distinct(list(brand_id))) AS brand_ids,
       list_sort(list_distinct(list(brand_name))) AS names
FROM k GROUP BY name_key HAVING count(DISTINCT brand_id) > 1
"""


def product_name_year_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose name ends in a model year (' - YYYY') that differs from model_year."""
    t = open_tables(spark, folder)
    year_text = F.regexp_extract("product_name", r"(?s)^.* - (\d{4})(?: .*)?$", 1)
    return (t.products.select("product_id", F.when(year_text != "", year_text.cast("int")).alias("name_year"),
                              "model_year")
            .where(F.col("name_year").isNotNull() & ~F.col("name_year").eqNullSafe(F.col("model_year"))))


PRODUCT_NAME_YEAR_MISMATCH_SQL = r"""
WITH y AS (
  SELECT product_id, model_year,
         CAST(NULLIF(regexp_extract(product_name, '^.* - (\d{4})(?: .*)?$', 1), '') AS INTEGER) AS name_year
  FROM products)
SELECT product_id, name_year, model_year FROM y
WHERE name_year IS NOT NULL AND (model_year IS NULL OR model_year <> name_year)
"""


def order_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export day: rows, new orders, updates, exact repeats and late arrivals.

    Identical rows are collapsed by a grouped count first (one of each set is
    kept, the rest are repeats); a kept row is 'new' when it is the earliest
    version of its order, and 'late' when exported more than 30 days after
    the order date.
    """
    t = open_tables(spark, folder)
    so = t.store_orders
    distinct = so.groupBy(*so.columns).agg(F.count(F.lit(1)).alias("copies"))
    first = so.groupBy("order_id").agg(F.min("updated_at").alias("first_export"))
    day = F.to_date("updated_at")
    return (distinct.join(first, "order_id")
            .groupBy(day.alias("export_day"))
            .agg(F.sum("copies").alias("rows"),
                 F.count_if(F.col("updated_at") == F.col("first_export")).alias("new_orders"),
                 F.count_if(F.col("updated_at") != F.col("first_export")).alias("updates"),
                 F.sum(F.col("copies") - 1).alias("repeats"),
                 F.count_if(F.datediff(day, F.col("order_date")) > 30).alias("late"))
            .select("export_day", *[F.col(c).cast("bigint") for c in
                                    ("rows", "new_orders", "updates", "repeats", "late")]))


ORDER_VERSION_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM store_orders GROUP BY ALL),
f AS (SELECT order_id, min(updated_at) AS first_export FROM store_orders GROUP BY order_id)
SELECT CAST(updated_at AS DATE) AS export_day, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) FILTER (WHERE updated_at = first_export) AS new_orders,
       count(*) FILTER (WHERE updated_at <> first_export) AS updates,
       CAST(sum(copies - 1) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE CAST(updated_at AS DATE) - order_date > 30) AS late
FROM d JOIN f USING (order_id) GROUP BY 1
"""

_EMAIL_FORM = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"
_ZIP_FORM = r"^[0-9]{5}\z"


def validated_customers(t: RetailTables) -> DataFrame:
    c = t.customers
    last = clean_name("last_name")
    mail = email_key("email")
    problem = (F.when(F.col("last_name").isNull() | (strip_ws("last_name") == ""), "missing_last_name")
               .when(mail.isNull() | (mail == ""), "missing_email")
               .when(~mail.rlike(_EMAIL_FORM), "bad_email")
               .when(F.col("zip_code").isNull() | ~F.col("zip_code").rlike(_ZIP_FORM), "bad_zip"))
    return c.select("customer_id", clean_name("first_name").alias("first_name_clean"),
                    last.alias("last_name_clean"), mail.alias("email_clean"), problem.alias("problem"),
                    "phone", "street", "city", "state", "zip_code")


def customers_validate(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Standardise customer records and flag missing or malformed contact fields.

    Names are trimmed, squeezed and put in composed Unicode form (case kept);
    emails trimmed and lower-cased.  ``problem`` is the first of
    missing_last_name, missing_email, bad_email, bad_zip.  The standardised
    table is written to ``output_dir/customers_clean`` and rows with a problem
    to ``output_dir/customers_quarantine``; the result is read back from them.
    """
    t = open_tables(spark, folder)
    out = output_dir or run_folder(spark, "customers_validate")
    checked = validated_customers(t)
    checked.write.mode("overwrite").parquet(f"{out}/customers_clean")
    stored = spark.read.parquet(f"{out}/customers_clean")
    stored.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{out}/customers_quarantine")
    return stored.select("customer_id", "first_name_clean", "last_name_clean", "email_clean", "problem")


CUSTOMERS_VALIDATE_SQL = r"""
WITH c AS (
  SELECT customer_id,
         regexp_replace(regexp_replace(nfc_normalize(first_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')
           AS first_name_clean,
         regexp_replace(regexp_replace(nfc_normalize(last_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')
           AS last_name_clean,
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_clean,
         last_name, zip_code
  FROM customers)
SELECT customer_id, first_name_clean, last_name_clean, email_clean,
       CASE WHEN last_name IS NULL OR regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '' THEN 'missing_last_name'
            WHEN email_clean IS NULL OR email_clean = '' THEN 'missing_email'
            WHEN NOT regexp_matches(email_clean, '^[^@\s]+@[^@\s]*\.[^@\s]*$') THEN 'bad_email'
            WHEN zip_code IS NULL OR NOT regexp_matches(zip_code, '^[0-9]{5}$') THEN 'bad_zip' END AS problem
FROM c
"""

# Rules of order_lines_validate, in the order they are checked.
LINE_RULES = ("null_quantity", "non_positive_quantity", "null_price", "null_discount",
              "discount_out_of_range", "unknown_order", "unknown_product", "repeat")
LINE_COLUMNS = ("order_id", "item_id", "product_id", "quantity", "list_price", "discount")


def line_reason(known_order: F.Column | None, known_product: F.Column, repeat: F.Column | None) -> F.Column:
    """First broken line rule, or NULL for a clean line."""
    reason = (F.when(F.col("quantity").isNull(), "null_quantity")
              .when(F.col("quantity") <= 0, "non_positive_quantity")
              .when(F.col("list_price").isNull(), "null_price")
              .when(F.col("discount").isNull(), "null_discount")
              .when((F.col("discount") < 0) | (F.col("discount") > 1), "discount_out_of_range"))
    if known_order is not None:
        reason = reason.when(~known_order, "unknown_order")
    reason = reason.when(~known_product, "unknown_product")
    if repeat is not None:
        reason = reason.when(repeat, "repeat")
    return reason


def label_lines(t: RetailTables) -> DataFrame:
    """All order lines with the first rule they break as ``reason``, NULL for accepted lines.

    Of a set of identical lines exactly one is not a 'repeat'.  Identical lines
    are counted with partial sums before the shuffle, looked up once, and
    listed again as often as they were there.
    """
    lines = t.order_items.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    orders = t.store_orders.select("order_id").distinct().withColumn("order_known", F.lit(True))
    products = t.table("products").select("product_id", F.lit(True).alias("product_known"))
    return (lines.join(orders, "order_id", "left")
            .join(products, "product_id", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .select(*LINE_COLUMNS, line_reason(F.col("order_known").isNotNull(),
                                               F.col("product_known").isNotNull(),
                                               F.col("copy") > 1).alias("reason")))


def order_lines_validate(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Split raw order lines into accepted lines and a quarantine with the first broken rule.

    Accepted lines go to ``output_dir/lines_clean``, the others with their
    reason to ``output_dir/lines_quarantine``, and the count per reason to
    ``output_dir/reason_counts``.
    """
    out = output_dir or run_folder(spark, "order_lines_validate")
    label_lines(open_tables(spark, folder)).write.mode("overwrite").parquet(f"{out}/lines_labelled")
    stored = spark.read.parquet(f"{out}/lines_labelled")
    stored.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/lines_clean")
    stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/lines_quarantine")
    stored.groupBy("reason").count().write.mode("overwrite").parquet(f"{out}/reason_counts")
    return stored


ORDER_LINES_VALIDATE_SQL = """
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_id, product_id, quantity, list_price, discount) AS copy
  FROM order_items)
SELECT order_id, item_id, product_id, quantity, list_price, discount,
       CASE WHEN quantity IS NULL THEN 'null_quantity'
            WHEN quantity <= 0 THEN 'non_positive_quantity'
            WHEN list_price IS NULL THEN 'null_price'
            WHEN discount IS NULL THEN 'null_discount'
            WHEN discount < 0 OR discount > 1 THEN 'discount_out_of_range'
            WHEN order_id NOT IN (SELECT order_id FROM store_orders) THEN 'unknown_order'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN copy > 1 THEN 'repeat' END AS reason
FROM l
"""
