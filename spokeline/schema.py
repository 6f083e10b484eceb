"""Fixed schemas of the nine retail tables.

Ids are 64-bit, money is exact decimal, dates are dates and the export time of
an order version is a timestamp without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(4, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "brands": _struct(("brand_id", T.LongType()), ("brand_name", T.StringType())),
    "categories": _struct(("category_id", T.LongType()), ("category_name", T.StringType())),
    "stores": _struct(
        ("store_id", T.LongType()),
        ("store_name", T.StringType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("street", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("zip_code", T.StringType()),
    ),
    "staffs": _struct(
        ("staff_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("active", T.IntegerType()),
        ("store_id", T.LongType()),
        ("manager_id", T.LongType()),
    ),
    "products": _struct(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("brand_id", T.LongType()),
        ("category_id", T.LongType()),
        ("model_year", T.IntegerType()),
        ("list_price", MONEY),
    ),
    "stocks": _struct(("store_id", T.LongType()), ("product_id", T.LongType()), ("quantity", T.IntegerType())),
    "customers": _struct(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("street", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("zip_code", T.StringType()),
    ),
    "store_orders": _struct(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_status", T.IntegerType()),
        ("order_date", T.DateType()),
        ("required_date", T.DateType()),
        ("shipped_date", T.DateType()),
        ("store_id", T.LongType()),
        ("staff_id", T.LongType()),
        ("updated_at", T.TimestampNTZType()),
    ),
    "order_items": _struct(
        ("order_id", T.LongType()),
        ("item_id", T.IntegerType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("list_price", MONEY),
        ("discount", RATE),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Order status codes of store_orders.
STATUS_PENDING, STATUS_PROCESSING, STATUS_REJECTED, STATUS_COMPLETED = 1, 2, 3, 4
