"""Current state of each order from the order-version extract.

``store_orders`` holds one row per exported version of an order; the current
state is the version with the latest ``updated_at``.  Rows equal in
``(order_id, updated_at)`` are exact copies, so any of them will do.

The reduction is one hash aggregate keyed by ``order_id``: ``max`` of the
export time plus ``max_by(column, updated_at)`` for every other column.  All
buffers are fixed width, so Spark keeps a HashAggregate with a map-side
partial step (versions of one order collapse before the shuffle) and no sort.
Order ids are not skewed (a handful of versions each), so the shuffle is even
however hot a store or customer is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_date", "required_date",
                 "shipped_date", "store_id", "staff_id", "updated_at")


def latest_versions(versions: DataFrame, key: str = "order_id", ts: str = "updated_at",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the values of its row with the greatest ``ts``.

    ``columns`` limits the carried columns (and so the scan) to what the caller
    needs; by default all columns are kept in their stored order.
    """
    wanted = list(columns) if columns is not None else [c for c in versions.columns]
    others = [c for c in wanted if c not in (key, ts)]
    aggs = [F.max(ts).alias(ts)] + [F.max_by(c, ts).alias(c) for c in others]
    out = versions.groupBy(key).agg(*aggs)
    order = [c for c in ([key] + wanted) if c in out.columns]
    seen: list[str] = []
    for c in order:
        if c not in seen:
            seen.append(c)
    if ts not in wanted:
        seen = [c for c in seen if c != ts]
    return out.select(*seen)


def current_orders(store_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per order_id the store_orders row with the latest updated_at."""
    return latest_versions(store_orders, "order_id", "updated_at", columns)
