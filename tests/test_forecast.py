"""The spend forecast beats simple forecasts and uses nothing from the time it predicts."""

import datetime as dt
import os

from spokeline.plans import forecast
from spokeline.sources.tables import RetailTables, open_tables
from tests.conftest import data_root
from tests.oracle import duck_rows

# Actual spend, the half-year before, and all earlier spend of each customer with an earlier order.
SPEND_SQL = """
WITH cur AS (SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
v AS (SELECT order_id, sum(quantity * list_price * (1 - discount)) AS v FROM order_items GROUP BY 1)
SELECT customer_id, coalesce(sum(v) FILTER (WHERE order_date BETWEEN '2018-07-01' AND '2018-12-31'), 0)::DOUBLE,
       coalesce(sum(v) FILTER (WHERE order_date BETWEEN '2018-01-01' AND '2018-06-30'), 0)::DOUBLE,
       coalesce(sum(v) FILTER (WHERE order_date < '2018-07-01'), 0)::DOUBLE
FROM cur LEFT JOIN v USING (order_id) WHERE customer_id IN (SELECT customer_id FROM customers) AND customer_id <> 1
GROUP BY 1 HAVING min(order_date) < '2018-07-01'
"""


def test_forecast_beats_simple_ones(spark):
    for name in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root(), name)
        got = {r.customer_id: r.expected_spend for r in forecast.customer_spend_forecast(spark, folder).collect()}
        rows = duck_rows(folder, SPEND_SQL)[1]
        assert set(got) == {r[0] for r in rows} and min(got.values()) >= 0
        mean = sum(r[2] for r in rows) / len(rows)

        def error(guess):
            return sum((guess(r) - r[1]) ** 2 for r in rows) / len(rows)

        assert error(lambda r: got[r[0]]) < 0.97 * min(error(lambda r: mean), error(lambda r: r[3] / 5)), name


def test_later_orders_change_nothing_and_few_orders_suffice(spark, odd):
    def with_orders(condition):
        t = open_tables(spark, odd)
        return RetailTables(spark, odd, {"store_orders": t.store_orders.where(condition)})

    def rounded(t, start):
        return {r[0]: round(r[1], 3) for r in forecast.customer_spend_forecast(spark, t, start).collect()}

    start = dt.date(2018, 1, 1)
    # An order belongs to the time of its current version.
    early = f"order_id NOT IN (SELECT order_id FROM parquet.`{odd}/store_orders.parquet` WHERE order_date >= '2018-01-01')"
    assert rounded(with_orders(early), start) == rounded(with_orders("true"), start)
    first = rounded(with_orders("order_date < '2016-02-01'"), dt.date(2016, 2, 1))
    assert first and min(first.values()) >= 0
    assert rounded(with_orders("false"), start) == {}
