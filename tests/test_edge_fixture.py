"""Hand-worked results on a tiny invented snapshot with the awkward cases.

The rows below are made up for this test: a name under two ids, a product
never sold, an order shipped on its required date, an 18-month span and a
17-month span across a month end, a same-day tie, a half cent, a repeated
line, orders without lines and a customer without orders.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from spokeline.plans import baskets, customers, products, quality, stores
from spokeline.schema import SCHEMAS

AS_OF = dt.date(2019, 1, 1)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = {
        "brands": [(1, "Acme"), (2, "Bolt")],
        "categories": [(1, "Road"), (2, "Kids")],
        "stores": [(1, "North", None, None, "1 Main", "Northton", "NA", "00001"),
                   (2, "South", None, None, "2 Main", "Southton", "NA", "00002"),
                   (3, "East", None, None, "3 Main", "Eastton", "NA", "00003")],
        "customers": [(1, "Ann", "Ash"), (2, "Bo", "Birch"), (3, "Cy", None), (4, "Di", "Dale"), (5, "Ed", "Elm"),
                      (6, "Flo", "Fir")],
        "products": [(9, "Alpha", 1, 1, 2017, D("100.00")), (10, "Beta", 2, 2, 2017, D("50.00")),
                     (11, "Alpha", 1, 2, 2017, D("100.00")), (12, "Gamma", 2, 1, 2018, D("9000.00")),
                     (13, "Delta", 1, 1, 2019, D("10.00"))],
        "staffs": [(1, "Sam", "Staff", "sam@shop.example", None, 1, 1, None)],
        "stocks": [],
        "store_orders": [
            (1, 1, 1, "2016-01-15", "2016-01-18", "2016-01-18"), (2, 1, 2, "2017-07-15", "2017-07-18", "2017-07-19"),
            (3, 2, 1, "2016-08-31", "2016-09-03", "2016-09-01"), (4, 2, 1, "2018-02-28", "2018-03-03", "2018-03-05"),
            (5, 3, 1, "2018-06-01", "2018-06-04", None), (6, 3, 1, "2018-06-01", "2018-06-04", "2018-06-02"),
            (7, 4, 1, "2016-01-01", "2016-01-04", "2016-01-02"), (8, 4, 1, "2018-01-01", None, "2018-01-02"),
            (9, 4, 2, "2018-07-01", "2018-07-04", None), (10, 6, 3, "2018-08-01", "2018-08-04", "2018-08-02")],
        "order_items": [
            (1, 1, 9, 1, D("100.00"), D("0.00")), (1, 2, 10, 2, D("50.00"), D("0.10")),
            (1, 3, 11, 1, D("100.00"), D("0.20")), (2, 1, 12, 1, D("9730.00"), D("0.00")),
            (3, 1, 12, 2, D("9000.00"), D("0.05")), (4, 1, 9, 1, D("100.00"), D("0.00")),
            (4, 2, 10, 1, D("50.00"), D("0.00")), (5, 1, 10, 1, D("2.01"), D("0.50")),
            (6, 1, 9, 1, D("100.00"), D("0.00")), (7, 1, 9, 1, D("100.00"), D("0.10")),
            (8, 1, 9, 1, D("100.00"), D("0.00")), (8, 2, 10, 1, D("50.00"), D("0.00")),
            (8, 2, 10, 1, D("50.00"), D("0.00"))],
    }
    for name, data in rows.items():
        schema = SCHEMAS[name]
        if name == "customers":
            data = [r + (None,) * 6 for r in data]
        if name == "store_orders":
            data = [(o, c, 4, _d(od), _d(rd), _d(sd), s, 1, dt.datetime.fromisoformat(od))
                    for o, c, s, od, rd, sd in data]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_retention(spark, edge):
    assert sorted(rows(customers.customer_retention(spark, edge))) == [("New", 1), ("Repeat", 4)]
    got = rows(customers.store_retention(spark, edge))
    assert got[0] == ("North", 3, 1, 4, D("75.00"))
    assert sorted(got[1:]) == [("East", 0, 1, 1, D("0.00")), ("South", 0, 2, 2, D("0.00"))]


def test_frequency_and_spend(spark, edge):
    assert rows(customers.most_frequent_customers(spark, edge)) == [(4, "Di", "Dale", 3)]
    assert [(r[0], r[3]) for r in rows(customers.top_spenders(spark, edge))] == [
        (2, D("17250.00")), (1, D("10000.00")), (4, D("290.00")), (3, D("101.01"))]
    value = [(r[0], r[3], r[4], r[5]) for r in rows(customers.customer_order_value(spark, edge))]
    assert value == [(2, 2, D("17250"), D("8625.00")), (1, 2, D("10000"), D("5000.00")),
                     (4, 3, D("290"), D("96.67")), (3, 2, D("101.005"), D("50.50"))]
    assert [(r[0], r[3], r[5]) for r in rows(customers.frequent_customer_order_value(spark, edge))] == [
        (4, 3, D("96.67"))]


def test_customer_report_and_segments(spark, edge):
    rep = {r.customer_id: r for r in customers.customer_report(spark, edge, as_of=AS_OF).collect()}
    assert set(rep) == {1, 2, 3, 4}
    assert (rep[1].customer_label, rep[1].life_span, rep[1].recency, rep[1].total_revenue) == ("VIP", 18, 17, D("10000"))
    assert (rep[2].customer_label, rep[2].life_span, rep[2].recency) == ("New", 17, 10)
    assert (rep[3].customer_label, rep[3].life_span, rep[3].avg_monthly_spend, rep[3].customer_name) == (
        "New", 0, None, None)
    assert (rep[4].customer_label, rep[4].total_orders, rep[4].total_quantity_purchased, rep[4].total_products) == (
        "Regular", 2, 4, 2)
    assert round(rep[4].avg_monthly_spend, 6) == 12.083333
    seg = {r.customer_label: r for r in customers.customer_segment_summary(spark, edge, as_of=AS_OF).collect()}
    assert (seg["New"].total_customers, seg["New"].total_revenue, seg["New"].total_orders) == (2, D("17351.01"), 4)
    assert round(seg["New"].avg_monthly_spend, 6) == 1014.705882
    assert (seg["VIP"].total_revenue, seg["Regular"].total_revenue) == (D("10000.00"), D("290.00"))


def test_store_views(spark, edge):
    annual = {(r.year, r.store_name): r.revenue for r in stores.annual_store_revenue(spark, edge).collect()}
    assert annual == {(2016, "North"): D("17460.00"), (2016, "South"): D("0.00"), (2016, "East"): D("0.00"),
                      (2017, "North"): D("0.00"), (2017, "South"): D("9730.00"), (2017, "East"): D("0.00"),
                      (2018, "North"): D("451.01"), (2018, "South"): D("0.00"), (2018, "East"): D("0.00")}
    assert rows(stores.top_categories_per_store(spark, edge)) == [
        ("North", 1, "Road", D("17590.00")), ("North", 2, "Kids", D("321.01")), ("South", 1, "Road", D("9730.00"))]
    assert rows(stores.order_date_range(spark, edge)) == [(dt.date(2016, 1, 1), dt.date(2018, 8, 1))]
    assert sorted(rows(stores.delivery_performance(spark, edge))) == [
        ("East", 1, 0, 0, D("0.00")), ("North", 4, 1, 2, D("25.00")), ("South", 0, 1, 1, None)]


def test_product_views(spark, edge):
    assert rows(products.brand_units(spark, edge)) == [("Bolt", 9), ("Acme", 6)]
    assert rows(products.brand_revenue(spark, edge)) == [("Bolt", D("27071.01")), ("Acme", D("570.00"))]
    assert rows(products.brand_discounts(spark, edge)) == [("Bolt", 9, D("911.01")), ("Acme", 6, D("30.00"))]
    assert rows(products.category_discounts(spark, edge)) == [
        ("Road", 7, D("0.00"), D("900.00"), D("130.00")), ("Kids", 6, D("0.00"), D("20.00"), D("5.17"))]
    assert rows(products.product_revenue_per_unit(spark, edge)) == [
        ("Gamma", D("8943.33")), ("Alpha", D("98.00")), ("Alpha", D("80.00")), ("Beta", D("40.17"))]
    assert rows(products.unsold_products(spark, edge)) == [(13, "Delta", D("10.00"))]


def test_baskets(spark, edge):
    assert rows(baskets.repeat_order_categories(spark, edge)) == [("Road", 4), ("Kids", 3)]
    by_id = rows(baskets.product_pairs_by_id(spark, edge))
    assert by_id[0] == (9, "Alpha", 10, "Beta", 4)
    assert sorted(by_id[1:]) == [(9, "Alpha", 11, "Alpha", 1), (10, "Beta", 11, "Alpha", 1)]
    assert sorted(rows(baskets.product_pairs_by_name(spark, edge))) == [
        ("Alpha", "Alpha", 1), ("Alpha", "Beta", 4), ("Beta", "Alpha", 1)]


def test_catalog_checks(spark, edge):
    assert rows(quality.ids_with_many_names(spark, edge)) == []
    assert rows(quality.names_with_many_ids(spark, edge)) == [("Alpha", 2)]
    assert rows(quality.duplicate_name_id_lists(spark, edge)) == [("Alpha", "9,11")]
