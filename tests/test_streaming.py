"""Streams resume after a stop in the middle of a write and keep one row per key."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from spokeline.schema import SCHEMAS
from spokeline.streaming import jobs

DAY = dt.date(2019, 3, 1)


def version(order_id, shipped_after, exported, status=4):
    shipped = None if shipped_after is None else DAY + dt.timedelta(days=shipped_after)
    row = {"order_id": order_id, "customer_id": 5, "order_status": status, "order_date": DAY, "required_date": DAY,
           "shipped_date": shipped, "store_id": 1, "staff_id": 2, "updated_at": dt.datetime(2019, 3, exported)}
    return tuple(row[c] for c in SCHEMAS["store_orders"].fieldNames())


def land(spark, folder, *rows):
    spark.createDataFrame(list(rows), SCHEMAS["store_orders"]).coalesce(1).write.mode("append").parquet(folder)


def stop_in_first_write(monkeypatch, name, state, table):
    """Make the job's first micro-batch stop after it has created its output folder, before any file."""
    def stop(*args, **kwargs):
        (state / table / "batch=0").mkdir(parents=True)
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, name, stop)


def test_alerts_after_a_stop_and_a_late_arrival(spark, tmp_path, monkeypatch):
    landing, state = str(tmp_path / "landing"), tmp_path / "state"
    land(spark, landing, version(1, 4, 9), version(1, 4, 9), version(2, 0, 9), version(3, None, 9))
    with monkeypatch.context() as m:
        stop_in_first_write(m, "earliest_alerts", state, "late_versions")
        with pytest.raises(StreamingQueryException):
            jobs.stream_late_shipment_alerts(spark, landing, str(state))
    jobs.stream_late_shipment_alerts(spark, landing, str(state))
    land(spark, landing, version(1, 2, 7), version(2, 1, 10))  # an earlier export of order 1 arrives last
    alerts = jobs.stream_late_shipment_alerts(spark, landing, str(state))
    assert sorted((r.order_id, r.days_late, r.alert_time.day) for r in alerts.collect()) == [(1, 2, 7), (2, 1, 10)]
    assert [f.dataType.simpleString() for f in alerts.schema][-2:] == ["int", "timestamp_ntz"]


def test_current_orders_after_a_stop(spark, tmp_path, monkeypatch):
    landing, state = str(tmp_path / "landing"), tmp_path / "state"
    land(spark, landing, version(1, 4, 9, status=4), version(2, 0, 9, status=1))
    with monkeypatch.context() as m:
        stop_in_first_write(m, "latest_versions", state, "order_versions")
        with pytest.raises(StreamingQueryException):
            jobs.stream_orders_current(spark, landing, str(state))
    jobs.stream_orders_current(spark, landing, str(state))
    land(spark, landing, version(1, 4, 7, status=2), version(2, 0, 10, status=4))
    current = jobs.stream_orders_current(spark, landing, str(state))
    assert sorted((r.order_id, r.order_status, r.updated_at.day) for r in current.collect()) == [(1, 4, 9), (2, 4, 10)]


def test_nothing_has_landed_yet(spark, tmp_path):
    orders, lines = str(tmp_path / "orders"), str(tmp_path / "lines")
    (tmp_path / "orders").mkdir()
    (tmp_path / "lines").mkdir()
    products = spark.createDataFrame([(1,)], "product_id long")
    results = [jobs.stream_hourly_store_activity(spark, orders, str(tmp_path / "a")),
               jobs.stream_daily_product_units(spark, orders, lines, str(tmp_path / "b")),
               jobs.stream_customer_spend(spark, orders, lines, str(tmp_path / "c")),
               jobs.stream_order_lines_quarantine(spark, lines, products, str(tmp_path / "d"))]
    assert [r.count() for r in results] == [0, 0, 0, 0]
    land(spark, orders, version(1, 4, 9))
    assert jobs.stream_hourly_store_activity(spark, orders, str(tmp_path / "a")).first().versions == 1


def test_quarantine_leaves_the_declared_line_columns_alone(spark, tmp_path):
    declared = list(SCHEMAS["order_items"].fieldNames())
    landing = str(tmp_path / "landing")
    products = spark.createDataFrame([(7,)], "product_id long")
    line = {"order_id": 1, "item_id": 1, "product_id": 7, "quantity": 2, "list_price": Decimal("5.00"),
            "discount": Decimal("0.10")}
    rows = [tuple((line | change)[c] for c in declared) for change in ({}, {"quantity": 0}, {"product_id": 8})]
    spark.createDataFrame(rows, SCHEMAS["order_items"]).write.parquet(landing)
    for _ in range(2):
        labelled = jobs.stream_order_lines_quarantine(spark, landing, products, str(tmp_path / "state"))
        assert labelled.columns == [*declared, "reason"]
        assert sorted(str(r.reason) for r in labelled.collect()) == ["None", "non_positive_quantity", "unknown_product"]
    assert SCHEMAS["order_items"].fieldNames() == declared


def test_versions_are_dealt_by_order_before_they_are_reduced(spark, tmp_path, monkeypatch):
    reduced, latest = [], jobs.latest_versions

    def watch(versions, *args):
        reduced.append(versions.rdd.getNumPartitions())
        return latest(versions, *args)

    monkeypatch.setattr(jobs, "latest_versions", watch)
    land(spark, str(tmp_path / "landing"), version(1, 4, 9), version(2, 0, 9))
    assert jobs.stream_orders_current(spark, str(tmp_path / "landing"), str(tmp_path / "state")).count() == 2
    assert reduced and min(reduced) == spark.sparkContext.defaultParallelism
