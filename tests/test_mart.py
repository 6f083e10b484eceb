"""The sales mart: exact facts, complete dimensions, and releases that appear as a whole."""

import pytest
from pyspark.sql import functions as F

from spokeline.plans import mart
from spokeline.plans.people import customer_entity_resolution
from spokeline.plans.transfers import match_lines
from spokeline.sources.releases import latest_release, publish
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_mart_tables(spark, request, tmp_path, dataset):
    folder, out = request.getfixturevalue(dataset), str(tmp_path)
    fact = mart.sales_mart_build(spark, folder, out)
    accepted = assert_same(fact.drop("person_id"), folder, mart.SALES_FACT_SQL)

    def table(name):
        return spark.read.parquet(f"{latest_release(spark, out)}/{name}")

    # Every line is either in the facts or in quarantine.
    assert accepted + table("quarantine").count() == duck_rows(folder, "SELECT count(*) FROM order_items")[1][0][0]
    assert table("quarantine").where("reason IS NULL").count() == 0
    people = customer_entity_resolution(spark, folder)
    assert table("persons").count() == people.select("person_id").distinct().count()
    owners = spark.read.parquet(f"{folder}/store_orders.parquet").groupBy("order_id").agg(F.max_by("customer_id", "updated_at").alias("customer_id"))
    expected = owners.join(people, "customer_id", "left").select("order_id", F.col("person_id").alias("expected"))
    assert fact.join(expected, "order_id").where("NOT person_id <=> expected").count() == 0
    missing = {(r.dimension, r.missing_key): r.lines for r in table("missing_keys").collect()}
    for key, name in mart.KEYS.items():
        known = {r[0] for r in table(name).select(key).collect()}
        lines = {str(r[0]): r[1] for r in fact.groupBy(key).count().collect() if r[0] is not None and r[0] not in known}
        assert lines == {k: n for (d, k), n in missing.items() if d == name}


def test_a_stopped_release_is_never_seen(spark, tmp_path):
    root = str(tmp_path)
    assert latest_release(spark, root) is None

    def both(n, stop=False):
        def build(write):
            first = write("a", spark.range(n))
            if stop:
                raise RuntimeError("made to stop between two tables")
            write("b", first.selectExpr("id * 2 AS id"))
        return build

    def seen():
        folder = latest_release(spark, root)
        return [spark.read.parquet(f"{folder}/{t}").count() for t in "ab"]

    publish(spark, root, both(3))
    with pytest.raises(RuntimeError):
        publish(spark, root, both(5, stop=True))
    assert seen() == [3, 3]
    publish(spark, root, both(7))
    assert seen() == [7, 7]


def test_matched_lines_equal_unit_by_unit_matching(spark):
    # Made-up balances: equal sizes, a balanced item, one side only, and far more units than could be listed.
    balances = {1: {1: 5, 2: 5, 3: -4, 4: -4, 5: -9}, 2: {1: 3, 2: -3, 3: 0}, 3: {1: 7}, 4: {1: -7}, 5: {9: 2, 3: 1, 4: -1, 5: -1}}
    rows = [(i, s, b) for i, own in balances.items() for s, b in own.items()] + [(6, 1, 10**12), (6, 2, -(10**12) + 1)]
    table = spark.createDataFrame(rows, "item long, store long, balance long")
    got = {tuple(r)[:3]: r.units for r in match_lines(table, "item", "store", "balance").collect()}
    expected = {(6, 1, 2): 10**12 - 1}
    for item, own in balances.items():
        sides = [[s for b, s in sorted((-abs(b), s) for s, b in own.items() if b * sign > 0) for _ in range(-b)] for sign in (1, -1)]
        for giver, taker in zip(*sides):
            expected[item, giver, taker] = expected.get((item, giver, taker), 0) + 1
    assert got == expected
