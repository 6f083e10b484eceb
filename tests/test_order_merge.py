"""Batches of order versions merged into the current-orders table."""

import datetime as dt

from spokeline.plans.maintenance import merge_order_versions
from spokeline.schema import SCHEMAS
from spokeline.sources.snapshots import committed_versions, read_latest

DAY = dt.date(2019, 3, 1)


def versions(spark, *rows):
    """Order versions from (order_id, status, day of export)."""
    return spark.createDataFrame([(i, 5, status, DAY, DAY, None, 1, 2, dt.datetime(2019, 3, day)) for i, status, day in rows],
                                 SCHEMAS["store_orders"])


def test_small_batches_wait_beside_a_large_table(spark, tmp_path):
    root = str(tmp_path / "orders")

    def merge(*rows, fold_at=1.0):
        return {r.order_id: r.order_status for r in merge_order_versions(spark, root, versions(spark, *rows), fold_at).collect()}

    assert merge(*[(i, 1, 5) for i in range(8)]) == dict.fromkeys(range(8), 1)
    newer = [(0, 4, 9), (1, 4, 3), (9, 2, 5)]  # one newer, one older and one new order
    expected = dict.fromkeys(range(8), 1) | {0: 4, 9: 2}
    assert merge(*newer) == expected and merge(*newer) == expected
    assert committed_versions(spark, root) == [0]
    assert merge((2, 3, 9), (3, 3, 9)) == expected | {2: 3, 3: 3}
    assert committed_versions(spark, root) == [0, 1]
    assert merge((4, 3, 9)) == expected | {2: 3, 3: 3, 4: 3}
    merge((5, 3, 9), fold_at=0.0)
    table = {r.order_id: r.order_status for r in read_latest(spark, root).collect()}
    assert table == expected | {2: 3, 3: 3, 4: 3, 5: 3}
