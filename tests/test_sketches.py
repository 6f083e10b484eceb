"""Approximate results stay within their stated error of exact answers computed by brute force."""

import math

import pytest

from spokeline.plans import sketches
from spokeline.plans.common import CURRENT_ORDERS_SQL, REVENUE_SQL
from tests.oracle import duck_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_monthly_active_customers_within_five_percent(spark, folder):
    got = {(r.store_id, r.month): (r.orders, r.approx_customers)
           for r in sketches.approx_monthly_active_customers(spark, folder).collect()}
    _, exact = duck_rows(folder, """
        SELECT store_id, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT order_id),
               count(DISTINCT customer_id) FROM store_orders GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for store, month, orders, customers in exact:
        g_orders, g_customers = got[(store, month)]
        assert g_orders == orders
        assert abs(g_customers - customers) <= 0.05 * customers


def test_order_value_quantiles_rank_bound(spark, folder):
    got = sketches.approx_order_value_quantiles(spark, folder).collect()
    _, rows = duck_rows(folder, f"""
        WITH {CURRENT_ORDERS_SQL},
        v AS (SELECT order_id, coalesce(sum({REVENUE_SQL}), 0) AS value FROM order_items i GROUP BY order_id)
        SELECT o.store_id, v.value FROM v JOIN cur o USING (order_id)""")
    per_store = {}
    for store, value in rows:
        per_store.setdefault(store, []).append(value)
    assert len(got) == len(per_store)
    for r in got:
        values = sorted(per_store[r.store_id])
        n = len(values)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r.store_id, q, est)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_exact_set(spark, folder):
    got = {r.product_id: r.est_lines for r in sketches.heavy_hitter_products(spark, folder).collect()}
    _, rows = duck_rows(folder, "SELECT product_id, count(*) FROM order_items GROUP BY 1")
    n = sum(c for _, c in rows)
    must = {p for p, c in rows if c >= 0.01 * n}
    assert must <= set(got)
    counts = dict(rows)
    for p, est in got.items():
        assert counts[p] >= 0.009 * n
        assert abs(est - counts[p]) <= 0.001 * n


def test_store_similarity_within_005(spark, folder):
    got = {(r.store_a, r.store_b): r.est_jaccard
           for r in sketches.approx_store_customer_similarity(spark, folder).collect()}
    _, rows = duck_rows(folder, """
        WITH v AS (SELECT DISTINCT store_id, customer_id FROM store_orders WHERE customer_id IS NOT NULL),
        s AS (SELECT DISTINCT store_id FROM store_orders),
        n AS (SELECT store_id, count(*) AS n FROM v GROUP BY 1),
        i AS (SELECT a.store_id AS sa, b.store_id AS sb, count(*) AS k FROM v a JOIN v b
              ON a.customer_id = b.customer_id AND a.store_id < b.store_id GROUP BY 1, 2)
        SELECT x.store_id, y.store_id, coalesce(i.k, 0), coalesce(na.n, 0), coalesce(nb.n, 0)
        FROM s x JOIN s y ON x.store_id < y.store_id
        LEFT JOIN i ON i.sa = x.store_id AND i.sb = y.store_id
        LEFT JOIN n na ON na.store_id = x.store_id LEFT JOIN n nb ON nb.store_id = y.store_id""")
    assert len(got) == len(rows)
    for a, b, k, na, nb in rows:
        union = na + nb - k
        exact = k / union if union else 0.0
        assert abs(got[(a, b)] - exact) <= 0.05


def test_stratified_sample_is_reproducible_and_bounded(spark, folder):
    k = 200
    first = sketches.stratified_order_sample(spark, folder, k=k, seed=5)
    again = sketches.stratified_order_sample(spark, folder, k=k, seed=5)
    rows = first.collect()
    assert sorted(r.order_id for r in rows) == sorted(r.order_id for r in again.collect())
    assert len({r.order_id for r in rows}) == len(rows)
    _, sizes = duck_rows(folder, f"WITH {CURRENT_ORDERS_SQL} SELECT store_id, count(*) FROM cur GROUP BY 1")
    kept = {}
    for r in rows:
        kept[r.store_id] = kept.get(r.store_id, 0) + 1
    for store, n in sizes:
        p = min(1.0, k / n)
        if p == 1.0:
            assert kept.get(store, 0) == n
        else:
            sd = math.sqrt(n * p * (1 - p))
            assert abs(kept.get(store, 0) - n * p) <= 4 * sd
