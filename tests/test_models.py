"""Mined patterns are exact, and learned models meet their quality laws on held-out data."""

import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
import pytest

from spokeline.plans import customers, mining
from spokeline.plans.common import CURRENT_ORDERS_SQL, REVENUE_SQL
from tests.oracle import assert_same, duck_rows

AS_OF = dt.date(2019, 6, 30)


def test_association_rules_match_pair_counts(spark, sf001):
    assert assert_same(mining.product_association_rules(spark, sf001), sf001,
                       mining.PRODUCT_ASSOCIATION_RULES_SQL) > 0


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_frequent_sets_are_exactly_the_frequent_ones(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = {tuple(r["items"]): r["orders"] for r in mining.frequent_product_sets(spark, folder).collect()}
    _, rows = duck_rows(folder, "SELECT order_id, list(DISTINCT product_id) FROM order_items GROUP BY 1")
    baskets = [sorted(items) for _, items in rows]
    threshold = math.ceil(0.002 * len(baskets) - 1e-9)
    largest = max(len(k) for k in got)
    for size in range(1, largest + 2):
        counts = Counter(c for b in baskets for c in itertools.combinations(b, size))
        want = {k: v for k, v in counts.items() if v >= threshold}
        assert want == {k: v for k, v in got.items() if len(k) == size}


def _features(folder):
    _, rows = duck_rows(folder, f"""
        WITH {CURRENT_ORDERS_SQL},
        l AS (SELECT order_id, sum({REVENUE_SQL}) AS revenue FROM order_items i GROUP BY order_id)
        SELECT o.customer_id, DATE '2019-06-30' - max(o.order_date), count(*), coalesce(sum(l.revenue), 0)
        FROM cur o LEFT JOIN l USING (order_id)
        WHERE o.customer_id IN (SELECT customer_id FROM customers) GROUP BY 1""")
    ids = [r[0] for r in rows]
    x = np.log1p(np.maximum(np.array([[float(v) for v in r[1:]] for r in rows]), 0.0))
    return ids, (x - x.mean(axis=0)) / x.std(axis=0)


def _lloyd_cost(x, k, seed):
    """Within-cluster squared distance of plain Lloyd iterations from a k-means++ start."""
    rng = np.random.default_rng(seed)
    centres = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = ((x[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        centres.append(x[rng.choice(len(x), p=d2 / d2.sum())])
    centres = np.array(centres)
    for _ in range(300):
        labels = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[labels == j].mean(axis=0) if np.any(labels == j) else centres[j] for j in range(k)])
        if np.allclose(new, centres, atol=1e-12, rtol=0):
            break
        centres = new
    return float(((x - centres[labels]) ** 2).sum())


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
