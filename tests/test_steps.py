"""Each intermediate step agrees with its SQL statement in DuckDB."""

import datetime as dt

import pytest

from spokeline.plans import steps
from tests.oracle import assert_same

WITH_SQL = sorted(name[: -len("_SQL")].lower() for name in dir(steps) if name.endswith("_SQL") and
                  not name.startswith("_") and hasattr(steps, name[: -len("_SQL")].lower())
                  and getattr(steps, name[: -len("_SQL")].lower()).__module__ == steps.__name__)
PARAMETERS = {"fn_recency": {"as_of": dt.date(2019, 6, 30)}}


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_step_matches_sql(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    sql = getattr(steps, f"{name.upper()}_SQL")
    assert assert_same(getattr(steps, name)(spark, folder, **PARAMETERS.get(name, {})), folder, sql) > 0


def test_sort_keeps_its_order(spark, odd):
    rows = [(-r.list_price, r.product_id) for r in steps.sort_step(spark, odd).collect()]
    assert rows == sorted(rows)
