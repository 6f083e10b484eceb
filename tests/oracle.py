"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from spokeline.schema import TABLE_NAMES


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = list((left - right).elements())[:5]
    only_d = list((right - left).elements())[:5]
    assert not only_s and not only_d, f"spark-only {only_s} reference-only {only_d}"
    return len(s_rows)
