"""Entity resolution equals union-find over shared keys; the export writes every analysis."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from spokeline.plans import common, customers, export, people
from tests.oracle import duck_rows


def _key(v):
    if v is None:
        return None
    folded = "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c))
    return " ".join(folded.split()).lower()


def test_entity_resolution_matches_union_find(spark, odd):
    got = {r.customer_id: (r.person_id, r.records) for r in people.customer_entity_resolution(spark, odd).collect()}
    _, rows = duck_rows(odd, "SELECT customer_id, first_name, last_name, email, street, zip_code FROM customers")
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for cid, first, last, email, street, zip_code in rows:
        keys = []
        if email is not None and email.strip().lower():
            keys.append("e:" + email.strip().lower())
        if last is not None and street is not None and zip_code is not None:
            keys.append(f"n:{_key(first) or ''} {_key(last)}@{_key(street)}|{zip_code.strip()}")
        for k in keys:
            groups.setdefault(k, []).append(cid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    want = {cid: (min(ms), len(ms)) for ms in comps.values() for cid in ms}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def _rounded(df):
    """Doubles rounded, so sums taken in another order still compare equal."""
    return df.select(*[F.round(f.name, 6).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
                       for f in df.schema.fields])


def test_export_writes_each_analysis(spark, sf001, tmp_path):
    listed = {r.table_name: r.row_count for r in export.analysis_results_export(spark, sf001, str(tmp_path), as_of=dt.date(2019, 6, 30)).collect()}
    analyses = export.snapshot_analyses(dt.date(2019, 6, 30))
    assert set(listed) == {"current_orders", *analyses}
    assert all(n > 0 for name, n in listed.items() if name != "ids_with_many_names")
    assert listed["brand_units"] == spark.read.parquet(str(tmp_path / "brand_units")).count()
    for name, fn in analyses.items():
        written = _rounded(spark.read.parquet(str(tmp_path / name)))
        direct = _rounded(fn(spark, sf001))
        assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0, name


def test_export_counts_product_pairs_once(spark, sf001, tmp_path, monkeypatch):
    calls, count = [], common.line_pair_counts
    monkeypatch.setattr(common, "line_pair_counts", lambda lines: calls.append(lines) or count(lines))
    export.analysis_results_export(spark, sf001, str(tmp_path), as_of=dt.date(2019, 6, 30))
    assert len(calls) == 1
    assert spark.table(customers.REPORT_VIEW).count() == spark.read.parquet(str(tmp_path / "customer_report")).count()
