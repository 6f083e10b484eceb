"""CSV files of undeclared tables get types that all their values fit.  All values are made up for the tests."""

import pytest

from spokeline.sources import csv_folder
from spokeline.sources.type_inference import summarise_columns

CASES = {
    "bigint": ["0", "-7", "9223372036854775807", None],
    "double": ["1", "0.05", "-12345678901234.5", None],
    "date": ["2024-02-29", "0001-01-01"],
    "timestamp_ntz": ["2024-02-29 23:59:59.123456", "2024-01-01T00:00"],
}
TEXT = ["01234", "+1", "1e3", " 1", "1 ", "1\n", "", "9223372036854775808", "1234567890123456.5", "2023-02-29", "2024-1-1",
        "2024-01-01 24:00:00", "2024-01-01 ", "NaN", "1.", ".5", "٣"]


@pytest.mark.parametrize("expected", CASES)
def test_a_column_gets_the_first_type_that_all_values_fit(spark, expected):
    rows = spark.createDataFrame([(v,) for v in CASES[expected]], "`a.b` string").repartition(3)
    found = summarise_columns(rows)[0]
    assert (found.name, found.data_type, found.row_count) == ("a.b", expected, len(CASES[expected]))
    assert found.null_count == CASES[expected].count(None)


def test_values_that_a_type_would_change_stay_text(spark):
    wide = spark.createDataFrame([tuple(TEXT), tuple(None for _ in TEXT)], ", ".join(f"c{i} string" for i in range(len(TEXT))))
    assert {c.data_type for c in summarise_columns(wide)} == {"string"}
    assert {c.data_type for c in summarise_columns(wide.where("c0 IS NULL"))} == {"string"}
    # One value of another type is enough, and a date is no time.
    mixed = spark.createDataFrame([("1", "2024-01-01", "1")] * 50 + [("x", "2024-01-01 10:00:00", "0.5")], "a string, b string, c string")
    assert [c.data_type for c in summarise_columns(mixed)] == ["string", "string", "double"]


def test_load_registers_every_file_with_its_types(spark, tmp_path):
    (tmp_path / "visits.csv").write_text('id,note,day,zip\n1,"two\nlines, ""quoted""",2024-05-01,"01234"\n"2","NULL",NULL,""\n')
    (tmp_path / "sensor readings.csv").write_text("at,value\n2024-05-01 10:00:00,1.5\n2024-05-01 11:00:00,2\n")
    (tmp_path / "headings.csv").write_text("a,b\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "stocks.csv").write_text("quantity,product_id,store_id\n5,7,1\n")
    found = csv_folder.csv_unknown_tables_load(spark, str(tmp_path), str(tmp_path / "out"))
    assert {tuple(r) for r in found.collect()} == {
        ("visits", "id", "bigint", 2, 0), ("visits", "note", "string", 2, 1), ("visits", "day", "date", 2, 1),
        ("visits", "zip", "string", 2, 0), ("sensor readings", "at", "timestamp_ntz", 2, 0),
        ("sensor readings", "value", "double", 2, 0), ("headings", "a", "string", 0, 0), ("headings", "b", "string", 0, 0)}
    visits = spark.table("visits").orderBy("id").collect()
    assert visits[0].note == 'two\nlines, "quoted"' and visits[0].zip == "01234" and visits[1].zip == ""
    assert spark.table("`sensor readings`").agg({"value": "sum"}).first()[0] == 3.5
    assert spark.table("empty").columns == [] and spark.table("stocks").first()[:] == (1, 7, 5)
    assert not csv_folder.has_long_records(spark, str(tmp_path / "sensor readings.csv"))
