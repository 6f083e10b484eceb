"""Loading a folder of CSV extracts, one file per table, into typed tables.

The extracts carry a header row; columns may come in any order, the text
``NULL`` stands for a missing value and quotes inside quoted text are
doubled.  Each file is read with every column as text.  Known tables are then
cast by column *name* to their fixed types, so a zip code keeps its leading
zero and money stays an exact decimal.  Tables nobody has declared get types
that all their values fit.

A file is read by one task only if some of its records really go over several
lines; otherwise Spark splits it.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.schema import SCHEMAS
from spokeline.sources.outputs import run_folder
from spokeline.sources.snapshots import list_files
from spokeline.sources.type_inference import ColumnSummary, summarise_columns, typed

SUMMARY = "table_name string, column_name string, data_type string, row_count bigint, null_count bigint"


def has_long_records(spark: SparkSession, path: str) -> bool:
    """Whether quoted text in the file goes on over a line break: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_extract(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """One CSV extract, typed by column name when ``table`` is a known table, else all text."""
    schema = SCHEMAS.get(table or "")
    plain = schema is not None and not any(f.dataType.typeName() == "string" for f in schema.fields)
    multiline = not plain and has_long_records(spark, path)
    raw = (spark.read.option("header", True).option("nullValue", "NULL").option("quote", '"')
           .option("escape", '"').option("multiLine", multiline).option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).csv(path))
    if schema is None:
        return raw
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """``(table name, path)`` of the ``.csv`` files directly in ``folder``; subfolders are not entered."""
    out = []
    for path, is_dir in list_files(spark, folder):
        name = posixpath.basename(path)
        if not is_dir and name.lower().endswith(".csv"):
            out.append((name[: -len(".csv")], path))
    return sorted(out)


def _load(spark: SparkSession, folder: str, output_dir: str) -> tuple[list[str], list[tuple[str, ColumnSummary]]]:
    """Register every CSV file as a typed table; their names, and the columns of those that nobody declared."""
    names, found = [], []
    for table, path in csv_files(spark, folder):
        extract = read_extract(spark, path, table)
        if table not in SCHEMAS:
            columns = summarise_columns(extract)
            found += [(table, c) for c in columns]
            extract = typed(extract, columns)
        if extract.columns:
            extract.write.mode("overwrite").parquet(f"{output_dir}/{table}")
            extract = spark.read.parquet(f"{output_dir}/{table}")
        extract.createOrReplaceTempView(f"`{table}`")
        names.append(table)
    return names, found


def csv_folder_load(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Load every ``<table>.csv`` directly in ``folder`` and list what was loaded.

    Each file becomes a Parquet table under ``output_dir/<table>`` (by default
    a fresh run folder under the shared checkpoint root), registered as the
    temporary view ``<table>``, so later queries read the typed copy instead
    of parsing the text again.  Returns one row per loaded file with its
    number of data rows, taken from the registered views.
    """
    loaded, _ = _load(spark, folder, output_dir or run_folder(spark, "csv_folder_load"))
    counts = [spark.table(f"`{name}`").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in loaded]
    return reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "table_name string, row_count bigint"))


def csv_unknown_tables_load(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Load every CSV file directly in ``folder`` as ``csv_folder_load`` does, and describe the tables nobody declared.

    One row per column of such a table: the type that all its values fit
    (see ``type_inference``), the table's rows and the column's nulls.
    """
    _, found = _load(spark, folder, output_dir or run_folder(spark, "csv_unknown_tables_load"))
    return spark.createDataFrame([(t, c.name, c.data_type, c.row_count, c.null_count) for t, c in found], SUMMARY)
