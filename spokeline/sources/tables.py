"""Access to the retail tables of one snapshot folder.

A folder holds one Parquet file per table, named after the table.  Reads are
lazy; Catalyst prunes columns and pushes filters into each scan.

Joins carry no hints: Spark broadcasts a table when its size in bytes allows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.schema import SCHEMAS

DIMENSIONS = ("brands", "categories", "stores", "staffs", "products")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class RetailTables:
    """The nine tables of a snapshot, read from ``folder`` or given as frames."""

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    # Current orders already collapsed to one row per order_id (all columns),
    # e.g. written once for many analyses; None means collapse on demand.
    current: DataFrame | None = None
    # Relations that several analyses need (see ``plans/common``), already made
    # from these tables; those that are missing are computed on demand.
    shared: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            df = self.spark.read.parquet(table_path(self.folder, name))
            schema = SCHEMAS.get(name)
            if schema is not None:
                df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            self.frames[name] = df
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def open_tables(spark: SparkSession, folder: str | RetailTables) -> RetailTables:
    """The tables of the snapshot in ``folder``; an already opened snapshot is returned as it is."""
    if isinstance(folder, RetailTables):
        return folder
    return RetailTables(spark, folder)
