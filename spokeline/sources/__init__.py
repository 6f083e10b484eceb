"""Reading the retail tables: Parquet snapshots, CSV extract folders and daily extract files."""
