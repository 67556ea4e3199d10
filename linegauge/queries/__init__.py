"""Predefined queries and dry runs. Each takes a SparkSession and a folder of `NAME.parquet` tables.

The input folder is never modified. Writes go to a scratch warehouse that is seeded from the
folder's tables and lasts until the application exits. Each module has a companion `_sql` module
with equivalent DuckDB queries for the results that can be expressed in SQL.
"""
