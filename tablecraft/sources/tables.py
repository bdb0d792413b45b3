"""The raw input tables: one Parquet file (or folder) per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    With ``schema`` (a DDL string) the files are read with that declared schema instead of
    the one stored in them, so a job always sees the columns and types it was written for.
    Spark prunes columns and pushes filters into the scan, so callers can select only what
    they use.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))
