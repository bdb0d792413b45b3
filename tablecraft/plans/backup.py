"""Backup of a whole database to a folder, and its restoration from that folder alone.

The folder holds the rows of each table as Parquet, its partitions, and last of all a list of the tables with
their schemas and fingerprints of their rows.  A folder without the list is a backup that broke off.
"""

from __future__ import annotations

import json
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.plans.usage import USAGE_COLUMNS, USAGE_SQL, create_usage_table, usage_rows
from tablecraft.session import new_run_dir
from tablecraft.sources import catalog
from tablecraft.sources.tables import read_table

_LIST_SCHEMA = "name string, schema string, partitioned_by array<string>, rows bigint, prints string"


def _content(rows: DataFrame) -> tuple[int, str]:
    """Number of rows and a sum of their fingerprints, in which NULL, empty text and empty lists differ."""
    prints = F.xxhash64(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).cast("decimal(38,0)")
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(prints), F.lit(0)).cast("string").alias("prints")).first()
    return found.n, found.prints


def _partitions(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"SHOW PARTITIONS {catalog.quote(table)}")


def backup_database(spark: SparkSession, database: str, folder: str) -> DataFrame:
    """Write all tables of ``database`` to ``folder``, which must be new, and compare the copy with them.

    Returns the list of tables.  The call fails, leaving no list, if a copy differs from its table, as when
    somebody writes to it meanwhile, or if the database has views, which a backup can't hold.
    """
    if views := [r.viewName for r in spark.sql(f"SHOW VIEWS IN {catalog.quote(database)}").collect() if not r.isTemporary]:
        raise ValueError(f"{database} has views, which can't be backed up: {', '.join(views)}")
    names = [r.tableName for r in spark.sql(f"SHOW TABLES IN {catalog.quote(database)}").collect() if not r.isTemporary]
    saved = []

    def save(name: str) -> None:
        table = f"{database}.{name}"
        rows = spark.table(table)
        keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        # partition columns are stored as plain ones, so their values keep type and text
        rows.write.parquet(f"{folder}/rows/{name}")
        if keys:
            _partitions(spark, table).write.parquet(f"{folder}/partitions/{name}")
        content = _content(rows)
        if _content(spark.read.schema(rows.schema).parquet(f"{folder}/rows/{name}")) != content:
            raise RuntimeError(f"the copy of {table} differs from it")
        saved.append((name, json.dumps(rows.schema.jsonValue()), keys, *content))

    catalog.run_parallel(*[lambda name=name: save(name) for name in names])
    spark.createDataFrame(sorted(saved), _LIST_SCHEMA).coalesce(1).write.parquet(f"{folder}/tables")
    return spark.read.parquet(f"{folder}/tables")


def restore_database(spark: SparkSession, folder: str, database: str, location: str) -> list[str]:
    """Create ``database`` at ``location`` from a backup, compare each table with it and return their names.

    All tables become managed Parquet tables.  Partitions without rows are restored too.  The call fails if the
    database exists, so it never mixes old and restored rows.
    """
    tables = spark.read.schema(_LIST_SCHEMA).parquet(f"{folder}/tables").collect()
    spark.sql(f"CREATE DATABASE {catalog.quote(database)} LOCATION {catalog.sql_text(location)}")

    def restore(saved: Row) -> None:
        table, keys = f"{database}.{saved.name}", saved.partitioned_by
        schema = T.StructType.fromJson(json.loads(saved.schema))
        rows = spark.read.schema(schema).parquet(f"{folder}/rows/{saved.name}")
        # rows of a partition meet before the write, so files don't multiply by tasks; large partitions still split
        catalog.save_table(rows.hint("rebalance", *keys) if keys else rows, table, "errorifexists", keys)
        if keys:
            listed = spark.read.parquet(f"{folder}/partitions/{saved.name}")
            for r in listed.join(_partitions(spark, table), "partition", "left_anti").collect():
                spec = dict(part.split("=", 1) for part in r.partition.split("/"))
                clause = catalog.partition_clause({unquote(k): unquote(v) for k, v in spec.items()})
                spark.sql(f"ALTER TABLE {catalog.quote(table)} ADD IF NOT EXISTS {clause}")
        restored = spark.table(table)
        if restored.dtypes != [(f.name, f.dataType.simpleString()) for f in schema] or _content(restored) != (saved.rows, saved.prints):
            raise RuntimeError(f"{table} differs from its backup")

    catalog.run_parallel(*[lambda saved=saved: restore(saved) for saved in tables])
    return [saved.name for saved in tables]


def column_report(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per table and column: its position from 1, the table's rows and those with NULL in the column."""
    reports = []
    for name in names:
        rows = spark.table(f"{database}.{name}")
        nulls = [F.count_if(F.col(catalog.quote(c)).isNull()).alias(f"nulls_{k}") for k, c in enumerate(rows.columns)]
        columns = [F.struct(F.lit(k + 1).alias("position"), F.lit(c).alias("column_name"), F.col("rows"), F.col(f"nulls_{k}").alias("nulls"))
                   for k, c in enumerate(rows.columns)]
        counted = rows.agg(F.count(F.lit(1)).alias("rows"), *nulls)
        reports.append(counted.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionAll, reports)


_RESTORED = {
    "videos": "video_date video_id user_id video_caption vv likes shares comments category".split(),
    "creators": "creator_id follower followed".split(),
    "movie_genres": "movie category".split(),
    "user_city": "user_id city".split(),
    "game_user": USAGE_COLUMNS,
}

WAREHOUSE_BACKUP_RESTORE_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, {k} AS position, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls
FROM {f'({USAGE_SQL})' if table == 'game_user' else table}
""" for table, columns in _RESTORED.items() for k, column in enumerate(columns, 1))


def run_warehouse_backup_restore(spark: SparkSession, root: str) -> DataFrame:
    """Build a database of five tables, back it up, drop it, restore it from the backup and report its columns."""
    database, location = catalog.scratch_database(spark, "archive")
    create_usage_table(spark, f"{database}.game_user")
    usage = usage_rows(read_table(spark, root, "game_usage_raw")).select(*USAGE_COLUMNS)
    usage.hint("rebalance", "p_date").write.insertInto(f"{database}.game_user")
    catalog.save_tables({f"{database}.{name}": read_table(spark, root, name) for name in _RESTORED if name != "game_user"})

    folder = new_run_dir(spark, "backup")
    backup_database(spark, database, folder)
    # only a complete backup gets here, and the database is this run's own
    spark.sql(f"DROP DATABASE {catalog.quote(database)} CASCADE")
    return column_report(spark, database, restore_database(spark, folder, database, location))
