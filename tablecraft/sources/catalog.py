"""Warehouse tables in Spark's catalog: databases, managed and external tables, partitions.

Jobs write Parquet data-source tables by qualified name (``db.table``) and never switch the
session's current database, so several jobs can share one session.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.session import new_name, new_run_dir
from tablecraft.sources.text import read_delimited


_OVERWRITING = threading.RLock()


def quote(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str, properties: dict[str, str] | None = None) -> None:
    """Create ``name`` at ``location`` if absent and set its properties."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {sql_text(location)}")
    if properties:
        props = ", ".join(f"{sql_text(k)} = {sql_text(v)}" for k, v in properties.items())
        spark.sql(f"ALTER DATABASE {quote(name)} SET DBPROPERTIES ({props})")


def database_properties(spark: SparkSession, name: str) -> DataFrame:
    """The database's properties as ``key, value`` rows."""
    info = spark.sql(f"DESCRIBE DATABASE EXTENDED {quote(name)}")
    props = info.filter(F.col("info_name") == "Properties").select("info_value")
    pairs = F.regexp_extract_all(F.col("info_value"), F.lit(r"\(([^,()]*),([^()]*)\)"), 0)
    return props.select(F.explode(pairs).alias("p")).select(
        F.regexp_extract("p", r"^\(([^,()]*),", 1).alias("key"),
        F.regexp_extract("p", r",([^()]*)\)$", 1).alias("value"),
    )


def scratch_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new database in its own folder under the shared folder: ``(name, location)``."""
    location = new_run_dir(spark, label)
    name = new_name(label)
    create_database(spark, name, location)
    return name, location


def save_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a managed Parquet table (replaced by default)."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def run_parallel(*writes, parallel: int = 4) -> None:
    """Run independent write steps (callables) at once, each from its own driver thread.

    Each step is its own Spark job, so small jobs overlap instead of queueing; on a busy
    cluster the scheduler shares the executors between them.  The first failure is raised
    after all steps have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(step) for step in writes]
    for future in futures:
        future.result()


def save_tables(tables: dict[str, DataFrame], parallel: int = 4, mode: str = "overwrite") -> None:
    """Write several independent tables at once (see :func:`run_parallel`)."""
    run_parallel(*[(lambda df=df, name=name: save_table(df, name, mode)) for name, df in tables.items()],
                 parallel=parallel)


def table_location(spark: SparkSession, name: str) -> str:
    """The storage location the catalog records for ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").filter(F.col("col_name") == "Location")
    return rows.first()["data_type"]


def table_kind(spark: SparkSession, name: str) -> str:
    """'managed' or 'external'."""
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").filter(F.col("col_name") == "Type").first()
    return row["data_type"].strip().lower()


def partition_rows(spark: SparkSession, name: str, key: str) -> DataFrame:
    """One row per registered partition of ``name``: ``key`` value and its row count.

    Partitions come from the catalog (``SHOW PARTITIONS``), so an empty registered partition
    reports 0 rows and a folder the catalog does not know reports nothing.
    """
    registered = spark.sql(f"SHOW PARTITIONS {quote(name)}").select(
        F.regexp_extract("partition", rf"(?:^|/){key}=([^/]*)", 1).alias(key)
    )
    counts = spark.table(name).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return registered.join(counts, key, "left").select(key, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def load_text(spark: SparkSession, path: str, table: str, sep: str = ",", overwrite: bool = False,
              escape: bool = False) -> None:
    """``LOAD DATA [OVERWRITE] INTO TABLE``: read delimited text with the table's schema and
    append it (or replace the table's rows).  Columns are matched by position."""
    target = spark.table(table)
    rows = read_delimited(spark, path, target.schema, sep, escape)
    rows.write.insertInto(table, overwrite=overwrite)


def partition_clause(spec: dict[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{quote(k)} = {sql_text(v)}' for k, v in spec.items())})"


def insert_partition(spark: SparkSession, rows: DataFrame, table: str, spec: dict[str, str],
                     overwrite: bool = False) -> None:
    """Add ``rows``, which hold no partition columns, to one named partition of ``table``.

    With ``overwrite`` they replace that partition and no other; with no rows it ends up empty.
    """
    view = new_name("_load")
    rows.createOrReplaceTempView(view)
    try:
        mode = "OVERWRITE TABLE" if overwrite else "INTO"
        cols = ", ".join(quote(f.name) for f in spark.table(table).schema.fields if f.name not in spec)
        spark.sql(f"INSERT {mode} {quote(table)} {partition_clause(spec)} SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def load_partition(spark: SparkSession, path: str, table: str, spec: dict[str, str], sep: str = ",",
                   overwrite: bool = False) -> None:
    """Load delimited text into one named partition; the partition values are not in the file."""
    data_fields = [f for f in spark.table(table).schema.fields if f.name not in spec]
    insert_partition(spark, read_delimited(spark, path, T.StructType(data_fields), sep), table, spec, overwrite)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes.

    The setting belongs to the session, so one such block runs at a time.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    with _OVERWRITING:
        before = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            yield
        finally:
            spark.conf.set(key, before)


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str, key: str, without_rows: list[str]) -> None:
    """Replace every partition that ``rows`` has a ``key`` for in one write, and empty those of ``without_rows``.

    A write alone would leave the old rows of a partition that gets none now.  Rows of one
    partition meet first, so that files don't multiply by tasks; large partitions still split.
    """
    with dynamic_partition_overwrite(spark):
        columns = spark.table(table).columns
        rows.select(*columns).hint("rebalance", key).write.insertInto(table, overwrite=True)
    for value in without_rows:
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS {partition_clause({key: value})}")
        spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS {partition_clause({key: value})}")


def result_through_views(spark: SparkSession, database: str, definitions: dict[str, str], table: str) -> DataFrame:
    """Create catalog views of ``database`` in order, store the last one as ``table``, and drop them in reverse order.

    Each definition may read the tables of ``database``, and the views before it, as ``{database}.name``.
    Unlike temporary views they are seen by every session of the catalog while the job runs.
    They are dropped when it fails, too, and the stored result doesn't depend on them.
    """
    created = []
    try:
        for name, sql in definitions.items():
            view = quote(f"{database}.{name}")
            spark.sql(f"CREATE VIEW {view} AS {sql.format(database=quote(database))}")
            created.append(view)
        save_table(spark.table(created[-1]), f"{database}.{table}")
    finally:
        for view in reversed(created):
            spark.sql(f"DROP VIEW {view}")
    return spark.table(f"{database}.{table}")


def partition_spec_rows(spark: SparkSession, name: str, keys: list[str]) -> DataFrame:
    """One row per registered partition of ``name`` as ``partition`` ('k1=v1/k2=v2', the
    catalog's own text) with its row count; an empty registered partition reports 0."""
    registered = spark.sql(f"SHOW PARTITIONS {quote(name)}").select("partition")
    spec = F.concat_ws("/", *[
        F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        for k in keys
    ])
    counts = spark.table(name).groupBy(spec.alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    return registered.join(counts, "partition", "left").select(
        "partition", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def table_sizes(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """``table_name, row_count`` for the given tables of ``database``."""
    parts = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
