"""Upkeep of stored tables: erasing players from them and merging small files.

Both jobs rewrite only the day partitions of the usage table that need it, and both can be run
again after a run that broke off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.plans.usage import USAGE_SQL, load_usage_partitions
from tablecraft.session import ensure_checkpoint_dir, new_name
from tablecraft.sources import catalog
from tablecraft.sources.tables import read_table

# ---------------------------------------------------------------- erasing players

_ID_SQL = "ltrim(trim({t}.user_id), '0')"

PLAYER_DATA_ERASURE_SQL = f"""
WITH u AS (SELECT {_ID_SQL.format(t='g')} AS id, age FROM ({USAGE_SQL}) g),
e AS (SELECT id, count(*) AS n FROM u WHERE id IN (SELECT id FROM u WHERE age < 15) GROUP BY id)
SELECT id AS user_id, n AS usage_rows,
       (SELECT count(*) FROM user_city c WHERE {_ID_SQL.format(t='c')} = id) AS city_rows,
       (SELECT count(*) FROM player_settings s WHERE {_ID_SQL.format(t='s')} = id) AS settings_rows
FROM e
"""


def short_id(user_id: Column | str) -> Column:
    """A player's id without surrounding spaces and leading zeros, which not all tables keep."""
    return F.regexp_replace(F.trim(user_id), "^0+", "")


def erase_players(spark: SparkSession, database: str, age: int = 15) -> DataFrame:
    """Delete all rows of every player who ever had an age below ``age``, and report what was deleted.

    ``database`` holds ``game_user``, partitioned by ``p_date``, ``user_city`` and ``player_settings``.  Days
    without such players are not written.  The usage table, which tells who has to go, comes
    last, so a run that broke off is completed by running it again.  The job fails if a row is left.
    """
    ensure_checkpoint_dir(spark)
    names = {"usage_rows": "game_user", "city_rows": "user_city", "settings_rows": "player_settings"}
    table = lambda name: spark.table(f"{database}.{name}").withColumn("_id", short_id("user_id"))
    erased = table("game_user").filter(F.col("age") < age).select("_id").distinct().checkpoint(eager=True)
    report = erased
    for column, name in names.items():
        counts = table(name).join(erased, "_id", "left_semi").groupBy("_id").agg(F.count(F.lit(1)).alias(column))
        report = report.join(counts, "_id", "left")
    report = report.na.fill(0).select(F.col("_id").alias("user_id"), *names).checkpoint(eager=True)

    for name in ("user_city", "player_settings"):
        if not table(name).join(erased, "_id", "left_semi").isEmpty():
            # a table can't be overwritten while it is read
            kept = table(name).join(erased, "_id", "left_anti").drop("_id").checkpoint(eager=True)
            kept.select(*spark.table(f"{database}.{name}").columns).write.insertInto(f"{database}.{name}", overwrite=True)
    # days are few, however many players there are
    touched = [r.p_date for r in table("game_user").join(erased, "_id", "left_semi").select("p_date").distinct().collect()]
    if touched:
        kept = table("game_user").filter(F.col("p_date").isin(touched)).join(erased, "_id", "left_anti").drop("_id").checkpoint(eager=True)
        left = {r.p_date for r in kept.select("p_date").distinct().collect()}
        catalog.replace_partitions(spark, kept, f"{database}.game_user", "p_date", sorted(set(touched) - left))
    for name in names.values():
        if not table(name).join(erased, "_id", "left_semi").isEmpty():
            raise RuntimeError(f"{database}.{name} still holds rows of erased players")
    return report


def run_player_data_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase all minors from the usage, city and settings tables, with the rows deleted per player."""
    database, _ = catalog.scratch_database(spark, "erasure")
    load_usage_partitions(spark, read_table(spark, root, "game_usage_raw"), f"{database}.game_user")
    catalog.save_tables({f"{database}.{name}": read_table(spark, root, name) for name in ("user_city", "player_settings")})
    return erase_players(spark, database)


# ---------------------------------------------------------------- merging small files

FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, table: str, key: str) -> DataFrame:
    """``key, rows, files, bytes`` of every partition that holds rows, from the files the catalog points to."""
    files = spark.table(table).groupBy(key, F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return files.groupBy(key).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def _content(rows: DataFrame, key: str) -> DataFrame:
    """Per partition, a count and a sum of row fingerprints, which don't depend on the order of rows."""
    prints = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(prints).alias("prints"))


def compact_partitions(spark: SparkSession, table: str, key: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each partition of ``table`` that has more than its size needs; return ``key, rows, files``.

    The merged files are written beside the old ones and compared with them.  Only then is each partition
    pointed to its new files, in one step of the catalog, so at any time a reader, or a run that broke off, finds
    either all old or all new files.  The old files stay in the table's folder until the table is dropped.
    """
    needed = F.ceil(F.col("bytes") / file_bytes)
    many = partition_files(spark, table, key).filter(F.col("files") > needed).select(key, needed.alias("_needed")).collect()
    if many:
        share = F.create_map(*[F.lit(x) for r in many for x in (r[key], int(r["_needed"]))])[F.col(key)]
        rows = spark.table(table).filter(F.col(key).isin([r[key] for r in many]))
        folder = f"{catalog.table_location(spark, table)}/{new_name('merged')}"
        slot = F.pmod(F.xxhash64(*rows.columns), share)
        rows.repartition(F.col(key), slot).write.partitionBy(key).parquet(folder)
        merged = spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
        if not _content(rows, key).exceptAll(_content(merged, key)).isEmpty():
            raise RuntimeError(f"the merged files of {table} differ from its rows; the table was left as it is")
        for r in many:
            place = catalog.sql_text(f"{folder}/{key}={r[key]}")
            spark.sql(f"ALTER TABLE {catalog.quote(table)} {catalog.partition_clause({key: r[key]})} SET LOCATION {place}")
        spark.catalog.refreshTable(table)
    return partition_files(spark, table, key).select(key, "rows", "files")
