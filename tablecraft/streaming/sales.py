"""Sales events arriving over time: best sellers per province and hourly units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.operators.ranking import top_k_per_group
from tablecraft.plans.textjobs import product_sales
from tablecraft.streaming.common import changelog, file_stream, latest_rows

PURCHASE_SCHEMA = "ts_ms bigint, province string, city string, user_id string, product string"


def utc_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp without time zone, in UTC, independent of the
    session time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / 86400000).cast("int"))
    in_day = F.pmod(ms, F.lit(86400000))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(in_day / 3600000).cast("int"),
        F.floor(F.pmod(in_day, F.lit(3600000)) / 60000).cast("int"),
        (F.pmod(in_day, F.lit(60000)) / 1000).cast("decimal(8,3)"),
    )


def product_sales_stream(spark: SparkSession, landing: str, folder: str, checkpoint: str,
                         fmt: str = "parquet", state_partitions: int | None = None) -> StreamingQuery:
    """Keep units sold per (province, product) current; every row counts, late ones too."""
    return changelog(product_sales(file_stream(spark, landing, PURCHASE_SCHEMA, fmt)), folder, checkpoint,
                     ["province", "product"], state_partitions=state_partitions)


def top_products_result(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` best sellers per province from the current counts."""
    counts = latest_rows(spark, folder, ["province", "product"], ["sales"])
    ranked = top_k_per_group(counts, ["province"], [F.desc("sales"), F.asc("product")], k)
    return ranked.select("province", "rank", "product", "sales")


def hourly_sales_stream(spark: SparkSession, landing: str, folder: str, checkpoint: str,
                        fmt: str = "parquet", state_partitions: int | None = None) -> StreamingQuery:
    """Units per province and event-time hour, kept current as events arrive.

    Every event counts however late it arrives: the state holds one counter per (province,
    hour), which grows by one row per province per hour.
    """
    sales = file_stream(spark, landing, PURCHASE_SCHEMA, fmt).filter(F.col("province").isNotNull())
    hour_ms = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(3600000))
    hourly = sales.groupBy("province", utc_wall_clock(hour_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("units"))
    return changelog(hourly, folder, checkpoint, ["province", "window_start"], state_partitions=state_partitions)


def hourly_sales_result(spark: SparkSession, folder: str) -> DataFrame:
    return latest_rows(spark, folder, ["province", "window_start"], ["units"])
