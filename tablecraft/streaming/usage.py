"""Daily usage records arriving over time, appended into day partitions."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.plans.usage import RAW_USAGE_SCHEMA, USAGE_COLUMNS, rejected_usage_rows, usage_rows
from tablecraft.streaming.common import append_files, file_stream


def usage_partition_stream(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
                           fmt: str = "parquet", files_per_day: int = 4) -> list[StreamingQuery]:
    """Append loadable records to ``table`` partitioned by ``p_date``; late records land in
    their own day's folder.  A batch adds at most ``files_per_day`` files to a day, which share
    its rows, rather than one from each task.  Records whose day is not a valid ``yyyyMMdd`` go to
    ``quarantine``."""
    raw = file_stream(spark, landing, RAW_USAGE_SCHEMA, fmt)
    share = F.pmod(F.xxhash64("user_id"), F.lit(files_per_day))
    return [
        append_files(usage_rows(raw).select(*USAGE_COLUMNS).repartition("p_date", share), table, f"{checkpoint}/table", partition_by=["p_date"]),
        append_files(rejected_usage_rows(raw), quarantine, f"{checkpoint}/quarantine"),
    ]
