"""Visit files arriving over time: typed ingest and daily running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.plans.visits import VISIT_SCHEMA, typed_visits
from tablecraft.streaming.common import append_files, changelog, file_stream, latest_rows


def visit_ingest_stream(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
                        fmt: str = "parquet") -> list[StreamingQuery]:
    """Append every arriving visit to the typed table and invalid ones to the quarantine.

    Rows are typed as the batch loader types them (parsed ``visit_day`` and ``valid``).
    Two file-sink queries share the source, each with its own checkpoint.
    """
    typed = typed_visits(file_stream(spark, landing, VISIT_SCHEMA, fmt))
    return [
        append_files(typed, table, f"{checkpoint}/table"),
        append_files(typed.filter(~F.col("valid")).select("userid", "shop", "visitdate"), quarantine,
                     f"{checkpoint}/quarantine"),
    ]


def daily_visits_stream(spark: SparkSession, landing: str, folder: str, checkpoint: str,
                        fmt: str = "parquet", state_partitions: int | None = None) -> StreamingQuery:
    """Keep per-(user, day) visit counts current as files arrive.

    The state holds one count per (user, day); a late visit for an earlier day updates that
    day's row, and :func:`daily_visits_result` recomputes the running totals from the
    current counts.
    """
    typed = typed_visits(file_stream(spark, landing, VISIT_SCHEMA, fmt)).filter("valid")
    counts = typed.groupBy("userid", "visit_day").agg(F.count(F.lit(1)).alias("day_visit_cnt"))
    return changelog(counts, folder, checkpoint, ["userid", "visit_day"], state_partitions=state_partitions)


def daily_visits_result(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-user daily counts with each user's running total over days."""
    counts = latest_rows(spark, folder, ["userid", "visit_day"], ["day_visit_cnt"])
    upto = Window.partitionBy("userid").orderBy("visit_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("accum_visit_cnt", F.sum("day_visit_cnt").over(upto))
