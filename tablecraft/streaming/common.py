"""Sources, sinks and result readers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SNAPSHOT_EVERY = 20


def file_stream(spark: SparkSession, landing: str, schema: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``landing``, read with a declared schema (no inference)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def append_files(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files at ``path`` (exactly once, through the sink's log)."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()


def changelog(df: DataFrame, folder: str, checkpoint: str, keys: Sequence[str], available_now: bool = True,
              state_partitions: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Write each micro-batch's updated aggregate rows to ``folder/batch_id=<n>``.

    After every ``snapshot_every`` batches the current row of each key is also written to
    ``folder-snapshots/batch_id=<n>``, so a reader needs one snapshot and the batches since, however
    long the stream has run.

    A batch replayed after a restart produces the same rows, so a batch folder that is
    already committed (it has its ``_SUCCESS`` marker) is left as it is and the changelog
    never holds a batch twice.  An attempt that failed before committing left only hidden
    temporary files, which readers ignore.  ``state_partitions`` sets the number of state
    partitions for a new checkpoint (Spark fixes it at the first start, from
    ``spark.sql.shuffle.partitions``); a restarted stream keeps its original number.
    """
    values = [c for c in df.columns if c not in keys]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _committed(spark, f"{folder}/batch_id={batch_id}"):
            batch.write.mode("append").parquet(f"{folder}/batch_id={batch_id}")
        snapshot = f"{folder}-snapshots/batch_id={batch_id}"
        if (batch_id + 1) % snapshot_every == 0 and not _committed(spark, snapshot):
            latest_rows(spark, folder, keys, values).write.mode("append").parquet(snapshot)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if not state_partitions:
        return writer.start()
    # the stream clones the session's settings when it starts, so the change is scoped to it
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _file_system(spark: SparkSession, path: str):
    """A Hadoop path and the file system that it is on."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    marker, fs = _file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def current_folders(spark: SparkSession, folder: str) -> list[str]:
    """The last finished snapshot of a changelog, if there is one, and the finished batches after it."""
    snapshots, fs = _file_system(spark, f"{folder}-snapshots")
    numbers = [int(x.getPath().getName().partition("=")[2]) for x in fs.listStatus(snapshots)] if fs.exists(snapshots) else []
    last = max((n for n in numbers if _committed(spark, f"{folder}-snapshots/batch_id={n}")), default=-1)
    found = [f"{folder}-snapshots/batch_id={last}"] if last >= 0 else []
    while _committed(spark, f"{folder}/batch_id={last + 1}"):
        last += 1
        found.append(f"{folder}/batch_id={last}")
    return found


def latest_rows(spark: SparkSession, folder: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current aggregate: for each key, the values written by the latest batch."""
    number = F.regexp_extract("_metadata.file_path", "batch_id=([0-9]+)/[^/]*$", 1).cast("bigint")
    log = spark.read.parquet(*current_folders(spark, folder)).select(*keys, *values, number.alias("_batch"))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has processed the files available when it started."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
