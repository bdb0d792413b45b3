"""Ranking operators that scale: global positions, tiles, grouped top-k.

Spark runs a window with no ``partitionBy`` in a single task.  The operators here compute
global positions with a range shuffle instead: rows are range-partitioned on the sort key,
each range partition is numbered locally, and a small table of per-partition totals (one
row per partition, so its size is bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir


def _range_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column | None = None,
    out: str = "position",
    partitions: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of the first unit of each row in the global order.

    With ``weight`` (a positive count per row), a row stands for ``weight`` consecutive units
    and ``out`` is the position of its first unit; the sum of all weights is the total.
    Ties in ``order`` get distinct, consecutive positions in an unspecified order, so pass
    a total order when positions must be reproducible.  ``total_out`` adds the sum of all
    weights (the row count when unweighted) as a column, for tiles and percentiles.

    Plan: one range shuffle on ``order``, a reliable checkpoint so the partition each row
    landed in stays fixed, one tiny aggregate of per-partition totals and a broadcast of
    that table (one row per partition).  Unweighted rows are then numbered by a sort inside
    each partition; weighted rows need a window per range partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or _range_partitions(df)
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(n_parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # at most one row per range partition, so a single-task window and a broadcast are bounded
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).withColumn(
        "_grand", F.sum("_total").over(Window.partitionBy())
    ).select("_part", "_offset", "_grand")
    if weight is None:
        # The checkpoint keeps one Spark partition per range, so a local sort numbers each
        # range without another shuffle: the generated id carries the partition index in
        # its upper bits and the row's index within the sorted partition in the lower 33.
        local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
        numbered = ranged.sortWithinPartitions(*order).withColumn("_before", local)
    else:
        upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        numbered = ranged.withColumn("_before", F.sum("_w").over(upto) - F.col("_w"))
    positioned = numbered.join(F.broadcast(offsets), "_part").withColumn(
        out, F.col("_offset") + F.col("_before") + 1
    )
    if total_out:
        positioned = positioned.withColumn(total_out, F.col("_grand"))
    return positioned.drop("_part", "_offset", "_w", "_grand", "_before")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position among ``total`` rows, as NTILE assigns.

    With ``q, m = divmod(total, tiles)`` the first ``m`` tiles hold ``q + 1`` rows and the
    remaining tiles hold ``q`` rows.  Division is by whole numbers, so it is exact for any
    row count.
    """
    n, pos = total.cast("bigint"), position.cast("bigint")
    whole = lambda a, b: F.call_function("div", a, b)
    q = whole(n, F.lit(tiles).cast("bigint"))
    m = n - q * tiles
    big = m * (q + 1)
    head = whole(pos - 1, q + 1) + 1
    tail = m + whole(pos - 1 - big, F.greatest(q, F.lit(1).cast("bigint"))) + 1
    return F.when(pos <= big, head).otherwise(tail).cast("int")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    out: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Keep the first ``k`` rows of each group of ``keys`` in ``order``.

    ``ties=False`` numbers rows 1..k (``row_number``); ``ties=True`` keeps every row whose
    dense rank is at most ``k``.  Spark plans a partial group limit before the shuffle, so a
    hot group sends at most its local top rows across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.dense_rank() if ties else F.row_number()
    return df.withColumn(out, fn.over(w)).filter(F.col(out) <= k)
