"""Turning counted groups back into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most copies that one generator call emits; bigger counts are dealt out in several chunks.
DEFAULT_CHUNK = 1 << 10


def expand_counts(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK, index_col: str | None = None) -> DataFrame:
    """Emit each row ``count_col`` times and drop the count column.

    Jobs whose output has one row per input row, but whose logic only depends on a few
    columns, first aggregate to ``(columns, count)`` with a map-side combine; a hot key then
    costs one row instead of millions.  This operator turns the counts back into rows.
    Counts above ``chunk`` are split into chunks, and all chunks are dealt out anew before they are
    expanded, so the copies of a hot key, or of one hot row, come from many tasks.  The number of
    partitions is given, since merging them by the few bytes of the counted rows would undo that.
    Rows with a count of zero or less, or NULL, produce nothing.  ``index_col`` adds the
    0-based number of each copy within its row.
    """
    n = F.col(count_col)
    chunks = (
        df.filter(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk))))
        .withColumn("_in_chunk", F.least(n - F.col("_chunk") * chunk, F.lit(chunk).cast("bigint")))
    )
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = chunks.repartition(partitions, *[F.col(f"`{c}`") for c in chunks.columns])
    copies = dealt.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_in_chunk"))))
    if index_col:
        copies = copies.withColumn(index_col, F.col("_chunk") * chunk + F.col("_copy") - 1)
    return copies.drop("_chunk", "_in_chunk", "_copy", count_col)


def weighted_entries(*entries: tuple[dict[str, Column], Column]) -> Column:
    """Build an array of structs, one per ``(fields, count)`` entry, for ``explode``.

    Used with :func:`expand_counts`: a counted group becomes a few entries that differ in a
    column (for example the first copy of a row gets a flag and the rest do not), each with
    its own count.
    """
    return F.array(
        *[F.struct(*[v.alias(k) for k, v in fields.items()], cnt.cast("bigint").alias("_n")) for fields, cnt in entries]
    )
