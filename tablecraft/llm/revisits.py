"""Complete not-modified captures of a web archive from the latest earlier full response.

A crawler that gets the answer "not modified" stores a revisit without content.  An as-of join by
address finds the latest full response before it; if the validators agree, the revisit takes over
its content and headers, renewed by those that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.blocks import fresh_name
from tablecraft.llm.url_filter import address

#: Headers that a not-modified answer may renew.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
BUCKET_SECONDS = 86_400


def _latest_full(captures: DataFrame) -> DataFrame:
    """(record_id, source_id): the latest full response before each revisit at the same address.

    Days are windowed on their own and each day's last response is handed on to later days, so an
    address with very many captures is spread over tasks.
    """
    full = F.when(F.col("status") == 200, F.struct("time", "record_id"))
    rows = captures.where("url is not null and time is not null").select(address(F.col("url")).alias("page"), "time", "record_id", (F.col("status") == 304).alias("revisit"), full.alias("full"))
    rows = rows.withColumn("day", F.floor(F.unix_seconds("time") / BUCKET_SECONDS))
    earlier = Window.partitionBy("page", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = rows.withColumn("found", F.max("full").over(earlier)).where("revisit")
    days = rows.groupBy("page", "day").agg(F.max("full").alias("full"))
    before = days.withColumn("before", F.max("full").over(Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))).drop("full")
    joined = same_day.join(before, ["page", "day"], "left")
    return joined.select("record_id", F.coalesce("found", "before")["record_id"].alias("source_id")).where("source_id is not null")


def _agree(own: Column, other: Column) -> Column:
    """Equal entity tags, or equal dates of change where a tag is missing; a revisit without either is accepted."""
    tags = own["etag"].isNotNull() & other["etag"].isNotNull()
    dates = own["last-modified"].isNotNull() & other["last-modified"].isNotNull()
    return F.when(tags, own["etag"] == other["etag"]).when(dates, own["last-modified"] == other["last-modified"]).otherwise(own["etag"].isNull() & own["last-modified"].isNull())


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every capture with ``source_id``, ``resolved``, and its merged ``headers`` and ``content``.

    ``captures`` has ``record_id`` (unique), ``url``, ``time`` (timestamp), ``status``, ``headers`` (map with lower-case
    names) and ``content``.  Status 200 is a full response and 304 a revisit; a response at the revisit's own
    second counts as earlier, and of several at one time the one with the largest id is taken.
    Other captures, revisits without an earlier response, with a null url or time, or with other validators
    stay as they are, with ``resolved`` false.  Other columns are kept, but for those with the results' names.
    """
    captures = captures.drop("source_id", "resolved")
    source = fresh_name(captures, "_source")
    found = _latest_full(captures)
    sources = captures.where("status = 200").select(F.col("record_id").alias("source_id"), F.struct("headers", "content").alias(source))
    # Only revisits are joined, so each response's content is shuffled once at most.
    revisits = captures.where("status = 304").join(found, "record_id", "left")
    joined = revisits.where("source_id is not null").join(sources, "source_id")
    for others in (revisits.where("source_id is null"), captures.where("not status <=> 304")):
        joined = joined.unionByName(others, allowMissingColumns=True)
    none = F.create_map().cast("map<string,string>")
    own, other = F.coalesce("headers", none), F.coalesce(F.col(source)["headers"], none)
    taken = F.coalesce(F.col("source_id").isNotNull() & _agree(own, other), F.lit(False))
    renewed = F.map_filter(own, lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter(other, lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    return joined.withColumns(
        {"resolved": taken, "headers": F.when(taken, merged).otherwise(F.col("headers")), "content": F.when(taken, F.col(source)["content"]).otherwise(F.col("content")), "source_id": F.when(taken, F.col("source_id"))}
    ).select(*[f"`{name}`" for name in captures.columns], "source_id", "resolved")
