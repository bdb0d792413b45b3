"""Near-duplicate vectors through inverted lists of their nearest reference points.

A vector is described by its ``NEAREST`` reference points in order of closeness.  It is posted under
every ``SHARED`` of them, so two vectors meet in a list exactly if they share that many, and the
lists that they share count how many more.  Those that meet are compared.

Copies are not paired with each other.  Equal vectors are one.  Near copies gather around the mean of
those they share most lists with; within half the allowed angle of it all of them are near
each other, so such a group is counted, posted and compared as one.  Only where the angle between two
groups leaves it open are their members compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.session import new_run_dir
from tablecraft.sources.tables import read_table

LEAST_COSINE = 0.93
#: More reference points make shorter lists; a corpus of many millions of vectors for each label needs them.
POINTS = 256
NEAREST = 8
SHARED = 3
#: Most vectors that the reference points are picked from.
SAMPLE = 2048
#: Reference points are at least this unlike, so that copies don't crowd them.
POINT_COSINE = 0.7
#: Angles closer to a bound than this are settled by comparing members.
MARGIN = 1e-9


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _directions(vectors: DataFrame) -> DataFrame:
    """``id, label, unit`` of each usable vector, scaled to length 1."""
    numbers = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").cast("array<double>").alias("v")).dropna()
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    sized = numbers.where(usable).withColumn("most", F.array_max(F.transform("v", F.abs))).where("most > 0")
    sized = sized.withColumn("v", F.transform("v", lambda x: x / F.col("most"))).withColumn("length", F.sqrt(_dot("v", "v")))
    one = F.min(F.struct("label", F.transform("v", lambda x: x / F.col("length")).alias("unit"))).alias("one")
    return sized.groupBy("id").agg(one).select("id", "one.*")


def pick_points(sample: list[list[float]], points: int = POINTS) -> dict[int, np.ndarray]:
    """Reference points for each number of dimensions: sampled vectors that are unlike each other, then random directions."""
    picked = {}
    for size in {len(v) for v in sample}:
        random = np.random.default_rng(size).normal(size=(points, size))
        random /= np.linalg.norm(random, axis=1)[:, None]
        chosen = np.zeros((0, size))
        for v in [v for v in sample if len(v) == size]:
            if len(chosen) < points and not np.any(chosen @ np.array(v) > POINT_COSINE):
                chosen = np.vstack([chosen, v])
        picked[size] = np.vstack([chosen, random])[:points]
    return picked


def _posted(batches: Iterator[pa.RecordBatch], points: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The lists of each vector, as numbers."""
    sets = np.array(list(combinations(range(NEAREST), SHARED)))
    for batch in batches:
        sizes = np.diff(batch["unit"].offsets.to_numpy())
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            # sizes that no sampled vector has get random directions
            known = points.get(int(size))
            known = pick_points([[0.0] * int(size)])[int(size)] if known is None else known
            near = np.argsort(-(rows["unit"].flatten().to_numpy().reshape(-1, size) @ known.T), axis=1, kind="stable")[:, :NEAREST]
            found = np.sort(near, axis=1)[:, sets].astype(np.int64)
            lists = np.full(found.shape[:2], size, np.int64)
            for k in range(SHARED):
                lists = lists * len(known) + found[:, :, k]
            first = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(sets))
            yield pa.RecordBatch.from_arrays([rows["id"], pa.ListArray.from_arrays(first, pa.array(lists.reshape(-1)))], ["id", "lists"])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _groups(vectors: DataFrame, posted: DataFrame, least: float) -> DataFrame:
    """``id, group`` of vectors that are all near each other: those within half the angle of their mean."""
    heads = posted.groupBy("label", "list").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    met = posted.join(heads, ["label", "list"]).where("head < id").groupBy("id", "head").agg(F.count("*").alias("n"))
    closest = met.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("less"), "head"))["head"].alias("head"))
    one, other = vectors.select("id", "unit"), vectors.select(F.col("id").alias("head"), F.col("unit").alias("head_unit"))
    linked = closest.join(one, "id").join(other, "head").where(_dot("unit", "head_unit") >= least)
    gathered = connected_components(linked.select(F.col("id").alias("a"), F.col("head").alias("b"))).select(F.col("node").alias("id"), F.col("component").alias("group"))
    members = gathered.join(one, "id")
    sums = members.select("group", F.posexplode("unit")).groupBy("group", "pos").agg(F.sum("col").alias("x"))
    means = sums.groupBy("group").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda s: s["x"]).alias("mean"))
    half = math.cos(math.acos(least) / 2 - MARGIN)
    inner = members.join(means, "group").where(_dot("unit", "mean") >= half * F.sqrt(_dot("mean", "mean"))).select("id", "group").checkpoint()
    # named after a member, since the vector that the group gathered by may be too far out
    return inner.join(inner.groupBy("group").agg(F.min("id").alias("first")), "group").select("id", F.col("first").alias("group"))


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``id, n_links, component_id`` of each usable vector of ``vectors`` (``vec_id, embedding, label``).

    Vectors of one label are linked if their cosine is at least ``least``.  ``n_links`` counts a vector's
    direct links, and ``component_id`` is the smallest ``vec_id`` that links lead to.  No link is wrong; of
    the right ones, those that share fewer than ``SHARED`` of their nearest reference points are missed.
    """
    folder = new_run_dir(vectors.sparkSession, "near-vectors")
    named = _stored(_directions(vectors), f"{folder}/vectors")
    equal = named.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    distinct = _stored(equal, f"{folder}/distinct")
    points = pick_points([row.unit for row in distinct.select("id", "unit").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    lists = distinct.select("id", "unit").mapInArrow(lambda batches: _posted(batches, points), "id long, lists array<long>")
    posted = _stored(lists.join(distinct.select("id", "label"), "id").select("id", "label", F.explode("lists").alias("list")), f"{folder}/lists")

    groups = _stored(_groups(distinct, posted, least), f"{folder}/groups")
    members = _stored(distinct.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")), f"{folder}/members")
    # any member can stand for its group; the angle to the farthest one bounds all others
    centres = members.groupBy("group").agg(F.min(F.struct("id", "unit"))["unit"].alias("centre"), F.sum("n").alias("size"))
    angle = F.acos(F.least(F.lit(1.0), _dot("unit", "centre")))
    reach = members.join(centres, "group").groupBy("group").agg(F.max(F.when(F.col("id") != F.col("group"), angle).otherwise(0.0)).alias("reach"))
    centres = _stored(centres.join(reach, "group"), f"{folder}/centres")

    listed = posted.join(members.select("id", "group"), "id").select("label", "list", "group").distinct()
    side = lambda df, end, names: df.select(*(F.col(name).alias(f"{name}_{end}") for name in names))
    one, other = (listed.withColumnRenamed("group", f"group_{end}") for end in "ab")
    met = one.join(other, ["label", "list"]).where("group_a < group_b").select("group_a", "group_b").distinct()
    for end in "ab":
        met = met.join(side(centres, end, ["group", "centre", "reach", "size"]), f"group_{end}")
    cosine, spread = _dot("centre_a", "centre_b"), F.col("reach_a") + F.col("reach_b")
    met = met.withColumn("cosine", cosine).withColumn("spread", spread).withColumn("between", F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "cosine"))))
    widest = math.acos(least)
    single = F.col("spread") == 0
    whole = F.when(single, F.col("cosine") >= least).otherwise(F.col("between") + F.col("spread") < widest - MARGIN)
    near = F.when(single, whole).otherwise(F.col("between") - F.col("spread") <= widest + MARGIN)
    met = _stored(met.where(near).select("group_a", "group_b", "size_a", "size_b", whole.alias("whole")), f"{folder}/met")

    pairs = met.where("not whole").select("group_a", "group_b")
    for end in "ab":
        pairs = pairs.join(side(members, end, ["group", "id", "unit", "n"]), f"group_{end}")
    pairs = _stored(pairs.where(_dot("unit_a", "unit_b") >= least).select("id_a", "id_b", "n_a", "n_b"), f"{folder}/pairs")

    both = lambda df, key, n: df.select(F.col(f"{key}_a").alias(key), F.col(f"{n}_b").alias("more")).union(df.select(f"{key}_b", f"{n}_a")).groupBy(key).agg(F.sum("more").alias(f"{key}_links"))
    counted = members.join(centres.select("group", "size"), "group").join(both(met.where("whole"), "group", "size"), "group", "left").join(both(pairs, "id", "n"), "id", "left")
    counted = counted.select("id", "label", "unit", (F.col("size") - 1 + F.coalesce("group_links", F.lit(0)) + F.coalesce("id_links", F.lit(0))).alias("n_links"))
    edges = members.select(F.col("id").alias("a"), F.col("group").alias("b")).union(met.where("whole").select("group_a", "group_b")).union(pairs.select("id_a", "id_b"))
    components = connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("component_id"))
    found = counted.join(components, "id", "left").select("label", "unit", "n_links", F.coalesce("component_id", "id").alias("component_id"))
    return named.join(found, ["label", "unit"]).select("id", "n_links", "component_id")


def mark_near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors``; the smallest ``vec_id`` of a component is kept.

    * Rows whose vector or label is null, or whose vector is empty, zero or holds null or non-finite
      numbers, link with nothing and are kept; so are rows without ``vec_id``.
    * Rows of one ``vec_id`` are one vector, and each gets its result.
    * Vectors of different lengths don't link, an empty table gives an empty result, and other columns are not read.
    """
    linked = link_vectors(vectors, least).withColumnRenamed("id", "vec_id")
    marked = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return marked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links to near copies of its label, and whether it is the one to keep."""
    return mark_near_vectors(read_table(spark, root, "embeddings"))
