"""Groups of near-duplicate texts through an inverted join of MinHash signatures.

A document's signature has ``COORDINATES`` values, each made of ``MINIMA`` minima of its shingles.
Documents are posted under each coordinate-value pair; documents that share one are
candidates, and their full shingle sets decide.  At a similarity of 0.8 two documents share no
coordinate once in about a thousand million pairs.

Large posting lists are merged rather than paired.  Equal sets count as one document.  Each
document is compared with the smallest one on its lists, then, where lists still hold several
components, with a centre: of all documents that such lists connect, the one with the fewest shingles
of its own.  Documents that are unlike the centre can only be like others that differ from it in the
same shingles, so the last pairs come from an inverted join of these differences, cut to the rarest
that must meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.words import Words, mix, slices
from tablecraft.session import ensure_checkpoint_dir
from tablecraft.sources.tables import read_table

COORDINATES = 52
MINIMA = 5
SLICE_BYTES = 512 << 10
SIGNATURE = "doc_id long, n_shingles long, set_id long, set_check long, coordinates array<long>"
RESULTS = ("n_shingles", "component_id", "kept")


def _shingles(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and where each text's begin; a shorter text is one shingle."""
    words = Words.of(rows["text"], lower=True)
    counts = words.counts()
    starts, found = words.windows(length)
    texts = words.texts_of_words()[starts]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            starts, own = words.windows(n)
            of = words.texts_of_words()[starts]
            keep = counts[of] == n
            texts, found = np.append(texts, of[keep]), np.append(found, own[keep])
    order = np.lexsort((found, texts))
    texts, found = texts[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (texts[1:] != texts[:-1])
    return found[new], np.searchsorted(texts[new], np.arange(len(counts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, 2 * COORDINATES * MINIMA + 1, dtype=np.uint64))
    for batch in batches:
        for rows in slices(batch, limit=SLICE_BYTES):
            found, first = _shingles(rows, length)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            if not len(full):
                continue
            heads = first[:-1][full]
            coordinates = np.zeros((COORDINATES, len(full)), np.uint64)
            for k in range(COORDINATES):
                for j in range(k * MINIMA, (k + 1) * MINIMA):
                    least = np.minimum.reduceat((found ^ seeds[2 * j]) * (seeds[2 * j + 1] | np.uint64(1)), heads)
                    coordinates[k] = mix(coordinates[k] + least + np.uint64(k))
            values = pa.array(coordinates.T.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"].take(pa.array(full)),
                    pa.array(counts[full]),
                    pa.array(np.add.reduceat(found, heads).view(np.int64)),
                    pa.array(np.add.reduceat(mix(found), heads).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * COORDINATES), values),
                ],
                ["doc_id", "n_shingles", "set_id", "set_check", "coordinates"],
            )


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, limit=SLICE_BYTES):
            found, first = _shingles(rows, length)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], sets], ["doc_id", "shingles"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _open_lists(posted: DataFrame, links: DataFrame) -> DataFrame:
    """Postings on lists whose documents are in more than one component so far, with each one's ``group``."""
    found = connected_components(links).select(F.col("node").alias("doc"), F.col("component").alias("group"))
    placed = posted.join(found, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    mixed = placed.groupBy("list").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("list")
    return placed.join(mixed, "list", "left_semi").checkpoint()


def _shared_sizes(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The set size of each of ``docs``, and how many of its shingles another one has too.

    No other document can share more than these, which rules out most pairs without comparing them.
    """
    chosen = sets.join(docs.withColumnRenamed("doc", "doc_id"), "doc_id", "left_semi")
    single = chosen.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    own = single.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    size = F.size("shingles")
    return chosen.join(own, "doc_id", "left").select(F.col("doc_id").alias("doc"), size.alias("size"), (size - F.coalesce("own", F.lit(0))).alias("shared"))


def _differences(around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each document differs from a ``centre``: the shingles that only one of them has.

    ``excess`` is (100 + percent) * differences - (100 - percent) * set size.  Two documents of one
    centre are alike enough only if they share differences, at least the sum of both excesses
    over 2 * (100 + percent).
    """
    one, other = sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("_centre")), sets.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("_doc"))
    changed = around.join(one, "centre").join(other, "doc").withColumn("changed", F.concat(F.array_except("_doc", "_centre"), F.array_except("_centre", "_doc")))
    size, others, n = F.size("_doc"), F.size("_centre"), F.size("changed")
    linked = (100 + percent) * n <= (100 - percent) * (size + others)
    return changed.select("centre", "doc", "changed", linked.alias("linked"), ((100 + percent) * n - (100 - percent) * size).alias("excess"))


def _pairs_around_centres(apart: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may still be alike: one is not linked to the centre and they are in different groups.

    Such a pair shares differences from the centre.  Each document's are put in order, the rarest
    first, and those that nobody shares are left out.  At the first one that both have, enough must be left in either.
    """
    found = connected_components(links).select(F.col("node").alias("doc"), F.col("component").alias("group"))
    placed = apart.join(found, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    open_centres = placed.groupBy("centre").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("centre")
    single = placed.join(open_centres, "centre", "left_semi").select("centre", "doc", "group", "linked", "excess", F.explode("changed").alias("shingle"))
    common = single.groupBy("centre", "shingle").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("centre", "shingle", "n")
    rest = Window.partitionBy("centre", "doc").orderBy(F.desc("n"), F.desc("shingle"))
    ranked = single.join(common, ["centre", "shingle"]).withColumn("left", 2 * (100 + percent) * F.row_number().over(rest)).checkpoint()
    one, other = (x.select("centre", "shingle", *(F.col(c).alias(f"{c}_{n}") for c in ("doc", "group", "excess", "left"))) for n, x in (("a", ranked), ("b", ranked.where("not linked"))))
    enough = F.least("left_a", "left_b") >= F.col("excess_a") + F.col("excess_b")
    met = one.join(other, (one["centre"] == other["centre"]) & (one["shingle"] == other["shingle"]) & (F.col("group_a") != F.col("group_b")) & enough)
    return met.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document that has a word.

    Documents are linked if their sets of ``length``-word shingles share ``percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A-Z count as a-z.  A text of fewer
    words is one shingle; null and empty texts, and rows without ``doc_id``, have no row in the result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = texts.mapInArrow(lambda batches: _signatures(batches, length), SIGNATURE).checkpoint()
    classes = signed.groupBy("set_id", "set_check", "n_shingles").agg(F.min(F.struct("doc_id", "coordinates")).alias("one"))
    postings = classes.select(F.col("one.doc_id").alias("doc"), F.explode("one.coordinates").alias("list"))
    heads = postings.groupBy("list").agg(F.min("doc").alias("head"), F.max("doc").alias("last")).where("head < last").select("list", "head")
    posted = postings.join(heads, "list").checkpoint()

    wanted = posted.select(F.col("doc").alias("doc_id")).distinct()
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(lambda batches: _sets(batches, length), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]).checkpoint()

    nearest = posted.groupBy("doc").agg(F.min("head").alias("head")).where("head < doc")
    links = _linked(nearest.select(F.col("head").alias("a"), F.col("doc").alias("b")), sets, percent).checkpoint()

    crowd = _open_lists(posted, links)
    sizes = _shared_sizes(crowd.select("doc").distinct(), sets).where(100 * F.col("shared") >= percent * F.col("size")).checkpoint()
    crowd = crowd.join(sizes.select("doc"), "doc")
    near = connected_components(crowd.select(F.col("head").alias("a"), F.col("doc").alias("b"))).withColumnRenamed("node", "doc").join(sizes, "doc")
    cleanest = F.min(F.struct((F.col("size") - F.col("shared")).alias("own"), "doc"))["doc"]
    centres = near.groupBy("component").agg(cleanest.alias("centre"))
    around = near.join(centres, "component").where("doc != centre").select("centre", "doc")
    apart = _differences(around, sets, percent).checkpoint()
    links = links.union(apart.where("linked").select(F.col("centre").alias("a"), F.col("doc").alias("b"))).checkpoint()
    links = links.union(_linked(_pairs_around_centres(apart, links, percent), sets, percent))

    groups = connected_components(links).withColumnRenamed("node", "one")
    members = classes.select("set_id", "set_check", "n_shingles", F.col("one.doc_id").alias("one"))
    return (
        signed.drop("coordinates")
        .join(members, ["set_id", "set_check", "n_shingles"])
        .join(groups, "one", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "one").alias("component_id"))
    )


def mark_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Each row of ``docs`` with ``n_shingles``, ``component_id`` and ``kept``, in place of columns with these names.

    One document of each group is kept, the one with the smallest ``doc_id``; documents without words
    are groups of their own, and rows without ``doc_id`` are kept.
    """
    docs = docs.drop(*RESULTS).withColumn("doc_id", F.col("doc_id").cast("long"))
    marked = docs.join(group_near_duplicates(docs, length, percent).distinct(), "doc_id", "left")
    marked = marked.withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0).cast("long"))).withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate group on pairs of words, and whether it is the one to keep."""
    docs = read_table(spark, root, "documents")
    groups = group_near_duplicates(docs, 2)
    marked = docs.select("doc_id").join(groups, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return marked.select("doc_id", F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
