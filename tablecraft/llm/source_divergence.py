"""How far the sources of each language differ in their choice of words.

Texts are factored into chunks between white space.  Chunks are counted with the documents that hold
them and dealt out by chunk, so that each chunk of the corpus is split into terms once, where
its terms join all of its counts.  The terms are then dealt out by term and summed.

A term counts for its language once three documents of that language have it.  With the
smoothed share of a term in a source as ``p`` and in what it is compared with as ``q``, both in parts
of ``SCALE``, the term adds ``floor((p - q)**2 / q)`` to the divergence.  All of it is whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.blocks import count_parts
from tablecraft.llm.words import slices
from tablecraft.session import new_run_dir
from tablecraft.sources.tables import read_table

SCALE = 1_000_000_000
TOP_TERMS = 200
SLICE_BYTES = 4 << 20
PART_BYTES = 8 << 20
HELD_ROWS = 1_000_000

#: Everything but ASCII letters and characters beyond ASCII separates terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

COUNTS = "text string, lang string, source string, n long, many boolean, low long, high long"
NAMES = [column.split()[0] for column in COUNTS.split(", ")]


def _codes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, int]:
    """A number for each value, and how many there are."""
    encoded = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    encoded = encoded.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary) + 1


def _summed(table: pa.Table, by_source: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows in order of text, language and source, where each group begins, and its ``n``, ``many``, ``low`` and ``high``.

    Up to two documents are named by ``low`` and ``high``; ``many`` says that there are more.  So a third
    one shows as a value between the smallest and the largest, and no document is counted twice.
    """
    key = np.zeros(len(table), np.int64)
    for name in NAMES[: 3 if by_source else 2]:
        codes, size = _codes(table[name])
        key = key * size + codes
    order = np.argsort(key, kind="stable")
    key = key[order]
    heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))[: len(key)]
    n, many, low, high = (table[name].to_numpy()[order] for name in NAMES[3:])
    known = ~many
    least = np.minimum.reduceat(np.where(known, low, np.iinfo(np.int64).max), heads)
    most = np.maximum.reduceat(np.where(known, high, np.iinfo(np.int64).min), heads)
    group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(key))))
    between = lambda x: (x > least[group]) & (x < most[group])
    many = np.logical_or.reduceat(many | between(low) | between(high), heads)
    return order, heads, np.add.reduceat(n, heads), many, np.where(many, 0, least), np.where(many, 0, most)


def _merged(tables: list[pa.Table]) -> pa.Table:
    """One row for each text, language and source.  Rows of one text lie together, which lets the shuffle compress them well."""
    table = pa.concat_tables(tables)
    if not len(table):
        return table
    order, heads, *sums = _summed(table)
    return pa.table([*(table[name].take(pa.array(order[heads])) for name in NAMES[:3]), *map(pa.array, sums)], NAMES)


def _held(tables: Iterator[pa.Table], all_of_them: bool) -> Iterator[pa.Table]:
    """Merge tables as they come.  Rows whose equals may still come are kept until the end if ``all_of_them`` have to meet."""
    held, rows, limit = [], 0, HELD_ROWS
    for table in tables:
        held.append(table)
        rows += len(table)
        if rows >= limit:
            held = [_merged(held)]
            rows = len(held[0])
            if all_of_them:
                limit = max(HELD_ROWS, 2 * rows)
            elif 2 * rows > HELD_ROWS:
                yield held.pop()
                rows = 0
    if held:
        yield _merged(held)


def _sent(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    for table in tables:
        yield from table.combine_chunks().to_batches(max_chunksize=50_000)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of whole documents with their counts by language and source."""

    def counted() -> Iterator[pa.Table]:
        for batch in batches:
            for rows in slices(batch, limit=SLICE_BYTES):
                found = pc.ascii_split_whitespace(rows["text"])
                of, chunks = pc.list_parent_indices(found), pc.list_flatten(found)
                docs, n = rows["doc_id"].take(of), np.ones(len(chunks), np.int64)
                yield _merged([pa.table([chunks, rows["lang"].take(of), rows["source"].take(of), n, n == 0, docs, docs], NAMES)])

    yield from _sent(_held(counted(), all_of_them=False))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (pa.Table.from_batches([batch]) for batch in batches)


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each distinct chunk into terms once and join them to all counts of the chunk."""
    for table in _held(_read(batches), all_of_them=True):
        chunks = table["text"].combine_chunks().dictionary_encode()
        terms = pc.split_pattern(pc.replace_substring_regex(pc.ascii_lower(chunks.dictionary), BETWEEN_TERMS, " "), " ")
        first, codes = terms.offsets.to_numpy().astype(np.int64), chunks.indices.to_numpy()
        times = np.diff(first)[codes]
        row = np.repeat(np.arange(len(table)), times)
        term = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + first[codes][row]
        joined = table.take(pa.array(row)).set_column(0, "text", terms.values.take(pa.array(term)))
        yield from _sent(iter([_merged([joined.filter(pc.not_equal(joined["text"], ""))])]))


def _keep_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of terms that enough documents of a language have, with ``lang_n``, the term's count in the language.

    ``terms`` is 1 in one row of each term and language, so that it sums to the number of terms.
    """
    for table in _held(_read(batches), all_of_them=True):
        if len(table):
            order, heads, n, many, _, _ = _summed(table, by_source=False)
            sizes = np.diff(np.append(heads, len(order)))
            first = np.zeros(len(order), np.int64)
            first[heads] = 1
            kept = table.take(pa.array(order)).select(["lang", "source", "text", "n"]).rename_columns(["lang", "source", "term", "n"])
            kept = kept.append_column("lang_n", pa.array(np.repeat(n, sizes))).append_column("terms", pa.array(first))
            yield from _sent(iter([kept.filter(pa.array(np.repeat(many, sizes)))]))


def _share(count: Column | int, total: str, kept: str) -> Column:
    """The smoothed share of a term in parts of ``SCALE``, as a whole number from 1."""
    above, below = (F.lit(count) if isinstance(count, int) else count) + F.lit(1).cast("long"), F.col(total) + F.col(kept)
    # decimals hold the product for any count, and 64 bits for nearly all at a fraction of the cost
    exact = F.call_function("div", F.lit(SCALE).cast("decimal(18,0)") * above.cast("decimal(20,0)"), below.cast("decimal(20,0)"))
    return 1 + F.when(above <= (1 << 63) // SCALE - 1, F.call_function("div", F.lit(SCALE).cast("long") * above, below)).otherwise(exact)


def _gap(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, lang_n, terms``: counts of each term that enough documents of its language have."""
    parts = count_parts(docs, part_bytes=PART_BYTES)
    chunks = docs.mapInArrow(_count_chunks, COUNTS).repartition(parts, "text")
    terms = chunks.mapInArrow(_split_chunks, COUNTS).repartition(parts, "lang", "text")
    return terms.mapInArrow(_keep_terms, "lang string, source string, term string, n long, lang_n long, terms long")


def audit_sources(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source from every other source of its language, and the terms it prefers.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are not read.  The result
    has ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Rows of part ``pair`` name another source
    as ``item`` and the divergence from it as ``value``.  Rows of part ``term`` name the ``top`` terms
    that the source uses more than its language as a whole.

    * Null text, language and source count as empty; an empty source is a source like others.
    * A source without terms still has its pairs, and a language without kept terms gives zeros.
    * Rows of one ``doc_id`` are one document, and so are all rows without one.
    * An empty table gives an empty result.

    Terms of a third of all rows, or sources with a third of all texts, cost one counted row for each task.
    """
    spark = docs.sparkSession
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc_id"), text("text"), text("lang"), text("source"))
    folder = new_run_dir(spark, "divergence")
    count_terms(docs).write.parquet(f"{folder}/terms")
    counts = spark.read.parquet(f"{folder}/terms")

    langs = counts.groupBy("lang").agg(F.sum("terms").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    # no term, no share: the divisor only has to differ from zero
    absent = F.when(F.col("terms") > 0, _share(0, "total", "terms")).otherwise(1)
    groups.withColumn("absent", absent).write.parquet(f"{folder}/sources")
    groups = spark.read.parquet(f"{folder}/sources")
    shares = counts.drop("terms").join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total", "terms"))
    return _pairs(shares, groups).union(_preferred(shares, top))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms that neither source has all add the same, and terms of one source add by its share alone, so
    only terms that both have are compared one by one."""
    side = lambda df, end, names: df.select("lang", *(F.col(name).alias(f"{name}_{end}") for name in names))
    one, other = side(groups, "a", ["source", "absent", "terms"]), side(groups, "b", ["source", "absent"])
    both = one.join(other, "lang").where("source_a != source_b")
    none = both.select("lang", "source_a", "source_b", (F.col("terms_a") * _gap("absent_a", "absent_b")).alias("value"))
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    only = []
    for end, p, q in (("a", "p", "absent_b"), ("b", "absent_a", "p")):
        rows = both.join(alike.withColumnRenamed("source", f"source_{end}"), ["lang", f"source_{end}"])
        only.append(rows.select("lang", "source_a", "source_b", (F.col("n") * (_gap(p, q) - _gap("absent_a", "absent_b"))).alias("value")))
    met, with_other = (side(shares, end, ["source", "p", "absent", "term"]).withColumnRenamed(f"term_{end}", "term") for end in "ab")
    change = _gap("p_a", "p_b") - _gap("p_a", "absent_b") - _gap("absent_a", "p_b") + _gap("absent_a", "absent_b")
    common = met.join(with_other, ["lang", "term"]).where("source_a != source_b").select("lang", "source_a", "source_b", change.alias("value"))
    parts = [x.groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value")) for x in (none, *only, common)]
    summed = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source_a").orderBy(F.desc("value"), "source_b"))
    return summed.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), "value", rank.alias("rank"))


def _preferred(shares: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language, those that add most first."""
    against = shares.withColumn("q", _share(F.col("lang_n"), "lang_total", "terms")).where("p > q").withColumn("value", _gap("p", "q"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term"))
    ranked = against.select("lang", "source", "term", "value").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def run_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of each language, and each source's preferred terms."""
    return audit_sources(read_table(spark, root, "documents"))
