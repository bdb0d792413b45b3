"""Find benchmark passages in training texts by winnowing.

A text's words form overlapping grams; of every run of grams that fills one window, only the
smallest fingerprint is kept.  Two texts that share a whole window keep the same fingerprint
for it, so joining the kept fingerprints misses no shared window.  Documents with a hit are
then searched again: all their windows are joined with the benchmark's by their words, and the
matching ones are merged into hit passages.  Everything is a DataFrame expression or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.blocks import fresh_name
from tablecraft.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Every ASCII character but digits and letters separates words.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

RESULTS = ("n_words", "n_hit", "n_items", "item_ids")


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case; other letters stay as they are."""
    ascii_only = lambda word: F.octet_length(word) == F.length(word)
    lowered = lambda word: F.when(ascii_only(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), ""), lowered)


def _starts(words: Column, length: int) -> Column:
    """The array's first elements, one for each run of ``length`` elements."""
    return F.slice(words, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(0)))


def _winnowed(words: Column) -> Column:
    """The smallest gram fingerprint of each window."""
    grams = F.transform(_starts(words, GRAM_WORDS), lambda w, at: F.xxhash64(w, *(F.get(words, at + k) for k in range(1, GRAM_WORDS))))
    width = WINDOW_WORDS - GRAM_WORDS + 1
    least = lambda g: F.transform(_starts(g, width), lambda x, at: F.least(x, *(F.get(g, at + k) for k in range(1, width))))
    return F.flatten(F.transform(F.array(grams), least))


def _windows(words: Column, lengths: list[int]) -> Column:
    """All windows of the given lengths as (at, length, words joined by a space)."""
    window = lambda n: F.transform(
        _starts(words, n),
        lambda w, at: F.struct(at.alias("at"), F.lit(n).alias("length"), F.array_join(F.slice(words, at + 1, F.lit(n)), " ").alias("window")),
    )
    return F.concat(*(window(n) for n in lengths))


def _prints(words: Column, short: list[int]) -> Column:
    """Winnowed fingerprints, and one for each window as long as one of the short items."""
    found = _winnowed(words)
    if short:
        found = F.concat(found, F.transform(_windows(words, short), lambda w: F.xxhash64(w["window"])))
    return F.array_distinct(found)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hit passages of each distinct text: ``text_key``, ``n_hit`` words, ``n_items`` and ``item_ids``; other texts have no row.

    A window is ``WINDOW_WORDS`` consecutive words of an item, or all words of a shorter item.
    Words of a text inside any occurrence of a window are hit.  Null and empty texts have no
    words, items without words match nothing, and an item
    without id hits words but isn't counted.  Texts are told apart by SHA-256.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW_WORDS).select(F.size("words")).distinct().collect())
    own = F.when(F.size("words") >= WINDOW_WORDS, _windows(F.col("words"), [WINDOW_WORDS]))
    for n in short:
        own = own.when(F.size("words") == n, _windows(F.col("words"), [n]))
    windows = items.select("item_id", F.inline(own)).select("item_id", "window", "length").distinct()
    item_prints = items.select(
        F.explode(F.when(F.size("words") >= WINDOW_WORDS, _winnowed(F.col("words"))).otherwise(F.array(F.xxhash64(F.array_join("words", " "))))).alias("print")
    ).distinct()

    texts = docs.select(F.sha2("text", 256).alias("text_key"), "text").where("text is not null")
    prints = texts.select("text_key", words_of(F.col("text")).alias("words")).select("text_key", F.explode(_prints(F.col("words"), short)).alias("print"))
    suspects = prints.join(item_prints, "print").select("text_key").distinct()

    suspected = texts.join(suspects, "text_key", "left_semi").dropDuplicates(["text_key"])
    places = suspected.select("text_key", words_of(F.col("text")).alias("words")).select("text_key", F.inline(_windows(F.col("words"), [*short, WINDOW_WORDS])))
    hits = places.join(windows, ["window", "length"]).groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("length")).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    merged = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("till"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["till"], s["end"]).alias("till"),
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["till"], s["at"]))).alias("n"),
        ),
    )
    return hits.select("text_key", merged["n"].alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"), "item_ids")


def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of ``docs`` with ``n_words``, ``n_hit``, ``n_items`` and ``item_ids``, in place of columns with these names."""
    docs = docs.drop(*RESULTS)
    key = fresh_name(docs, "text_key")
    hits = find_contamination(docs, benchmark).withColumnRenamed("text_key", key)
    counted = docs.withColumn("n_words", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long"))
    joined = counted.withColumn(key, F.sha2("text", 256)).join(hits, key, "left").drop(key)
    return joined.withColumns(
        {"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "n_items": F.coalesce("n_items", F.lit(0).cast("long")), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))}
    )


def run_benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    marked = mark_contamination(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return marked.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
