"""Remove long word sequences that an earlier document already has, by way of a De Bruijn graph.

Every run of ``length`` words is an edge from its first ``length - 1`` words to its last.
Equal edges of all documents meet by fingerprint, and each learns the source coordinate (document
and word) of an occurrence in a document with a smaller id.  Edges that follow each other in a
document while their sources follow each other too form a path without branches; it
becomes one span, and the advancing source coordinates confirm it.  Spans are then cut from the
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.llm.blocks import block_ddl, count_parts, fresh_name, part_of, read_blocks, write_blocks
from tablecraft.llm.words import Words, covered, slices
from tablecraft.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_WINDOWS = 1_500_000

COUNTS = ("n_words", "n_removed", "n_paths")
KINDS = {"edge": "uint64", "doc": "int64", "word": "int32", "source": "int64", "source_word": "int32"}


def _edges(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of edges by fingerprint.

    An edge that repeats within the task is settled here for all but its smallest document, so
    that however common an edge is, a block sends it for one document only.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        edge, doc, word = (np.concatenate(x) for x in zip(*held))
        held.clear()
        if np.any(doc[1:] < doc[:-1]):
            order = np.argsort(doc, kind="stable")
            edge, doc, word = edge[order], doc[order], word[order]
        order, first = _grouped(edge)
        edge, doc, word = edge[order], doc[order], word[order]
        open_ = doc == doc[first]
        yield write_blocks(part_of(edge[open_], parts), KINDS, edge=edge[open_], doc=doc[open_], word=word[open_])
        if not open_.all():
            at = first[~open_]
            yield write_blocks(doc[~open_] % parts, KINDS, doc=doc[~open_], word=word[~open_], source=doc[at], source_word=word[at])

    for batch in batches:
        for rows in slices(batch):
            words = Words.of(rows["text"])
            starts, edge = words.windows(length)
            text = words.texts_of_words()[starts]
            held.append((edge, rows["doc_id"].to_numpy()[text], starts - words.first[text]))
            if sum(len(x[0]) for x in held) >= BLOCK_WINDOWS:
                yield from flush()
    if held:
        yield from flush()


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by value, and for each place in it the place where its value begins."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(new)[np.cumsum(new) - 1]


def _repeats(table: pa.Table, parts: int) -> pa.Table:
    """Occurrences of each edge outside its smallest document, with a source coordinate, by document."""
    edge, doc, word = read_blocks(table, KINDS, ["edge", "doc", "word"])
    order = np.argsort(doc, kind="stable")
    edge, doc, word = edge[order], doc[order], word[order]
    order, first = _grouped(edge)
    doc, word = doc[order], word[order]
    late = doc != doc[first]
    known = read_blocks(table, KINDS, ["source", "doc", "word", "source_word"])
    source, doc, word, source_word = (np.concatenate(x) for x in zip(known, (doc[first][late], doc[late], word[late], word[first][late])))
    return pa.Table.from_batches([write_blocks(doc % parts, KINDS, doc=doc, word=word, source=source, source_word=source_word)])


def _cut(docs: pa.Table, repeats: pa.Table, length: int, part: str) -> pa.Table:
    """Compact repeated edges into paths and cut their words from the texts."""
    source, doc, word, source_word = read_blocks(repeats, KINDS, ["source", "doc", "word", "source_word"])
    order = np.lexsort((word, doc))
    source, doc, word, source_word = source[order], doc[order], word[order], source_word[order]
    follows = np.zeros(len(doc), bool)
    follows[1:] = (np.diff(doc) == 0) & (np.diff(word) == 1) & (np.diff(source) == 0) & (np.diff(source_word) == 1)
    heads = np.flatnonzero(~follows)
    tails = np.append(heads[1:], len(doc))[: len(heads)] - 1
    doc, begin, end = doc[heads], word[heads].astype(np.int64), word[tails].astype(np.int64) + length
    out = []
    docs = docs.drop_columns([part])
    for batch in docs.to_batches():
        for rows in slices(batch):
            words = Words.of(rows["text"])
            ids = pc.fill_null(rows["doc_id"], np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            low = np.searchsorted(doc, ids, "left")
            paths = np.searchsorted(doc, ids, "right") - low
            text = np.repeat(np.arange(len(ids)), paths)
            path = np.arange(len(text)) - np.repeat(np.cumsum(paths) - paths, paths) + np.repeat(low, paths)
            last = words.first[text + 1]
            spans = np.minimum(words.first[text] + begin[path], last), np.minimum(words.first[text] + end[path], last)
            gone = covered(len(words.starts), *spans)
            columns = {name: rows[name] for name in rows.schema.names}
            columns["text"] = words.without(gone, rows["text"])
            removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            out.append(pa.table(columns | {"n_words": words.counts(), "n_removed": removed, "n_paths": paths}))
    return pa.concat_tables(out) if out else pa.table({name: docs[name] for name in docs.column_names} | dict.fromkeys(COUNTS, pa.array([], pa.int64())))


def remove_repeated_words(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Cut from each text all words covered by ``length`` words that also start in a document with a smaller ``doc_id``.

    ``docs`` needs an integer ``doc_id`` and ``text``; words stand between ASCII blanks and compare
    unchanged.  All other columns are kept, and ``n_words``, ``n_removed`` and ``n_paths`` (compacted
    spans) are added, in place of columns with these names.  Every window is judged on the input
    texts.  A removed word takes the blanks after it along, so what is left keeps its line breaks.

    * A null text stays null and an empty one empty; both have no words.
    * Texts shorter than ``length`` words stay whole.
    * A row without ``doc_id`` passes unchanged and is no source for others.
    * Repeated rows of one id are not copies of each other; each is compared with smaller ids only.

    Equal windows are found by 64-bit fingerprints of their words.
    """
    docs = docs.drop(*COUNTS).withColumn("doc_id", F.col("doc_id").cast("long"))
    parts = count_parts(docs)
    edges = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(lambda batches: _edges(batches, length, parts), block_ddl(**KINDS))
    repeats = edges.groupBy("part").applyInArrow(lambda table: _repeats(table, parts), block_ddl(**KINDS))
    part = fresh_name(docs, "part")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, T.LongType()) for name in COUNTS)])
    placed = docs.withColumn(part, F.coalesce(F.pmod("doc_id", F.lit(parts)), F.lit(0)).cast("int"))
    return placed.groupBy(part).cogroup(repeats.groupBy("part")).applyInArrow(lambda left, right: _cut(left, right, length, part), schema)


def run_repeated_word_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, removed words, and the SHA-256 of the words left, joined by single spaces."""
    left = remove_repeated_words(read_table(spark, root, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x09-\\x0D\\x20]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"), "n_paths")
