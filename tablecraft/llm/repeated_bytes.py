"""Remove long byte strings that occur more than once, by threshold-bounded interval expansion.

A suffix interval is the set of places that begin with the same string.  Intervals are expanded
breadth first, all at once: putting a block before the intervals of a known length gives those of the
longer one, and expansion stops at the minimum length.  Places left in an interval of two or
more hold repeated strings.

The corpus is divided so that equal strings meet: a string's key is the smallest fingerprint of
the grams in it.  Only stretches whose key occurs twice are sent on, and of equal
stretches a task sends one.  Where a common passage gives very many strings one key, another order of
fingerprints divides them further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.llm.blocks import count_parts, fresh_name
from tablecraft.llm.words import LETTERS, covered, mix, slices, span_hashes, text_bytes
from tablecraft.session import new_run_dir
from tablecraft.sources.tables import read_table

LENGTH = 400
GRAM = 64
PART_BYTES = 5 << 20
#: Bytes that keys are looked for in, and intervals expanded over, at a time.
PIECE_BYTES = 512 << 10
BATCH_BYTES = 1 << 20
#: Orders of fingerprints that are tried on the strings of one key.
ORDERS = 8
COUNTS = ("n_bytes", "n_removed", "n_spans")
STRETCH = "key long, doc_id long, first long, last long, content binary"


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, order: int = 0) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one key: (key, text, first start, last start, whether the key's gram repeats inside).

    Long data is gone through in pieces, so a run may be cut in two.  ``order`` picks one of several orders of fingerprints.
    """
    found = []
    for start in range(0, max(1, len(data)), PIECE_BYTES):
        piece = data[start : start + PIECE_BYTES + length - 1]
        key, text, first, last, again = _runs(piece, np.clip(offsets - start, 0, len(piece)), length, order)
        found.append((key, text, first + start, last + start, again))
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, order: int) -> tuple[np.ndarray, ...]:
    gram = min(GRAM, 2 * length // 5)
    width = length - gram + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(len(data) - gram + 1)
    grams = span_hashes(LETTERS[data], at, at + gram)
    if order:
        grams = mix(grams ^ np.uint64(order))
    least, size = grams, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    starts = np.arange(len(least))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new | ~inside), len(least))
    last = stop[np.searchsorted(stop, first, "right")] - 1
    sizes = last - first + width
    heads = np.cumsum(sizes) - sizes
    every = np.arange(sizes.sum()) + np.repeat(first - heads, sizes)
    same = np.add.reduceat((grams[every] == np.repeat(least[first], sizes)).astype(np.int64), heads) if len(first) else sizes
    return least[first].view(np.int64), text[first], first, last, same > 1


def _keys(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            key, text, _, _, again = _stretches(*text_bytes(rows["text"]), length)
            yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(text)), pa.array(key), pa.array(1 + again)], ["doc_id", "key", "n"])


def _suspects(docs: pa.Table, keys: pa.Table, length: int) -> pa.Table:
    """Stretches whose key is repeated; equal ones are settled here, and one of them goes on without a place."""
    wanted = np.unique(keys["key"].to_numpy())
    found: dict[bytes, list[tuple[int, int, int, int]]] = {}
    for batch in docs.to_batches():
        for rows in slices(batch):
            data, offsets = text_bytes(rows["text"])
            key, text, first, last, _ = _stretches(data, offsets, length)
            for k in np.flatnonzero(np.isin(key, wanted)).tolist():
                start = int(first[k] - offsets[text[k]])
                content = data[first[k] : last[k] + length].tobytes()
                found.setdefault(content, []).append((int(key[k]), rows["doc_id"][int(text[k])].as_py(), start, start + int(last[k] - first[k])))
    out = []
    for content, places in found.items():
        out.append((*places[0], content) if len(places) == 1 else (places[0][0], None, None, None, content))
        out += [(*place, None) for place in places if len(places) > 1]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*out)) or [[]] * 5
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["key", "doc_id", "first", "last", "content"])


def _intervals(data: np.ndarray, length: int) -> np.ndarray:
    """For each place, the number of its interval of strings of ``length`` bytes.

    Expansion begins with the fingerprints of strings of a quarter of that.  Intervals of one place stay as
    they are, since longer strings can't join them.
    """
    size = max(1, length // 4)
    at = np.arange(len(data) - size + 1)
    _, ids, counts = np.unique(span_hashes(LETTERS[data], at, at + size), return_inverse=True, return_counts=True)
    used, active = len(counts), np.flatnonzero(counts[ids] > 1)
    while size < length:
        step = min(size, length - size)
        size += step
        active = active[active + size <= len(data)]
        _, new, counts = np.unique(ids[active] * (8 * len(data)) + ids[active + step], return_inverse=True, return_counts=True)
        ids[active] = used + new
        used, active = used + len(counts), active[counts[new] > 1]
    return ids


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of several spans, and how far each is from its span's end."""
    heads = np.cumsum(sizes) - sizes
    within = np.arange(sizes.sum()) - np.repeat(heads, sizes)
    return within + np.repeat(starts, sizes), np.repeat(sizes, sizes) - within


def _mark(again: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, key: np.ndarray, length: int, order: int = 0) -> None:
    """Set ``again`` where a string in these spans of ``data`` also begins in another place of them.

    Equal strings have one key, so spans are taken key by key, as many at a time as ``BATCH_BYTES`` allow.
    """
    by_key = np.argsort(key, kind="stable")
    starts, sizes, key = starts[by_key], sizes[by_key], key[by_key]
    ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
    total, low = np.append(0, np.cumsum(sizes)), 0
    while low < len(key):
        fit = np.searchsorted(total[ends], total[low] + BATCH_BYTES, "right")
        high = int(ends[max(fit - 1, np.searchsorted(ends, low, "right"))])
        some = slice(low, high)
        if total[high] - total[low] > BATCH_BYTES and order < ORDERS:
            found = []
            for cut in np.array_split(np.arange(low, high), (total[high] - total[low]) // BATCH_BYTES + 1):
                at, _ = _spread(starts[cut], sizes[cut])
                new_key, _, first, last, _ = _stretches(data[at], np.append(0, np.cumsum(sizes[cut])), length, order + 1)
                found.append((at[first], last - first + length, new_key))
            _mark(again, data, *(np.concatenate(x) for x in zip(*found)), length, order + 1)
        else:
            at, left = _spread(starts[some], sizes[some])
            ids = _intervals(data[at], length)
            begins = np.flatnonzero(left >= length)
            own = ids[begins]
            again[at[begins]] = np.bincount(own)[own] > 1
        low = high


def _matched(low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and spans that belong together, if row ``i`` has the ``n[i]`` spans from ``low[i]`` on."""
    row = np.repeat(np.arange(len(n)), n)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)


def _repeated(table: pa.Table, length: int) -> pa.Table:
    """Spans of string starts, by document, whose strings begin elsewhere too."""
    settled = table.filter(pc.is_null(table["content"]))
    doc, first, last = ([settled[name].to_numpy()] for name in ("doc_id", "first", "last"))
    rows = table.filter(pc.is_valid(table["content"]))
    if rows.num_rows:
        # stretches that several tasks sent are compared once, and all of their strings are repeated
        contents = rows["content"].combine_chunks().dictionary_encode()
        codes = contents.indices.to_numpy()
        data, offsets = text_bytes(contents.dictionary)
        key = np.zeros(len(offsets) - 1, np.int64)
        key[codes] = rows["key"].to_numpy()
        again = np.zeros(len(data) + 1, bool)
        _mark(again, data, offsets[:-1], np.diff(offsets), key, length)
        sent = np.bincount(codes) > 1
        again[:-1] |= covered(len(data), offsets[:-1][sent], offsets[1:][sent] - length + 1)
        heads = np.flatnonzero(again[:-1] & ~np.append(False, again[:-2]))
        tails = np.flatnonzero(again[:-1] & ~again[1:])
        of = np.searchsorted(offsets, heads, "right") - 1
        placed = np.flatnonzero(pc.is_valid(rows["doc_id"]).to_numpy())
        low = np.searchsorted(of, codes[placed], "left")
        row, span = _matched(low, np.searchsorted(of, codes[placed], "right") - low)
        row = placed[row]
        doc.append(pc.fill_null(rows["doc_id"], 0).to_numpy()[row])
        base = pc.fill_null(rows["first"], 0).to_numpy()[row] - offsets[codes[row]]
        first.append(base + heads[span])
        last.append(base + tails[span])
    doc, first, last = (np.concatenate(x).astype(np.int64) for x in (doc, first, last))
    return pa.table({"doc_id": doc, "first": first, "last": last})


def _cut(docs: pa.Table, spans: pa.Table, length: int, part: str) -> pa.Table:
    doc, first, last = (spans[name].to_numpy() for name in ("doc_id", "first", "last"))
    order = np.argsort(doc, kind="stable")
    doc, first, last = doc[order], first[order], last[order] + length
    docs = docs.drop_columns([part])
    out = []
    for batch in docs.to_batches():
        for rows in slices(batch):
            data, offsets = text_bytes(rows["text"])
            ids = pc.fill_null(rows["doc_id"], np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            low = np.searchsorted(doc, ids, "left")
            n = np.searchsorted(doc, ids, "right") - low
            text, span = _matched(low, n)
            end = offsets[text + 1]
            gone = covered(len(data), np.minimum(offsets[text] + first[span], end), np.minimum(offsets[text] + last[span], end))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = offsets[:-1][np.diff(offsets) > 0]
            begins[heads] = gone[heads]
            total = lambda flags, offsets=offsets: np.append(0, np.cumsum(flags))[offsets]
            left = total(~gone)
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
            texts = pc.if_else(rows["text"].is_null(), pa.scalar(None, pa.large_binary()), texts).cast(pa.binary())
            columns = {name: rows[name] for name in rows.schema.names} | {"text": texts}
            out.append(pa.table(columns | {"n_bytes": np.diff(offsets), "n_removed": np.diff(total(gone)), "n_spans": np.diff(total(begins))}))
    if out:
        return pa.concat_tables(out)
    return pa.table({name: docs[name] for name in docs.column_names} | {"text": pa.array([], pa.binary())} | dict.fromkeys(COUNTS, pa.array([], pa.int64())))


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else, in the same text or another.

    ``docs`` needs an integer ``doc_id``, unique, and ``text``, which comes back as UTF-8 bytes since a cut may
    split a character.  Other columns are kept; ``n_bytes``, ``n_removed`` and ``n_spans`` replace columns with
    these names.  All occurrences go, the first too.  Null texts stay null, texts shorter than ``length``
    stay whole, and rows without ``doc_id`` pass unchanged.  Strings are judged on the input.
    """
    docs = docs.drop(*COUNTS).withColumn("doc_id", F.col("doc_id").cast("long"))
    parts = count_parts(docs, part_bytes=PART_BYTES)
    part = fresh_name(docs, "part")
    dealt = lambda name: F.pmod(F.xxhash64(name), F.lit(parts)).cast("int")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    folder = new_run_dir(docs.sparkSession, "byte-keys")
    texts.mapInArrow(lambda batches: _keys(batches, length), "doc_id long, key long, n long").write.parquet(folder)
    keys = docs.sparkSession.read.parquet(folder)
    repeated = keys.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")
    marked = keys.join(repeated, "key").select(dealt("doc_id").alias("part"), "key").distinct()
    suspects = texts.withColumn("part", dealt("doc_id")).groupBy("part").cogroup(marked.groupBy("part")).applyInArrow(lambda a, b: _suspects(a, b, length), STRETCH)
    spans = suspects.groupBy(dealt("key")).applyInArrow(lambda table: _repeated(table, length), "doc_id long, first long, last long")
    fields = [T.StructField("text", T.BinaryType()) if f.name == "text" else f for f in docs.schema.fields]
    schema = T.StructType([*fields, *(T.StructField(name, T.LongType()) for name in COUNTS)])
    # rows without an id have no spans and may go anywhere
    place = F.when(F.col("doc_id").isNull(), dealt("text")).otherwise(dealt("doc_id"))
    return docs.withColumn(part, place).groupBy(part).cogroup(spans.groupBy(dealt("doc_id"))).applyInArrow(lambda a, b: _cut(a, b, length, part), schema)


def run_repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and the SHA-256 of the bytes left."""
    left = remove_repeated_bytes(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", *COUNTS, F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"))
