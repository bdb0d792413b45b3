"""Repeated byte strings against a plain count of all strings."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np

from tablecraft.llm.repeated_bytes import _mark, remove_repeated_bytes, run_repeated_byte_removal


def plain(texts, length):
    data = {i: (text or "").encode() for i, text in texts.items()}
    seen = Counter(hash(x[at : at + length]) for x in data.values() for at in range(len(x) - length + 1))
    for i, x in data.items():
        gone, till = bytearray(len(x)), 0
        for at in range(len(x) - length + 1):
            if seen[hash(x[at : at + length])] > 1:
                for k in range(max(at, till), at + length):
                    gone[k] = 1
                till = at + length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield i, (len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g))


def test_removal_equals_plain_count(spark):
    """Texts are made up for the test: shared passages, copies, and texts that repeat inside."""
    pick = random.Random(11)
    some = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    shared = some(300)
    texts = {1: None, 2: "", 3: "short", 4: "a" * 100, 5: "xyz" * 40, 6: shared[:60] + some(20) + shared[:60], 7: "b" * 41}
    for i in range(10, 80):
        at = pick.randrange(250)
        texts[i] = some(pick.randrange(80)) + shared[at : at + pick.randrange(90)] + some(pick.randrange(80))
    texts |= {i: texts[20] for i in range(100, 105)}
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in texts.items()], "doc_id long, text string, part int, n_spans string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text or b"")) for r in remove_repeated_bytes(docs, 40).collect()}
    assert got == dict(plain(texts, 40))
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


def test_strings_of_one_common_sentence_are_divided():
    """Made-up texts around one sentence, which gives most strings one key, are expanded in small batches."""
    rng = np.random.default_rng(8)
    letters = lambda n: bytes(rng.integers(97, 123, n, np.uint8))
    sentence, passage = letters(250), letters(500)
    texts = [letters(400) + sentence + letters(400) for _ in range(6_000)]
    texts[10] = texts[10][:300] + passage + texts[10][300:]
    texts[5_000] = passage[40:] + texts[5_000]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.append(0, np.cumsum([len(x) for x in texts]))
    again = np.zeros(len(data) + 1, bool)
    tracemalloc.start()
    _mark(again, data, offsets[:-1], np.diff(offsets), np.zeros(len(texts), np.int64), 400)
    assert tracemalloc.get_traced_memory()[1] < 40 * len(data)
    tracemalloc.stop()
    starts = [int(offsets[10]) + 340 + k for k in range(61)] + [int(offsets[5_000]) + k for k in range(61)]
    assert np.flatnonzero(again).tolist() == starts


def test_long_text_and_scattered_ids(spark):
    """A made-up text of several pieces that repeats a passage, ids in steps of 64, and rows without an id."""
    pick = random.Random(4)
    some = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage = some(700)
    texts = {64 * i: some(500) for i in range(50)} | {64_000: some(900_000) + passage + some(700_000) + passage[100:], 64_064: passage[:450]}
    rows = [*texts.items(), (None, passage), (None, None)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in found if r.doc_id is not None} == dict(plain(texts, 400))
    assert sorted((r.text is None, r.n_removed) for r in found if r.doc_id is None) == [(False, 0), (True, 0)]


def test_whole_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in run_repeated_byte_removal(spark, sf001).collect()}
    assert got == {i: (*x[:3], hashlib.sha256(x[3]).hexdigest()) for i, x in plain(texts, 400)}
