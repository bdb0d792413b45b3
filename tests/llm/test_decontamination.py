"""Winnowed benchmark search against a plain search for every window."""

from __future__ import annotations

import random
import re

from tablecraft.llm.decontamination import mark_contamination
from tablecraft.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items):
    windows = {}
    for item, text in items:
        found = words(text)
        n = min(10, len(found))
        for at in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[at : at + n]), set()).update([str(item)] if item is not None else [])
    lengths = {len(w) for w in windows}
    for text in texts:
        found, hit, ids = words(text), set(), set()
        for n in lengths:
            for at in range(len(found) - n + 1):
                if (own := windows.get(tuple(found[at : at + n]))) is not None:
                    hit |= {*range(at, at + n)}
                    ids |= own
        yield len(found), len(hit), sorted(ids)


def check(spark, docs, items):
    got = mark_contamination(docs, items).collect()
    expected = plain([r.text for r in got], [(r.item_id, r.text) for r in items.collect()])
    for r, (n, hit, ids) in zip(got, expected, strict=True):
        assert (r.n_words, r.n_hit, r.n_items, r.item_ids) == (n, hit, len(ids), ids), r.text
    return got


def test_hits_equal_plain_search(spark):
    """Texts and items are made up for the test."""
    pick = random.Random(9)
    some = lambda n: [pick.choice(["Ab", "é", "É", "x1", "zz"]) + str(pick.randrange(9)) for _ in range(n)]
    items = [(str(i), "-".join(some(n))) for i, n in enumerate([40, 25, 10, 10, 9, 3, 2, 12])] + [("10", None), ("11", "!?"), (None, "q q q")]
    docs = [(1, None, "x"), (2, "", "x"), (3, "..", "x"), (4, "q Q q", "x")]
    for i in range(10, 90):
        source = words(pick.choice(items[:8])[1])
        at = pick.randrange(len(source))
        parts = some(pick.randrange(15)) + source[at : at + pick.randrange(30)] + some(pick.randrange(15))
        docs.append((i, pick.choice([" ", ", ", "\n"]).join(parts).upper() if i % 2 else " ".join(parts), "x"))
    docs = spark.createDataFrame(docs + docs[-3:], "doc_id long, text string, text_key string").repartition(4)
    items = spark.createDataFrame(items, "item_id string, text string")
    assert len(check(spark, docs, items)) == docs.count()
    assert mark_contamination(docs.limit(0), items).collect() == []
    assert all(r.n_hit == 0 for r in mark_contamination(docs, items.limit(0)).collect())


def test_whole_table(spark, sf001):
    got = check(spark, read_table(spark, sf001, "documents"), read_table(spark, sf001, "benchmark"))
    assert any(r.n_hit for r in got)
