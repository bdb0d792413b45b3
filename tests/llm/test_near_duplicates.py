"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from tablecraft.llm.components import connected_components
from tablecraft.llm.near_duplicates import mark_near_duplicates, run_near_duplicate_groups


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[at : at + length]) for at in range(max(1, len(words) - length + 1))} if words else set()


def plain(texts, length):
    sets = {i: shingles(text, length) for i, text in texts}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small >= 0.8 * large and 100 * (shared := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_groups_equal_all_pairs(spark):
    """Texts are made up for the test: drifting copies form chains whose ends are unlike."""
    pick = random.Random(2)
    some = lambda n: [pick.choice("abcdefgh") + str(pick.randrange(99)) for _ in range(n)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "é"), (8, "É")]
    for group in range(8):
        words = some(40 + 10 * group)
        for i in range(30):
            words[pick.randrange(len(words))] = some(1)[0]
            rows.append((100 * (group + 1) + i, " ".join(words)))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(4)
    for length in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in mark_near_duplicates(docs, length).collect()}
        assert got == plain(rows, length)


def test_copies_around_the_threshold(spark):
    """Texts are made up for the test: one text's many copies with so many changes that about half are not linked to it."""
    pick = random.Random(5)
    some = lambda: pick.choice("abcdef") + str(pick.randrange(9))
    text = [some() for _ in range(90)]
    rows = []
    for i in range(400):
        words = list(text)
        for _ in range(pick.randrange(2, 9)):
            at = pick.randrange(len(words))
            words[at : at + pick.randrange(2)] = [some() for _ in range(pick.randrange(3))]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in mark_near_duplicates(docs, 2).collect()}
    assert got == plain(rows, 2)
    assert 1 < len({component for _, component in got.values()}) < 400


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert mark_near_duplicates(empty).collect() == []
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (9, "a b c")]
    got = mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, True), (5, True), (5, True), (9, False)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(80, 70), (70, 80), (90, 90), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 70: 70, 80: 70}


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in run_near_duplicate_groups(spark, sf001).collect()}
    assert got == plain(rows, 2)
