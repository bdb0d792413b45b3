"""The De Bruijn word remover against a plain search through all windows."""

from __future__ import annotations

import hashlib
import random
import re

from tablecraft.llm.repeated_words import remove_repeated_words, run_repeated_word_removal

SCHEMA = "doc_id long, text string, n_words string, part int"


def plain(rows, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text, *_ in rows}
    first = {}
    for i, found in sorted(words.items()):
        for at in range(len(found) - length + 1):
            first.setdefault(tuple(found[at : at + length]), i)
    out = {}
    for i, found in words.items():
        gone = {at + k for at in range(len(found) - length + 1) if first[tuple(found[at : at + length])] < i for k in range(length)}
        out[i] = (len(found), len(gone), [w for at, w in enumerate(found) if at not in gone])
    return out


def made_up_rows():
    """Texts made up for the test: random words with shared passages, copies, null and empty texts."""
    pick = random.Random(3)
    some = lambda n: [pick.choice(["a", "bb", "é", "ccc", "X", "x"]) + str(pick.randrange(40)) for _ in range(n)]
    shared = some(60)
    rows = [(7, None, "clash", 1), (8, "", None, None), (9, " \n\t", None, None), (10, "one", "", 2)]
    for i in range(20, 120):
        at = pick.randrange(40)
        found = some(pick.randrange(30)) + shared[at : at + pick.randrange(25)] + some(pick.randrange(30))
        rows.append((i, pick.choice([" ", "\n", "\x0b ", "\xa0 "]).join(found), None, i))
    rows += [(i, "same " * 50, None, None) for i in (200, 201)] + [(300 + i, rows[30][1], None, None) for i in range(5)]
    pick.shuffle(rows)
    return rows


def test_removal_equals_plain_search(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: r for r in remove_repeated_words(docs, 5).collect()}
    for i, (n, removed, left) in plain(rows, 5).items():
        assert (got[i].n_words, got[i].n_removed, re.findall(r"[^\x20\x09-\x0D]+", got[i].text or "")) == (n, removed, left)
    assert got[7].text is None and got[8].text == "" and got[20].part == 20
    assert got[201].n_removed == 50 and got[200].n_removed == 0


def test_empty_table_and_rows_without_id(spark):
    assert remove_repeated_words(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d", None, None), (3, "a b c d", None, None), (3, "a b c d", None, None)]
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert [r.text for r in got] == ["a b c d"] * 3


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in run_repeated_word_removal(spark, sf001).collect()}
    assert got == {i: (n, gone, hashlib.sha256(" ".join(left).encode()).hexdigest()) for i, (n, gone, left) in plain(rows, 13).items()}
