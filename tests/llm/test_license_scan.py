"""Licence phrases against a plain search, and template spans on small texts."""

from __future__ import annotations

import random
import re

from tablecraft.llm.license_scan import PHRASES, LicenceAutomaton, run_licence_scan, scan_licences


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def base(r):
    return r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels


def test_automaton_finds_longest_runs():
    pick = random.Random(4)
    for _ in range(200):
        templates = [[pick.randrange(3) for _ in range(pick.randrange(1, 9))] for _ in range(3)]
        text = [pick.randrange(4) for _ in range(12)]
        known = {tuple(t[a:b]) for t in templates for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        longest = [max((n for n in range(end + 1) if tuple(text[end - n : end]) in known), default=0) for end in range(len(text) + 1)]
        expected = [(end, n) for end, n in enumerate(longest) if n >= 2 and (end == len(text) or longest[end + 1] != n + 1)]
        got = list(LicenceAutomaton(templates).runs(text, 2))
        assert [(end, n) for end, n, _ in got] == expected
        for end, n, ends in got:
            assert ends and all(templates[t][at - n : at] == text[end - n : end] for t, at in ends.items())


def test_small_texts(spark):
    texts = [
        None, "", "MIT", "mit-LICENSE and the MIT license", "mit\nlicense " * 3000, "an É mit license",
        "Licensed under CC BY-NC 4.0.", "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met:",
        "the of and in to or with use", "general public license mit", "license",
    ]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows + rows[:2], "doc_id long, text string, labels string")).collect()}
    assert {i: base(r) for i, r in got.items()} == {i: plain(text) for i, text in enumerate(texts)}
    assert [got[i].labels for i in (6, 7, 8)] == ["cc-by-nc", "bsd", ""] and 0.7 <= got[7].score < 1 and got[8].score == 0
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    got = run_licence_scan(spark, sf001).collect()
    assert {r.doc_id: base(r) for r in got} == {i: plain(text) for i, text in texts.items()}
    assert any("cc-by-nc" in r.labels for r in got)
