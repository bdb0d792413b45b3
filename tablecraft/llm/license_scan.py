"""Find licence notices in texts with a generalised suffix automaton of licence wording.

The automaton holds every run of words of all templates.  Streaming a text through it gives, at
each word, the longest run ending there that some template has.  Long runs that follow each
other in the same template are chained into one span, and the share of the template that the
chain covers is the span's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.words import NON_ALPHANUMERIC, Words, slices
from tablecraft.sources.tables import read_table

#: Short phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual wording of notices and grants, with the label of their licence.
TEMPLATES = (
    ("mit", "released under the MIT License"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the Apache License Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License you may obtain a copy of the License at"),
    ("gpl", "this work is licensed under the GNU General Public License version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the GNU General Public License"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the Mozilla Public License v 2 0"),
    ("cc-by-nc", "licensed under CC BY NC 4 0"),
    ("cc-by-sa", "licensed under CC BY SA 4 0"),
    ("cc-by", "licensed under CC BY 4 0"),
)
MIN_RUN = 3
MAX_GAP = 8
MIN_COVER = 0.7

RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, first_word: long, last_word: long, cover: double>>"
)


class LicenceAutomaton:
    """Suffix automaton over the words of several templates; a state knows an end of its run in each template."""

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for name, words in enumerate(templates):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                state = last
                while state > 0 and name not in self.ends[state]:
                    self.ends[state][name] = at + 1
                    state = self.link[state]

    def _state(self, length: int, link: int, following: dict[int, int], ends: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(ends)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that stands for exactly ``state``'s run and ``word``; made from a longer one if need be."""
        longer = self.next[state][word]
        if self.length[longer] == self.length[state] + 1:
            return longer
        copy = self._state(self.length[state] + 1, self.link[longer], dict(self.next[longer]), dict(self.ends[longer]))
        self.link[longer] = copy
        while state >= 0 and self.next[state].get(word) == longer:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {}, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[int], least: int) -> Iterator[tuple[int, int, dict[int, int]]]:
        """Runs of at least ``least`` words that can't be made longer: (end, length, ends in templates)."""
        state = length = 0
        for at, word in enumerate(words):
            if word not in self.next[state]:
                if length >= least:
                    yield at, length, self.ends[state]
                while state >= 0 and word not in self.next[state]:
                    state = self.link[state]
                if state < 0:
                    state = length = 0
                    continue
                length = self.length[state]
            state = self.next[state][word]
            length += 1
        if length >= least:
            yield len(words), length, self.ends[state]


def _ids(text: str, vocabulary: np.ndarray) -> np.ndarray:
    return np.searchsorted(vocabulary, Words.of(pa.array([text]), NON_ALPHANUMERIC, lower=True).hashes)


def _chains(runs: list[tuple[int, int, dict[int, int]]], sizes: list[int]) -> Iterator[tuple[int, int, int, float]]:
    """Join runs that go on in the same template: (template, first word, last word, share covered)."""
    open_: dict[int, list[int]] = {}
    for end, length, ends in runs:
        for name, at in ends.items():
            chain = open_.get(name)
            begin = at - length
            if chain and begin >= chain[2] and end - length - chain[1] <= MAX_GAP:
                chain[1:] = [end, at, chain[3] + length]
            else:
                if chain:
                    yield name, chain[0], chain[1] - 1, chain[3] / sizes[name]
                open_[name] = [end - length, end, at, length]
    for name, chain in open_.items():
        yield name, chain[0], chain[1] - 1, chain[3] / sizes[name]


def _scan(batches: Iterator[pa.RecordBatch], templates: tuple[tuple[str, str], ...]) -> Iterator[pa.RecordBatch]:
    wording = [text for _, text in templates]
    vocabulary = np.unique(Words.of(pa.array([*wording, *PHRASES]), NON_ALPHANUMERIC, lower=True).hashes)
    coded = [_ids(text, vocabulary).tolist() for text in wording]
    automaton, sizes = LicenceAutomaton(coded), [len(x) for x in coded]
    phrases = [(_ids(phrase, vocabulary), label) for phrase, label in PHRASES.items()]
    schema = pa.schema(
        [("doc_id", pa.int64()), *((x, pa.int64()) for x in ("n_words", "n_base", "first_word", "last_word")), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
        + [("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("cover", pa.float64())])))]
    )
    for batch in batches:
        for rows in slices(batch):
            words = Words.of(rows["text"], NON_ALPHANUMERIC, lower=True)
            of = words.texts_of_words()
            ids = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            ids[vocabulary[ids] != words.hashes] = -1
            base: dict[int, list[tuple[int, str]]] = {}
            for phrase, label in phrases:
                n = len(phrase)
                starts = np.flatnonzero(ids[: max(0, len(ids) - n + 1)] == phrase[0])
                for k in range(1, n):
                    starts = starts[ids[starts + k] == phrase[k]]
                for at in starts[of[starts] == of[starts + n - 1]].tolist():
                    base.setdefault(int(of[at]), []).append((at - int(words.first[of[at]]), label))
            found: dict[int, list[dict]] = {}
            breaks = np.ones(len(ids) + 1, bool)
            breaks[1:-1] = (ids[1:] < 0) != (ids[:-1] < 0)
            breaks[words.first] = True
            edges = np.flatnonzero(breaks)
            runs_of: dict[int, list[tuple[int, int, dict[int, int]]]] = {}
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if b - a >= MIN_RUN and ids[a] >= 0:
                    text = int(of[a])
                    shift = a - int(words.first[text])
                    runs_of.setdefault(text, []).extend((end + shift, n, ends) for end, n, ends in automaton.runs(ids[a:b].tolist(), MIN_RUN))
            for text, runs in runs_of.items():
                spans = [{"label": templates[name][0], "first_word": a, "last_word": b, "cover": min(1.0, share)} for name, a, b, share in _chains(runs, sizes)]
                found[text] = [span for span in spans if span["cover"] >= MIN_COVER]
            out = []
            for text, (doc, n) in enumerate(zip(rows["doc_id"].to_pylist(), words.counts().tolist())):
                places, spans = base.get(text, []), found.get(text, [])
                own = {label for _, label in places}
                starts = [at for at, _ in places]
                out.append(
                    {
                        "doc_id": doc, "n_words": n, "n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(own)), "labels": ",".join(sorted(own | {span["label"] for span in spans})),
                        "score": max([span["cover"] for span in spans] + [1.0] * bool(places), default=0.0), "spans": spans,
                    }
                )
            yield pa.RecordBatch.from_pylist(out, schema)


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with the licence wording found in its whole text.

    ``n_base`` counts all places of ``PHRASES``, ``first_word`` and ``last_word`` are the outermost of their
    starts.  ``spans`` are passages that cover at least ``MIN_COVER`` of a template, ``labels`` name both kinds
    and ``score`` is the best cover, 1 for a phrase.  A-Z count as a-z.  Null and empty texts have no words,
    no labels and a score of 0; other columns of ``docs`` are not read.
    """
    chosen = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return chosen.mapInArrow(lambda batches: _scan(batches, templates), RESULT)


def run_licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licences(read_table(spark, root, "documents"))
