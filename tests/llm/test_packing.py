"""Packed sequences against the tokenizer's own ids."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablecraft.llm.neighbourhoods import PartTree, content_keys
from tablecraft.llm.packing import Retriever, default_tokenizer, pack_documents, run_document_packing


def check(pieces, texts):
    """Every id lies in one piece, pieces fill sequences without gaps, and little is padded."""
    own = Tokenizer.from_file(default_tokenizer())
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert docs.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.array(own.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(docs[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    sizes = []
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
        sizes.append(at)
    return sizes


def test_small_texts(spark):
    """Texts are made up for the test."""
    texts = {1: None, 2: "", 3: "\x1c a\x85b\xa0c ́x don't <|endoftext|> É é ΑΣ ΣΑ", 4: "word " * 9000, 5: "a $$$ 12 \x0b\U0001f600", 6: "Ünïcode " * 300,
             7: "«,a» É, İstanbul x̸= ≠ 12,3 I'LL we're,'s 's's e_mail@x.Y ſ K ﬁ 한글 ǅ", 8: "A<|EndOfText|>,b <|x"}
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, ids string")
    pieces = pack_documents(docs, default_tokenizer()).collect()
    sizes = check(pieces, texts)
    assert sum(size < 2048 for size in sizes) <= 1
    assert all(len(r.ids) == r.length for r in pieces)
    assert pack_documents(docs.limit(0), default_tokenizer()).collect() == []
    assert len(pack_documents(docs.union(docs), default_tokenizer()).collect()) >= 2 * len(texts)


def test_retrieval_prefers_shared_rare_terms():
    texts = [np.array(x) for x in ([1, 2, 3, 9], [1, 4, 5, 6], [1, 2, 3, 8], [1, 7, 7, 7])]
    index = Retriever(texts)
    index.unused[0] = False
    assert index.neighbours(texts[0])[0] == 2


def test_alike_texts_meet_in_a_large_corpus(spark):
    """Texts are made up for the test: pairs that share most of their words, under unrelated ids."""
    rng = np.random.default_rng(7)
    words = np.array(["".join(rng.choice(list("abcdefghijklmnoprstu"), 6)) for _ in range(20_000)])
    rows = []
    for k in range(7_000):
        chosen = rng.choice(words, 250)
        rows.append((k, " ".join(chosen)))
        chosen[rng.choice(250, 12, replace=False)] = rng.choice(words, 12)
        rows.append((1_000_000 + k, " ".join(chosen)))
    places = defaultdict(set)
    for r in pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer(), with_ids=False).collect():
        places[r.doc_id].add(r.sequence_id)
    together = np.mean([not places[k].isdisjoint(places[1_000_000 + k]) for k in range(7_000)])
    assert together > 0.6, together


def test_copies_are_dealt_out():
    texts = [np.arange(50)] * 900 + [np.arange(k, k + 50) for k in range(100)]
    keys = content_keys(texts, np.arange(1000))
    sizes = np.bincount(PartTree(texts, keys, 8).find(texts, keys), minlength=8)
    assert sizes.min() > 60 and sizes.max() < 250


def test_large_corpora_need_no_larger_tree():
    """4,000 parts from 256 leaves: they fill evenly, like texts still meet, and copies of one text are dealt out."""
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 40_000, 60) for _ in range(30_000)]
    tree = PartTree(texts[:4000], content_keys(texts[:4000], np.arange(4000)), 4000)
    assert len(tree.next) < 256 and tree.parts >= 4000
    parts = tree.find(texts, content_keys(texts, np.arange(30_000)))
    assert parts.min() >= 0 and parts.max() < tree.parts and np.bincount(parts, minlength=tree.parts).max() < 60
    near = [np.append(x[:-3], [1, 2, 3]) for x in texts]
    assert np.mean(tree.find(near, content_keys(near, np.arange(50_000, 80_000))) == parts) > 0.75
    mixed = [texts[0] if k % 3 == 0 else texts[k] for k in range(30_000)]
    tree = PartTree(mixed[:4000], content_keys(mixed[:4000], np.arange(4000)), 4000)
    assert np.bincount(tree.find(mixed, content_keys(mixed, np.arange(30_000)))).max() < 100


def test_whole_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    sizes = check(run_document_packing(spark, sf001).collect(), texts)
    assert sum(sizes) >= 0.99 * 2048 * len(sizes)
