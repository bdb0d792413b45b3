"""Pack tokenised texts into training sequences of related texts.

Texts are tokenised whole and cut into full sequences; the rest of each text is packed.  Rests with
common passages go to one shard, at any size of the corpus, and there again to one lot, which has a
BM25 inverted index.  A seed text retrieves the unused texts most like it, which fill its sequence;
the last one is cut to fit, and what is left of it is the next seed.  So only the last sequence of a
shard can need padding.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.neighbourhoods import LEAVES, PartTree, content_keys
from tablecraft.llm.words import Words, mix, slices
from tablecraft.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
KNOWN_WORDS = 1_500_000
LOT = 500
SHARD_BYTES = 8 << 20
INDEX_TOKENS = 1 << 20
#: Texts that the division into shards is learnt from: so many for each leaf of its tree, and at least so many in all.
SHARD_SAMPLE, LEAST_SAMPLE = 16, 2000
K1, B = 1.2, 0.75

PIECE = "shard int, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """A tokenizer that works word by word, with the ids of words seen before kept at hand.

    It has to ignore case, to mark the last token of each run of letters, and never to join a blank, or
    a letter or digit and an ASCII mark after it, in one token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[k for token, k in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Known words in order of their fingerprints, and where the ids of each lie in ``pool``."""
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.sizes = np.zeros((2, 0), np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _words(self, texts: pa.Array) -> Words:
        words = Words.of(texts, lower=True, cut_marks=True)
        data = words.data.tobytes()
        # special tokens are found as they are written, marks and case included
        return Words.of(texts) if any(token in data for token in self.special) else words

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add words; runs of letters are joined to be tokenised together, as each ends with a final token."""
        letters = np.array([word.lower().isalpha() for word in words], bool)
        joined, single = np.flatnonzero(letters), np.flatnonzero(~letters)
        lots = [" ".join(words[k] for k in joined[i : i + LOT]) for i in range(0, len(joined), LOT)]
        ids = [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(lots, add_special_tokens=False)]
        sizes = np.diff(np.flatnonzero(self.final[np.concatenate([np.zeros(0, np.uint32), *ids])]), prepend=-1)
        if len(sizes) != len(joined):
            joined, single, ids, sizes = joined[:0], np.arange(len(words)), [], sizes[:0]
        alone = [found.ids for found in self.tokenizer.encode_batch_fast([words[k] for k in single], add_special_tokens=False)]
        sizes = np.append(sizes, [len(found) for found in alone]).astype(np.int64)
        order = np.argsort(np.append(joined, single))
        begins = len(self.pool) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begins = np.insert(self.begins, at, begins[order])
        self.sizes = np.insert(self.sizes, at, sizes[order])
        self.pool = np.concatenate([self.pool, *ids, np.fromiter(chain.from_iterable(alone), np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``END_ID``, and where each text's begin."""
        words = self._words(texts)
        unique, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(unique) > KNOWN_WORDS:
            self.forget()
        new = ~np.isin(unique, self.keys, assume_unique=True)
        data = words.data.tobytes()
        spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())
        self._learn(unique[new], [data[a:b].decode() for a, b in spans])
        place = np.searchsorted(self.keys, unique)[inverse]
        begins, counts = self.begins[place], self.sizes[place]
        ends = np.cumsum(counts)
        ids = self.pool[np.arange(counts.sum()) + np.repeat(begins - ends + counts, counts)]
        last = np.append(0, ends)[words.first[1:]]
        return np.insert(ids, last, END_ID), np.append(0, last + np.arange(1, len(last) + 1))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _numbers(docs: pa.Array) -> np.ndarray:
    return docs.fill_null(-1).to_numpy(zero_copy_only=False)


def _rests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """The ids of each text that follow its last full sequence."""
    for batch in batches:
        for rows in slices(batch):
            ids, first = _tokenizer(path).encode(rows["text"])
            rests = [ids[b - (b - a) % SEQUENCE_TOKENS : b].astype("<u4").tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(rests, pa.binary())], ["doc_id", "ids"])


def _pieces(batches: Iterator[pa.RecordBatch], path: str, tree: PartTree, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Full sequences, with ids only on request, and the rest of each text with its ids."""
    names = ["shard", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
    kinds = [pa.int32(), *[pa.int64()] * 5, pa.binary()]
    for batch in batches:
        for rows in slices(batch):
            ids, first = _tokenizer(path).encode(rows["text"])
            docs, ends = _numbers(rows["doc_id"]), first[1:]
            rests = [ids[a:b] for a, b in zip((ends - np.diff(first) % SEQUENCE_TOKENS).tolist(), ends.tolist())]
            near = tree.find(rests, content_keys(rests, docs))
            anywhere = mix(docs.astype(np.uint64)) % np.uint64(tree.parts)
            out: list[tuple] = []
            for doc, any_shard, shard, a, b in zip(rows["doc_id"].to_pylist(), anywhere.tolist(), near.tolist(), first[:-1].tolist(), ends.tolist()):
                for start in range(a, b, SEQUENCE_TOKENS):
                    own = ids[start : min(b, start + SEQUENCE_TOKENS)]
                    full = len(own) == SEQUENCE_TOKENS
                    out.append((any_shard if full else shard, doc, start - a, len(own), _crc(own) if full else None, b - a, own.astype("<u4").tobytes() if with_ids or not full else None))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)


class Retriever:
    """BM25 over token ids: ``neighbours(text)`` ranks the texts not yet taken."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(x) for x in texts])
        self.unused = np.ones(len(texts), bool)
        found = np.concatenate(texts).astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), sizes)
        pairs, tf = np.unique(found, return_counts=True)
        self.terms, self.docs = np.divmod(pairs, len(texts))
        self.vocabulary, self.heads, df = np.unique(self.terms, return_index=True, return_counts=True)
        self.tails = self.heads + df
        idf = np.log1p((len(texts) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.weights = np.repeat(idf, df) * tf * (K1 + 1) / (tf + norm[self.docs])

    def neighbours(self, text: np.ndarray) -> np.ndarray:
        terms = np.searchsorted(self.vocabulary, np.unique(text))
        heads, tails = self.heads[terms], self.tails[terms]
        n = tails - heads
        at = np.arange(n.sum()) + np.repeat(heads - np.cumsum(n) + n, n)
        scores = np.bincount(self.docs[at], self.weights[at], len(self.unused))
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-scores[left], kind="stable")]


def _lots(rests: list[dict]) -> Iterator[tuple[list[dict], list[np.ndarray]]]:
    """Divide a shard's rests by content into lots small enough for one index."""
    texts = [np.frombuffer(r["ids"], "<u4") for r in rests]
    keys = content_keys(texts, np.arange(len(texts)))
    step = math.ceil(len(texts) / LEAST_SAMPLE) or 1
    tree = PartTree(texts[::step], keys[::step], math.ceil(sum(map(len, texts)) / INDEX_TOKENS) or 1)
    lots = tree.find(texts, keys)
    for lot in np.unique(lots):
        own = np.flatnonzero(lots == lot).tolist()
        yield [rests[k] for k in own], [texts[k] for k in own]


def _pack(table: pa.Table, with_ids: bool) -> pa.Table:
    """Give every piece of a shard its place: full ones alone, the others beside their neighbours."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["start"], r["length"]))
    base = (rows[0]["shard"] if rows else 0) << 32
    full = [r for r in rows if r["length"] == SEQUENCE_TOKENS]
    out = [r | {"sequence_id": base + k, "offset": 0} for k, r in enumerate(full)]
    sequence, used = base + len(full), 0
    for rests, texts in _lots([r for r in rows if r["length"] < SEQUENCE_TOKENS]):
        index = Retriever(texts)
        seed, cut = 0, 0
        while seed >= 0:
            index.unused[seed] = False
            queue = iter([])
            now, at = seed, cut
            seed = -1
            asked = False
            while now >= 0:
                take = min(len(texts[now]) - at, SEQUENCE_TOKENS - used)
                own = texts[now][at : at + take]
                out.append(rests[now] | {"start": rests[now]["start"] + at, "length": take, "ids_crc32": _crc(own), "ids": own.tobytes(), "sequence_id": sequence, "offset": used})
                index.unused[now] = False
                used += take
                if at + take < len(texts[now]):
                    seed, cut = now, at + take
                if used == SEQUENCE_TOKENS:
                    sequence, used = sequence + 1, 0
                    break
                if not asked:
                    queue, asked = iter(index.neighbours(texts[now]).tolist()), True
                now, at = next(queue, -1), 0
            if seed < 0 and index.unused.any():
                seed, cut = int(np.argmax(index.unused)), 0
    names = [x.split()[0] for x in PACKED.split(", ")]
    columns = {name: pa.array([r[name] for r in out], pa.int64()) for name in names}
    if with_ids:
        columns["ids"] = pa.array([np.frombuffer(r["ids"], "<u4").astype(np.int32) for r in out], pa.list_(pa.int32()))
    return pa.table(columns)


def _learn_shards(docs: DataFrame, tokenizer: str) -> PartTree:
    """How to divide the rests of ``docs`` into shards, learnt from about 4,096 of them at most, however many there are."""
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards = max(1, math.ceil((size or 0) / SHARD_BYTES))
    if shards == 1:
        return PartTree([], np.zeros(0), 1)
    share = max(LEAST_SAMPLE, SHARD_SAMPLE * min(shards, LEAVES)) / rows
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = some.mapInArrow(lambda batches: _rests(batches, tokenizer), "doc_id long, ids binary").toArrow().sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    texts = [np.frombuffer(x, "<u4") for x in found["ids"].to_pylist()]
    return PartTree(texts, content_keys(texts, _numbers(found["doc_id"].combine_chunks())), shards)


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Pieces of all texts and their places in sequences of at most ``SEQUENCE_TOKENS`` tokens.

    ``tokenizer`` is the path of a tokenizer file, present on every worker, that works word by word as
    :class:`WordTokenizer` asks.  Every row of ``docs`` (``doc_id``, ``text``) ends with ``END_ID``, so null and empty texts
    have one token.  ``start`` counts the document's ids before a piece and ``offset`` the sequence's.
    Repeated rows are packed as often as they come; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tree = _learn_shards(docs, tokenizer)
    pieces = docs.mapInArrow(lambda batches: _pieces(batches, tokenizer, tree, with_ids), PIECE)
    return pieces.groupBy("shard").applyInArrow(lambda table: _pack(table, with_ids), PACKED + ", ids array<int>" * with_ids)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer(), with_ids=False)
