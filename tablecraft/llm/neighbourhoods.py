"""Divide tokenised texts into parts of about equal size so that texts of like content meet in one part.

A tree learnt from some of the texts first sets apart kinds of text that clearly differ, such as languages,
by a direction in a space of weighted token counts.  Texts of one kind are divided in the order of keys that
texts with common passages are likely to share.  The tree has a fixed size; where more parts are needed,
each of its leaves is divided evenly by these keys.
"""

from __future__ import annotations

import numpy as np

from tablecraft.llm.words import mix

WIDTH = 256
#: Ids that are equal modulo this number share a weight.
IDS = 1 << 17
RUN = 4096
LEAVES = 256
#: Kinds are told apart only from so many texts, and if hardly any lie this near the limit; texts are vectors of length 1.
LEAST_TEXTS, MARGIN, NEAR_LIMIT = 500, 0.05, 0.02


def content_keys(texts: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1: the least fingerprint of three ids in a row, then another such one, then the text's number.

    Two texts share the first with a chance that is the share of such triples they have in common.  The
    others order texts with a very common triple, and deal out copies, over 131,072 places for one text.
    """
    sizes = np.array([len(x) for x in texts], np.int64)
    full = np.flatnonzero(sizes)
    out = (mix(numbers.astype(np.uint64)) >> np.uint64(47)).astype(np.uint64)
    if len(full):
        ends = np.cumsum(sizes[full])
        ids = np.concatenate([texts[k] for k in full]).astype(np.uint64) + np.uint64(1)
        second, third = np.append(ids[1:], 0).astype(np.uint64), np.append(ids[2:], [0, 0])[: len(ids)].astype(np.uint64)
        second[ends - 1] = third[ends - 1] = 0
        third[np.maximum(ends - 2, 0)] = 0
        triples = mix(ids + (second << np.uint64(21)) + (third << np.uint64(42)))
        least = np.minimum.reduceat(triples, ends - sizes[full])
        other = np.minimum.reduceat(triples * np.uint64(0x9E3779B97F4A7C15), ends - sizes[full])
        out[full] += (mix(least) >> np.uint64(40) << np.uint64(29)) + (mix(other) >> np.uint64(52) << np.uint64(17))
    return out / 2.0**53


def _direction(vectors: np.ndarray) -> np.ndarray:
    """Where the vectors differ most, by power iteration."""
    centred = vectors - vectors.mean(axis=0)
    found = centred[np.argmax(np.einsum("ij,ij->i", centred, centred))]
    for _ in range(12):
        found = (centred @ found) @ centred
        found = found / max(float(np.linalg.norm(found)), 1e-9)
    return found


class PartTree:
    """At least ``parts`` parts that hold like shares of the tokens of ``texts``; ``keys`` are their :func:`content_keys`."""

    def __init__(self, texts: list[np.ndarray], keys: np.ndarray, parts: int):
        self.per_leaf = -(-parts // LEAVES)
        leaves = -(-parts // self.per_leaf)
        self.parts = leaves * self.per_leaf
        found = np.concatenate([np.zeros(0, np.int64), *(np.unique(x % IDS) for x in texts)]).astype(np.int64)
        df = np.bincount(found, minlength=IDS)
        draws = mix(np.arange(1, IDS + 1, dtype=np.uint64))
        self.places = (draws % np.uint64(WIDTH)).astype(np.int64)
        self.weights = np.log1p((len(texts) - df + 0.5) / (df + 0.5)) * np.where(draws >> np.uint64(63), 1, -1)
        self.directions = np.zeros((leaves - 1, WIDTH), np.float32)
        self.by_key = np.ones(leaves - 1, bool)
        self.limits = np.zeros(leaves - 1)
        #: Next node below and from the limit on; leaf p is written as ~p.
        self.next = np.zeros((leaves - 1, 2), np.int64)
        #: Keys of the texts that reached each leaf, in order, between the least and the largest that can.
        self.reached = [np.array([0.0, 1.0])] * leaves
        if leaves > 1:
            self._grow(self._vectors(texts), keys, np.array([len(x) for x in texts]))

    def _vectors(self, texts: list[np.ndarray]) -> np.ndarray:
        """A vector of length 1 for each text: every id adds its weight, with a sign, at one place."""
        ids = np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64) % IDS
        row = np.repeat(np.arange(len(texts)) * WIDTH, [len(x) for x in texts])
        out = np.bincount(row + self.places[ids], self.weights[ids], len(texts) * WIDTH).reshape(-1, WIDTH).astype(np.float32)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def _grow(self, vectors: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> None:
        nodes = 0
        todo = [(np.arange(len(vectors)), 0, len(self.reached), None, 0.0, 1.0)]
        while todo:
            own, first, n, parent, low, high = todo.pop()
            if parent is not None:
                self.next[parent] = nodes if n > 1 else ~first
            if n == 1:
                self.reached[first] = np.concatenate([[low], np.sort(keys[own]), [high]])
                continue
            node, nodes = nodes, nodes + 1
            left, at = n // 2, keys[own]
            self.limits[node] = self._limit(at, sizes[own], left / n)
            if len(own) >= LEAST_TEXTS:
                direction = _direction(vectors[own])
                along = vectors[own] @ direction
                for count in range(1, n) if n < 32 else np.arange(1, 32) * n // 32:
                    limit = self._limit(along, sizes[own], count / n)
                    if np.mean(np.abs(along - limit) < MARGIN) < NEAR_LIMIT:
                        self.directions[node], self.by_key[node], self.limits[node], left, at = direction, False, limit, int(count), along
                        break
            below = at < self.limits[node]
            limit = min(max(self.limits[node], low), high) if self.by_key[node] else None
            todo += [(own[below], first, left, (node, 0), low, high if limit is None else limit),
                     (own[~below], first + left, n - left, (node, 1), low if limit is None else limit, high)]

    @staticmethod
    def _limit(at: np.ndarray, sizes: np.ndarray, share: float) -> float:
        """Texts below it have about ``share`` of all tokens."""
        if len(at) < 2:
            return share
        order = np.argsort(at, kind="stable")
        total = np.cumsum(sizes[order])
        cut = min(max(int(np.searchsorted(total, share * total[-1])), 1), len(at) - 1)
        return float(at[order[cut - 1 : cut + 1]].astype(np.float64).mean())

    def find(self, texts: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
        """The part of each text."""
        node = np.full(len(texts), 0 if len(self.next) else -1)
        for start in range(0, len(texts) if len(self.next) else 0, RUN):
            vectors = self._vectors(texts[start : start + RUN])
            while len(inner := np.flatnonzero(node[start : start + RUN] >= 0)):
                now = node[start + inner]
                at = np.where(self.by_key[now], keys[start + inner], np.einsum("ij,ij->i", vectors[inner], self.directions[now]))
                node[start + inner] = self.next[now, (at >= self.limits[now]).astype(np.int64)]
        leaf = ~node
        return leaf * self.per_leaf + (self._inside(leaf, keys) if self.per_leaf > 1 else 0)

    def _inside(self, leaf: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Which of its leaf's parts each key belongs to.

        Half of a leaf's parts are given to its range of keys evenly, and half to where known texts lie, so that
        copies, whose keys are almost equal, get parts of their own.
        """
        share = np.zeros(len(keys))
        for k in np.unique(leaf):
            own, reached = leaf == k, self.reached[k]
            share[own] = (np.interp(keys[own], reached[[0, -1]], [0, 1]) + np.interp(keys[own], reached, np.linspace(0, 1, len(reached)))) / 2
        return np.minimum((share * self.per_leaf).astype(np.int64), self.per_leaf - 1)
