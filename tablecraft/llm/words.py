"""Words, windows and fingerprints of whole Arrow text columns, computed with NumPy.

Everything here works on the UTF-8 bytes of one slice of a record batch inside a Spark task.
Slices hold a few megabytes of text, so memory depends on the longest single text and not on
the number of rows that Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII character but digits and letters separates words.
NON_ALPHANUMERIC = np.ones(256, bool)
NON_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: ASCII digits and letters, and the ASCII marks that can follow them in a word.
ALPHANUMERIC = ~NON_ALPHANUMERIC & (np.arange(256) < 0x80)
MARKS = NON_ALPHANUMERIC & (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
LETTERS = np.random.default_rng(20240607).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``values[start:end]`` for many spans: equal spans get equal values wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << max(16, int(len(values)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one longer row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends; null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_binary()), b"")])
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts.

    ``data[starts[i]:ends[i]]`` is word ``i`` and ``hashes[i]`` its fingerprint.  Text ``t`` begins
    at byte ``offsets[t]`` and has word ``first[t]`` as its first.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False, cut_marks: bool = False) -> Words:
        """Words between ``separators``; ``cut_marks`` also cuts them before each mark that follows a letter or digit."""
        data, offsets = text_bytes(texts)
        if lower:
            data = _LOWER[data]
        inside = ~separators[data]
        cuts = np.zeros(len(data) + 1, bool)
        cuts[offsets] = True
        if cut_marks:
            cuts[1:-1] |= ALPHANUMERIC[data[:-1]] & MARKS[data[1:]]
        edge = cuts.copy()
        edge[1:-1] |= ~inside[:-1]
        starts = np.flatnonzero(inside & edge[:-1])
        edge = cuts
        edge[1:-1] |= ~inside[1:]
        ends = np.flatnonzero(inside & edge[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets), span_hashes(LETTERS[data], starts, ends))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts_of_words(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``length`` words that stay inside one text, and their fingerprints."""
        starts = np.arange(max(0, len(self.starts) - length + 1))
        last = np.repeat(self.first[1:], self.counts())[: len(starts)]
        starts = starts[starts + length <= last]
        return starts, span_hashes(self.hashes, starts, starts + length)

    def without(self, gone: np.ndarray, texts: pa.Array) -> pa.Array:
        """``texts`` less the words that are ``gone`` and the blanks after them."""
        if not gone.any():
            return texts
        full = self.counts() > 0
        after = np.append(self.starts[1:], len(self.data))
        after[self.first[1:][full] - 1] = self.offsets[1:][full]
        keep = ~covered(len(self.data), self.starts[gone], after[gone])
        left = np.append(0, np.cumsum(keep))[self.offsets]
        made = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(left), pa.py_buffer(self.data[keep]))
        return pc.if_else(texts.is_null(), pa.scalar(None, pa.large_string()), made).cast(texts.type)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in at least one span."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps)[:length] > 0
