"""Blocks of numbers that travel between Spark stages.

A row per word or window would cost a large shuffle far more than the numbers it carries.
These helpers group the numbers of one task by the part that needs them and write each
group as one row of compressed arrays.  Spark partitions and shuffles those rows as usual.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 12 << 20


def count_parts(docs: DataFrame, column: str = "text", part_bytes: int = PART_BYTES) -> int:
    """How many parts the texts need so that one part covers about ``part_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(size / part_bytes))


def fresh_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of 64-bit fingerprints."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def block_schema(**kinds: str) -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("n", pa.int64()), *((name, pa.binary()) for name in kinds)])


def block_ddl(**kinds: str) -> str:
    return ", ".join(["part int", "n long", *(f"{name} binary" for name in kinds)])


def write_blocks(part: np.ndarray, kinds: dict[str, str], **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part with the arrays of its members; columns that are left out stay null.

    Arrays are stored byte by byte, the highest bytes of all numbers first, which lets sorted
    or small numbers compress well.
    """
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(cuts[1:], len(part))
    out = [pa.array(part[cuts], pa.int32()), pa.array(ends - cuts, pa.int64())]
    for name, kind in kinds.items():
        if name not in columns:
            out.append(pa.nulls(len(cuts), pa.binary()))
            continue
        values = columns[name].astype(kind)[order]
        planes = [np.ascontiguousarray(values[a:b]).view(np.uint8).reshape(b - a, -1).T.tobytes() for a, b in zip(cuts, ends)]
        out.append(pa.array([pa.compress(x, "zstd", asbytes=True) for x in planes], pa.binary()))
    return pa.RecordBatch.from_arrays(out, schema=block_schema(**kinds))


def read_blocks(table: pa.Table, kinds: dict[str, str], names: list[str]) -> list[np.ndarray]:
    """The arrays ``names`` of all rows, one after another; rows without the first of them are left out."""
    found: dict[str, list[np.ndarray]] = {name: [] for name in names}
    counts = table["n"].to_pylist()
    for name in names:
        width = np.dtype(kinds[name]).itemsize
        for n, blob, first in zip(counts, table[name], table[names[0]]):
            if first.is_valid:
                raw = pa.decompress(blob.as_buffer(), n * width, "zstd")
                found[name].append(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).view(kinds[name])[:, 0])
    return [np.concatenate(found[name]) if found[name] else np.zeros(0, kinds[name]) for name in names]
