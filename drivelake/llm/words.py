"""Word and n-gram hashes of whole texts, computed with numpy inside Spark tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Hashes are 64-bit and depend on the bytes alone, so
every task and every run gives the same ones.  Texts of any length work: they
are hashed in slices cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

SLICE = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes words; keeps the power tables of one slice between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _slice(self, buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(buf) >= len(self._up):
            size = 1 << (len(buf) + 1).bit_length()
            self._up, self._down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        edge = np.diff(SPACE[buf].view(np.int8), prepend=1, append=1)
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        total = np.zeros(len(buf) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[buf] * self._up[:len(buf)], out=total[1:])
        return starts, mix((total[ends] - total[starts]) * self._down[starts])

    def words(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start offset and hash of each word of ``data``."""
        buf = np.frombuffer(data, np.uint8)
        starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
        while at < len(buf):
            end = min(at + SLICE, len(buf))
            while end < len(buf) and not SPACE[buf[end]]:
                gap = np.flatnonzero(SPACE[buf[end:end + SLICE]])
                end = end + int(gap[0]) if len(gap) else min(end + SLICE, len(buf))
            s, h = self._slice(buf[at:end])
            starts.append(s + at)
            hashes.append(h)
            at = end
        return np.concatenate(starts), np.concatenate(hashes)

    def batch(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all ``texts`` in order, and where each text's words begin."""
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        starts, hashes = self.words(b"\n".join(texts))
        first = np.concatenate([[0], np.cumsum(lengths)])
        return hashes, np.searchsorted(starts, first)


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i:i + len(total)]
    return mix(total)


def text_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                 most: int = 8 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches so that each piece holds about ``most`` bytes of text.

    Null texts become empty ones; a longer text comes alone.
    """
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
        at = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > most:
                yield batch.slice(at, i - at), texts[at:i]
                at, size = i, 0
            size += len(t)
        if at < len(texts):
            yield batch.slice(at), texts[at:]


def drawn_blocks(text: str, blocks: int, size: int, seed: int) -> Column:
    """``text``, or if it is longer, ``blocks`` blocks of ``size`` characters from all over it.

    One block comes from a random place in each of as many equal parts.
    """
    part = F.length(text) / blocks
    return F.when(F.length(text) <= blocks * size, F.col(text)).otherwise(F.concat(*[
        F.substring(text, (1 + i * part + F.rand(seed + i) * (part - size)).cast("int"), F.lit(size))
        for i in range(blocks)]))


def with_fields(schema: StructType, **types: str) -> StructType:
    """``schema`` with more nullable fields, given as ``name="type"``."""
    return StructType([*schema.fields, *[StructField(name, DataType.fromDDL(kind))
                                         for name, kind in types.items()]])
