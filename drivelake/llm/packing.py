"""Packs tokenised documents into training sequences of balanced cost.

Attention makes a document's cost linear plus quadratic in its length, so
sequences of equal length can differ widely in cost.  Documents go, longest
first, to the cheapest sequence that still has room for them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Byte-level BPE ranks from the contents of a rank file: token, space, rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, data.splitlines()) if token}


def balance(lengths: np.ndarray, capacity: int,
            quadratic: float) -> list[tuple[int, int, int, int]]:
    """Place documents into sequences of ``capacity`` tokens.

    Returns ``(document, start, length, sequence)``.  Whole sequences are cut
    off long documents first.  What remains goes, in descending order, to the
    lowest-cost sequence with room for it.  There are as few sequences as can
    hold everything, so a document that fits nowhere is cut to fill the rooms.
    """
    pieces, used = [], 0
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for i in range(int(lengths[doc]) // capacity):
            pieces.append((doc, i * capacity, capacity, used))
            used += 1
    rest = lengths % capacity
    sequences = -(-int(rest.sum()) // capacity)
    room, cost = np.full(sequences, capacity), np.zeros(sequences)
    for doc in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[doc]), int(lengths[doc] - rest[doc])
        while left:
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            n = min(left, int(room[to]))
            pieces.append((doc, start, n, used + to))
            room[to] -= n
            cost[to] += n + quadratic * n * n
            left, start = left - n, start + n
    return pieces


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 1,
                   quadratic: float = 1 / 4096, window: int = 4096) -> DataFrame:
    """Tokenise ``docs (doc_id, text)`` and pack them into sequences.

    ``ranks`` is the content of a byte-level BPE rank file.  Each document's
    ids end with ``end_id``, so a null or empty text has that id alone.
    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (ids of the document), ``sequence_id`` and ``offset`` (place
    in the sequence).  Every id lies in one piece; repeated rows and ids are
    packed as documents of their own.

    Each task packs the documents that it reads, ``window`` at a time, without
    a shuffle: only the last sequence of a window may stay partly empty.
    ``quadratic`` is the cost of a pair of tokens against that of a token.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=WORDS, special_tokens={},
                                     mergeable_ranks=read_ranks(content.value))
        sequence, names, tokens, size = TaskContext.get().partitionId() << 40, [], [], 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                names.append(name)
                tokens.append(np.append(ids, end_id).astype("<u4"))
                size += len(ids)
                if len(names) == window or size > window * capacity:
                    sequence = yield from packed(names, tokens, sequence)
                    names, tokens, size = [], [], 0
        yield from packed(names, tokens, sequence)

    def packed(names: list, tokens: list, first: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) for t in tokens], np.int64)
        pieces = sorted(balance(lengths, capacity, quadratic), key=lambda p: p[3])
        filled: dict[int, int] = {}
        rows = []
        for doc, start, n, to in pieces:
            rows.append((names[doc], start, n, tokens[doc][start:start + n].tobytes(),
                         len(tokens[doc]), first + to, filled.get(to, 0)))
            filled[to] = filled.get(to, 0) + n
        for at in range(0, len(rows), 1000):
            columns = list(zip(*rows[at:at + 1000]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 3 else pa.int64())
                 for i, c in enumerate(columns)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return first + len(filled)

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
