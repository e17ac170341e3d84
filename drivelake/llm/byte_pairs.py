"""Byte-level BPE encoding with a rank queue on a hierarchical bitmap.

The merges that pre-tokens allow wait in one bucket per rank.  A bitmap marks
the ranks in use and a second one the groups of ranks in use, so the next merge
is found with two find-first-set operations, however long the pre-token.  The
pieces form a linked list; a bucket entry whose piece has changed since is
skipped.  A very long pre-token has a queue of its own; the short ones of a
batch share one, and each step makes the merge of a rank in all of them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from drivelake.llm.packing import WORDS, read_ranks

GROUP_BITS = 8
LONG = 256
KNOWN = 1 << 20


class RankQueue:
    """Places waiting to merge, by rank."""

    def __init__(self) -> None:
        self.places: dict[int, list] = {}
        self._groups: dict[int, int] = {}
        self._top = 0

    def bucket(self, rank: int) -> list:
        """The places of ``rank``, to add to."""
        if rank not in self.places:
            self.places[rank] = []
            group = rank >> GROUP_BITS
            self._groups[group] = self._groups.get(group, 0) | 1 << (rank & 255)
            self._top |= 1 << group
        return self.places[rank]

    def least(self) -> int:
        """The least rank that has places; -1 if there is none."""
        if not self._top:
            return -1
        group = (self._top & -self._top).bit_length() - 1
        bits = self._groups[group]
        return group << GROUP_BITS | (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> list:
        """Remove the bucket of ``rank`` and return its places."""
        group = rank >> GROUP_BITS
        self._groups[group] &= ~(1 << (rank & 255))
        if not self._groups[group]:
            self._top &= ~(1 << group)
        return self.places.pop(rank)


class Encoder:
    """Encodes texts by the merge ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORDS) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self._pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks}
        keys = np.array(sorted(self._pairs), np.int64)
        self._pair_keys = np.append(keys, np.iinfo(np.int64).max)
        self._pair_ranks = np.array([self._pairs[k] for k in keys.tolist()] + [-1])
        self._forget()

    def _forget(self) -> None:
        self._number: defaultdict[str, int] = defaultdict()
        self._number.default_factory = self._number.__len__
        self._ids, self._ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def merge_long(self, token: bytes) -> np.ndarray:
        """Ids of one pre-token: merge the least rank, leftmost first, until none is left."""
        n, pairs, queue = len(token), self._pairs.get, RankQueue()
        ids = self._bytes[np.frombuffer(token, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n))
        waiting: list[int | None] = [None] * n  # rank of the pair that starts at a piece

        def look(at: int) -> None:
            rank = waiting[at] = pairs(ids[at] << 32 | ids[after[at]]) if after[at] < n else None
            if rank is not None:
                heappush(queue.bucket(rank), at)

        for i in range(n):
            look(i)
        while (rank := queue.least()) >= 0:
            i = heappop(queue.places[rank])
            if not queue.places[rank]:
                queue.close(rank)
            if waiting[i] != rank:
                continue
            gone = after[i]
            ids[i], after[i], waiting[gone] = rank, after[gone], None
            before[after[i]] = i
            look(i)
            if before[i] >= 0:
                look(before[i])
        out, i = [], 0
        while i < n:
            out.append(ids[i])
            i = after[i]
        return np.array(out, np.int32)

    def merge_short(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pre-tokens, one after the other, and how many each has.

        A step takes the least rank of all and merges its leftmost place in
        every pre-token, which is the order that each would have alone.
        """
        lengths = np.array([len(t) for t in tokens])
        ids = self._bytes[np.frombuffer(b"".join(tokens), np.uint8)]
        n, ends = len(ids), np.cumsum(lengths)
        word = np.repeat(np.arange(len(tokens)), lengths)
        after, before = np.arange(1, n + 2), np.arange(-1, n)  # n: none
        after[ends - 1], before[ends - lengths] = n, n
        waiting, queue = np.full(n + 1, -1), RankQueue()

        def look(at: np.ndarray) -> None:
            at = at[after[at] < n]
            key = ids[at] << 32 | ids[after[at]]
            found = np.searchsorted(self._pair_keys, key)
            ranks = np.where(self._pair_keys[found] == key, self._pair_ranks[found], -1)
            waiting[at] = ranks
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    queue.bucket(int(ranks[a])).append(at[a:b])

        look(np.arange(n))
        there = np.ones(n + 1, bool)
        while (rank := queue.least()) >= 0:
            at = np.concatenate(queue.close(rank))
            at = at[waiting[at] == rank]
            if len(at) > 1:
                at = np.unique(at)
                first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
                if not first.all():
                    queue.bucket(rank).append(at[~first])
                at = at[first]
            gone = after[at]
            ids[at], after[at] = rank, after[gone]
            waiting[at] = waiting[gone] = -1
            there[gone] = False
            before[after[at]] = at
            left = before[at]
            look(np.concatenate([at, left[left < n]]))
        there = there[:n]
        return ids[there].astype(np.int32), np.bincount(word[there], minlength=len(tokens))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self._number) > KNOWN:
            self._forget()
        known = len(self._number)
        words = [np.fromiter(map(self._number.__getitem__, self._split(t)), np.int64)
                 for t in texts]
        new = [w.encode() for w in list(self._number)[known:]]
        ids: list[np.ndarray] = [np.empty(0, np.int32)] * len(new)
        short = []
        for i, token in enumerate(new):
            if token in self.ranks:
                ids[i] = np.array([self.ranks[token]], np.int32)
            elif len(token) >= LONG:
                ids[i] = self.merge_long(token)
            else:
                short.append(i)
        if short:
            merged, counts = self.merge_short([new[i] for i in short])
            for i, part in zip(short, np.split(merged, np.cumsum(counts)[:-1])):
                ids[i] = part
        self._ids = np.concatenate([self._ids, *ids])
        self._ends = np.concatenate(
            [self._ends, self._ends[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)])
        out = []
        for w in words:
            start, counts = self._ends[w], self._ends[w + 1] - self._ends[w]
            shift = start - np.cumsum(counts) + counts
            out.append(self._ids[np.arange(counts.sum()) + np.repeat(shift, counts)])
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks: bytes, keep_ids: bool = True) -> DataFrame:
    """Encode ``docs (doc_id, text)`` and decode the ids again.

    ``ranks`` is the content of a byte-level BPE rank file that holds every
    single byte.  Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``,
    ``ids`` (array<int>), ``ids_sha256`` (of the decimal ids joined by commas)
    and ``decoded_sha256`` (of the decoded bytes).  A null text counts as empty
    and has no ids.  Without ``keep_ids``, ``ids`` is null: enough to compare
    tokenised copies of a corpus.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(content.value))
        names = {rank: str(rank) for rank in encoder.tokens}
        for batch in batches:
            found = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            for at in range(0, len(found), 500):
                part = [ids.tolist() for ids in found[at:at + 500]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, 500),
                     pa.array([len(ids) for ids in part], pa.int64()),
                     pa.array(part if keep_ids else [None] * len(part), pa.list_(pa.int32())),
                     pa.array([hashlib.sha256(
                         ",".join(map(names.__getitem__, ids)).encode()).hexdigest()
                         for ids in part]),
                     pa.array([hashlib.sha256(encoder.decode(ids)).hexdigest() for ids in part])],
                    ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids array<int>, ids_sha256 string, "
                "decoded_sha256 string")
