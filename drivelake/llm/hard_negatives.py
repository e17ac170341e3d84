"""Hard negatives: vectors of other labels that score almost like an anchor's own.

Scores are exact inner products of integers.  One multiplication scores several
candidates: their components, made positive by a bias, lie in separate fields of
one wide number.  After the products with an anchor's components are summed, each
field holds one candidate's score plus what the bias added.

Candidates are dealt out to tasks once, in parts that fit in memory.  Anchors go to
every part in a stream and leave it with the best candidates found there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelake.sources.storage import cut_lineage

# Integers up to this many bits are exact in a float, the type that multiplies fastest.
FLOAT_BITS = 53
LEAST, MOST = -(1 << 63), (1 << 63) - 1
NUMBERS = 1 << 23
TILE = 8192


class PackedVectors:
    """Integer vectors, several to a number, for inner products with others."""

    def __init__(self, vectors: np.ndarray, low: int, high: int):
        """All components, of these vectors and of those to come, lie from ``low`` to ``high``."""
        self.size, self.dims = vectors.shape
        self.low = low
        self.bits = max(1, (self.dims * (high - low) ** 2).bit_length())
        self.exact = self.bits <= FLOAT_BITS
        self.fields = FLOAT_BITS // self.bits if self.exact else 4
        biased = self._integers(vectors) - low
        biased = np.concatenate([biased, np.zeros(
            (-self.size % self.fields, self.dims), biased.dtype)])
        self.packed = sum(biased[f::self.fields] * self._number(1 << self.bits * f)
                          for f in range(self.fields))
        self.sums = biased.sum(1)

    def _number(self, value: int):
        return float(value) if self.exact else value

    def _integers(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` as floats, or as integers of any length if floats are too short."""
        return vectors if self.exact else np.frompyfunc(int, 1, 1)(vectors).astype(object)

    def scores(self, others: np.ndarray, start: int, end: int) -> np.ndarray:
        """Inner products of each of ``others`` with the vectors from ``start`` to ``end``.

        A product beyond 64 bits counts as the nearest number of 64 bits.
        """
        first, last = start // self.fields, -(-end // self.fields)
        biased = self._integers(others) - self.low
        total = biased @ self.packed[first:last].T
        if self.exact:
            total = total.astype(np.int64)
        out = np.empty((len(others), (last - first) * self.fields), total.dtype)
        for f in range(self.fields):
            out[:, f::self.fields] = (total >> self.bits * f) & ((1 << self.bits) - 1)
        # (a - low)(c - low) = ac - low (a - low) - low (c - low) - low^2
        bias = self.low * (biased.sum(1)[:, None] + self.sums[first * self.fields:
                                                              last * self.fields])
        bias = bias + self.dims * self._number(self.low ** 2)
        out += bias.astype(out.dtype)
        if not self.exact:
            out = np.clip(out, LEAST, MOST).astype(np.int64)
        return out[:, start - first * self.fields:end - first * self.fields]


def leaders(scores: np.ndarray, allowed: np.ndarray, above: np.ndarray, k: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores over ``above``.

    Of equal scores the first columns count.  Where more than ``k`` were found,
    ``above`` rises to the last of them: later columns must beat it.
    """
    allowed = allowed & (scores > above[:, None])
    full = np.flatnonzero(np.count_nonzero(allowed, axis=1) > k)
    if len(full):
        some = np.where(allowed[full], scores[full], LEAST)
        last = np.partition(some, -k, axis=1)[:, -k]
        equal = allowed[full] & (some == last[:, None])
        better = some > last[:, None]
        room = k - np.count_nonzero(better, axis=1)
        allowed[full] = better | (equal & (np.cumsum(equal, axis=1) <= room[:, None]))
        above[full] = last
    return np.nonzero(allowed)


def _vectors(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The vectors of a batch as rows of ``dims`` numbers, short ones filled up with zeros."""
    column = batch.column("vector")
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < column.value_lengths().to_numpy()[:, None]] = column.flatten()
    return out


def _percent(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of each score, rounded up or down, without leaving 64 bits."""
    whole, rest = score // 100, score % 100 * percent
    return whole * percent + (-(-rest // 100) if up else rest // 100)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5,
                        negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
                        ) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that are not too good.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; rows for which
    ``is_anchor`` holds are the anchors.  A component x counts as ``floor(scale *
    x)``.  An anchor's positives are the ``positives`` other rows of its label with
    the highest inner products.  Negatives have another label and a score of
    ``least`` to ``most`` percent of the positive's; the ``negatives`` highest count.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Equal scores go by the smaller ``vec_id``; fewer rows come
    back where there are no more.  A positive score below zero has no negatives.

    Rows with a null id, label, vector or component or an infinite one take no part.
    Shorter vectors count as filled up with zeros.  Rows that share a ``vec_id`` are
    candidates each, but not for each other.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.xxhash64("label").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        .alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    count, dims, low, high = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")),
        F.max(F.array_max("vector"))).first()
    dims, low, high = dims or 0, int(min(low or 0, 0)), int(max(high or 0, 0))
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-count * dims // NUMBERS), min(tasks, count // 2048))
    anchors = cut_lineage(rows.where("is_anchor").select(
        F.monotonically_increasing_id().alias("anchor"), "vec_id", "label", "vector"))

    def met(wanted: DataFrame, search: Callable, schema: str) -> DataFrame:
        """What ``search`` finds for the anchors of ``wanted`` in each part of the candidates."""
        candidates = rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
            "vec_id", "label", "vector")
        copies = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, known = [], None
            for batch in batches:
                own = batch.column("anchor").null_count
                if own:
                    some = batch.slice(0, own)
                    held.append((some["vec_id"].to_numpy(), some["label"].to_numpy(),
                                 _vectors(some, dims)))
                if held and own < len(batch):
                    if known is None:
                        ids, labels, x = map(np.concatenate, zip(*held))
                        order = np.lexsort((ids, labels) if search is same_label else (ids,))
                        known = ids[order], labels[order], PackedVectors(x[order], low, high)
                    for at in range(own, len(batch), 256):
                        yield from search(batch.slice(at, 256), *known)

        return (candidates.unionByName(copies, allowMissingColumns=True)
                .repartitionById(parts, "part").sortWithinPartitions("anchor")
                .mapInArrow(run, schema))

    def same_label(batch: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray,
                   packed: PackedVectors) -> Iterator[pa.RecordBatch]:
        anchor, own, label = (batch[c].to_numpy() for c in ("anchor", "vec_id", "label"))
        x = _vectors(batch, dims)
        for value in np.unique(label):
            of = np.flatnonzero(label == value)
            above = np.full(len(of), LEAST)
            start, end = np.searchsorted(labels, value), np.searchsorted(labels, value, "right")
            for at in range(start, end, TILE):
                to = min(at + TILE, end)
                scores = packed.scores(x[of], at, to)
                row, col = leaders(scores, ids[at:to] != own[of, None], above, positives)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[of][row], "positive_id": ids[at:to][col],
                    "positive_score": scores[row, col]})

    def other_label(batch: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray,
                    packed: PackedVectors) -> Iterator[pa.RecordBatch]:
        anchor, own, label = (batch[c].to_numpy() for c in ("anchor", "vec_id", "label"))
        x, lists = _vectors(batch, dims), batch["positives"]
        known = lists.value_lengths().to_numpy()
        flat, first = lists.flatten(), np.cumsum(known) - known
        positive_id, positive_score = (flat.field(i).to_numpy() for i in (1, 2))
        bands = []
        for place in range(positives):
            of = np.flatnonzero(known > place)
            score = positive_score[first[of] + place]
            bands.append((place, of, positive_id[first[of] + place], score,
                          _percent(score, least, True) - 1, _percent(score, most, False)))
        for at in range(0, len(ids), TILE):
            to = min(at + TILE, len(ids))
            scores = packed.scores(x, at, to)
            other = labels[at:to] != label[:, None]
            for place, of, chosen, score, above, highest in bands:
                row, col = leaders(scores[of], other[of] & (scores[of] <= highest[:, None]),
                                   above, negatives)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[of][row], "place": np.full(len(row), place, np.int32),
                    "anchor_id": own[of][row], "positive_id": chosen[row],
                    "positive_score": score[row], "negative_id": ids[at:to][col],
                    "negative_score": scores[of[row], col]})

    best = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (met(anchors, same_label, "anchor bigint, positive_id bigint, positive_score bigint")
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
              .groupBy("anchor").agg(F.array_sort(F.collect_list(
                  F.struct("place", "positive_id", "positive_score"))).alias("positives")))
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (met(anchors.join(chosen, "anchor"), other_label,
                "anchor bigint, place int, anchor_id bigint, positive_id bigint, "
                "positive_score bigint, negative_id bigint, negative_score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
