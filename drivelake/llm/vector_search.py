"""Exact search for the vectors with the highest inner products.

Vectors are scaled to integers, so scores are exact.  One more coordinate makes
all candidates equally long; the highest inner product is then the least
distance, for which the triangle inequality holds.  The index keys each vector
by its nearest pivot and the distance to it and stores ranges of these keys
(annuli) as blocks.  A query first searches its own block.  The score found
there limits how far a better candidate can lie, and only annuli that reach
into that distance are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelake.sources.storage import cut_lineage

SLACK = 1e-6


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A list column as rows of ``dims`` numbers, short lists filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = ((points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T)
    return np.sqrt(np.maximum(square, 0))


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def choose_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Centres of a few rounds of k-means over ``sample``."""
    centres = sample[np.linspace(0, len(sample) - 1, min(pivots, len(sample))).astype(int)]
    for _ in range(5):
        nearest = _distances(sample, centres).argmin(1)
        centres = np.array([sample[nearest == i].mean(0) if (nearest == i).any() else c
                            for i, c in enumerate(centres)])
    return centres


def best(scores: np.ndarray, ids: np.ndarray, least: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores of ``least`` or more.

    Equal scores go by the smaller id.
    """
    row, col = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], col[rank < k]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                       pivots: int = 32, block: int = 8192, sample: int = 4096) -> DataFrame:
    """The ``k`` other rows with the highest inner product, for every query row.

    ``vectors`` needs ``vec_id`` and ``embedding``; rows for which ``is_query``
    holds are the queries.  A component x counts as ``floor(scale * x)``.
    Returns ``query_id, rank, vec_id, score``; equal scores go by the smaller
    ``vec_id``.  Queries with fewer candidates than ``k`` get them all.

    Rows whose id or embedding is null, or that hold a null or non-finite
    component, take no part.  Shorter vectors count as filled up with zeros.
    Repeated rows are candidates for each other.  Scores are exact below 2**53.

    Pivots come from ``sample`` rows; every row is indexed and the result does
    not depend on them.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        .alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    dims, longest = rows.agg(F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    dims, longest = dims or 0, longest or 0.0
    picked = rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(sample).collect()
    known = np.zeros((max(1, len(picked)), dims))
    for line, (vector,) in zip(known, picked):
        line[:len(vector)] = vector
    centres = choose_pivots(_lengthened(known, longest), pivots)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            far = _distances(_lengthened(_matrix(b.column("vector"), dims), longest), centres)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(far.argmin(1), pa.int32()), pa.array(far.min(1))],
                ["vec_id", "is_query", "vector", "pivot", "distance"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block: its annulus, its vectors, and its queries with their reach."""
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        for b in batches:
            at = 0
            while at < len(b):
                piece = b.slice(at, block - sum(map(len, held)))
                held.append(piece)
                at += len(piece)
                if sum(map(len, held)) == block:
                    yield from annuli(held, number)
                    number, held = number + len(centres), []
        if held:
            yield from annuli(held, number)

    def annuli(held: list[pa.RecordBatch], number: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        pivot = table["pivot"].to_numpy()
        for p in np.unique(pivot):
            part = table.filter(pa.array(pivot == p)).combine_chunks()
            ids, distance = part["vec_id"].to_numpy(), part["distance"].to_numpy()
            x = _matrix(part["vector"].combine_chunks(), dims)
            places = np.flatnonzero(part["is_query"].to_numpy(zero_copy_only=False))
            q = x[places]
            own = q @ x.T
            own[np.arange(len(places)), places] = -np.inf
            least = np.full(len(places), -np.inf)
            if len(ids) > k and len(places):
                least = np.partition(own, len(ids) - k, axis=1)[:, len(ids) - k]
            reach = np.sqrt(np.maximum(
                (q ** 2).sum(1) + longest ** 2 - 2 * least, 0)) + SLACK * (1 + longest)
            centre = _distances(np.column_stack([q, np.zeros(len(q))]), centres)
            low, high = centre - reach[:, None], centre + reach[:, None]
            yield pa.RecordBatch.from_pylist([{
                "block": number + int(p), "pivot": int(p), "near": float(distance.min()),
                "far": float(distance.max()), "ids": ids.tobytes(), "vectors": x.tobytes(),
                "places": places.astype(np.int64).tobytes(), "least": least.tobytes(),
                "queries": q.tobytes(), "query_ids": ids[places].tobytes(),
                "low": low.min(0).tolist() if len(q) else [],
                "high": high.max(0).tolist() if len(q) else []}], schema=pa.schema(
                    [("block", pa.int64()), ("pivot", pa.int32()), ("near", pa.float64()),
                     ("far", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary()),
                     ("places", pa.binary()), ("least", pa.binary()), ("queries", pa.binary()),
                     ("query_ids", pa.binary()), ("low", pa.list_(pa.float64())),
                     ("high", pa.list_(pa.float64()))]))

    index = cut_lineage(
        rows.mapInArrow(key, "vec_id bigint, is_query boolean, vector array<double>, "
                             "pivot int, distance double")
        .repartitionByRange("pivot", "distance", "vec_id")
        .sortWithinPartitions("pivot", "distance", "vec_id")
        .mapInArrow(build, "block bigint, pivot int, near double, far double, ids binary, "
                           "vectors binary, places binary, least binary, queries binary, "
                           "query_ids binary, low array<double>, high array<double>"))
    reach = index.select(F.col("block").alias("home"),
                         F.posexplode(F.arrays_zip("low", "high")).alias("pivot", "span"))
    pairs = reach.join(index.select("block", "pivot", "near", "far"), "pivot").where(
        "near <= span.high and far >= span.low").select("home", "block")
    queries = index.select(F.col("block").alias("home"), "places", "least", "queries", "query_ids")
    work = pairs.join(queries, "home").join(
        index.select("block", "pivot", "near", "far", "ids", "vectors"), "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(len(b)):
                r = {name: b.column(name)[i].as_py() for name in b.schema.names}
                ids = np.frombuffer(r["ids"], np.int64)
                x = np.frombuffer(r["vectors"]).reshape(len(ids), dims)
                places, least = np.frombuffer(r["places"], np.int64), np.frombuffer(r["least"])
                q = np.frombuffer(r["queries"]).reshape(len(places), dims)
                query_ids = np.frombuffer(r["query_ids"], np.int64)
                limit = np.sqrt(np.maximum((q ** 2).sum(1) + longest ** 2 - 2 * least, 0))
                limit += SLACK * (1 + longest)
                centre = _distances(np.column_stack([q, np.zeros(len(q))]),
                                    centres[r["pivot"]][None])[:, 0]
                near = np.flatnonzero((centre - limit <= r["far"]) & (centre + limit >= r["near"]))
                scores = q[near] @ x.T
                if r["home"] == r["block"]:
                    scores[np.arange(len(near)), places[near]] = np.nan
                row, col = best(scores, ids, least[near], k)
                yield pa.RecordBatch.from_pydict({
                    "home": np.full(len(row), r["home"]), "place": places[near][row],
                    "query_id": query_ids[near][row], "vec_id": ids[col],
                    "score": scores[row, col].astype(np.int64)})

    found = work.mapInArrow(
        search, "home bigint, place bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("home", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
