"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivelake.llm.hard_negatives import PackedVectors, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, rank int, part string"


def plain_search(rows, every: int) -> list[tuple[int, ...]]:
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in known:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in known)
        for positive, j in [(-s, j) for s, j, other in scored if other == label and j != i][:5]:
            near = [(k, -s) for s, k, other in scored
                    if other != label and 30 * positive <= -100 * s <= 90 * positive]
            out += [(i, j, rank, k, positive, s) for rank, (k, s) in enumerate(near[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["small", "ties", "beyond floats", "one field"])
def test_equals_the_plain_search(spark, kind):
    size = {"small": 0.3, "ties": 1.5, "beyond floats": 3e6, "one field": 2e3}[kind]
    drawn = np.random.default_rng(3)
    x = drawn.normal(size=(260, 5)) * size
    if kind == "ties":
        x = np.round(x)
    rows = [(i, int(drawn.integers(0, 3)), v.tolist(), 1, "x") for i, v in enumerate(x)]
    rows += [(1000, None, [1.0] * 5, 1, "x"), (1001, 1, None, 1, "x"),
             (1002, 1, [math.nan] * 5, 1, "x"), (1003, 2, [None] * 5, 1, "x"),
             (1005, 1, [0.5], None, None), (1010, 1, [0.0] * 5, 1, "x"), (1015, 0, [], 1, "x"),
             (1020, 2, [math.inf] * 5, 1, "x"), (None, 2, [1.0] * 5, 1, "x")]
    out = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    expected = plain_search(rows, 5)
    assert expected
    assert sorted(map(tuple, out.collect())) == expected


def test_repeated_and_missing_rows(spark):
    rows = [(0, 1, [1.0, 0.0], 1, "x")] * 2 + [(1, 1, [1.0, 0.0], 1, "x")] * 2 + [
        (2, 2, [0.5, 0.0], 1, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    out = mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()
    # each of the two anchors meets both copies of its positive
    assert list(map(tuple, out)) == [(0, 1, 1, 2, 65536, 32768)] * 4
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    assert mine_hard_negatives(vectors, F.lit(None).cast("boolean")).collect() == []


def test_many_equal_vectors_give_few_rows_per_task(spark):
    rows = [(i, i % 2, [1.0 if i % 2 else 0.5], 1, "x") for i in range(20_000)]
    out = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1)
    assert sorted(map(tuple, out.collect())) == [
        (1, 3 + 2 * p, r, 2 * (r - 1), 65536, 32768) for p in range(5) for r in range(1, 11)]


def test_packed_scores_are_exact():
    drawn = np.random.default_rng(1)
    for low, high in [(-3, 3), (-256, 256), (-40_000, 90_000), (-(1 << 28), 1 << 28), (0, 0)]:
        x, y = (drawn.integers(low, high + 1, (n, 7)) for n in (11, 4))
        packed = PackedVectors(x.astype(float), low, high)
        for start, end in [(0, 11), (3, 8), (10, 11)]:
            assert (packed.scores(y.astype(float), start, end) == y @ x[start:end].T).all()
