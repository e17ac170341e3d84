"""Operators against plain-Python versions, on made-up and real rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from drivelake.operators.chains import chain_heads
from drivelake.operators.merge import merge_by_key
from drivelake.operators.ranking import top_k_with_ties
from drivelake.plans import questions as Q
from drivelake.sources.tables import Tables
from tests.bruteforce import competition_rank, walk_heads


def _heads(df):
    return {r.token: (r.head_token, r.position) for r in df.collect()}


def test_chain_heads_on_made_up_chains(spark):
    pairs = [
        ("a", ""), ("b", "a"), ("c", "b"), ("d", "c"),          # chain of 4
        ("e", "missing"), ("f", "e"),                            # broken: head at e
        ("x", "z"), ("y", "x"), ("z", "y"),                      # cycle
        ("r", "x"),                                              # leads into the cycle
        ("m", ""), ("m", "a"), ("n", "m"),                       # two prevs at m
        ("b", "a"),                                              # repeated pair
        ("s", None),                                             # null prev: a head
    ]
    df = spark.createDataFrame(pairs, "token string, prev string")
    assert _heads(chain_heads(df)) == walk_heads(pairs)


def test_chain_heads_on_long_random_chains(spark):
    rnd = random.Random(7)
    pairs = []
    for c in range(30):
        length = rnd.randint(1, 70)
        toks = [f"c{c}-{i}" for i in range(length)]
        pairs += [(toks[0], "")] + [(toks[i], toks[i - 1]) for i in range(1, length)]
    df = spark.createDataFrame(pairs, "token string, prev string")
    assert _heads(chain_heads(df)) == walk_heads(pairs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["scene_sample", "sample_annotation"])
def test_sequence_numbers_match_walk(spark, data_root, folder, table):
    import os
    rows = getattr(Tables(spark, os.path.join(data_root, folder)), table).select("token", "prev")
    pairs = [tuple(r) for r in rows.collect()]
    assert _heads(chain_heads(rows)) == walk_heads(pairs)


def test_top_k_with_ties(spark):
    rnd = random.Random(3)
    vals = [rnd.randint(0, 12) for _ in range(200)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    ranks = competition_rank(vals)
    for k in (1, 5, 20):
        want = {i: r for i, (v, r) in enumerate(zip(vals, ranks)) if v is not None and r <= k}
        got = {r.id: r.rank for r in top_k_with_ties(df, "v", k).collect()}
        assert got == want


def test_merge_by_key_batch_wins_and_is_idempotent(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "token string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "token string, v int")
    once = merge_by_key(table, batch, "token")
    twice = merge_by_key(once, batch, "token")
    expect = {("a", 1), ("b", 20), ("c", 30)}
    assert {tuple(r) for r in once.collect()} == expect
    assert {tuple(r) for r in twice.collect()} == expect


def test_cooccurrence_matches_pairs_per_sample(spark):
    rows = [("s1", "a"), ("s1", "b"), ("s1", "b"), ("s1", "c"), ("s2", "a"), ("s2", "b"),
            ("s3", "c"), ("s4", None), ("s4", "a")]
    df = spark.createDataFrame(rows, "sample_token string, category string")
    got = {(r.category_a, r.category_b): r.samples for r in Q.class_cooccurrence(df).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


@pytest.mark.parametrize("k", [1, 3])
def test_top_classes_keep_ties_at_the_cut(spark, k):
    rows = [("L", c) for c, n in (("x", 3), ("y", 2), ("z", 2), ("w", 1)) for _ in range(n)]
    det = spark.createDataFrame(rows, "location string, category string")
    got = sorted(r.category for r in Q.top_classes_per_location(det, k).collect())
    assert got == (["x"] if k == 1 else ["x", "y", "z"])


def test_percentiles_within_rank_error(spark, sf001):
    from drivelake import jobs
    det = jobs.detections(spark, sf001).where(F.col("num_lidar_pts").isNotNull())
    values = {}
    for r in det.select("category", "num_lidar_pts").collect():
        values.setdefault(r[0], []).append(r[1])
    out = jobs.lidar_points_percentiles_by_class(spark, sf001).collect()
    assert {r.category for r in out} == set(values)
    for r in out:
        vs = values[r.category]
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_instances_within_bound(spark, data_root, folder):
    import os
    import duckdb
    from drivelake import jobs
    d = os.path.join(data_root, folder)
    exact = dict(duckdb.sql(f"""
        SELECT l.location, count(DISTINCT a.instance_token)
        FROM '{d}/sample_annotation.parquet' a
        JOIN '{d}/scene_sample.parquet' s ON a.sample_token = s.token
        JOIN '{d}/scene.parquet' c ON s.scene_token = c.token
        JOIN '{d}/drive_log.parquet' l ON c.log_token = l.token GROUP BY 1""").fetchall())
    got = {r.location: r.instances
           for r in jobs.approx_distinct_instances_by_location(spark, d).collect()}
    assert set(got) == set(exact)
    for loc, n in exact.items():
        if n < 100:
            assert got[loc] == n
        else:
            assert abs(got[loc] - n) <= 0.05 * n


def test_hot_key_join_equals_plain_join(spark):
    from drivelake.operators.skew import hot_key_join
    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 1), ("b", 2), (None, 3)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("a", "A"), ("c", "C")],
                                  "sk string, w string")
    plain = big.join(small, big.k == small.sk)
    for hot_rows in (None, 10, 1000):
        split = hot_key_join(big, small, "k", "sk", hot_rows)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


def test_annotation_track_gaps_match_a_walk(spark, data_root):
    import os
    from drivelake.plans import quality as QC
    d = os.path.join(data_root, "sf0.01")
    t = Tables(spark, d)
    positions = chain_heads(t.scene_sample.select("token", "prev"))
    got = {(r.instance_token, r.chain_head): (r.first_position, r.last_position,
                                              r.annotated_samples, r.missing_samples)
           for r in QC.annotation_track_gaps(t.sample_annotation, positions).collect()}
    walk = walk_heads([tuple(r) for r in t.scene_sample.select("token", "prev").collect()])
    spans = {}
    for inst, sample in {tuple(r) for r in t.sample_annotation.select(
            "instance_token", "sample_token").collect()}:
        if inst is None or sample not in walk or walk[sample][0] is None:
            continue
        head, pos = walk[sample]
        spans.setdefault((inst, head), set()).add(pos)
    want = {}
    for key, ps in spans.items():
        missing = max(ps) - min(ps) + 1 - len(ps)
        if missing > 0:
            want[key] = (min(ps), max(ps), len(ps), missing)
    assert got == want


def test_hot_keys_found_from_a_sample(spark):
    from drivelake.operators.skew import hot_keys
    rows = [("hot", i) for i in range(30_000)] + [(f"k{i}", i) for i in range(20_000)]
    big = spark.createDataFrame(rows, "k string, v int")
    found = {r[0] for r in hot_keys(big, "k", hot_rows=20_000, samples_per_hot_key=1_000)
             .collect()}
    assert found == {"hot"}


def test_one_row_per_key_is_stable(spark):
    from drivelake.operators.merge import one_row_per_key
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 3, None), (None, 4, "z")],
                               "k string, v int, w string")
    got = {tuple(r) for r in one_row_per_key(df, "k").collect()}
    again = {tuple(r) for r in one_row_per_key(df.orderBy(F.rand(3)).repartition(3), "k")
             .collect()}
    assert got == again == {("a", 2, "y"), ("b", 3, None)}
