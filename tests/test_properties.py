"""Invariants on random small exports (made-up rows with nulls and repeats)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drivelake.plans import gold as G
from drivelake.plans import questions as Q
from drivelake.plans import silver as S
from drivelake.sources import tables as TB
from tests.fixture import VISIBILITY_ROWS

LOCATIONS = ["boston-seaport", "singapore-onenorth", "depot", None]
CLASSES = ["vehicle.car", "vehicle.bicycle", "static_object.bicycle_rack", "animal"]


@st.composite
def exports(draw):
    n_samples = draw(st.integers(1, 12))
    samples = [f"S{i}" for i in range(n_samples)]
    logs = [(f"L{i}", draw(st.sampled_from(LOCATIONS))) for i in range(3)]
    scenes = [(f"C{i}", draw(st.sampled_from([f"L{j}" for j in range(4)] + [None])))
              for i in range(4)]
    sample_rows = [(s, draw(st.integers(1_500_000_000, 1_600_000_000)) * 1_000_000,
                    draw(st.sampled_from([f"C{j}" for j in range(5)])))
                   for s in samples]
    sample_rows += draw(st.lists(st.sampled_from(sample_rows), max_size=2))  # repeats
    captures = [(f"X{i}", draw(st.sampled_from(samples + ["S99"])),
                 draw(st.sampled_from([True, False, None])),
                 draw(st.integers(1_500_000_000, 1_600_000_000)) * 1_000_000)
                for i in range(draw(st.integers(0, 25)))]
    instances = [(f"I{i}", draw(st.sampled_from([f"K{j}" for j in range(5)])))
                 for i in range(6)]
    annotations = [(f"A{i}", draw(st.sampled_from(samples)),
                    draw(st.sampled_from([f"I{j}" for j in range(7)])),
                    draw(st.sampled_from(["1", "2", "3", "4", "", None])),
                    draw(st.one_of(st.none(), st.integers(0, 50))),
                    draw(st.one_of(st.none(), st.integers(0, 3))))
                   for i in range(draw(st.integers(0, 30)))]
    return logs, scenes, sample_rows, captures, instances, annotations


class _Tables:
    def __init__(self, spark, data):
        logs, scenes, sample_rows, captures, instances, annotations = data
        tv = "trainval"
        self.drive_log = spark.createDataFrame(
            [(t, "f", "v", None, loc, tv) for t, loc in logs], TB.DRIVE_LOG)
        self.scene = spark.createDataFrame(
            [(t, lg, 1, None, None, t, None, tv) for t, lg in scenes], TB.SCENE)
        self.scene_sample = spark.createDataFrame(
            [(t, ts, "", "", sc, tv) for t, ts, sc in sample_rows], TB.SCENE_SAMPLE)
        self.sample_data = spark.createDataFrame(
            [(t, s, "e", "c", ts, "jpg", k, None, None, "a/b/c.jpg", "", "", tv)
             for t, s, k, ts in captures], TB.SAMPLE_DATA)
        self.category = spark.createDataFrame(
            [(f"K{i}", c, None) for i, c in enumerate(CLASSES)], TB.CATEGORY)
        self.visibility = spark.createDataFrame(VISIBILITY_ROWS, TB.VISIBILITY)
        self.object_instance = spark.createDataFrame(
            [(t, c, 1, None, None, tv) for t, c in instances], TB.OBJECT_INSTANCE)
        self.sample_annotation = spark.createDataFrame(
            [(t, s, i, v, [], [0.0] * 3, [1.0] * 3, [1.0, 0.0, 0.0, 0.0], "", "", lp, rp, tv)
             for t, s, i, v, lp, rp in annotations], TB.SAMPLE_ANNOTATION)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=5, deadline=None, derandomize=True,
          suppress_health_check=list(HealthCheck))
@given(data=exports())
def test_detection_invariants(spark, data):
    g = G.Gold(_Tables(spark, data))
    det = g.detections
    n = det.count()
    by_loc = Q.detections_by_location(det).collect()
    by_hour = Q.detections_by_hour(det).collect()
    assert sum(r.detections for r in by_loc) == n
    assert sum(r.detections for r in by_hour) == n
    assert _rows(Q.detections_by_location(g.detection_parts)) == _rows(
        Q.detections_by_location(det))
    assert _rows(Q.mismatches_by_hour(g.detection_parts)) == _rows(Q.mismatches_by_hour(det))
    assert _rows(Q.visibility_by_location(g.detection_parts)) == _rows(
        Q.visibility_by_location(det))
    # every detection is a gold object; with one row per sample it is at most G2
    if g.sample.select("token").distinct().count() == g.sample.count():
        assert n <= g.objects().count()
    # reordered and repartitioned inputs give the same answer
    shuffled = G.Gold(_Tables(spark, data))
    shuffled.t.sample_annotation = shuffled.t.sample_annotation.repartition(3).orderBy(F.rand(1))
    shuffled.t.sample_data = shuffled.t.sample_data.repartition(2)
    assert _rows(Q.detections_by_location(shuffled.detection_parts)) == _rows(
        Q.detections_by_location(det))


@settings(max_examples=3, deadline=None, derandomize=True,
          suppress_health_check=list(HealthCheck))
@given(data=exports())
def test_union_of_splits_keeps_every_row(spark, data):
    t = _Tables(spark, data)
    test_split = t.scene_sample.withColumn("split", F.lit("test"))
    both = S.union_splits(t.scene_sample, test_split)
    assert S.silver_sample(both).count() == 2 * t.scene_sample.count()
