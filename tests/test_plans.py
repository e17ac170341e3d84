"""Physical plans: pushdown, pruning, broadcasts and no Python in the questions."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from drivelake import jobs
from drivelake.plans import gold as G
from drivelake.plans import questions as Q
from drivelake.sources import lake
from drivelake.sources.tables import Tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_key_frame_filter_reaches_the_scan(spark, sf001):
    plan = _plan(G.Gold(Tables(spark, sf001)).samples)
    assert "EqualTo(is_key_frame,true)" in plan


def test_seeds_are_broadcast(spark, sf001):
    plan = _plan(G.Gold(Tables(spark, sf001)).objects())
    assert plan.count("BroadcastExchange") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.detections_by_location(spark, sf001))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("filename" in s or "translation" in s for s in scans)


@pytest.mark.parametrize("name", [
    "detections_by_location", "detections_by_hour", "visibility_by_hour",
    "mismatches_by_location", "class_cooccurrence", "crowded_samples",
    "data_quality_report", "orphan_references", "keyframe_coverage"])
def test_no_python_in_question_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan


def test_class_question_on_stored_gold_prunes_partitions(spark, sf001, scratch):
    objects_path = os.path.join(scratch, "objects")
    samples_path = os.path.join(scratch, "samples")
    lake.write_counted(jobs.gold_objects(spark, sf001), objects_path, ["object"])
    lake.write_counted(jobs.gold_samples(spark, sf001), samples_path, ["vehicle"])
    objects = G.stored_objects(spark, objects_path, "vehicle.bicycle")
    assert "PartitionFilters: [isnotnull(object_folder" in _plan(objects)
    parts = G.DetectionParts(objects, G.stored_sample_times(spark, samples_path))
    stored = {(r.location, r.detections) for r in Q.bicycles_by_location(parts).collect()}
    direct = {(r.location, r.detections)
              for r in jobs.bicycles_by_location(spark, sf001).collect()}
    assert stored == direct


@pytest.mark.parametrize("name", ["preview_keyframes", "crowded_samples"])
def test_pages_and_cuts_use_distributed_top_k(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "TakeOrderedAndProject" in plan
