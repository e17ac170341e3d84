"""Gold tables and the seven questions on the hand-checkable export."""

from __future__ import annotations

import pytest

from drivelake.plans import gold as G
from drivelake.plans import questions as Q
from tests.fixture import HandFixture


@pytest.fixture(scope="module")
def g(spark):
    return G.Gold(HandFixture(spark))


def _pairs(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_gold_samples_keep_key_frames_with_full_context(g):
    rows = g.samples.collect()
    assert sorted(r.ego_pose_token for r in rows) == ["EX1", "EX2", "EX4", "EX6"]


def test_gold_objects_drop_unknown_class_and_band(g):
    assert g.objects().count() == 6


def test_detections_need_a_key_frame(g):
    det = g.detections.collect()
    assert len(det) == 5
    assert all(r.captured_at is not None for r in det)


def test_detections_by_location_counts_each_object_once(g):
    out = Q.detections_by_location(g.detections)
    assert _pairs(out, "location", "detections") == {
        "singapore-onenorth": 3, "boston-seaport": 2}
    assert _pairs(out, "location", "rank") == {"singapore-onenorth": 1, "boston-seaport": 2}


def test_detections_by_hour_uses_city_clock(g):
    assert _pairs(Q.detections_by_hour(g.detections), "local_hour", "detections") == {11: 3, 15: 2}


def test_detections_by_class_reads_gold_objects(g):
    out = Q.detections_by_class(g.objects())
    assert _pairs(out, "category", "detections") == {
        "vehicle.car": 3, "vehicle.bicycle": 2, "static_object.bicycle_rack": 1}


def test_bicycles_exclude_racks(g):
    assert _pairs(Q.bicycles_by_location(g.detections), "location", "detections") == {
        "singapore-onenorth": 1}


def test_visibility_is_mean_band_midpoint(g):
    assert _pairs(Q.visibility_by_location(g.detections), "location", "mean_visibility") == {
        "boston-seaport": 55.0, "singapore-onenorth": 70.0}
    assert _pairs(Q.visibility_by_hour(g.detections), "local_hour", "mean_visibility") == {
        15: 55.0, 11: 70.0}


def test_mismatches_exactly_one_sensor(g):
    out = {r.location: (r.mismatches, r.detections)
           for r in Q.mismatches_by_location(g.detections).collect()}
    assert out == {"singapore-onenorth": (2, 3), "boston-seaport": (1, 2)}


def test_tie_for_first_place_shares_rank(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",)], "location string")
    ranks = _pairs(Q.count_by(df, "location"), "location", "rank")
    assert ranks == {"a": 1, "b": 1, "c": 3}


def test_counts_sum_to_detections(g):
    det = g.detections
    total = det.count()
    assert sum(r.detections for r in Q.detections_by_location(det).collect()) == total
    assert sum(r.detections for r in Q.detections_by_hour(det).collect()) == total


@pytest.mark.parametrize("question", [
    "detections_by_location", "detections_by_hour", "bicycles_by_location", "bicycles_by_hour",
    "visibility_by_location", "visibility_by_hour", "mismatches_by_location",
    "mismatches_by_hour", "mismatches_by_class", "unseen_objects_by_location",
    "detections_by_location_hour", "detections_by_city_zone", "class_share_by_location",
    "top_classes_per_location", "visibility_band_distribution", "crowded_samples",
    "lidar_points_by_visibility", "detections_by_date", "lidar_points_percentiles_by_class"])
def test_aggregating_per_sample_first_changes_nothing(g, question):
    fn = getattr(Q, question)
    by_parts = fn(g.detection_parts)
    by_rows = fn(g.detections)
    assert by_parts.columns == by_rows.columns
    assert sorted(map(tuple, by_parts.collect()), key=repr) == sorted(
        map(tuple, by_rows.collect()), key=repr)


def test_planning_answers_name_every_winner(g):
    out = {(r.question, r.answer): (r.value, r.detections)
           for r in Q.planning_answers(g.detections, g.objects()).collect()}
    assert out[1, "singapore-onenorth"] == (3.0, 3)
    assert out[2, "11"] == (3.0, 3)
    assert out[3, "vehicle.car"] == (3.0, 3)
    assert out[4, "singapore-onenorth"] == (1.0, 1)
    assert out[5, "boston-seaport"] == (55.0, 2)
    assert out[6, "15"] == (55.0, 2)
    assert out[7, "singapore-onenorth"] == (2.0, 3)
    assert len(out) == 7


def test_driving_profile_joins_positions_in_time_order(spark):
    samples = spark.createDataFrame(
        [("S1", "C1"), ("S2", "C1"), ("S2", "C1"), ("S3", "C1"), ("S4", "C2"), ("S5", "C3")],
        "token string, scene_token string")
    captures = spark.createDataFrame(
        [("S1", 0, "E1", True), ("S2", 2_000_000, "E2", True), ("S2", 1_000_000, "E9", True),
         ("S3", 3_000_000, "E3", True), ("S4", 0, "E1", True), ("S5", 0, "E1", False)],
        "sample_token string, timestamp bigint, ego_pose_token string, is_key_frame boolean")
    poses = spark.createDataFrame(
        [("E1", [0.0, 0.0, 9.0]), ("E2", [3.0, 4.0, 0.0]), ("E3", [3.0, 16.0]),
         ("E9", [float("nan"), 1.0]), ("E8", None)], "token string, translation array<double>")
    out = {r.scene_token: tuple(r)[1:]
           for r in Q.scene_driving_profile(samples, captures, poses).collect()}
    assert out == {"C1": (3, 17.0, 3.0, 17 / 3, 12.0), "C2": (1, 0.0, 0.0, None, None)}
