"""Export checks on small made-up tables whose answers are known by hand."""

from __future__ import annotations

from drivelake.plans import quality as QC
from drivelake.sources import tables as TB


def _samples(spark, rows):
    return spark.createDataFrame([(t, ts, p, n, sc, sp) for t, ts, p, n, sc, sp in rows],
                                 TB.SCENE_SAMPLE)


def test_chain_breaks(spark):
    ss = _samples(spark, [
        ("a", 1, "", "b", "C", "trainval"),
        ("b", 2, "a", "c", "C", "trainval"),   # c is missing
        ("d", 3, "", "e", "C", "trainval"),
        ("e", 4, "x", "", "C", "trainval"),    # e does not point back to d
        ("f", 5, "", "", "C", "trainval"),     # a chain of one is fine
    ])
    got = {(r.token, r.next, r.problem) for r in QC.sample_chain_breaks(ss).collect()}
    assert got == {("b", "c", "missing_next"), ("d", "e", "prev_mismatch")}


def test_declared_sample_counts(spark):
    scenes = spark.createDataFrame(
        [("C1", None, 2, "", "", "n", None, "trainval"), ("C2", None, 5, "", "", "n", None, "test"),
         ("C3", None, None, "", "", "n", None, "test")], TB.SCENE)
    ss = _samples(spark, [("a", 1, "", "", "C1", "trainval"), ("a", 1, "", "", "C1", "test"),
                          ("b", 2, "", "", "C1", "trainval"), ("c", 3, "", "", "C2", "test")])
    got = {tuple(r) for r in QC.scene_sample_count_check(scenes, ss).collect()}
    assert got == {("C2", 5, 1), ("C3", None, 0)}


def test_duplicate_tokens_and_orphans(spark):
    log = spark.createDataFrame(
        [("L1", "f", "v", None, "x", "trainval"), ("L1", "f", "v", None, "x", "test"),
         ("L1", "f", "w", None, "x", "test"), ("L2", "f", "v", None, "x", "trainval")],
        TB.DRIVE_LOG)
    dup = {tuple(r)[1:] for r in QC.duplicate_tokens({"drive_log": log}).collect()}
    assert dup == {("L1", 3, 2, 2)}
    scene = spark.createDataFrame(
        [("C1", "L1", 1, "", "", "n", None, "trainval"), ("C2", "L9", 1, "", "", "n", None, "test"),
         ("C3", "", 1, "", "", "n", None, "test"), ("C4", None, 1, "", "", "n", None, "test")],
        TB.SCENE)
    tables = {"drive_log": log, "scene": scene}
    got = [tuple(r) for r in QC.orphan_references(
        tables, [("scene", "log_token", "drive_log")]).collect()]
    assert got == [("scene", "log_token", "drive_log", 2, 1)]


def test_quarantine_reports_the_first_failed_rule(spark):
    ss = _samples(spark, [("S1", 1, "", "", "C", "trainval")])
    inst = spark.createDataFrame([("I1", "K", 1, "", "", "trainval")], TB.OBJECT_INSTANCE)
    vis = spark.createDataFrame([("d", "1", "v0-40")], TB.VISIBILITY)
    good = ([0.0] * 3, [1.0] * 3, [1.0, 0.0, 0.0, 0.0])
    rows = [("A1", "S9", "I9", "", *good),         # all rules fail: the first counts
            ("A2", "S1", "I9", "1", *good),
            ("A3", "S1", "I1", None, *good),
            ("A4", "S1", "I1", "1", [0.0] * 2, [1.0] * 3, [1.0, 0.0, 0.0, 0.0]),
            ("A5", "S1", "I1", "1", *good)]
    ann = spark.createDataFrame(
        [(t, s, i, v, [], tr, sz, rot, "", "", 0, 0, "trainval")
         for t, s, i, v, tr, sz, rot in rows],
        TB.SAMPLE_ANNOTATION)
    valid, bad = QC.annotation_quarantine(ann, ss, inst, vis)
    assert {(r.token, r.reason) for r in bad.collect()} == {
        ("A1", "orphan_sample"), ("A2", "orphan_instance"), ("A3", "no_visibility"),
        ("A4", "bad_geometry")}
    assert [r.token for r in valid.collect()] == ["A5"]


def test_quality_report_shuffles_digests_not_rows(spark):
    rows = spark.createDataFrame(
        [("a", "test", None, [0.0]), ("a", "test", None, [-0.0]), ("a", "test", "", [0.0]),
         ("a", "trainval", None, [0.0]), (None, "test", "x", None), (None, "test", "x", [None])],
        "token string, split string, note string, size array<double>")
    report = QC.data_quality_report({"t": rows})
    assert [tuple(r) for r in report.collect()] == [("t", 6, 1, 1, 1, 2)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("note" in line or "size" in line for line in shuffles)
