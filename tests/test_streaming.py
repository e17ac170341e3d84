"""Stream jobs over files that arrive in two deliveries, with a restart between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from drivelake.sources import lake
from drivelake.sources import tables as TB
from drivelake.streaming import jobs as SJ

HOUR = 3_600_000_000


def _captures(spark, rows):
    # made-up captures: token, split, timestamp, key frame
    return spark.createDataFrame(
        [(t, "S", "e", "c", ts, "jpg", kf, None, None, "samples/CAM/x.jpg", "", "", sp)
         for t, sp, ts, kf in rows], TB.SAMPLE_DATA)


def _deliver(spark, folder, name, rows):
    _captures(spark, rows).coalesce(1).write.parquet(os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")]
    os.rename(os.path.join(folder, "_tmp_" + name, part[0]), os.path.join(folder, name))


def test_dedup_and_windows_survive_a_restart(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    t0 = 1_538_000_000_000_000
    _deliver(spark, incoming, "a.parquet",
             [("A", "trainval", t0, True), ("B", "trainval", t0 + 1, False),
              ("A", "trainval", t0, True)])
    dedup, dedup_ck = os.path.join(scratch, "dedup"), os.path.join(scratch, "dedup_ck")
    windows, windows_ck = os.path.join(scratch, "win"), os.path.join(scratch, "win_ck")
    SJ.run_to_end(SJ.dedup_captures(SJ.capture_stream(spark, incoming), dedup, dedup_ck))
    SJ.run_to_end(SJ.capture_windows(SJ.capture_stream(spark, incoming), windows, windows_ck))
    assert spark.read.parquet(dedup).count() == 2

    # second delivery: a repeat, a new row and a row one hour older than the rest
    _deliver(spark, incoming, "b.parquet",
             [("B", "trainval", t0 + 1, False), ("C", "test", t0 + 2, True),
              ("D", "trainval", t0 - HOUR, True)])
    SJ.run_to_end(SJ.dedup_captures(SJ.capture_stream(spark, incoming), dedup, dedup_ck))
    SJ.run_to_end(SJ.capture_windows(SJ.capture_stream(spark, incoming), windows, windows_ck))
    assert sorted(r.token for r in spark.read.parquet(dedup).collect()) == ["A", "B", "C", "D"]
    counts = lake.read_table(spark, windows)
    assert counts.agg(F.sum("captures")).first()[0] == 6
    assert counts.count() == 2
