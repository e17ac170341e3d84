"""A small export that can be checked by hand.

Three logs (one in the test split), four scenes (one naming no log), five
samples, seven captures, seven instances and eight annotations.  Tokens are
short made-up names; every field not listed is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelake.sources import tables as TB

VISIBILITY_ROWS = [("Mostly hidden", "1", "v0-40"), ("Partly hidden", "2", "v40-60"),
                   ("Mostly in view", "3", "v60-80"), ("Fully in view", "4", "v80-100")]


def _frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


class HandFixture:
    """Exported tables as DataFrames, usable wherever :class:`Tables` is."""

    def __init__(self, spark: SparkSession):
        tv, te = "trainval", "test"
        self.drive_log = _frame(spark, TB.DRIVE_LOG, [
            dict(token="L1", vehicle="n008", location="boston-seaport", logfile="f1", split=tv),
            dict(token="L2", vehicle="n015", location="singapore-onenorth", logfile="f2",
                 split=tv),
            dict(token="L3", vehicle="n015", location="singapore-queenstown", logfile="f3",
                 split=te)])
        self.scene = _frame(spark, TB.SCENE, [
            dict(token="C1", log_token="L1", name="scene-1", split=tv),
            dict(token="C2", log_token="L2", name="scene-2", split=tv),
            dict(token="C3", log_token="L3", name="scene-3", split=te),
            dict(token="C4", log_token="L9", name="scene-4", split=tv)])
        self.scene_sample = _frame(spark, TB.SCENE_SAMPLE, [
            dict(token="S1", scene_token="C1", timestamp=1533151603500000, split=tv),
            dict(token="S2", scene_token="C2", timestamp=1532402927600000, split=tv),
            dict(token="S3", scene_token="C2", timestamp=1532402928100000, split=tv),
            dict(token="S4", scene_token="C3", timestamp=1538448000000000, split=te),
            dict(token="S5", scene_token="C4", timestamp=1538448000000000, split=tv)])
        caps = [("X1", "S1", True, 1533151603500000), ("X2", "S1", True, 1533151603510000),
                ("X3", "S1", False, 1533151603400000), ("X4", "S2", True, 1532402927600000),
                ("X5", "S3", None, 1532402928100000), ("X6", "S4", True, 1538448000000000),
                ("X7", "S5", True, 1538448000000000)]
        self.sample_data = _frame(spark, TB.SAMPLE_DATA, [
            dict(token=t, sample_token=s, is_key_frame=k, timestamp=ts, ego_pose_token="E" + t,
                 split=te if s == "S4" else tv) for t, s, k, ts in caps])
        self.category = _frame(spark, TB.CATEGORY, [
            dict(token="K1", name="vehicle.car"), dict(token="K2", name="vehicle.bicycle"),
            dict(token="K3", name="static_object.bicycle_rack"), dict(token="K4", name="animal")])
        self.visibility = spark.createDataFrame(VISIBILITY_ROWS, TB.VISIBILITY)
        inst = [("I1", "K1"), ("I2", "K2"), ("I3", "K3"), ("I4", "K1"), ("I5", "K1"),
                ("I6", "K9"), ("I7", "K4")]
        self.object_instance = _frame(spark, TB.OBJECT_INSTANCE, [
            dict(token=t, category_token=c, nbr_annotations=1, split=tv) for t, c in inst])
        ann = [("A1", "S1", "I1", "4", 10, 2), ("A2", "S1", "I3", "1", 3, 0),
               ("A3", "S2", "I2", "2", 5, 0), ("A4", "S2", "I4", "4", 0, 1),
               ("A5", "S2", "I5", "3", 0, 0), ("A6", "S3", "I2", "1", 4, 1),
               ("A7", "S1", "I6", "4", 1, 1), ("A8", "S2", "I7", "", 1, 1)]
        self.sample_annotation = _frame(spark, TB.SAMPLE_ANNOTATION, [
            dict(token=t, sample_token=s, instance_token=i, visibility_token=v,
                 num_lidar_pts=lp, num_radar_pts=rp, attribute_tokens=[],
                 translation=[1.0, 2.0, 3.0], size=[1.0, 1.0, 1.0], rotation=[1.0, 0.0, 0.0, 0.0],
                 split=tv) for t, s, i, v, lp, rp in ann])
