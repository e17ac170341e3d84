"""Visibility imputation: held-out accuracy and determinism."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from drivelake.plans import imputation as IMP
from drivelake.sources import tables as TB
from drivelake.sources.tables import Tables


def _accuracy(model, test):
    pred = IMP.predict(model, test).join(test.select("token", "label"), "token")
    return pred.where(F.col("predicted_band") == F.col("label")).count() / pred.count()


def test_held_out_accuracy_at_least_majority(spark, sf001):
    t = Tables(spark, sf001)
    rows = IMP.features(t.sample_annotation, t.object_instance, t.category).cache()
    labelled = rows.where(F.col("label").isNotNull())
    for seed in (11, 12):
        train, test = labelled.randomSplit([0.8, 0.2], seed)
        model = IMP.train(train)
        majority = test.where(F.col("label") == model.overall).count() / test.count()
        assert _accuracy(model, test) >= majority


def test_learns_bands_that_follow_the_class(spark):
    # Made-up annotations: pedestrians are mostly hidden (band 1), cars fully seen (4).
    rnd = random.Random(1)
    cats = spark.createDataFrame([("K1", "vehicle.car", None), ("K2", "human.adult", None)],
                                 TB.CATEGORY)
    inst = spark.createDataFrame([("I1", "K1", 1, None, None, "trainval"),
                                  ("I2", "K2", 1, None, None, "trainval")], TB.OBJECT_INSTANCE)
    rows = []
    for i in range(600):
        car = i % 3 != 0
        band = ("4" if rnd.random() < 0.9 else "1") if car else ("1" if rnd.random() < 0.9 else "4")
        if i % 50 == 0:
            band = ""
        rows.append((f"A{i}", "S", "I1" if car else "I2", band, [], [0.0] * 3, [1.0] * 3,
                     [1.0, 0.0, 0.0, 0.0], "", "", 5, 0, "trainval"))
    ann = spark.createDataFrame(rows, TB.SAMPLE_ANNOTATION)
    feats = IMP.features(ann, inst, cats)
    labelled = feats.where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], 3)
    model = IMP.train(train)
    assert _accuracy(model, test) > 0.8
    out = IMP.impute_visibility(ann, inst, cats)
    assert out.count() == 12
    again = IMP.impute_visibility(ann.orderBy(F.rand(5)), inst, cats)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
