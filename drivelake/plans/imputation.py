"""Predict the visibility band of annotations whose band is missing.

The model is a back-off table of majority bands learned with group-bys:

1. (class, lidar-point bucket, radar seen)
2. (class, lidar-point bucket)
3. (class)
4. every labelled annotation

A row takes the band of the most specific level whose group has at least
``min_support`` training rows and whose majority is the overall majority or
clearly beats it (see :func:`_majority`); ties go to the lower band, so equal
inputs always get equal predictions.  Lidar points are bucketed by powers of
two (0, 1, 2-3, 4-7, ...), since visibility follows how much of the object
the sensor sees.  The tables have at most (classes x buckets x 2) rows, a
bound fixed by the category seed, so they are broadcast behind a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.operators.broadcast import bounded_broadcast
from drivelake.sources.storage import cut_lineage

LEVELS = (("category", "lidar_bucket", "radar_seen"), ("category", "lidar_bucket"),
          ("category",))
BANDS = ("1", "2", "3", "4")


def lidar_bucket(points: str | Column) -> Column:
    """Lidar points bucketed by powers of two: -1 for null, 0, 1, 2-3, 4-7, ..."""
    p = F.col(points) if isinstance(points, str) else points
    return (F.when(p.isNull(), F.lit(-1))
             .when(p <= 0, F.lit(0))
             .otherwise(F.floor(F.log2(p.cast("double"))).cast("int") + 1))


def features(sample_annotation: DataFrame, object_instance: DataFrame,
             category: DataFrame) -> DataFrame:
    """One row per distinct annotation token: its label (band or null) and features.

    Features use only the annotation's own columns and its instance's class.
    A token on several rows takes its lowest band and the smallest features by
    value, so the result does not depend on row order; it counts as missing
    when any of its rows has an empty or null band.
    """
    cats = bounded_broadcast(category.select(F.col("token").alias("_cat"),
                                             F.col("name").alias("_name")))
    inst = (object_instance.select(F.col("token").alias("_inst"), "category_token")
            .join(cats, F.col("category_token") == F.col("_cat"), "left")
            .groupBy("_inst").agg(F.min("_name").alias("_name")))
    rows = (sample_annotation.where(F.col("token").isNotNull())
            .join(inst, F.col("instance_token") == F.col("_inst"), "left")
            .select("token",
                    F.when(F.col("visibility_token").isin(*BANDS),
                           F.col("visibility_token").cast("int")).alias("label"),
                    F.coalesce(F.col("_name"), F.lit("")).alias("category"),
                    lidar_bucket("num_lidar_pts").alias("lidar_bucket"),
                    F.coalesce(F.col("num_radar_pts") > 0, F.lit(False)).alias("radar_seen"),
                    (F.col("visibility_token").isNull() | (F.col("visibility_token") == ""))
                    .alias("missing")))
    return rows.groupBy("token").agg(
        F.min("label").alias("label"),
        F.min(F.struct("category", "lidar_bucket", "radar_seen")).alias("f"),
        F.max("missing").alias("missing")).select("token", "label", "f.*", "missing")


@dataclass
class BandModel:
    """Majority band per group at each back-off level, plus the overall majority."""
    tables: list[tuple[tuple[str, ...], DataFrame]]
    overall: int


def _majority(labelled: DataFrame, keys: tuple[str, ...], overall: int, min_support: int,
              z: float) -> DataFrame:
    """Band per group: its majority if that is the overall one or beats it clearly.

    A group's own majority band replaces the overall majority only when it
    leads the overall band by more than ``z`` standard deviations of a sign
    test; otherwise the group is left to a coarser level.  Without this, weak
    features would trade the overall majority for noise.
    """
    counts = labelled.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*keys).agg(
        F.max_by("label", F.struct("n", -F.col("label"))).alias("_best"),
        F.max("n").alias("_nb"),
        F.coalesce(F.sum(F.when(F.col("label") == overall, F.col("n"))), F.lit(0)).alias("_ng"),
        F.sum("n").alias("_support"))
    clear = (F.col("_nb") - F.col("_ng")) > z * F.sqrt(F.col("_nb") + F.col("_ng"))
    band = (F.when(F.col("_best") == overall, F.lit(overall))
             .when(clear, F.col("_best")))
    return (best.where(F.col("_support") >= min_support)
                .select(*keys, band.alias("band"))
                .where(F.col("band").isNotNull()))


def train(rows: DataFrame, min_support: int = 5, z: float = 3.0) -> BandModel:
    """Learn the back-off tables from the labelled rows of :func:`features`."""
    labelled = rows.where(F.col("label").isNotNull())
    top = (labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), F.col("label")).first())
    overall = int(top["label"]) if top else 4
    tables = [(keys, bounded_broadcast(_majority(labelled, keys, overall, min_support, z)))
              for keys in LEVELS]
    return BandModel(tables, overall)


def predict(model: BandModel, rows: DataFrame) -> DataFrame:
    """``token, predicted_band`` for every row of ``rows``."""
    out = rows
    names = []
    for i, (keys, table) in enumerate(model.tables):
        name = f"_b{i}"
        t = table.select(*[F.col(k).alias(f"{name}_{k}") for k in keys],
                         F.col("band").alias(name))
        cond = [F.col(k) == F.col(f"{name}_{k}") for k in keys]
        out = out.join(t, cond, "left").drop(*[f"{name}_{k}" for k in keys])
        names.append(name)
    band = F.coalesce(*[F.col(n) for n in names], F.lit(model.overall))
    return out.select("token", band.cast("int").alias("predicted_band"))


def impute_visibility(sample_annotation: DataFrame, object_instance: DataFrame,
                      category: DataFrame, min_support: int = 5) -> DataFrame:
    """Predicted band for each distinct token whose visibility is empty or null.

    The features are stored once; training and prediction both read them.
    """
    rows = cut_lineage(features(sample_annotation, object_instance, category))
    model = train(rows, min_support)
    return predict(model, rows.where(F.col("missing")))
