"""Follow-ups to the planning questions: what to replay, how far sensors see, how sure we are.

* :func:`replay_scenes` - a short list of scenes that shows every situation once;
* :func:`detections_by_distance` - detections per class and distance from the vehicle;
* :func:`release_comparison` - mismatch rates before and after a release, like for like;
* :func:`ranking_confidence` - how firmly locations and hours hold their ranks.

A *situation* is a location, a class and a visibility band that occur together.
All but the distances take detections as their two parts and aggregate the objects
per sample before the join to places and times (see
:class:`drivelake.plans.gold.DetectionParts`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelake.operators.cover import greedy_cover
from drivelake.operators.skew import hot_key_join
from drivelake.plans.questions import Detections, band_sum, flag, is_mismatch, one, summed
from drivelake.sources.storage import cut_lineage

SITUATION = ["location", "category", "lower_visibility"]


def replay_scenes(det: Detections, scene_sample: DataFrame, fetched: int = 64) -> DataFrame:
    """Scenes that together show every situation: ``pick, scene_token, new_situations, ...``.

    Each pick shows most situations that no earlier pick shows; ties go to the
    smallest scene token.  A sample that belongs to several scenes counts for each.
    """
    seen = summed(det, ["sample_token", *SITUATION], {"detections": one()})
    scenes = scene_sample.select(F.col("token").alias("sample_token"), "scene_token").distinct()
    shows = seen.join(scenes, "sample_token").select(
        "scene_token", F.struct(*SITUATION).alias("situation"))
    return greedy_cover(shows, "scene_token", "situation", fetched).withColumnRenamed(
        "new_items", "new_situations")


def _coordinate(place: str, i: int) -> Column:
    """A coordinate of a position, null unless it is a finite number."""
    value = F.get(place, F.lit(i))
    return F.when(F.abs(value) < float("inf"), value)


def vehicle_positions(sample_data: DataFrame, ego_pose: DataFrame) -> DataFrame:
    """``sample_token, positions``: where the vehicle was at a sample's first key frame.

    Several sensors may have taken a key frame at that instant, each with its own
    pose, so ``positions`` is a list; it is null if no position is known.  Inputs
    are the exported tables.  Key frames are reduced per instant first, so a sample
    that holds a tenth of all captures is spread over many groups.
    """
    first = (sample_data.where(F.col("is_key_frame") & F.col("timestamp").isNotNull())
             .groupBy("sample_token", "timestamp")
             .agg(F.collect_set("ego_pose_token").alias("poses"))
             .groupBy("sample_token").agg(F.min_by("poses", "timestamp").alias("poses")))
    known = ego_pose.select(
        F.col("token").alias("pose"), _coordinate("translation", 0).alias("x"),
        _coordinate("translation", 1).alias("y")).where("x is not null and y is not null")
    at = (first.select("sample_token", F.explode("poses").alias("pose")).join(known, "pose")
          .groupBy("sample_token").agg(F.collect_set(F.struct("x", "y")).alias("positions")))
    return first.select("sample_token").join(at, "sample_token", "left")


def detections_by_distance(objects: DataFrame, times: DataFrame, positions: DataFrame,
                           width: int = 10, annotations: DataFrame | None = None) -> DataFrame:
    """Detections per class and band of ``width`` metres: ``category, distance_from, detections``.

    ``objects`` are gold objects with the annotation's ``translation``, ``times``
    and ``positions`` come from :func:`drivelake.plans.gold.sample_times` and
    :func:`vehicle_positions`.  The distance is horizontal and to the nearest of the
    vehicle's positions; detections without one have the band null.

    Positions travel as a list per sample and places as their number, so neither
    multiplies the rows of the large join.
    """
    samples = (times.groupBy("sample_token").agg(F.count(F.lit(1)).alias("places"))
               .join(positions, "sample_token", "left").withColumnRenamed("sample_token", "_sample"))
    x, y = _coordinate("translation", 0), _coordinate("translation", 1)
    placed = objects.select("sample_token", "category", x.alias("x"), y.alias("y"))
    counted = annotations.select("sample_token") if annotations is not None else None
    distance = F.array_min(F.transform("positions", lambda p: F.hypot(
        p["x"] - F.col("x"), p["y"] - F.col("y"))))
    return (hot_key_join(placed, samples, "sample_token", "_sample", counted=counted)
            .withColumn("distance_from", F.floor(distance / width) * width)
            .groupBy("category", "distance_from").agg(F.sum("places").alias("detections")))


def release_comparison(det: Detections, release: str = "2018-10-01T00:00:00Z") -> DataFrame:
    """Mismatch rates per location before and after ``release``, for the same situations.

    Only situations seen both before and after count.  Each period's rate is the
    mean of their rates, weighted by their detections in both periods, so a
    different mix of classes or visibility moves neither.
    """
    later = ~F.coalesce(F.col("captured_at") < F.lit(release).cast("timestamp"), F.lit(False))
    cells = summed(det, [*SITUATION, "captured_at"], {
        "detections": one(), "mismatches": flag(is_mismatch())})
    part = lambda value, when: F.sum(F.when(when, F.col(value)).otherwise(0))
    both = (cells.groupBy(*SITUATION).agg(
        part("detections", ~later).alias("n0"), part("detections", later).alias("n1"),
        part("mismatches", ~later).alias("m0"), part("mismatches", later).alias("m1"))
        .where("n0 > 0 and n1 > 0").withColumn("weight", F.col("n0") + F.col("n1")))
    rate = lambda m, n: F.sum(F.col(m) / F.col(n) * F.col("weight")) / F.sum("weight")
    return both.groupBy("location").agg(
        F.count(F.lit(1)).alias("situations"), F.sum("n0").alias("detections_before"),
        F.sum("n1").alias("detections_after"), rate("m0", "n0").alias("rate_before"),
        rate("m1", "n1").alias("rate_after"))


#: Questions whose ranks are resampled: number, group, value, and whether the highest is first.
RANKED = [(5, "location", "visibility", False), (6, "local_hour", "visibility", False),
          (7, "location", "mismatches", True)]
SUMS = ["detections", "bands", "mismatches"]


def resampled_sums(cells: DataFrame, unit: str, group: str, resamples: int, seed: int = 11,
                   held: int = 1000) -> DataFrame:
    """Sums of ``cells`` per ``group`` when whole ``unit`` values are drawn with replacement.

    In each resample a unit counts k times, k being drawn from the Poisson
    distribution with mean 1 by the unit's name, so all tasks draw alike.  Resample 0
    counts everything once.  Tasks add up all resamples at once and hold at most
    ``held`` groups; only their sums are shuffled.
    """
    rows = cells.select(F.xxhash64(F.lit(seed), F.col(unit)).alias("unit"), group, *SUMS)
    schema = f"{rows.schema[group].name} {rows.schema[group].dataType.simpleString()}, " \
             f"resample int, " + ", ".join(f"{s} bigint" for s in SUMS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for value, total in sums.items():
                drawn = np.flatnonzero(total[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value] * len(drawn), kind), pa.array(drawn, pa.int32()),
                     *[pa.array(line[drawn]) for line in total]], [group, "resample", *SUMS])
            sums.clear()

        for b in batches:
            kind = b.schema.field(group).type
            columns = [b.column(s).to_pylist() for s in SUMS]
            for unit_hash, value, *values in zip(b.column("unit").to_pylist(),
                                                 b.column(group).to_pylist(), *columns):
                times = np.random.default_rng(unit_hash % (1 << 63)).poisson(1, resamples + 1)
                times[0] = 1
                if value not in sums:
                    if len(sums) == held:
                        yield from flush()
                    sums[value] = np.zeros((len(SUMS), resamples + 1), np.int64)
                sums[value] += np.array([v or 0 for v in values], np.int64)[:, None] * times
        yield from flush()

    return (rows.mapInArrow(add, schema).groupBy(group, "resample")
            .agg(*[F.sum(s).alias(s) for s in SUMS]))


def ranking_confidence(det: Detections, scene_sample: DataFrame, resamples: int = 2000) -> DataFrame:
    """How firmly each location or hour holds its rank when scenes are drawn anew.

    For the questions on lowest visibility (5 by location, 6 by local hour) and
    most mismatches (7): ``question, answer, rank, first_share, rank_low,
    rank_high``.  ``first_share`` is the share of resamples in which the group comes
    first, ``rank_low`` to ``rank_high`` holds the middle 95 % of its ranks.  Only
    resamples that hold detections of the group count.  A sample's scene is the
    smallest scene token that names it.
    """
    scenes = scene_sample.groupBy(F.col("token").alias("sample_token")).agg(
        F.min("scene_token").alias("scene_token"))
    keys = ["location", "local_hour"]
    cells = cut_lineage(
        summed(det, ["sample_token", *keys], {
            "detections": one(), "bands": band_sum(), "mismatches": flag(is_mismatch())})
        .join(scenes, "sample_token")
        .groupBy("scene_token", *keys).agg(*[F.sum(s).alias(s) for s in SUMS]))
    sums = {key: cut_lineage(resampled_sums(cells, "scene_token", key, resamples)) for key in keys}
    out = None
    for question, key, value, highest in RANKED:
        order = F.col("mismatches") if value == "mismatches" else (
            F.col("bands").cast("double") / (2 * F.col("detections")))
        by = Window.partitionBy("resample").orderBy(order.desc() if highest else order.asc())
        ranked = sums[key].select(F.col(key).cast("string").alias("answer"), "resample",
                                  F.rank().over(by).alias("place"))
        drawn = F.when(F.col("resample") > 0, F.col("place"))
        middle = F.percentile_approx(drawn, [0.025, 0.975], 10_000)
        found = ranked.groupBy("answer").agg(
            F.max(F.when(F.col("resample") == 0, F.col("place"))).alias("rank"),
            F.avg((drawn == 1).cast("double")).alias("first_share"), middle.alias("middle")).select(
            F.lit(question).alias("question"), "answer", "rank", "first_share",
            F.col("middle")[0].alias("rank_low"), F.col("middle")[1].alias("rank_high"))
        out = found if out is None else out.unionByName(found)
    return out
