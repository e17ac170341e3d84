"""Test-planning questions answered from the gold tables.

A *detection* is one row of :func:`drivelake.plans.gold.detections` (a gold
object with its sample's place and time).  Questions take detections either
as those rows or as :class:`drivelake.plans.gold.DetectionParts`, from which
they aggregate the objects per sample before the join to the sample times
(eager aggregation): the join then carries about one row per sample.

Unless said otherwise every function returns all groups with a competition
rank; the answer to the question is ``rank = 1`` and a top-k is
``rank <= k``.  Groups with a null key are groups like any other.

All aggregations are partial on the map side, so a location or class that
holds a third of the rows costs one row per task before the shuffle.  Ranks
are computed over the aggregated rows only (a few dozen locations, hours or
classes); the per-sample and per-scene rankings use the distributed top-k of
:func:`drivelake.operators.ranking.top_k_with_ties`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelake.functions.columns import local_date
from drivelake.plans.gold import DetectionParts, with_time_columns
from drivelake.operators.ranking import rank_rows, top_k_with_ties
from drivelake.operators.rollup import leveled_rollup
from drivelake.sources.storage import cut_lineage

BICYCLE = "vehicle.bicycle"


def _positive(c: str) -> Column:
    return F.coalesce(F.col(c) > 0, F.lit(False))


def is_mismatch() -> Column:
    """Exactly one of lidar and radar has points on the object (null counts as none)."""
    return _positive("num_lidar_pts") != _positive("num_radar_pts")


def is_unseen() -> Column:
    """Neither lidar nor radar has points on the object."""
    return ~_positive("num_lidar_pts") & ~_positive("num_radar_pts")


# Row-level expressions whose sums over a group give the group's aggregates.
def one() -> Column:
    """Row-level partial whose sum counts rows."""
    return F.lit(1).cast("bigint")


def flag(predicate: Column) -> Column:
    """Row-level partial whose sum counts rows where ``predicate`` holds."""
    return F.when(predicate, 1).otherwise(0).cast("bigint")


def band_sum() -> Column:
    """Row-level partial whose sum is the sum of band bounds (twice the midpoint)."""
    return (F.col("lower_visibility") + F.col("higher_visibility")).cast("bigint")


class DetectionRows:
    """Detections given as full rows; the counterpart of :class:`DetectionParts`."""

    def __init__(self, df: DataFrame, zones: dict[str, str] | None = None):
        self.df = df
        self.zones = zones

    def rows(self) -> DataFrame:
        return self.df

    def where_objects(self, condition) -> "DetectionRows":
        return DetectionRows(self.df.where(condition), self.zones)

    def parts(self, keys: list[str], partials: dict) -> DataFrame:
        df = with_time_columns(self.df, keys, self.zones)
        return df.select(*keys, *[e.alias(n) for n, e in partials.items()])


Detections = DetectionParts | DetectionRows | DataFrame


def _source(det: Detections) -> DetectionParts | DetectionRows:
    return det if isinstance(det, (DetectionParts, DetectionRows)) else DetectionRows(det)


def summed(det: Detections, keys: list[str], partials: dict) -> DataFrame:
    """``keys`` and the sum of each row-level partial over the group's detections."""
    p = _source(det).parts(keys, partials)
    return p.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in partials])


def count_by(det: Detections, *keys: str) -> DataFrame:
    """Detections per group of ``keys``, ranked from most."""
    return rank_rows(summed(det, list(keys), {"detections": one()}), "detections")


def detections_by_location(det: Detections) -> DataFrame:
    """Detections per location, ranked from most."""
    return count_by(det, "location").select("location", "detections", "rank")


def detections_by_hour(det: Detections) -> DataFrame:
    """Detections per local hour, ranked from most."""
    return count_by(det, "local_hour").select("local_hour", "detections", "rank")


def detections_by_class(objects: DataFrame) -> DataFrame:
    """Gold object rows per full class name; classes sharing a leaf stay apart."""
    return count_by(objects, "category", "object").select(
        "category", "object", "detections", "rank")


def class_detections(det: Detections, category: str = BICYCLE):
    """Detections of one exact class (case-sensitive full name)."""
    return _source(det).where_objects(F.col("category") == F.lit(category))


def bicycles_by_location(det: Detections, category: str = BICYCLE) -> DataFrame:
    """Detections of one exact class per location, ranked."""
    return detections_by_location(class_detections(det, category))


def bicycles_by_hour(det: Detections, category: str = BICYCLE) -> DataFrame:
    """Detections of one exact class per local hour, ranked."""
    return detections_by_hour(class_detections(det, category))


def visibility_by(det: Detections, key: str) -> DataFrame:
    """Mean visibility band midpoint per group, ranked from lowest."""
    agg = summed(det, [key], {"detections": one(), "_bands": band_sum()})
    agg = agg.withColumn("mean_visibility",
                         F.col("_bands").cast("double") / (2 * F.col("detections")))
    return rank_rows(agg, "mean_visibility", descending=False).select(
        key, "mean_visibility", "detections", "rank")


def visibility_by_location(det: Detections) -> DataFrame:
    """Mean visibility band midpoint per location, ranked from lowest."""
    return visibility_by(det, "location")


def visibility_by_hour(det: Detections) -> DataFrame:
    """Mean visibility band midpoint per local hour, ranked from lowest."""
    return visibility_by(det, "local_hour")


def visibility_by_class(objects: DataFrame) -> DataFrame:
    """Mean visibility band midpoint per class of gold objects, ranked from lowest."""
    return visibility_by(objects, "category")


def mismatches_by(det: Detections, key: str, predicate: Column | None = None) -> DataFrame:
    """Sensor mismatches per group, ranked from most mismatches."""
    pred = is_mismatch() if predicate is None else predicate
    agg = summed(det, [key], {"mismatches": flag(pred), "detections": one()})
    agg = agg.withColumn("mismatch_rate", F.col("mismatches") / F.col("detections"))
    return rank_rows(agg, "mismatches").select(
        key, "mismatches", "detections", "mismatch_rate", "rank")


def mismatches_by_location(det: Detections, predicate: Column | None = None) -> DataFrame:
    """Sensor mismatches per location, ranked from most."""
    return mismatches_by(det, "location", predicate)


def mismatches_by_hour(det: Detections, predicate: Column | None = None) -> DataFrame:
    """Sensor mismatches per local hour, ranked from most."""
    return mismatches_by(det, "local_hour", predicate)


def mismatches_by_class(det: Detections, predicate: Column | None = None) -> DataFrame:
    """Sensor mismatches per class, ranked from most."""
    return mismatches_by(det, "category", predicate)


def unseen_objects_by_location(det: Detections) -> DataFrame:
    """Objects with no lidar and no radar points, per location, ranked by rate."""
    agg = summed(det, ["location"], {"unseen": flag(is_unseen()), "detections": one()})
    agg = agg.withColumn("unseen_rate", F.col("unseen") / F.col("detections"))
    return rank_rows(agg, "unseen_rate").select(
        "location", "unseen", "detections", "unseen_rate", "rank")


def detections_by_location_hour(det: Detections) -> DataFrame:
    """Location x local hour grid with per-location subtotals and a grand total."""
    p = _source(det).parts(["location", "local_hour"], {"_n": one()})
    return leveled_rollup(p, "location", "local_hour", {"detections": F.sum("_n")})


def detections_by_city_zone(det: Detections) -> DataFrame:
    """Detections rolled up from zone to city to a grand total."""
    p = _source(det).parts(["city", "zone"], {"_n": one()})
    return leveled_rollup(p, "city", "zone", {"detections": F.sum("_n")})


def class_share_by_location(det: Detections) -> DataFrame:
    """Detections per class in each location, its share and rank in the location."""
    agg = summed(det, ["location", "category"], {"detections": one()})
    per_loc = Window.partitionBy("location")
    agg = agg.withColumn("share", F.col("detections") / F.sum("detections").over(per_loc))
    return rank_rows(agg, "detections", partition_by=["location"]).select(
        "location", "category", "detections", "share", "rank")


def top_classes_per_location(det: Detections, k: int = 3) -> DataFrame:
    """The k most detected classes of each location, ties at the cut included."""
    return (class_share_by_location(det).where(F.col("rank") <= k)
            .select("location", "category", "detections", "rank"))


def visibility_band_distribution(det: Detections) -> DataFrame:
    """Detections per visibility band in each location and the band's share."""
    agg = summed(det, ["location", "lower_visibility", "higher_visibility"], {"detections": one()})
    per_loc = Window.partitionBy("location")
    return agg.withColumn("share", F.col("detections") / F.sum("detections").over(per_loc))


def lidar_points_percentiles_by_class(det: Detections, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of lidar points per class, with exact n.

    ``percentile_approx`` keeps a mergeable quantile summary per class, so a
    class holding most rows is summarised in parallel; its rank error is at
    most ``1 / accuracy``.
    """
    pts = _source(det).rows().where(F.col("num_lidar_pts").isNotNull())
    q = F.percentile_approx("num_lidar_pts", [0.5, 0.9, 0.99], accuracy)
    agg = pts.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "category", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"))


def approx_distinct_instances_by_location(sample_annotation: DataFrame, sample: DataFrame,
                                          scene: DataFrame, log: DataFrame,
                                          lg_k: int = 16) -> DataFrame:
    """Estimated distinct tracked objects per location.

    Each task builds a HyperLogLog sketch per location and the sketches are
    merged after the shuffle, so no distinct list is ever shuffled.  The
    sketch keeps exact coupons while a group is small, so small counts are
    exact; at ``lg_k = 16`` the relative error of large counts is about 0.4%.
    """
    scenes = scene.select(F.col("token").alias("_scene"), "log_token")
    logs = log.select(F.col("token").alias("_log"), "location")
    places = (sample.select(F.col("token").alias("_sample"), F.col("scene_token").alias("_scene"))
                    .join(scenes, "_scene")
                    .join(logs, F.col("log_token") == F.col("_log"))
                    .select("_sample", "location"))
    joined = (sample_annotation.select("sample_token", "instance_token")
              .join(places, F.col("sample_token") == F.col("_sample")))
    return (joined.groupBy("location")
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg("instance_token", lg_k))
                        .alias("instances")))


def crowded_samples(det: Detections, k: int = 20) -> DataFrame:
    """Samples with the most detections, rank at most k (ties at the cut kept)."""
    agg = summed(det, ["sample_token", "location", "captured_at", "local_hour"],
                 {"detections": one()})
    return top_k_with_ties(agg, "detections", k).select(
        "sample_token", "location", "captured_at", "local_hour", "detections", "rank")


def scene_density_ranking(det: Detections, scene_sample: DataFrame, k: int = 20) -> DataFrame:
    """Scenes by detections per key-frame sample, rank at most k."""
    pairs = scene_sample.select(F.col("token").alias("_sample"), "scene_token").distinct()
    per_sample = summed(det, ["sample_token"], {"detections": one()})
    joined = per_sample.join(pairs, F.col("sample_token") == F.col("_sample"))
    agg = joined.groupBy("scene_token").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("detections").alias("detections"))
    agg = agg.withColumn("density", F.col("detections") / F.col("samples"))
    return top_k_with_ties(agg, "density", k).select(
        "scene_token", "samples", "detections", "density", "rank")


def class_cooccurrence(objects: DataFrame) -> DataFrame:
    """Samples holding both classes, for every unordered pair of classes.

    Each sample is reduced to the sorted set of its classes (at most the
    number of classes in the category seed), samples are counted per distinct
    set, and pairs are formed once per distinct set, weighted by its count.
    No per-sample pair list is ever shuffled.
    """
    sets = (objects.select("sample_token", "category").where(F.col("category").isNotNull())
                   .distinct()
                   .groupBy("sample_token")
                   .agg(F.array_sort(F.collect_list("category")).alias("cats")))
    weighted = sets.groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    n = F.size("cats")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(
            F.slice("cats", i + 1, F.greatest(n - i, F.lit(0))),
            lambda b: F.struct(F.element_at("cats", i).alias("a"), b.alias("b")))))
    exploded = weighted.select(F.explode(pairs).alias("p"), "n")
    return (exploded.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
                    .agg(F.sum("n").alias("samples")))


def lidar_points_by_visibility(det: Detections) -> DataFrame:
    """Mean lidar and radar points per visibility band, and the share with no lidar."""
    agg = summed(det, ["lower_visibility", "higher_visibility"], {
        "detections": one(),
        "_lidar": F.col("num_lidar_pts").cast("bigint"),
        "_lidar_n": flag(F.col("num_lidar_pts").isNotNull()),
        "_radar": F.col("num_radar_pts").cast("bigint"),
        "_radar_n": flag(F.col("num_radar_pts").isNotNull()),
        "_zero": flag(F.col("num_lidar_pts") == 0)})
    return agg.select(
        "lower_visibility", "higher_visibility", "detections",
        F.try_divide(F.col("_lidar").cast("double"), F.col("_lidar_n")).alias("mean_lidar_pts"),
        F.try_divide(F.col("_radar").cast("double"), F.col("_radar_n")).alias("mean_radar_pts"),
        (F.col("_zero") / F.col("detections")).alias("zero_lidar_share"))


def detections_by_date(det: Detections) -> DataFrame:
    """Detections per location and local calendar day of the city."""
    return summed(det, ["location", "local_date"], {"detections": one()})


def scene_location_timeline(samples: DataFrame, sample_scene: DataFrame,
                            zones: dict[str, str] | None = None) -> DataFrame:
    """Per location and local day: scenes recorded and the first and last key frame.

    ``samples`` is gold samples, ``sample_scene`` the silver samples (token,
    scene_token).  Helps plan revisits: which days of which zone are covered.
    """
    scenes = sample_scene.select(F.col("token").alias("_s"), "scene_token").distinct()
    days = (samples.withColumn("local_date",
                               local_date("timestamp_sample_data", "location", zones))
                   .groupBy("sample_token", "location", "local_date")
                   .agg(F.min("timestamp_sample_data").alias("_first"),
                        F.max("timestamp_sample_data").alias("_last")))
    joined = days.join(scenes, F.col("sample_token") == F.col("_s"))
    return (joined.groupBy("location", "local_date")
                  .agg(F.count_distinct("scene_token").alias("scenes"),
                       F.min("_first").alias("first_capture"),
                       F.max("_last").alias("last_capture")))


def vehicle_location_coverage(samples: DataFrame) -> DataFrame:
    """Per vehicle and location: logs, scenes and key frames recorded, first and last capture.

    ``samples`` is gold samples (a row per key-frame capture), so only
    captures with their full sample, scene and log context count.  A capture
    has a pose of its own, which counts it once however often it is joined.
    """
    return samples.groupBy("vehicle", "location").agg(
        F.count_distinct("logfile").alias("logs"),
        F.count_distinct("scene_name").alias("scenes"),
        F.count_distinct("ego_pose_token").alias("key_frames"),
        F.min("timestamp_sample_data").alias("first_capture"),
        F.max("timestamp_sample_data").alias("last_capture"))


def keyframe_samples_without_detections(times: DataFrame, objects: DataFrame) -> DataFrame:
    """Key-frame samples (with location) that no gold object row names.

    ``times`` is :func:`drivelake.plans.gold.sample_times`, whose rows are the
    distinct (sample_token, location) pairs of the gold samples.
    """
    named = objects.select(F.col("sample_token").alias("_s")).distinct()
    return (times.join(named, F.col("sample_token") == F.col("_s"), "left_anti")
                 .select("sample_token", "location"))


PREVIEW_ORDER = ("timestamp_sample_data", "sample_token", "ego_pose_token", "logfile",
                 "scene_name")


def preview_rows(df: DataFrame, offset: int = 0, count: int = 20,
                 order: tuple[str, ...] = PREVIEW_ORDER) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + count`` of ``df`` in a stable order, numbered.

    Spark keeps only the first ``offset + count`` rows of each partition
    (a distributed top-k), so the page is found without sorting the table
    in one task; the page itself is numbered with a window over its rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    page = df.orderBy(*keys).offset(offset).limit(count)
    position = (F.row_number().over(Window.orderBy(*keys)) + offset).cast("int")
    return page.select(position.alias("position"), *df.columns)


def planning_answers(det: Detections, objects: DataFrame) -> DataFrame:
    """The answers to the seven planning questions: ``question, answer, value, detections``.

    1 to 3: most detections by location, local hour and class; 4: most bicycles
    by location; 5 and 6: lowest mean visibility by location and local hour;
    7: most sensor mismatches by location.  Ties are all answers.  The
    detections are read once, into counts per location, hour and class.
    """
    cells = cut_lineage(summed(det, ["location", "local_hour", "category"], {
        "detections": one(), "_bands": band_sum(), "mismatches": flag(is_mismatch())}))

    def totals(key: str, rows: DataFrame = cells) -> DataFrame:
        return rows.groupBy(key).agg(
            F.sum("detections").alias("detections"), F.sum("mismatches").alias("mismatches"),
            (F.sum("_bands").cast("double") / (2 * F.sum("detections"))).alias("mean_visibility"))

    places, hours = totals("location"), totals("local_hour")
    bicycles = totals("location", cells.where(F.col("category") == BICYCLE))
    questions = [
        (rank_rows(places, "detections"), "location", "detections"),
        (rank_rows(hours, "detections"), "local_hour", "detections"),
        (detections_by_class(objects), "category", "detections"),
        (rank_rows(bicycles, "detections"), "location", "detections"),
        (rank_rows(places, "mean_visibility", descending=False), "location", "mean_visibility"),
        (rank_rows(hours, "mean_visibility", descending=False), "local_hour", "mean_visibility"),
        (rank_rows(places, "mismatches"), "location", "mismatches"),
    ]
    return reduce(DataFrame.unionByName, [
        ranked.where("rank = 1").select(
            F.lit(number).alias("question"), F.col(key).cast("string").alias("answer"),
            F.col(value).cast("double").alias("value"), "detections")
        for number, (ranked, key, value) in enumerate(questions, 1)])


def scene_driving_profile(scene_sample: DataFrame, sample_data: DataFrame,
                          ego_pose: DataFrame) -> DataFrame:
    """Distance, duration and speeds of the vehicle in each scene.

    A sample's time and position are those of its earliest key frame with a
    position (two finite numbers); steps join neighbouring samples.
    """
    x, y = F.get("translation", F.lit(0)), F.get("translation", F.lit(1))
    finite = F.abs(x) < float("inf")  # true for neither null nor infinity; NaN is greatest
    poses = ego_pose.where(finite & (F.abs(y) < float("inf"))).select(
        F.col("token").alias("ego_pose_token"), x.alias("x"), y.alias("y"))
    at = (sample_data.where(F.col("is_key_frame") & F.col("timestamp").isNotNull())
          .select("sample_token", "timestamp", "ego_pose_token").join(poses, "ego_pose_token")
          .groupBy("sample_token").agg(F.min(F.struct("timestamp", "x", "y")).alias("at")))
    samples = scene_sample.where(F.col("scene_token").isNotNull()).select(
        "scene_token", F.col("token").alias("sample_token")).distinct()
    order = Window.partitionBy("scene_token").orderBy("time", "sample_token")
    steps = (samples.join(at, "sample_token")
             .select("scene_token", "sample_token", F.col("at.timestamp").alias("time"),
                     F.col("at.x").alias("x"), F.col("at.y").alias("y"))
             .withColumn("metres", F.hypot(F.col("x") - F.lag("x").over(order),
                                           F.col("y") - F.lag("y").over(order)))
             .withColumn("seconds", (F.col("time") - F.lag("time").over(order)) / 1e6))
    return (steps.groupBy("scene_token")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.coalesce(F.sum("metres"), F.lit(0.0)).alias("distance_m"),
                 ((F.max("time") - F.min("time")) / 1e6).alias("duration_s"),
                 F.max(F.when(F.col("seconds") > 0, F.col("metres") / F.col("seconds")))
                  .alias("max_speed"))
            .select("scene_token", "samples", "distance_m", "duration_s",
                    F.when(F.col("duration_s") > 0, F.col("distance_m") / F.col("duration_s"))
                     .alias("mean_speed"), "max_speed"))
