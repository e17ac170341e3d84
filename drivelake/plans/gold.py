"""Gold layer: key-frame samples, objects and detections.

* :func:`gold_samples` - one row per key-frame capture with its sample, scene
  and log context.
* :func:`gold_objects` - one row per annotation with its instance, class and
  visibility band.
* :func:`detections` - gold objects given one place and one time: the
  location of their sample and its earliest key-frame capture.

The two gold tables have different grains (a capture, an annotation), so
they must never be joined to each other directly: every object would be
counted once per sensor.  :func:`detections` first reduces the captures to one
row per sample.

Join plan.  Samples, scenes and logs are joined first (the sample context),
then the key frames once.  Category and visibility are seeds and are
broadcast behind a size check; every other join is left to the planner.
Joins whose keys have no known hot value (annotations to instances, samples
to scenes) are left to adaptive execution, which splits skewed partitions of
a shuffle join at run time.  The capture table holds a hot sample token (a
recorder that got stuck):
gold samples join tokens with many key frames without a shuffle, against a
broadcast of their few context rows (:mod:`drivelake.operators.skew`), and
detections reduce captures to ``min(timestamp)`` per sample before any
join, so that key costs one row per task after the map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.functions.columns import local_date, local_hour, location_city, location_zone
from drivelake.operators.broadcast import bounded_broadcasts
from drivelake.operators.skew import HOT_ROWS, hot_key_join
from drivelake.plans import silver

SAMPLES_COLUMNS = ["sample_token", "logfile", "vehicle", "location", "scene_name",
                   "description", "timestamp_sample_data", "ego_pose_token"]
OBJECTS_COLUMNS = ["sample_token", "nbr_annotations", "category", "category_description",
                   "object", "lower_visibility", "higher_visibility"]
DETECTIONS_COLUMNS = OBJECTS_COLUMNS + ["num_lidar_pts", "num_radar_pts", "location",
                                        "captured_at", "local_hour"]
# Declared schema of the stored gold objects table.
OBJECTS_SCHEMA = ("sample_token string, nbr_annotations int, category string, "
                  "category_description string, object string, lower_visibility bigint, "
                  "higher_visibility bigint")


def key_frames(sample_data: DataFrame) -> DataFrame:
    """Silver captures that are key frames; false and null both drop."""
    return sample_data.where(F.col("is_key_frame"))


def sample_context(sample: DataFrame, scene: DataFrame, log: DataFrame) -> DataFrame:
    """Silver samples with their scene and log: one row per matching chain."""
    scenes = scene.select(F.col("token").alias("_scene"), "log_token", "scene_name", "description")
    logs = log.select(F.col("token").alias("_log"), "logfile", "vehicle", "location")
    return (sample.select(F.col("token").alias("_sample"), F.col("scene_token").alias("_scene"))
                  .join(scenes, "_scene")
                  .join(logs, F.col("log_token") == F.col("_log"))
                  .drop("_scene", "log_token", "_log"))


def gold_samples(sample_data: DataFrame, sample: DataFrame, scene: DataFrame,
                 log: DataFrame, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """One row per key-frame capture with sample, scene and log context.

    Inputs are the silver tables.  Inner joins: unmatched or null keys drop
    and a parent present on several rows multiplies rows.  Sample tokens
    with at least ``hot_rows`` key frames are joined without a shuffle (see
    :func:`drivelake.operators.skew.hot_key_join`); ``None`` turns that off,
    as streams need.
    """
    return in_context(sample_data, sample_context(sample, scene, log), hot_rows)


def in_context(sample_data: DataFrame, context: DataFrame, hot_rows: int | None = HOT_ROWS
               ) -> DataFrame:
    """Gold samples of silver captures, given the :func:`sample_context`."""
    return (hot_key_join(key_frames(sample_data), context, "sample_token", "_sample", hot_rows)
            .select(*SAMPLES_COLUMNS))


def gold_objects(sample_annotation: DataFrame, instance: DataFrame, category: DataFrame,
                 visibility: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per annotation with its instance, class and visibility band.

    Inputs are the silver tables; ``extra`` names annotation columns to carry
    along (such as the point counts).  Nothing is deduplicated.
    """
    cats, vis = bounded_broadcasts(
        category.select(F.col("uid").alias("_cat"), F.col("category"),
                        F.col("description").alias("category_description"), "object"),
        visibility.select(F.col("uid").alias("_vis"), "lower_visibility", "higher_visibility"))
    inst = (instance.select(F.col("token").alias("_inst"), "category_token", "nbr_annotations")
                    .join(cats, F.col("category_token") == F.col("_cat")))
    return (sample_annotation
            .join(inst, F.col("instance_token") == F.col("_inst"))
            .join(vis, F.col("visibility_token") == F.col("_vis"))
            .select(*OBJECTS_COLUMNS, *extra))


def sample_times(sample_data: DataFrame, sample: DataFrame, scene: DataFrame,
                 log: DataFrame) -> DataFrame:
    """One row per distinct (sample_token, location) of gold samples.

    ``captured_at`` is the sample's earliest key-frame capture.  A sample's
    key frames are the same whatever its context row, so the minimum is taken
    per sample token first (a partial aggregate before the shuffle) and then
    joined to the distinct sample locations.
    """
    first = (key_frames(sample_data)
             .groupBy("sample_token")
             .agg(F.min("timestamp_sample_data").alias("captured_at")))
    places = sample_context(sample, scene, log).select("_sample", "location").distinct()
    return (first.join(places, F.col("sample_token") == F.col("_sample"))
                 .select("sample_token", "location", "captured_at"))


def detections(objects: DataFrame, times: DataFrame,
               zones: dict[str, str] | None = None, hot_rows: int | None = HOT_ROWS,
               annotations: DataFrame | None = None) -> DataFrame:
    """Gold objects joined to their sample's place and time.

    ``objects`` is :func:`gold_objects` with the point counts carried along,
    ``times`` is :func:`sample_times`.  ``local_hour`` is the hour of
    ``captured_at`` on the clock of the location's city.  Samples with at
    least ``hot_rows`` objects are joined without a shuffle; their keys are
    counted on ``annotations`` when given (the annotation table the objects
    come from, cheaper to scan than the joined objects).
    """
    t = times.withColumnRenamed("sample_token", "_sample")
    counted = annotations.select("sample_token") if annotations is not None else None
    return (hot_key_join(objects, t, "sample_token", "_sample", hot_rows, counted=counted)
                   .withColumn("local_hour", local_hour("captured_at", "location", zones))
                   .select(*DETECTIONS_COLUMNS))


# Columns of a detection that come from its sample rather than its object.
TIME_KEYS = ("location", "captured_at", "local_hour", "local_date", "city", "zone")


def with_time_columns(df: DataFrame, keys, zones: dict[str, str] | None = None) -> DataFrame:
    """Add the derived sample columns among ``keys`` that ``df`` lacks.

    ``df`` has ``location`` and ``captured_at``; ``local_hour``,
    ``local_date``, ``city`` and ``zone`` are computed from them.
    """
    derived = {
        "local_hour": lambda: local_hour("captured_at", "location", zones),
        "local_date": lambda: local_date("captured_at", "location", zones),
        "city": lambda: location_city("location"),
        "zone": lambda: location_zone("location"),
    }
    add = {k: derived[k]() for k in keys if k in derived and k not in df.columns}
    return df.withColumns(add) if add else df


class DetectionParts:
    """Detections kept as their two parts: gold objects and per-sample times.

    Questions that group detections by a few keys ask for :meth:`parts`:
    the objects are first aggregated per sample (and the object-side keys),
    so the join to the sample times carries about one row per sample instead
    of one per object, and a sample holding a third of all objects becomes a
    few rows after the map-side partial aggregation.  :meth:`rows` gives the
    full detection rows for questions that need each value.
    """

    def __init__(self, objects: DataFrame, times: DataFrame,
                 zones: dict[str, str] | None = None, annotations: DataFrame | None = None):
        self.objects = objects
        self.times = times
        self.zones = zones
        self.annotations = annotations

    def rows(self) -> DataFrame:
        return detections(self.objects, self.times, self.zones, annotations=self.annotations)

    def where_objects(self, condition) -> "DetectionParts":
        """Keep detections whose object satisfies ``condition`` (object columns only)."""
        return DetectionParts(self.objects.where(condition), self.times, self.zones,
                              self.annotations)

    def parts(self, keys: list[str], partials: dict) -> DataFrame:
        """Rows of ``keys`` and per-group partial sums of the row-level ``partials``.

        Summing each partial over the rows of a final group gives the sum of
        the row-level expression over that group's detections.
        """
        obj_keys = [k for k in keys if k not in TIME_KEYS and k != "sample_token"]
        pre = (self.objects.groupBy("sample_token", *obj_keys)
               .agg(*[F.sum(e).alias(n) for n, e in partials.items()]))
        t = with_time_columns(self.times, keys, self.zones).withColumnRenamed(
            "sample_token", "_sample")
        return (pre.join(t, F.col("sample_token") == F.col("_sample"))
                   .select(*keys, *partials.keys()))


def stored_objects(spark, path: str, category: str | None = None) -> DataFrame:
    """Gold objects read from storage, optionally of one exact class.

    The table is stored in one folder per class leaf, so a filter on the
    class also filters on its leaf and the scan opens only that folder.
    """
    from drivelake.sources.lake import read_table
    if category is None:
        df = read_table(spark, path, OBJECTS_SCHEMA)
    else:
        df = read_table(spark, path, OBJECTS_SCHEMA, {"object": category.rsplit(".", 1)[-1]})
        df = df.where(F.col("category") == category)
    return df.select(*OBJECTS_COLUMNS)


def stored_sample_times(spark, samples_path: str) -> DataFrame:
    """Per distinct (sample_token, location) of stored gold samples, the earliest capture."""
    from drivelake.sources.lake import read_table
    return (read_table(spark, samples_path)
                 .groupBy("sample_token", "location")
                 .agg(F.min("timestamp_sample_data").alias("captured_at")))


class Gold:
    """Silver and gold tables of one export, built lazily from its tables.

    ``tables`` is anything with the exported tables as attributes (see
    :class:`drivelake.sources.tables.Tables`).
    """

    def __init__(self, tables, zones: dict[str, str] | None = None):
        self.t = tables
        self.zones = zones

    # silver
    @property
    def category(self) -> DataFrame:
        return silver.silver_category(self.t.category)

    @property
    def visibility(self) -> DataFrame:
        return silver.silver_visibility(self.t.visibility)

    @property
    def log(self) -> DataFrame:
        return silver.silver_log(self.t.drive_log)

    @property
    def scene(self) -> DataFrame:
        return silver.silver_scene(self.t.scene)

    @property
    def sample(self) -> DataFrame:
        return silver.silver_sample(self.t.scene_sample)

    @property
    def sample_data(self) -> DataFrame:
        return silver.silver_sample_data(self.t.sample_data)

    @property
    def sample_annotation(self) -> DataFrame:
        return silver.silver_sample_annotation(self.t.sample_annotation)

    @property
    def instance(self) -> DataFrame:
        return silver.silver_instance(self.t.object_instance)

    # gold
    @property
    def samples(self) -> DataFrame:
        return gold_samples(self.sample_data, self.sample, self.scene, self.log)

    def objects(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return gold_objects(self.sample_annotation, self.instance, self.category,
                            self.visibility, extra)

    @property
    def sample_times(self) -> DataFrame:
        return sample_times(self.sample_data, self.sample, self.scene, self.log)

    @property
    def detection_parts(self) -> DetectionParts:
        return DetectionParts(self.objects(("num_lidar_pts", "num_radar_pts")),
                              self.sample_times, self.zones, self.t.sample_annotation)

    @property
    def detections(self) -> DataFrame:
        return detections(self.objects(("num_lidar_pts", "num_radar_pts")),
                          self.sample_times, self.zones, annotations=self.t.sample_annotation)
