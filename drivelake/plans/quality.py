"""Checks and profiles of the exported tables.

These jobs read the raw exported tables (both splits, repeats included) and
report on their consistency: repeated and cross-split tokens, foreign keys
that name no parent, broken chains, declared counts that disagree with the
rows, and per-sensor and per-sample capture profiles.

Distinct counts are computed in two aggregation steps (first the distinct
key pairs, then the count), so a hot key such as the stuck recorder's sample
token is reduced map-side before any shuffle.  Anti and semi joins always
run against the *distinct* parent keys, and children are pre-counted per
foreign key before they meet the parents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.functions.columns import micros_to_timestamp, words
from drivelake.operators.broadcast import bounded_broadcast


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# --- captures -------------------------------------------------------------------

def capture_channel(filename: str | Column) -> Column:
    """Folder directly holding a capture file ('samples/CAM_FRONT/x.jpg' -> 'CAM_FRONT')."""
    f = F.col(filename) if isinstance(filename, str) else filename
    return F.when(F.instr(f, "/") > 0, F.element_at(F.split(f, "/"), -2))


def captures_by_channel(sample_data: DataFrame) -> DataFrame:
    """Distinct captures and key frames per (channel, fileformat)."""
    per_token = (sample_data
                 .groupBy(capture_channel("filename").alias("channel"), "fileformat", "token")
                 .agg(F.max(_flag(F.col("is_key_frame"))).alias("_kf")))
    return (per_token.where(F.col("token").isNotNull())
                     .groupBy("channel", "fileformat")
                     .agg(F.count(F.lit(1)).alias("captures"),
                          F.count_if("_kf").alias("key_frames")))


def sensor_channel_coverage(sample_data: DataFrame) -> DataFrame:
    """Share of key-frame samples that have a key frame from each sensor channel.

    A channel below 1.0 misses key frames in some samples, which then cannot
    be used to test that sensor.  Distinct (channel, sample) pairs are formed
    first, so a sample with many captures counts once per channel.
    """
    kf = sample_data.where(_flag(F.col("is_key_frame")) & F.col("sample_token").isNotNull())
    pairs = kf.select(capture_channel("filename").alias("channel"), "sample_token").distinct()
    total = kf.select("sample_token").distinct().agg(F.count(F.lit(1))).scalar()
    per_channel = pairs.groupBy("channel").agg(F.count(F.lit(1)).alias("samples"))
    return per_channel.select("channel", "samples", total.alias("key_frame_samples"),
                              (F.col("samples") / total).alias("coverage"))


def capture_rate_by_sensor(sample_data: DataFrame) -> DataFrame:
    """Captures, key frames, time span and mean interval per calibrated sensor."""
    per_token = (sample_data
                 .groupBy("calibrated_sensor_token", "token")
                 .agg(F.max(_flag(F.col("is_key_frame"))).alias("_kf"),
                      F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    agg = (per_token.groupBy("calibrated_sensor_token")
           .agg(F.count("token").alias("captures"),
                F.count_if(F.col("_kf") & F.col("token").isNotNull()).alias("key_frames"),
                F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    interval = ((F.col("_last") - F.col("_first")) / 1000.0) / (F.col("captures") - 1)
    return agg.select(
        "calibrated_sensor_token", "captures", "key_frames",
        micros_to_timestamp("_first").alias("first_ts"),
        micros_to_timestamp("_last").alias("last_ts"),
        F.when(F.col("captures") > 1, interval).cast("double").alias("mean_interval_ms"))


def duplicate_captures(sample_data: DataFrame) -> DataFrame:
    """(sensor, instant) pairs holding two or more distinct capture tokens."""
    pairs = (sample_data.where(F.col("token").isNotNull())
             .select("calibrated_sensor_token", "timestamp", "token").distinct())
    return (pairs.groupBy("calibrated_sensor_token", "timestamp")
                 .agg(F.count(F.lit(1)).alias("captures"))
                 .where(F.col("captures") >= 2))


def keyframe_coverage(scene_sample: DataFrame, sample_data: DataFrame) -> DataFrame:
    """Per sample: distinct key frames, sensors of those, sweeps and unflagged captures."""
    per_token = (sample_data.where(F.col("token").isNotNull())
                 .groupBy("sample_token", "token")
                 .agg(F.max(_flag(F.col("is_key_frame"))).alias("_kf"),
                      F.max(_flag(~F.col("is_key_frame"))).alias("_sweep"),
                      F.max(F.col("is_key_frame").isNull()).alias("_unknown")))
    counts = per_token.groupBy("sample_token").agg(
        F.count_if("_kf").alias("key_frames"),
        F.count_if("_sweep").alias("sweeps"),
        F.count_if("_unknown").alias("unknown"))
    sensors = (sample_data.where(_flag(F.col("is_key_frame")) & F.col("token").isNotNull()
                                 & F.col("calibrated_sensor_token").isNotNull())
               .select("sample_token", "calibrated_sensor_token").distinct()
               .groupBy("sample_token").agg(F.count(F.lit(1)).alias("sensors")))
    samples = scene_sample.where(F.col("token").isNotNull()).select(
        F.col("token").alias("sample_token")).distinct()
    return (samples.join(counts, "sample_token", "left")
                   .join(sensors, "sample_token", "left")
                   .select("sample_token",
                           *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ("key_frames", "sensors", "sweeps", "unknown")]))


def capture_sync_offsets(scene_sample: DataFrame, sample_data: DataFrame) -> DataFrame:
    """Spread of each sample's key-frame times and their offsets from the sample time."""
    kf = (sample_data.where(_flag(F.col("is_key_frame")))
          .groupBy("sample_token")
          .agg(F.count_distinct("token").alias("key_frames"),
               F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    samples = (scene_sample.where(F.col("timestamp").isNotNull())
               .select(F.col("token").alias("sample_token"),
                       F.col("timestamp").alias("sample_timestamp")).distinct())
    return (samples.join(kf, "sample_token")
                   .where(F.col("key_frames") > 0)
                   .select("sample_token", "sample_timestamp", "key_frames",
                           (F.col("_last") - F.col("_first")).alias("spread_us"),
                           (F.col("_first") - F.col("sample_timestamp")).alias("first_offset_us"),
                           (F.col("_last") - F.col("sample_timestamp")).alias("last_offset_us")))


# --- scenes, tracks and logs ------------------------------------------------------

def _span(first: str, last: str) -> Column:
    return ((F.col(last) - F.col(first)) / 1_000_000.0).cast("double")


def scene_duration(scene_sample: DataFrame) -> DataFrame:
    """Samples and time span per scene, from its samples' timestamps."""
    agg = (scene_sample.where(F.col("scene_token").isNotNull())
           .groupBy("scene_token")
           .agg(F.count_distinct("token").alias("samples"),
                F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    return agg.select("scene_token", "samples",
                      micros_to_timestamp("_first").alias("first_ts"),
                      micros_to_timestamp("_last").alias("last_ts"),
                      _span("_first", "_last").alias("duration_s"))


def instance_tracks(sample_annotation: DataFrame, scene_sample: DataFrame) -> DataFrame:
    """Annotations, samples and time in view per tracked object."""
    ann = sample_annotation.where(F.col("instance_token").isNotNull())
    counts = ann.groupBy("instance_token").agg(
        F.count_distinct("token").alias("annotations"),
        F.count_distinct("sample_token").alias("samples"))
    times = (scene_sample.where(F.col("timestamp").isNotNull())
             .groupBy(F.col("token").alias("_sample"))
             .agg(F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1")))
    seen = (ann.select("instance_token", "sample_token").distinct()
               .join(times, F.col("sample_token") == F.col("_sample"))
               .groupBy("instance_token")
               .agg(F.min("_t0").alias("_first"), F.max("_t1").alias("_last")))
    return (counts.join(seen, "instance_token", "left")
                  .select("instance_token", "annotations", "samples",
                          micros_to_timestamp("_first").alias("first_seen"),
                          micros_to_timestamp("_last").alias("last_seen"),
                          _span("_first", "_last").alias("duration_s")))


def log_vehicle_summary(drive_log: DataFrame, scene: DataFrame) -> DataFrame:
    """Logs, locations, scenes and recording dates per vehicle."""
    day = F.try_to_date(F.col("date_captured"), "yyyy-MM-dd")
    main = drive_log.groupBy("vehicle").agg(
        F.count_distinct("token").alias("logs"),
        F.count_distinct("location").alias("locations"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    vehicle_logs = drive_log.select("vehicle", F.col("token").alias("_log")).distinct()
    scenes = (scene.select("log_token", F.col("token").alias("_scene")).distinct()
                   .join(vehicle_logs, F.col("log_token") == F.col("_log"))
                   .select(F.col("vehicle").alias("_vehicle"), "_scene").distinct()
                   .groupBy("_vehicle").agg(F.count("_scene").alias("scenes")))
    return (main.join(scenes, main["vehicle"].eqNullSafe(scenes["_vehicle"]), "left")
                .select("vehicle", "logs", "locations",
                        F.coalesce("scenes", F.lit(0)).cast("bigint").alias("scenes"),
                        "first_date", "last_date"))


def scene_keyword_counts(scene: DataFrame) -> DataFrame:
    """For every word of the scene descriptions, the scenes that mention it."""
    pairs = (scene.where(F.col("token").isNotNull())
             .select("token", F.explode(F.array_distinct(words("description"))).alias("word"))
             .distinct())
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("scenes"))


def scenes_matching_terms(scene: DataFrame, terms: list[str] | tuple[str, ...] = ("night", "rain")
                          ) -> DataFrame:
    """Scenes whose description holds every term as a word (case ignored)."""
    wanted = sorted({t.lower() for t in terms})
    w = words("description")
    cond = reduce(lambda a, b: a & b, [F.array_contains(w, t) for t in wanted], F.lit(True))
    return (scene.where(F.col("description").isNotNull() & cond)
                 .select(F.col("token").alias("scene_token"), F.col("name").alias("scene_name"))
                 .distinct())


def annotation_track_gaps(sample_annotation: DataFrame, positions: DataFrame) -> DataFrame:
    """Tracked objects with samples missing between their first and last annotation.

    ``positions`` numbers the samples along their chain (token, head_token,
    position; see :func:`drivelake.operators.chains.chain_heads`).  Per
    (instance, chain), the samples from the first to the last annotated
    position are ``last - first + 1``; those without an annotation of the
    instance are ``missing``, likely labels dropped while the object stayed
    in view.  Only groups with a missing sample are returned.
    """
    pairs = (sample_annotation.where(F.col("instance_token").isNotNull())
             .select("instance_token", "sample_token").distinct())
    pos = positions.where(F.col("position").isNotNull()).select(
        F.col("token").alias("_s"), "head_token", "position")
    placed = pairs.join(pos, F.col("sample_token") == F.col("_s"))
    spans = placed.groupBy("instance_token", "head_token").agg(
        F.min("position").alias("first_position"), F.max("position").alias("last_position"),
        F.count_distinct("position").alias("annotated_samples"))
    missing = F.col("last_position") - F.col("first_position") + 1 - F.col("annotated_samples")
    return (spans.withColumn("missing_samples", missing)
                 .where(F.col("missing_samples") > 0)
                 .select("instance_token", F.col("head_token").alias("chain_head"),
                         "first_position", "last_position", "annotated_samples",
                         "missing_samples"))


def attribute_usage_by_class(sample_annotation: DataFrame, object_instance: DataFrame,
                             category: DataFrame) -> DataFrame:
    """How often each attribute token is set on annotations of each class.

    Annotations are given their class through their instance (unknown
    instances or classes drop).  ``annotations`` counts the annotations of the
    class carrying the token, repeated rows once; ``share`` divides by all
    annotations of the class, with or without attributes.  Attribute lists hold a few tokens,
    so exploding them keeps the row count linear.
    """
    cats = bounded_broadcast(category.select(F.col("token").alias("_cat"), "name"))
    inst = (object_instance.select(F.col("token").alias("_inst"), "category_token")
            .join(cats, F.col("category_token") == F.col("_cat")))
    rows = (sample_annotation.select("token", "instance_token", "attribute_tokens")
            .join(inst, F.col("instance_token") == F.col("_inst"))
            .select(F.col("name").alias("category"), "token", "attribute_tokens"))
    totals = rows.groupBy("category").agg(F.count_distinct("token").alias("_all"))
    used = (rows.select("category", "token", F.explode("attribute_tokens").alias("attribute_token"))
                .groupBy("category", "attribute_token")
                .agg(F.count_distinct("token").alias("annotations")))
    return (used.join(totals, "category")
                .select("category", "attribute_token", "annotations",
                        (F.col("annotations") / F.col("_all")).alias("share")))


# --- export consistency ------------------------------------------------------------

def row_digest(df: DataFrame) -> Column:
    """128 bits for the values of a row, the same for rows that a grouping takes as equal."""
    def plain(f: T.StructField) -> Column:
        # -0.0 equals 0.0 in a grouping, but is written otherwise
        if f.dataType == T.DoubleType():
            return (F.col(f.name) + F.lit(0.0)).alias(f.name)
        if f.dataType == T.ArrayType(T.DoubleType()):
            return F.transform(f.name, lambda x: x + F.lit(0.0)).alias(f.name)
        return F.col(f.name)

    return F.unhex(F.md5(F.to_json(F.struct(*map(plain, df.schema.fields))).cast("binary")))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct tokens, exact repeats, cross-split and null tokens per table.

    One pass per table: rows are first grouped by token, split and a digest of all
    their columns (the distinct rows with their multiplicity), then by token.
    """
    reports = []
    for name, df in tables.items():
        distinct_rows = df.groupBy("token", "split", row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        per_token = distinct_rows.groupBy("token").agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
            F.max(F.col("split") == "trainval").alias("_tv"),
            F.max(F.col("split") == "test").alias("_te"))
        reports.append(per_token.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.count("token").alias("distinct_tokens"),
            F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("bigint")
             .alias("exact_duplicate_rows"),
            F.count_if(F.col("token").isNotNull() & _flag(F.col("_tv")) & _flag(F.col("_te")))
             .alias("cross_split_tokens"),
            F.coalesce(F.sum(F.when(F.col("token").isNull(), F.col("_rows"))), F.lit(0))
             .cast("bigint").alias("null_tokens")))
    return reduce(DataFrame.unionByName, reports)


# (child table, foreign key, parent table) of every reference between tables.
REFERENCES = [
    ("scene", "log_token", "drive_log"),
    ("scene_sample", "scene_token", "scene"),
    ("sample_data", "sample_token", "scene_sample"),
    ("sample_annotation", "sample_token", "scene_sample"),
    ("sample_annotation", "instance_token", "object_instance"),
    ("object_instance", "category_token", "category"),
    ("sample_annotation", "visibility_token", "visibility"),
]


def orphan_references(tables: dict[str, DataFrame],
                      references: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Null and orphan foreign keys for each reference between the tables.

    Children are counted per key value first, so a key repeated on a third of
    the rows becomes one row before it meets the distinct parent tokens.
    """
    out = []
    for child, fk, parent in (REFERENCES if references is None else references):
        keys = tables[child].groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parents = (tables[parent].where(F.col("token").isNotNull())
                   .select(F.col("token").alias("_p")).distinct())
        joined = keys.join(parents, F.col("_k") == F.col("_p"), "left")
        missing = F.col("_k").isNull() | (F.col("_k") == "")
        out.append(joined.agg(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
            F.lit(parent).alias("parent_table"),
            F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("bigint")
             .alias("null_rows"),
            F.coalesce(F.sum(F.when(~missing & F.col("_p").isNull(), F.col("_n"))), F.lit(0))
             .cast("bigint").alias("orphan_rows")))
    return reduce(DataFrame.unionByName, out)


def duplicate_tokens(tables: dict[str, DataFrame]) -> DataFrame:
    """Tokens on two or more rows of a table: copies, splits and variants.

    Tokens are counted alone first, so only the few rows that share one are compared.
    """
    out = []
    for name, df in tables.items():
        repeated = df.where(F.col("token").isNotNull()).groupBy("token").agg(
            F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("token")
        others = [c for c in df.columns if c not in ("token", "split")]
        grouped = (df.join(repeated, "token", "left_semi")
                   .groupBy("token", "split", *others).agg(F.count(F.lit(1)).alias("_n")))
        out.append(grouped.groupBy("token").agg(
            F.sum("_n").alias("copies"),
            F.count_distinct("split").cast("int").alias("splits"),
            F.count_distinct(F.struct(*others)).alias("variants")).select(
            F.lit(name).alias("table_name"), "token", "copies", "splits", "variants"))
    return reduce(DataFrame.unionByName, out)


def sample_chain_breaks(scene_sample: DataFrame) -> DataFrame:
    """Samples whose next pointer names a missing sample or one not pointing back."""
    pairs = (scene_sample.where(F.col("next").isNotNull() & (F.col("next") != ""))
             .select("token", "next").distinct())
    present = scene_sample.select(F.col("token").alias("_t")).distinct()
    back = (scene_sample.select(F.col("token").alias("_bt"), F.col("prev").alias("_bp"))
            .where(F.col("_bp").isNotNull()).distinct())
    joined = (pairs.join(present, F.col("next") == F.col("_t"), "left")
                   .join(back, (F.col("next") == F.col("_bt")) & (F.col("token") == F.col("_bp")),
                         "left"))
    problem = (F.when(F.col("_t").isNull(), F.lit("missing_next"))
                .when(F.col("_bt").isNull(), F.lit("prev_mismatch")))
    return (joined.select("token", "next", problem.alias("problem"))
                  .where(F.col("problem").isNotNull()))


def _count_check(parents: DataFrame, declared: str, children: DataFrame, fk: str) -> DataFrame:
    actual = (children.where(F.col(fk).isNotNull() & F.col("token").isNotNull())
              .select(F.col(fk).alias("_k"), F.col("token").alias("_c")).distinct()
              .groupBy("_k").agg(F.count(F.lit(1)).alias("actual")))
    pairs = parents.select("token", F.col(declared).alias("declared")).distinct()
    return (pairs.join(actual, F.col("token") == F.col("_k"), "left")
                 .select("token", "declared",
                         F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
                 .where(F.col("declared").isNull() | (F.col("declared") != F.col("actual"))))


def scene_sample_count_check(scene: DataFrame, scene_sample: DataFrame) -> DataFrame:
    """Scenes whose declared sample count differs from the exported samples."""
    return _count_check(scene, "nbr_samples", scene_sample, "scene_token")


def instance_annotation_count_check(object_instance: DataFrame,
                                    sample_annotation: DataFrame) -> DataFrame:
    """Instances whose declared annotation count differs from the exported annotations."""
    return _count_check(object_instance, "nbr_annotations", sample_annotation, "instance_token")


# --- annotation validation -------------------------------------------------------------

QUARANTINE_RULES = ("orphan_sample", "orphan_instance", "no_visibility", "bad_geometry")


def annotation_checks(sample_annotation: DataFrame, scene_sample: DataFrame,
                      object_instance: DataFrame, visibility: DataFrame) -> DataFrame:
    """Annotations with ``reason``: the first rule they fail, or null when valid.

    Rules in order: the sample names no exported sample, the instance names no
    exported instance, the visibility key is missing or names no band, the
    geometry is not 3 + 3 + 4 numbers.  Parents are joined as distinct keys;
    the visibility seed is broadcast behind a size check.
    """
    samples = (scene_sample.where(F.col("token").isNotNull())
               .select(F.col("token").alias("_s")).distinct())
    instances = (object_instance.where(F.col("token").isNotNull())
                 .select(F.col("token").alias("_i")).distinct())
    bands = bounded_broadcast(visibility.where(F.col("token").isNotNull())
                              .select(F.col("token").alias("_v")).distinct())
    joined = (sample_annotation
              .join(samples, F.col("sample_token") == F.col("_s"), "left")
              .join(instances, F.col("instance_token") == F.col("_i"), "left")
              .join(bands, F.col("visibility_token") == F.col("_v"), "left"))
    good_geometry = reduce(lambda a, b: a & b, [
        _flag((F.size(c) == n) & F.forall(c, lambda x: x.isNotNull()))
        for c, n in (("translation", 3), ("size", 3), ("rotation", 4))])
    reason = (F.when(F.col("_s").isNull(), F.lit("orphan_sample"))
               .when(F.col("_i").isNull(), F.lit("orphan_instance"))
               .when(F.col("_v").isNull(), F.lit("no_visibility"))
               .when(~good_geometry, F.lit("bad_geometry")))
    return joined.withColumn("reason", reason).drop("_s", "_i", "_v")


def annotation_quarantine(sample_annotation: DataFrame, scene_sample: DataFrame,
                          object_instance: DataFrame, visibility: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined ``token, split, reason``)."""
    checked = annotation_checks(sample_annotation, scene_sample, object_instance, visibility)
    valid = checked.where(F.col("reason").isNull()).select(*sample_annotation.columns)
    bad = checked.where(F.col("reason").isNotNull()).select("token", "split", "reason")
    return valid, bad


def store_annotation_checks(checked: DataFrame, path: str) -> dict[str, int]:
    """Store checked annotations in one pass: ``status=valid`` and ``status=quarantined``.

    Valid rows keep every input column unchanged; :func:`read_valid` and
    :func:`read_quarantine` read the two parts back.  Returns rows per part.
    """
    from drivelake.sources.lake import read_table, write_counted
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    write_counted(checked.withColumn("status", status), path, ["status"])
    spark = checked.sparkSession
    return {r["status"]: r["n"] for r in read_table(spark, path).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n")).collect()}


def read_valid(spark, path: str, columns: list[str]) -> DataFrame:
    """The valid part of stored annotation checks, with the input's columns."""
    from drivelake.sources.lake import read_table
    return read_table(spark, path, within={"status": "valid"}).select(*columns)


def read_quarantine(spark, path: str) -> DataFrame:
    """The quarantined part of stored annotation checks: token, split, reason."""
    from drivelake.sources.lake import read_table
    return read_table(spark, path, within={"status": "quarantined"}).select(
        "token", "split", "reason")


def annotation_geometry_text(sample_annotation: DataFrame) -> DataFrame:
    """Position, size and rotation of each annotation as compact JSON array text."""
    return sample_annotation.select(
        "token",
        F.to_json("translation").alias("translation_text"),
        F.to_json("size").alias("size_text"),
        F.to_json("rotation").alias("rotation_text"))


# --- archive listing ---------------------------------------------------------------------

def archive_split(archive: str | Column) -> Column:
    """Split named by an archive file: 'v3.0-test_meta.tgz' gives 'test'."""
    a = F.col(archive) if isinstance(archive, str) else archive
    return F.regexp_extract(a, r"^[^-]*-(.*?)_meta", 1)


def file_inventory(archive_member: DataFrame) -> DataFrame:
    """Export files and bytes per split and entity, from the archive listing."""
    path = F.col("member_path")
    parts = F.split(path, "/", -1)
    json_file = ((F.col("kind") == "file") & (F.size(parts) == 2)
                 & (F.element_at(parts, 1) != "") & (F.element_at(parts, 1) != "..")
                 & F.element_at(parts, 2).endswith(".json")
                 & (F.element_at(parts, 2) != ".json"))
    files = archive_member.where(_flag(json_file))
    return (files.groupBy(archive_split("archive").alias("split"),
                          F.substring_index(F.element_at(parts, 2), ".", 1).alias("entity"))
                 .agg(F.count(F.lit(1)).alias("files"),
                      F.sum("size_bytes").cast("bigint").alias("total_bytes")))


# --- types ----------------------------------------------------------------------

#: Text columns of the export that later layers type.
TEXT_TYPES = {("drive_log", "date_captured"): "date", ("visibility", "token"): "int",
              ("sample_annotation", "visibility_token"): "int"}


def typed_text(column: str, kind: str) -> Column:
    """The text of ``column`` as ``int`` or ``date``, null where it is none.

    An int is an optional sign and digits, a date a calendar day written
    YYYY-MM-DD; white space around either is ignored.
    """
    text = F.regexp_replace(column, r"^\s+|\s+$", "")
    form = {"int": "^[+-]?[0-9]+$", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}[kind]
    return F.when(text.rlike(form), text).try_cast(kind)


def typed_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``df`` with text columns cast by :func:`typed_text`."""
    return df.withColumns({c: typed_text(c, kind) for c, kind in types.items()})


def cast_losses(tables: dict[str, DataFrame], types: dict[tuple[str, str], str] = TEXT_TYPES
                ) -> DataFrame:
    """How many texts of each column its type cannot hold, with an example.

    ``types`` maps (table, column) to ``int`` or ``date``.  Returns ``table_name,
    column_name, target_type, filled, lost, example``; ``filled`` counts texts that
    are not null, ``example`` is the smallest lost one.  Each table is read once.
    """
    reports = []
    for table in dict.fromkeys(t for t, _ in types):
        columns = {c: kind for (t, c), kind in types.items() if t == table}
        lost = lambda c: F.when(typed_text(c, columns[c]).isNull(), F.col(c))
        found = tables[table].agg(*[F.struct(
            F.lit(c).alias("column_name"), F.lit(kind).alias("target_type"),
            F.count(c).alias("filled"), F.count(lost(c)).alias("lost"),
            F.min(lost(c)).alias("example")).alias(c) for c, kind in columns.items()])
        reports.append(found.select(F.lit(table).alias("table_name"),
                                    F.inline(F.array(*[F.col(c) for c in columns]))))
    return reduce(DataFrame.unionByName, reports)
