"""Ready-made jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the exported tables as ``<name>.parquet`` (see
:mod:`drivelake.sources.tables`).  The analysis jobs build silver and gold
lazily from those tables in one plan, so Catalyst prunes every scan to the
columns the answer needs.  Jobs that store tables write under a fresh folder
inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
unless a root is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from drivelake.functions.columns import int_key
from drivelake.operators import chains as _chains
from drivelake.operators.merge import merge_by_key, one_row_per_key
from drivelake.operators import gaps as _gaps
from drivelake.plans import accounting as ACC
from drivelake.plans import captures as C
from drivelake.plans import gold as G
from drivelake.plans import imputation as IMP
from drivelake.plans import planning as PL
from drivelake.plans import quality as QC
from drivelake.plans import questions as Q
from drivelake.plans import publish as P
from drivelake.plans import refresh as R
from drivelake.plans import silver as S
from drivelake.sources import archives as A
from drivelake.sources import lake
from drivelake.sources.storage import (cut_lineage, has_table, replace_table, replace_values,
                                       rows_with, work_folder)
from drivelake.sources.tables import SOURCES as _SOURCES
from drivelake.sources.tables import Tables


def _gold(spark: SparkSession, data_dir: str) -> G.Gold:
    return G.Gold(Tables(spark, data_dir))


def _stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    replace_table(df, path, partition_by)
    return lake.read_table(df.sparkSession, path, df.schema).select(*df.columns)


# --- silver -----------------------------------------------------------------

def silver_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver category seed: key and name renamed, class leaf added."""
    return S.silver_category(Tables(spark, data_dir).category)


def silver_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver visibility seed: integer key and band bounds read from each label."""
    return S.silver_visibility(Tables(spark, data_dir).visibility)


def silver_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver log table, stored by vehicle: both splits, location split into city and zone."""
    root = root or work_folder(spark, "log")
    return _stored(S.silver_log(Tables(spark, data_dir).drive_log),
                   lake.silver_path(root, lake.DEFAULT_VERSION, "log"), ["vehicle"])


def silver_scene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver scene table: both splits, chain pointers and sample count dropped."""
    return S.silver_scene(Tables(spark, data_dir).scene)


def silver_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sample table: both splits, epoch microseconds as timestamps."""
    return S.silver_sample(Tables(spark, data_dir).scene_sample)


def silver_sample_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver capture table: both splits, key frames and sweeps, typed times."""
    return S.silver_sample_data(Tables(spark, data_dir).sample_data)


def silver_sample_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver annotation table: integer visibility key, attributes and point counts."""
    return S.silver_sample_annotation(Tables(spark, data_dir).sample_annotation)


def silver_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver instance table: both splits, annotation pointers dropped."""
    return S.silver_instance(Tables(spark, data_dir).object_instance)


# --- gold ---------------------------------------------------------------------

def gold_samples(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per key-frame capture with its sample, scene and log, stored by vehicle."""
    root = root or work_folder(spark, "samples")
    return _stored(_gold(spark, data_dir).samples,
                   lake.gold_path(root, lake.DEFAULT_VERSION, "samples"), ["vehicle"])


def gold_objects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per annotation with its instance, class and band, stored by class leaf."""
    root = root or work_folder(spark, "objects")
    return _stored(_gold(spark, data_dir).objects(),
                   lake.gold_path(root, lake.DEFAULT_VERSION, "objects"), ["object"])


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold objects given the location and earliest key-frame time of their sample."""
    return _gold(spark, data_dir).detections


# --- questions ------------------------------------------------------------------

def detections_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where are most objects detected?  Detections per location, ranked."""
    return Q.detections_by_location(_gold(spark, data_dir).detection_parts)


def detections_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """At what local hour are most objects detected?  Ranked."""
    return Q.detections_by_hour(_gold(spark, data_dir).detection_parts)


def detections_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which full class name is detected most?  Gold object rows, ranked."""
    return Q.detections_by_class(_gold(spark, data_dir).objects())


def bicycles_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where are most bicycles (the exact class) detected?  Ranked."""
    return Q.bicycles_by_location(_gold(spark, data_dir).detection_parts)


def bicycles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """At what local hour are most bicycles detected?  Ranked."""
    return Q.bicycles_by_hour(_gold(spark, data_dir).detection_parts)


def visibility_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where is visibility lowest?  Mean band midpoint per location, ranked."""
    return Q.visibility_by_location(_gold(spark, data_dir).detection_parts)


def visibility_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When is visibility lowest?  Mean band midpoint per local hour, ranked."""
    return Q.visibility_by_hour(_gold(spark, data_dir).detection_parts)


def visibility_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classes are hardest to see?  Mean band midpoint per class, ranked."""
    return Q.visibility_by_class(_gold(spark, data_dir).objects())


def mismatches_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do lidar and radar disagree most?  Mismatches per location, ranked."""
    return Q.mismatches_by_location(_gold(spark, data_dir).detection_parts)


def mismatches_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When do lidar and radar disagree most?  Mismatches per local hour, ranked."""
    return Q.mismatches_by_hour(_gold(spark, data_dir).detection_parts)


def mismatches_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which classes do lidar and radar disagree most?  Ranked."""
    return Q.mismatches_by_class(_gold(spark, data_dir).detection_parts)


def unseen_objects_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do both sensors miss annotated objects?  Rate per location, ranked."""
    return Q.unseen_objects_by_location(_gold(spark, data_dir).detection_parts)


def detections_by_location_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location by local hour grid with location subtotals and a grand total."""
    return Q.detections_by_location_hour(_gold(spark, data_dir).detection_parts)


def detections_by_city_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections rolled up from zone to city to a grand total."""
    return Q.detections_by_city_zone(_gold(spark, data_dir).detection_parts)


def class_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class mix of each location: detections, share and rank within the location."""
    return Q.class_share_by_location(_gold(spark, data_dir).detection_parts)


def top_classes_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most detected classes of each location, ties included."""
    return Q.top_classes_per_location(_gold(spark, data_dir).detection_parts)


def visibility_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per visibility band in each location, with the band's share."""
    return Q.visibility_band_distribution(_gold(spark, data_dir).detection_parts)


def lidar_points_percentiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of lidar points per class, for range planning."""
    return Q.lidar_points_percentiles_by_class(_gold(spark, data_dir).detection_parts)


def approx_distinct_instances_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tracked objects per location (HyperLogLog sketch)."""
    g = _gold(spark, data_dir)
    return Q.approx_distinct_instances_by_location(
        g.t.sample_annotation, g.sample, g.scene, g.log)


def crowded_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples with the most detections, with place and local time."""
    return Q.crowded_samples(_gold(spark, data_dir).detection_parts)


def scene_density_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes ranked by detections per key-frame sample."""
    g = _gold(spark, data_dir)
    return Q.scene_density_ranking(g.detection_parts, g.t.scene_sample)


def class_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples holding both classes, for every pair of classes."""
    return Q.class_cooccurrence(_gold(spark, data_dir).objects())


def lidar_points_by_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lidar and radar points per visibility band and the share without lidar."""
    return Q.lidar_points_by_visibility(_gold(spark, data_dir).detection_parts)


def detections_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per location and local calendar day."""
    return Q.detections_by_date(_gold(spark, data_dir).detection_parts)


def preview_keyframes(spark: SparkSession, data_dir: str, offset: int = 0, count: int = 20
                      ) -> DataFrame:
    """A numbered page of gold sample rows in a stable order, for inspection."""
    return Q.preview_rows(_gold(spark, data_dir).samples, offset, count)


def keyframe_samples_without_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-frame samples that no gold object names: unlabelled or empty."""
    g = _gold(spark, data_dir)
    return Q.keyframe_samples_without_detections(g.sample_times, g.objects())


# --- checks and profiles of the export ------------------------------------------------

def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {name: getattr(t, name) for name in _SOURCES}


def captures_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct captures and key frames per sensor channel and file format."""
    return QC.captures_by_channel(Tables(spark, data_dir).sample_data)


def capture_rate_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures, key frames, time span and mean interval per calibrated sensor."""
    return QC.capture_rate_by_sensor(Tables(spark, data_dir).sample_data)


def duplicate_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor instants recorded under two or more capture tokens."""
    return QC.duplicate_captures(Tables(spark, data_dir).sample_data)


def keyframe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key frames, sensors, sweeps and unflagged captures of every sample."""
    t = Tables(spark, data_dir)
    return QC.keyframe_coverage(t.scene_sample, t.sample_data)


def capture_sync_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each sample's key-frame times and their offsets from the sample time."""
    t = Tables(spark, data_dir)
    return QC.capture_sync_offsets(t.scene_sample, t.sample_data)


def sensor_capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive captures of one sensor more than a second apart."""
    return _gaps.sensor_capture_gaps(Tables(spark, data_dir).sample_data)


def scene_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and time span of each scene."""
    return QC.scene_duration(Tables(spark, data_dir).scene_sample)


def instance_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotations, samples and time in view of each tracked object."""
    t = Tables(spark, data_dir)
    return QC.instance_tracks(t.sample_annotation, t.scene_sample)


def log_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs, locations, scenes and recording dates of each vehicle."""
    t = Tables(spark, data_dir)
    return QC.log_vehicle_summary(t.drive_log, t.scene)


def scene_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word of the scene descriptions, how many scenes use it."""
    return QC.scene_keyword_counts(Tables(spark, data_dir).scene)


def scenes_matching_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes whose description holds every given condition word (night, rain)."""
    return QC.scenes_matching_terms(Tables(spark, data_dir).scene)


def data_quality_report(spark: SparkSession, data_dir: str, root: str | None = None
                        ) -> DataFrame:
    """Rows, distinct keys, exact repeats and cross-split keys of each source table, stored."""
    root = root or work_folder(spark, "quality")
    return _stored(QC.data_quality_report(_sources(spark, data_dir)),
                   R.quality_report_path(root, lake.DEFAULT_VERSION))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and orphan foreign keys of every reference between the tables."""
    t = Tables(spark, data_dir)
    return QC.orphan_references({n: getattr(t, n) for n in (
        "drive_log", "scene", "scene_sample", "sample_data", "sample_annotation",
        "object_instance", "category", "visibility")})


def duplicate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens on two or more rows of a source table: copies, splits and variants."""
    return QC.duplicate_tokens(_sources(spark, data_dir))


def sample_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose next pointer names a missing sample or one not pointing back."""
    return QC.sample_chain_breaks(Tables(spark, data_dir).scene_sample)


def scene_sample_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes whose declared sample count differs from the exported samples."""
    t = Tables(spark, data_dir)
    return QC.scene_sample_count_check(t.scene, t.scene_sample)


def instance_annotation_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances whose declared annotation count differs from the exported ones."""
    t = Tables(spark, data_dir)
    return QC.instance_annotation_count_check(t.object_instance, t.sample_annotation)


def annotation_quarantine(spark: SparkSession, data_dir: str, root: str | None = None
                          ) -> DataFrame:
    """Validate annotations, store valid and quarantined rows, return the quarantine."""
    root = root or work_folder(spark, "annotation-checks")
    t = Tables(spark, data_dir)
    checked = QC.annotation_checks(t.sample_annotation, t.scene_sample, t.object_instance,
                                   t.visibility)
    path = f"{root.rstrip('/')}/annotation_checks"
    QC.store_annotation_checks(checked, path)
    return QC.read_quarantine(spark, path)


def annotation_geometry_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, size and rotation of each annotation as compact JSON text."""
    return QC.annotation_geometry_text(Tables(spark, data_dir).sample_annotation)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files and bytes per split and entity, from the archive listing."""
    return QC.file_inventory(Tables(spark, data_dir).archive_member)


def sample_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's chain head and position, following prev pointers."""
    return _chains.chain_heads(Tables(spark, data_dir).scene_sample.select("token", "prev"))


def track_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each annotation's track head and position, following prev pointers."""
    return _chains.chain_heads(Tables(spark, data_dir).sample_annotation.select("token", "prev"))


# --- storage jobs ------------------------------------------------------------------------

def bronze_landing(spark: SparkSession, data_dir: str, version: str = lake.DEFAULT_VERSION,
                   root: str | None = None) -> DataFrame:
    """Members of the archive listing that land in bronze, with their target paths.

    Stores them as the manifest, and the refused members with their reason beside it.
    """
    bronze = f"{lake.version_root(root or work_folder(spark, 'landing'), version)}/bronze"
    listing = Tables(spark, data_dir).archive_member.withColumn(
        "archive_path", F.lit(None).cast("string"))
    plan = A.landing_plan(listing, version)
    replace_table(A.refused_members(plan), f"{bronze}/refused")
    return _stored(A.landed_members(plan), f"{bronze}/manifest")


def partitioned_log_roundtrip(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    """Silver log stored in one folder per vehicle and read back from the table root."""
    root = root or work_folder(spark, "log-roundtrip")
    path = lake.silver_path(root, lake.DEFAULT_VERSION, "log")
    replace_table(S.silver_log(Tables(spark, data_dir).drive_log), path, ["vehicle"])
    return R.read_silver(spark, root, lake.DEFAULT_VERSION, "log")


def silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight silver tables built from the exported tables."""
    t = Tables(spark, data_dir)
    out = {name: build(getattr(t, name)) for name, build in S.SEED_BUILDERS.items()}
    for name, (source, build) in S.SOURCE_BUILDERS.items():
        out[name] = build(getattr(t, source))
    return out


def silver_csv_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each silver table written as CSV with a header; rows exported per table."""
    root = root or work_folder(spark, "csv")
    report = [(name, P.export_csv(df, f"{root.rstrip('/')}/csv/{name}"))
              for name, df in silver_tables(spark, data_dir).items()]
    return spark.createDataFrame(report, "table_name string, rows_exported bigint")


def gold_objects_partition_refresh(spark: SparkSession, data_dir: str,
                                   leaves: tuple[str, ...] = ("bicycle", "car"),
                                   root: str | None = None) -> DataFrame:
    """Store gold objects by class leaf, rebuild the chosen leaves, read them back."""
    root = root or work_folder(spark, "objects")
    path = lake.gold_path(root, lake.DEFAULT_VERSION, "objects")
    objects = _gold(spark, data_dir).objects()
    lake.write_counted(objects, path, ["object"])
    replace_values(objects, path, "object", list(leaves))
    stored = lake.read_table(spark, path)
    return stored.where(F.col("object").isin(list(leaves))).select(*G.OBJECTS_COLUMNS)


def capture_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the trainval captures, merge the test captures into them by token."""
    root = root or work_folder(spark, "upsert")
    path = f"{root.rstrip('/')}/captures"
    sd = Tables(spark, data_dir).sample_data
    cols = [c for c in sd.columns if c != "split"]
    existing = sd.where(F.col("split") == "trainval").select(
        *cols, F.lit("trainval").alias("source_split"))
    replace_table(one_row_per_key(existing, "token"), path)
    batch = sd.where(F.col("split") == "test").select(*cols, F.lit("test").alias("source_split"))
    stored = lake.read_table(spark, path)
    replace_table(merge_by_key(stored, batch, "token"), path)
    return lake.read_table(spark, path).select(*cols, "source_split")


def warehouse_publish(spark: SparkSession, data_dir: str, name: str = "drive",
                      version: str = lake.DEFAULT_VERSION, root: str | None = None) -> DataFrame:
    """Gold samples and objects published as SQL tables of database ``<name>_<version>``."""
    root = root or work_folder(spark, "warehouse")
    g = _gold(spark, data_dir)
    return P.publish_gold(spark, {"samples": g.samples, "objects": g.objects()},
                          name, version, location=root)


# --- further analyses ---------------------------------------------------------------------

def visibility_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted visibility band for annotations exported without one."""
    t = Tables(spark, data_dir)
    return IMP.impute_visibility(t.sample_annotation, t.object_instance, t.category)


def sensor_channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of key-frame samples holding a key frame of each sensor channel."""
    return QC.sensor_channel_coverage(Tables(spark, data_dir).sample_data)


def scene_location_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes and first/last key frame per location and local day."""
    g = _gold(spark, data_dir)
    return Q.scene_location_timeline(g.samples, g.sample)


def annotation_track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked objects whose annotations skip samples of their scene."""
    t = Tables(spark, data_dir)
    positions = _chains.chain_heads(t.scene_sample.select("token", "prev"))
    return QC.annotation_track_gaps(t.sample_annotation, positions)


def attribute_usage_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each attribute token is set on annotations of each class."""
    t = Tables(spark, data_dir)
    return QC.attribute_usage_by_class(t.sample_annotation, t.object_instance, t.category)


def sample_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spacing of consecutive samples in each scene, with gaps over a second counted."""
    return _gaps.sample_interval_stats(Tables(spark, data_dir).scene_sample)


def vehicle_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs, scenes and key frames each vehicle recorded in each location."""
    return Q.vehicle_location_coverage(_gold(spark, data_dir).samples)


def planning_answers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answers to the seven planning questions, stored with this version's gold tables."""
    root = root or work_folder(spark, "answers")
    g = _gold(spark, data_dir)
    return _stored(Q.planning_answers(g.detection_parts, g.objects()),
                   lake.gold_path(root, lake.DEFAULT_VERSION, "planning_answers"))


def scene_driving_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and how fast the vehicle drove in each scene."""
    t = Tables(spark, data_dir)
    return Q.scene_driving_profile(t.scene_sample, t.sample_data, t.ego_pose)


# --- replay, ranges and confidence --------------------------------------------------------

def replay_scene_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short list of scenes that shows every class at every location and visibility."""
    g = _gold(spark, data_dir)
    return PL.replay_scenes(g.detection_parts, g.t.scene_sample)


def detections_by_distance(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Detections per class and distance from the vehicle, for sensor range planning."""
    g = _gold(spark, data_dir)
    annotations = g.t.sample_annotation.withColumn(
        "visibility_token", int_key("visibility_token"))
    objects = G.gold_objects(annotations, g.instance, g.category, g.visibility, ("translation",))
    return PL.detections_by_distance(
        objects, g.sample_times, PL.vehicle_positions(g.t.sample_data, g.t.ego_pose), width,
        g.t.sample_annotation)


def release_comparison(spark: SparkSession, data_dir: str, release: str = "2018-10-01T00:00:00Z"
                       ) -> DataFrame:
    """Sensor mismatch rates before and after a software release, like for like."""
    return PL.release_comparison(_gold(spark, data_dir).detection_parts, release)


def ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How firmly locations and hours hold their ranks when scenes are drawn anew."""
    g = _gold(spark, data_dir)
    return PL.ranking_confidence(g.detection_parts, g.t.scene_sample)


def misplaced_capture_repair(spark: SparkSession, data_dir: str, limit_us: int = C.SECOND_US,
                             root: str | None = None) -> DataFrame:
    """Captures filed under a wrong sample, with the nearest one; stores all captures repaired.

    Misplaced captures without a near sample are stored apart.
    """
    root = (root or work_folder(spark, "repair")).rstrip("/")
    t = Tables(spark, data_dir)
    checked = _stored(C.repaired_captures(t.sample_data, t.scene_sample, limit_us),
                      f"{root}/checked")
    replace_table(C.placed_captures(checked, t.sample_data.columns), f"{root}/captures")
    replace_table(checked.where("misplaced and nearest_sample_token is null")
                  .select(*t.sample_data.columns), f"{root}/unplaced")
    return C.misplaced_captures(checked)


def replay_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scene's sensor files in playing order with the vehicle's pose."""
    t = Tables(spark, data_dir)
    return C.replay_manifest(t.sample_data, t.scene_sample, t.ego_pose)


def capture_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures numbered as they were exported, and how late each one came."""
    return C.arrival_order(spark, f"{data_dir.rstrip('/')}/sample_data.parquet")


def sample_lookup(spark: SparkSession, data_dir: str, tokens: list[str] | None = None,
                  root: str | None = None) -> DataFrame:
    """Stored gold rows of a few samples, by default the most crowded ones.

    Gold samples are stored under ``root`` first unless they are there already.
    """
    path = lake.gold_path(root or work_folder(spark, "lookup"), lake.DEFAULT_VERSION, "samples")
    if not has_table(spark, path):
        replace_table(_gold(spark, data_dir).samples, path, ["vehicle"], batches=True,
                      find_by="sample_token")
    if tokens is None:
        tokens = [r["sample_token"] for r in crowded_samples(spark, data_dir).select(
            "sample_token").collect()]
    return rows_with(lake.read_table(spark, path), "sample_token", tokens).select(*G.SAMPLES_COLUMNS)


def gold_row_accounting(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows that each join on the way to gold drops or multiplies, checked against stored gold."""
    root = root or work_folder(spark, "accounting")
    g = _gold(spark, data_dir)
    account = cut_lineage(ACC.gold_row_accounting(g))
    last = {r["target"]: r["rows_out"] for r in account.orderBy("step").collect()}
    for target, table in (("samples", g.samples), ("objects", g.objects())):
        stored = lake.write_counted(table, lake.gold_path(root, lake.DEFAULT_VERSION, target))
        if stored != last[target]:
            raise ValueError(f"{stored} rows stored as gold {target}, {last[target]} expected")
    return account


def cast_losses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Texts per column that its type cannot hold; stores the tables with their columns typed."""
    root = (root or work_folder(spark, "typed")).rstrip("/")
    t = Tables(spark, data_dir)
    tables = {name: getattr(t, name) for name, _ in QC.TEXT_TYPES}
    for name, df in tables.items():
        types = {c: kind for (table, c), kind in QC.TEXT_TYPES.items() if table == name}
        replace_table(QC.typed_columns(df, types), f"{root}/{name}")
    return QC.cast_losses(tables)
