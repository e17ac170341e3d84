"""Silver layer: the exported tables typed, pruned and with both splits together.

Each builder takes the exported table as a DataFrame (both splits in one
frame, as stored, or a union of per-split frames from :func:`union_splits`)
and returns the silver table.  Nothing is deduplicated: a row repeated in the
export, or present in both splits, stays repeated.  The only transforms are
projections with built-in expressions, so Catalyst prunes the scan to the
columns each table keeps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelake.functions.columns import (
    category_leaf, int_key, location_city, location_zone, micros_to_timestamp,
)

# Bounds of the four visibility bands in band order, used only for labels
# that do not spell their bounds as '<low>-<high>'.
VISIBILITY_BANDS = [(0, 40), (40, 60), (60, 80), (80, 100)]

# Column names used by the notebook-style presets of some downstream tools.
PANDAS_NAMES: dict[str, dict[str, str]] = {
    "visibility": {"lower_visibility": "level_low", "higher_visibility": "level_high"},
    "log": {"logfile": "record_name"},
    "scene": {"description": "scene_description"},
    "sample": {"timestamp_sample": "timestamp"},
    "sample_data": {"timestamp_sample_data": "sample_data_timestamp",
                    "is_key_frame": "key_frame", "filename": "record_file_name"},
    "sample_annotation": {"attribute_tokens": "attribute_token"},
    "instance": {"nbr_annotations": "total_appearances"},
}


def union_splits(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` of any number of per-split frames, by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names missing from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def with_pandas_names(df: DataFrame, table: str) -> DataFrame:
    """A silver table with the column names of the notebook-style preset."""
    return rename_columns(df, PANDAS_NAMES.get(table, {}))


def cast_columns(df: DataFrame, types: dict[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns by a name-to-type map; ``lenient`` gives null where it fails."""
    return df.withColumns({
        c: (F.col(c).try_cast(t) if lenient else F.col(c).cast(t))
        for c, t in types.items() if c in df.columns})


def silver_category(category: DataFrame) -> DataFrame:
    """uid, category (the full dotted name), description, object (its leaf)."""
    return category.select(
        F.col("token").alias("uid"),
        F.col("name").alias("category"),
        "description",
        category_leaf("name").alias("object"),
    )


def silver_visibility(visibility: DataFrame) -> DataFrame:
    """description, integer uid and the band bounds read from each label.

    A label such as 'v40-60' gives 40 and 60 whatever the row order.  A label
    that does not spell its bounds falls back to the band of the row's rank
    by uid (1 to 4); other rows get null bounds.  No row is dropped.  The
    seed has a handful of rows, so the rank window runs in one task.
    """
    pattern = r"(\d+)-(\d+)"
    uid = int_key("token")
    parsed = F.coalesce(F.regexp_extract("level", pattern, 0) != "", F.lit(False))
    low = F.regexp_extract("level", pattern, 1).cast("bigint")
    high = F.regexp_extract("level", pattern, 2).cast("bigint")
    lows = F.array(*[F.lit(b[0]).cast("bigint") for b in VISIBILITY_BANDS])
    highs = F.array(*[F.lit(b[1]).cast("bigint") for b in VISIBILITY_BANDS])
    pos = F.row_number().over(Window.orderBy(uid.asc_nulls_last(), F.col("level"))).cast("int")
    in_bands = F.col("_pos") <= len(VISIBILITY_BANDS)
    return visibility.withColumn("_pos", pos).select(
        "description",
        uid.alias("uid"),
        F.when(parsed, low).when(in_bands, F.element_at(lows, F.col("_pos")))
         .alias("lower_visibility"),
        F.when(parsed, high).when(in_bands, F.element_at(highs, F.col("_pos")))
         .alias("higher_visibility"),
    )


def silver_log(drive_log: DataFrame) -> DataFrame:
    """token, logfile, vehicle (text), location, and its city and zone."""
    return drive_log.select(
        "token", "logfile", "vehicle", "location",
        location_city("location").alias("city"),
        location_zone("location").alias("zone"),
    )


def silver_scene(scene: DataFrame) -> DataFrame:
    """token, log_token, scene_name, description: chain pointers and count dropped."""
    return scene.select("token", "log_token", F.col("name").alias("scene_name"), "description")


def silver_sample(scene_sample: DataFrame) -> DataFrame:
    """token, timestamp_sample (the epoch microseconds as an instant), scene_token."""
    return scene_sample.select(
        "token", micros_to_timestamp("timestamp").alias("timestamp_sample"), "scene_token")


def silver_sample_data(sample_data: DataFrame) -> DataFrame:
    """Captures, key frames and sweeps, with the capture time as an instant."""
    return sample_data.select(
        "sample_token", "ego_pose_token",
        micros_to_timestamp("timestamp").alias("timestamp_sample_data"),
        "is_key_frame", "filename",
    )


def silver_sample_annotation(sample_annotation: DataFrame) -> DataFrame:
    """Annotations with an integer visibility key; geometry and own token dropped."""
    return sample_annotation.select(
        "sample_token", "instance_token",
        int_key("visibility_token").alias("visibility_token"),
        "attribute_tokens", "num_lidar_pts", "num_radar_pts",
    )


def silver_instance(object_instance: DataFrame) -> DataFrame:
    """token, category_token and the exported nbr_annotations."""
    return object_instance.select("token", "category_token", "nbr_annotations")


SEED_BUILDERS = {"category": silver_category, "visibility": silver_visibility}

# Silver table name -> (exported table, builder).
SOURCE_BUILDERS = {
    "log": ("drive_log", silver_log),
    "scene": ("scene", silver_scene),
    "sample": ("scene_sample", silver_sample),
    "sample_data": ("sample_data", silver_sample_data),
    "sample_annotation": ("sample_annotation", silver_sample_annotation),
    "instance": ("object_instance", silver_instance),
}
