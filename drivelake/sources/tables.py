"""Declared schemas of the exported tables and readers for them.

The export holds eight entities.  Two are seeds (``category`` and
``visibility``: small, fixed lookup tables delivered once) and six are sources
that carry both export splits in a ``split`` column (``trainval`` and
``test``).  Every field is nullable; keys are 32-character hex strings named
``token`` and foreign keys are ``<entity>_token``.  Timestamps arrive as epoch
microseconds and stay ``bigint`` until the silver layer types them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
STRINGS = T.ArrayType(T.StringType())
DOUBLES = T.ArrayType(T.DoubleType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Seeds: read with an all-text schema, as they are exported.
CATEGORY = _schema(("token", S), ("name", S), ("description", S))
VISIBILITY = _schema(("description", S), ("token", S), ("level", S))

# Sources, one row per exported record; ``split`` names the export file.
DRIVE_LOG = _schema(
    ("token", S), ("logfile", S), ("vehicle", S), ("date_captured", S),
    ("location", S), ("split", S),
)
SCENE = _schema(
    ("token", S), ("log_token", S), ("nbr_samples", I), ("first_sample_token", S),
    ("last_sample_token", S), ("name", S), ("description", S), ("split", S),
)
SCENE_SAMPLE = _schema(
    ("token", S), ("timestamp", L), ("prev", S), ("next", S), ("scene_token", S),
    ("split", S),
)
SAMPLE_DATA = _schema(
    ("token", S), ("sample_token", S), ("ego_pose_token", S),
    ("calibrated_sensor_token", S), ("timestamp", L), ("fileformat", S),
    ("is_key_frame", B), ("height", I), ("width", I), ("filename", S), ("prev", S),
    ("next", S), ("split", S),
)
SAMPLE_ANNOTATION = _schema(
    ("token", S), ("sample_token", S), ("instance_token", S), ("visibility_token", S),
    ("attribute_tokens", STRINGS), ("translation", DOUBLES), ("size", DOUBLES),
    ("rotation", DOUBLES), ("prev", S), ("next", S), ("num_lidar_pts", I),
    ("num_radar_pts", I), ("split", S),
)
OBJECT_INSTANCE = _schema(
    ("token", S), ("category_token", S), ("nbr_annotations", I),
    ("first_annotation_token", S), ("last_annotation_token", S), ("split", S),
)
EGO_POSE = _schema(
    ("token", S), ("timestamp", L), ("translation", T.ArrayType(T.DoubleType())),
    ("rotation", T.ArrayType(T.DoubleType())), ("split", S),
)
ARCHIVE_MEMBER = _schema(
    ("member_path", S), ("archive", S), ("kind", S), ("size_bytes", L), ("sha256", S),
    ("modified_at", T.TimestampType()), ("link_target", S),
)

SEEDS: dict[str, T.StructType] = {"category": CATEGORY, "visibility": VISIBILITY}
SOURCES: dict[str, T.StructType] = {
    "drive_log": DRIVE_LOG,
    "scene": SCENE,
    "scene_sample": SCENE_SAMPLE,
    "sample_data": SAMPLE_DATA,
    "sample_annotation": SAMPLE_ANNOTATION,
    "object_instance": OBJECT_INSTANCE,
}
TABLES: dict[str, T.StructType] = {**SEEDS, **SOURCES, "ego_pose": EGO_POSE,
                                  "archive_member": ARCHIVE_MEMBER}

# Name of each table inside the delivered export (the JSON file stem).
EXPORT_ENTITY: dict[str, str] = {
    "category": "category",
    "visibility": "visibility",
    "drive_log": "log",
    "scene": "scene",
    "scene_sample": "sample",
    "sample_data": "sample_data",
    "sample_annotation": "sample_annotation",
    "object_instance": "instance",
}
SPLITS = ("trainval", "test")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table stored as ``<data_dir>/<name>.parquet``.

    The declared schema is applied, so a file whose columns are of another
    type fails instead of silently changing the table.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the exported tables of one data folder.

    ``Tables(spark, path).sample_data`` reads the table on first use; plans
    take the DataFrames, so any other reader (bronze JSON, a stream, a test's
    own rows) can feed them too.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
