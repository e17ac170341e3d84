"""The versioned lake: bronze JSON as delivered, silver and gold Parquet tables.

Layout under a storage root (any Hadoop URI) for dataset version ``V``::

    <root>/<V>/bronze/<V>-<split>_meta/<V>-<split>/<entity>[.<n>].json
    <root>/<V>/silver/seeds/<category|visibility>
    <root>/<V>/silver/sources/<log|scene|sample|sample_data|sample_annotation|instance>
    <root>/<V>/gold/<samples|objects>

Every silver and gold table is replaced as a whole through
:func:`drivelake.sources.storage.replace_table`; :func:`read_table` opens its
current copy, so readers never see a half-written table and other versions are never
touched.  The row count of a written table comes from the footers of its files.

JSON array files cannot be split over tasks, so each is converted to JSON Lines once
(:func:`json_lines`), under ``<V>/bronze/lines``.  Silver, the checks of the export
and type inference all read that copy with Spark's own reader.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.sources.storage import (FileSystem, arrow_uri, has_table, one_task_each, read_rows,
                                       replace_table, work_folder)
from drivelake.sources.tables import EXPORT_ENTITY, SEEDS, SOURCES, SPLITS

DEFAULT_VERSION = "v3.0"


def version_root(root: str, version: str) -> str:
    """Folder of one dataset version under the storage root."""
    return f"{root.rstrip('/')}/{version}"


def bronze_folder(root: str, version: str, split: str) -> str:
    """Folder of one split's export files in bronze."""
    return f"{version_root(root, version)}/bronze/{version}-{split}_meta/{version}-{split}"


def silver_path(root: str, version: str, table: str) -> str:
    """Folder of a silver table (seeds and sources apart)."""
    group = "seeds" if table in ("category", "visibility") else "sources"
    return f"{version_root(root, version)}/silver/{group}/{table}"


def gold_path(root: str, version: str, table: str) -> str:
    """Folder of a gold table."""
    return f"{version_root(root, version)}/gold/{table}"


_CHUNK = 8 << 20
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_BATCH = 20_000
_LINES = 200_000  # in one compressed file, which is read by one task


def export_files(spark: SparkSession, root: str, version: str, split: str,
                 entity: str) -> dict[str, str]:
    """The landed JSON files of one entity (``<entity>.json`` or ``<entity>.<n>.json``).

    Each path comes with a digest that changes with the file.  These are the files
    of the manifest that the last landing wrote, so files of an earlier delivery are
    not read again; without a manifest, those in the folder.  Raises if there are
    none: a missing delivery is not an empty table.
    """
    folder = bronze_folder(root, version, split)
    manifest = f"{version_root(root, version)}/bronze/manifest"
    if has_table(spark, manifest):
        prefix = folder[len(root.rstrip("/")) + 1:]
        files = {f"{root.rstrip('/')}/{r['target_path']}": r["sha256"] for r in read_table(
            spark, manifest).where(F.col("target_path").startswith(f"{prefix}/"))
            .select("target_path", "sha256").collect()}
    else:
        files = FileSystem(spark, folder).stamps(folder)
    pattern = re.compile(rf"^{re.escape(entity)}(\.[^/]*)?\.json$")
    found = {p: files[p] for p in sorted(files) if pattern.match(p.rsplit("/", 1)[-1])}
    if not found:
        raise FileNotFoundError(f"no {entity} files of the {split} split in {folder}")
    return found


def _array_elements(path: str) -> Iterator[str]:
    """Text of each element of the JSON array in ``path``, read in bounded chunks.

    Elements are found with the standard library's C decoder, so memory holds
    one chunk and one element, whatever the size of the file.  A file that is
    not one complete array of comma-separated values raises.
    """
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(arrow_uri(path))
    decoder = json.JSONDecoder()
    utf8 = codecs.getincrementaldecoder("utf-8")()
    with filesystem.open_input_stream(inner) as f:
        state = {"buf": "", "more": True}

        def refill(pos: int) -> int:
            if not state["more"]:
                raise ValueError(f"{path}: not a complete JSON array")
            chunk = f.read(_CHUNK)
            state["more"] = bool(chunk)
            state["buf"] = state["buf"][pos:] + utf8.decode(chunk, final=not chunk)
            return 0

        def next_char(pos: int) -> tuple[int, str]:
            while True:
                buf = state["buf"]
                while pos < len(buf) and buf[pos] in " \t\r\n":
                    pos += 1
                if pos < len(buf):
                    return pos, buf[pos]
                pos = refill(pos)

        pos, c = next_char(0)
        if c == "\ufeff":  # a byte-order mark before the array
            pos, c = next_char(pos + 1)
        if c != "[":
            raise ValueError(f"{path}: not a JSON array")
        pos, c = next_char(pos + 1)
        if c == "]":
            return
        while True:
            buf = state["buf"]
            try:
                _, end = decoder.raw_decode(buf, pos)
            except json.JSONDecodeError:
                pos = refill(pos)
                continue
            yield buf[pos:end]
            comma = _COMMA.match(buf, end)
            if comma and comma.end() < len(buf):  # nearly always; the rest is for the end of a chunk
                pos = comma.end()
                continue
            pos, c = next_char(end)
            if c == "]":
                break
            if c != ",":
                raise ValueError(f"{path}: expected ',' or ']' after an element")
            pos, _ = next_char(pos + 1)
        rest = state["buf"][pos + 1:]
        while rest.strip() == "" and state["more"]:
            chunk = f.read(_CHUNK)
            state["more"] = bool(chunk)
            rest = utf8.decode(chunk, final=not chunk)
        if rest.strip():
            raise ValueError(f"{path}: text after the array")


def _split_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(lines: list[str], key: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(lines, pa.string()), pa.repeat(key, len(lines))], ["value", "key"])

    for batch in batches:
        for path, key in zip(*(column.to_pylist() for column in batch.columns)):
            lines = [""]  # read as no row; marks a file without rows as converted
            for text in _array_elements(path):
                # line breaks within an element are white space between its fields
                lines.append(text.replace("\n", " ").replace("\r", " "))
                if len(lines) >= _BATCH:
                    yield rows(lines, key)
                    lines = []
            yield rows(lines, key)


def json_lines(spark: SparkSession, files: dict[str, str], folder: str) -> list[str]:
    """The elements of JSON array files as JSON Lines; one folder per file.

    ``files`` maps each path to a digest of its contents.  Files that ``folder``
    does not hold yet are converted, one task per file, which cuts out one element
    after the other in bounded memory.  A file that is not one complete array raises.
    """
    fs = FileSystem(spark, folder)
    keys = {p: hashlib.sha256(f"{p}\n{digest}".encode()).hexdigest() for p, digest in files.items()}

    def converted() -> dict[str, str]:
        runs = [f"{folder}/{name}" for name in fs.names(folder)]
        return {name[4:]: f"{run}/{name}" for run in runs if fs.exists(f"{run}/_SUCCESS")
                for name in fs.names(run) if name.startswith("key=")}

    known = converted()
    missing = [(p, key) for p, key in keys.items() if key not in known]
    if missing:
        (one_task_each(spark, missing, "path string, key string")
         .mapInArrow(_split_arrays, "value string, key string")
         .write.partitionBy("key").option("maxRecordsPerFile", _LINES)
         .text(f"{folder}/{uuid.uuid4().hex}", compression="lz4"))
        known = converted()
    return [known[key] for key in keys.values()]


def read_json_arrays(spark: SparkSession, files: dict[str, str], schema: T.StructType,
                     folder: str) -> DataFrame:
    """Rows of JSON files that each hold one array of objects, read from :func:`json_lines`.

    The declared schema is applied (no inference pass).  A malformed file or a value
    of another type fails the read.
    """
    return _read_lines(spark, json_lines(spark, files, folder), schema)


def _read_lines(spark: SparkSession, lines: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(lines)


def _export_schema(table: str) -> T.StructType:
    schema = SEEDS.get(table) or SOURCES[table]
    return T.StructType([f for f in schema.fields if f.name != "split"])


def read_bronze(spark: SparkSession, root: str, version: str, table: str,
                splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """An exported table read from bronze, all given splits in one frame with ``split``."""
    frames = []
    files = {s: export_files(spark, root, version, s, EXPORT_ENTITY[table]) for s in splits}
    # the files of all splits are converted side by side
    found = {path: digest for of_split in files.values() for path, digest in of_split.items()}
    lines = dict(zip(found, json_lines(spark, found, f"{version_root(root, version)}/bronze/lines")))
    for split in splits:
        df = _read_lines(spark, [lines[path] for path in files[split]], _export_schema(table))
        if table in SOURCES:
            df = df.withColumn("split", F.lit(split))
        frames.append(df)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", options: dict[str, str] | None = None,
                  partitions: int | None = None, max_files: int | None = None,
                  batches: bool = False, find_by: str | None = None, rebalance: bool = True) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written.

    See :func:`drivelake.sources.storage.replace_table` for the arguments.
    """
    folder = replace_table(df, path, partition_by=partition_by, fmt=fmt, options=options,
                           partitions=partitions, max_files=max_files, batches=batches,
                           find_by=find_by, rebalance=rebalance)
    return df.sparkSession.read.schema(df.schema).format(fmt).options(
        **(options or {})).load(folder).count()


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               within: dict[str, str] | None = None) -> DataFrame:
    """The current rows of a stored Parquet table, appended batches included.

    ``within`` gives values of partition columns, such as ``{"object": "car"}``,
    whose folders alone are read.
    """
    return read_rows(spark, path, schema, within)


def inferred_json_types(spark: SparkSession, files: dict[str, list[str]],
                        work: str | None = None) -> DataFrame:
    """Column types that JSON array files imply, without a declared schema.

    One row per (table_name, column_name) with Spark's SQL spelling of the
    type ('bigint', 'double', 'boolean', 'string', 'array<...>').  The files are
    converted to JSON Lines in ``work`` (a fresh folder; by default under the
    checkpoint folder), which fails if one is malformed, and inference is one
    distributed pass over each table's lines.  A column that is null everywhere
    reads as 'string' and an empty array file adds no columns.
    """
    work = (work or work_folder(spark, "json-lines")).rstrip("/")
    rows = []
    for table, paths in files.items():
        if not paths:
            continue
        lines = json_lines(spark, dict.fromkeys(paths, ""), f"{work}/{table}")
        schema = spark.read.option("mode", "FAILFAST").json(lines).schema
        rows += [(table, f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string")


def bronze_inventory(spark: SparkSession, root: str, version: str = DEFAULT_VERSION
                     ) -> DataFrame:
    """Landed export files per split and entity, from a listing of bronze storage.

    Only file paths and lengths are read (the ``binaryFile`` source skips
    file contents that are not selected).
    """
    pattern = f"{version_root(root, version)}/bronze/*/*/*.json"
    files = spark.read.format("binaryFile").load(pattern).select("path", "length")
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.element_at(F.split("path", "/"), -2)
    return (files.groupBy(F.regexp_extract(folder, r"^[^-]*-(.*)$", 1).alias("split"),
                          F.substring_index(name, ".", 1).alias("entity"))
                 .agg(F.count(F.lit(1)).alias("files"),
                      F.sum("length").cast("bigint").alias("total_bytes")))
