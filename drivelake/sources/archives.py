"""Delivered ``.tgz`` archives: list their members and land them in bronze.

An archive is a single gzip stream, so it cannot be split: each archive is
one task.  Tasks open the archive themselves by path (through ``pyarrow.fs``,
which reaches local, HDFS and object stores), so an archive never passes
through a DataFrame cell and has no size limit.  Landing takes four steps:

1. :func:`list_archive_members` lists every member with its kind, size and
   SHA-256 (one row per tar header; repeated names stay repeated);
2. :func:`landing_plan` decides with Spark expressions which members land:
   regular files exactly one folder deep, with no empty or '..' part, not
   absolute, and listed once in their archive; links and folders never land;
3. :func:`landing_changes` compares them by digest with the manifest of the last
   delivery;
4. :func:`extract_members` streams the new and changed members of each archive to
   ``<root>/<V>/bronze/<archive stem>/<member path>``.  Unchanged files are not
   touched, and a file cut off by a stopped run is written again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.sources.storage import (
    arrow_uri, cut_lineage, has_table, note_made, one_task_each, remove_made)

LISTING = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("archive", T.StringType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("link_target", T.StringType()),
])

LANDED = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("target_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
])

_CHUNK = 1 << 20


def _open_input(path: str):
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(arrow_uri(path))
    return filesystem.open_input_stream(inner)


def _kind(m: tarfile.TarInfo) -> str:
    if m.isfile():
        return "file"
    if m.isdir():
        return "dir"
    if m.issym() or m.islnk():
        return "symlink"
    return "other"


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["archive_path"]:
            rows = []
            name = path.rstrip("/").rsplit("/", 1)[-1]
            with _open_input(path) as raw, tarfile.open(fileobj=raw, mode="r|*") as tar:
                for m in tar:
                    digest = None
                    if m.isfile():
                        h = hashlib.sha256()
                        f = tar.extractfile(m)
                        for chunk in iter(lambda: f.read(_CHUNK), b""):
                            h.update(chunk)
                        digest = h.hexdigest()
                    rows.append({
                        "archive_path": path, "archive": name, "member_path": m.name,
                        "kind": _kind(m), "size_bytes": int(m.size) if m.isfile() else 0,
                        "sha256": digest,
                        "modified_at": dt.datetime.fromtimestamp(m.mtime, dt.timezone.utc),
                        "link_target": m.linkname or None,
                    })
            yield pd.DataFrame(rows, columns=LISTING.fieldNames())


def list_archive_members(spark: SparkSession, archives: list[str]) -> DataFrame:
    """One row per member header of each archive, one task per archive."""
    return one_task_each(spark, [(p,) for p in archives], "archive_path string").mapInPandas(
        _list_members, LISTING)


def archive_stem(archive: str | Column) -> Column:
    """An archive's file name without its '.tgz' ending."""
    a = F.col(archive) if isinstance(archive, str) else archive
    return F.regexp_replace(a, r"\.tgz$", "")


def landing_plan(listing: DataFrame, version: str) -> DataFrame:
    """Every listed member with ``status`` ('landed' or 'refused'), ``reason`` and target.

    ``target_path`` is relative to the storage root:
    ``<version>/bronze/<archive without .tgz>/<member_path>``.
    """
    parts = F.split(F.col("member_path"), "/", -1)
    one_deep = F.size(parts) == 2
    clean = ~F.exists(parts, lambda p: (p == "") | (p == ".."))
    absolute = F.col("member_path").startswith("/")
    listed = F.count(F.lit(1)).over(Window.partitionBy("archive", "member_path"))
    reason = (F.when(F.col("kind") != "file", F.lit("not_a_file"))
               .when(absolute | ~clean, F.lit("unsafe_path"))
               .when(~one_deep, F.lit("not_one_folder_deep"))
               .when(F.col("_listed") > 1, F.lit("listed_twice")))
    target = F.concat(F.lit(f"{version}/bronze/"), archive_stem("archive"), F.lit("/"),
                      F.col("member_path"))
    return (listing.withColumn("_listed", listed)
                   .withColumn("reason", reason)
                   .withColumn("status", F.when(F.col("reason").isNull(), F.lit("landed"))
                                          .otherwise(F.lit("refused")))
                   .withColumn("target_path", target)
                   .drop("_listed"))


def landed_members(plan: DataFrame) -> DataFrame:
    """The manifest: ``archive, member_path, target_path, size_bytes, sha256`` of landed rows."""
    return plan.where(F.col("status") == "landed").select(*LANDED.fieldNames())


def refused_members(plan: DataFrame) -> DataFrame:
    """Members that do not land, with the reason."""
    return plan.where(F.col("status") == "refused").select(
        "archive", "member_path", "kind", "reason")


def landing_changes(landed: DataFrame, before: DataFrame) -> DataFrame:
    """``target_path`` and ``change`` of two manifests: new, changed, unchanged or removed."""
    old = before.select("target_path", F.col("sha256").alias("_before"), F.lit(True).alias("_old"))
    now = landed.select("target_path", "sha256", F.lit(True).alias("_now"))
    return now.join(old, "target_path", "full").select(
        "target_path", F.when(F.col("_old").isNull(), "new").when(F.col("_now").isNull(), "removed")
        .when(F.col("sha256") == F.col("_before"), "unchanged").otherwise("changed").alias("change"))


def _extractor(root: str):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, members in zip(batch["archive_path"], batch["members"]):
                yield extract_one(path, {m["member_path"]: m["target_path"] for m in members})

    def extract_one(path: str, wanted: dict[str, str]) -> pd.DataFrame:
        from pyarrow import fs as pafs
        out = []
        filesystem, inner_root = pafs.FileSystem.from_uri(arrow_uri(root))
        with _open_input(path) as raw, tarfile.open(fileobj=raw, mode="r|*") as tar:
            for m in tar:
                if m.name not in wanted or not m.isfile():
                    continue
                target = f"{inner_root.rstrip('/')}/{wanted[m.name]}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                h = hashlib.sha256()
                f = tar.extractfile(m)
                with filesystem.open_output_stream(target) as sink:
                    for chunk in iter(lambda: f.read(_CHUNK), b""):
                        h.update(chunk)
                        sink.write(chunk)
                out.append({"target_path": wanted[m.name], "sha256": h.hexdigest()})
        return pd.DataFrame(out, columns=["target_path", "sha256"])
    return extract


def extract_members(members: DataFrame, root: str) -> DataFrame:
    """Write ``members`` of a landing plan under ``root``, one task per archive.

    Returns ``target_path`` and ``sha256`` of the files written.
    """
    wanted = members.groupBy("archive_path").agg(F.collect_list(F.struct(
        "member_path", "target_path")).alias("members")).collect()
    return one_task_each(
        members.sparkSession, [(r["archive_path"], [tuple(m) for m in r["members"]]) for r in wanted],
        "archive_path string, members array<struct<member_path: string, target_path: string>>"
    ).mapInPandas(_extractor(root), "target_path string, sha256 string")


def land_archives(spark: SparkSession, archives: list[str], root: str,
                  version: str) -> dict[str, int]:
    """Land the archives under ``<root>/<version>/bronze`` in place of the last delivery.

    Stored beside the files are the ``manifest`` of landed files, the ``refused``
    members with their reason, and the ``changes`` since the last delivery.  Readers
    go by the manifest, which is replaced when all files are written.  Files that the
    delivery lacks leave the manifest; they are removed if this process landed them,
    else they stay for the owner of the storage to remove.

    Returns the number of landed and refused members.
    """
    from drivelake.sources.lake import read_table, write_counted
    bronze = f"{root.rstrip('/')}/{version}/bronze"
    # The listing (a row per member) is stored once, so each archive is read
    # twice at most: once to list it, once to extract what is new.
    plan = cut_lineage(landing_plan(list_archive_members(spark, archives), version))
    landed = landed_members(plan)
    before = (read_table(spark, f"{bronze}/manifest") if has_table(spark, f"{bronze}/manifest")
              else spark.createDataFrame([], LANDED))
    changes = cut_lineage(landing_changes(landed, before))
    todo = plan.where("status = 'landed'").join(
        changes.where("change in ('new', 'changed')"), "target_path")
    written = cut_lineage(extract_members(todo, root))
    broken = written.join(landed, ["target_path", "sha256"], "left_anti").first()
    if broken:
        raise ValueError(f"{broken['target_path']} was not written as listed")
    for row in written.select("target_path").collect():
        note_made(f"{root.rstrip('/')}/{row['target_path']}")
    counts = {"landed": write_counted(landed, f"{bronze}/manifest"),
              "refused": write_counted(refused_members(plan), f"{bronze}/refused")}
    write_counted(changes, f"{bronze}/changes")
    for row in changes.where("change = 'removed'").collect():
        remove_made(spark, f"{root.rstrip('/')}/{row['target_path']}")
    return counts
