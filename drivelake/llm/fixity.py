"""Finds damaged records between two copies of an archive with Merkle trees.

Each record has a digest.  A range of offsets has the digest of what lies in
it, ranges join into larger ranges, and the largest covers a whole file.  Two
copies compare their roots and look only into the ranges that differ, so an
audit of sound copies moves one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.sources.storage import cut_lineage

RANGE = 1 << 16
FAN_OUT = 16


def warc_records(pages: DataFrame, per_file: int = 1000) -> DataFrame:
    """Lay out ``pages (page_id, url, html)`` as the response records of WARC files.

    Returns ``file``, ``offset``, ``length``, ``page_id`` and ``digest`` (SHA-256
    of header and body).  A file takes the pages of ``per_file`` consecutive
    ids; null values count as empty.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    header = F.encode(F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n")), "UTF-8")
    record = F.concat(header, body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    sized = pages.select(
        F.coalesce(F.floor(F.col("page_id") / per_file), F.lit(-1)).alias("file"), "page_id",
        F.octet_length(record).cast("bigint").alias("length"), F.sha2(record, 256).alias("digest"))
    return sized.withColumn("offset", F.expr(
        "sum(length) over (partition by file order by page_id, digest "
        "rows between unbounded preceding and current row) - length")).select(
        "file", "offset", "length", "page_id", "digest")


def merkle_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """The levels of the tree over ``records (file, offset, digest)``, records first.

    Each level has ``file, node, digest`` and is stored in the shared checkpoint
    folder.  Records at the same offset count as one.
    """
    tree = [cut_lineage(records.groupBy("file", F.col("offset").alias("node")).agg(F.sha2(
        F.concat_ws(" ", F.min("digest"), F.max("digest"), F.count("*").cast("string")), 256)
        .alias("digest")))]
    for level in range(levels):
        width = RANGE if level == 0 else FAN_OUT
        tree.append(cut_lineage(tree[-1].groupBy(
            "file", F.floor(F.col("node") / width).alias("parent")).agg(F.sha2(F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("node", "digest"))),
                            lambda c: F.concat_ws(" ", c["node"].cast("string"), c["digest"])),
                "\n"), 256).alias("digest")).withColumnRenamed("parent", "node")))
    return tree


def damaged_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies of the same files.

    Both need ``file``, ``offset`` and ``digest``.  Returns ``file``, ``offset``
    and ``damage``: ``changed``, ``missing`` (from the replica) or ``added``.
    Rows without a file or an offset are left out; a null digest counts as a
    value.  Empty copies differ in whatever the other has.
    """
    copies = [c.where("file is not null and offset is not null").select(
        "file", F.col("offset").cast("bigint").alias("offset"),
        F.coalesce("digest", F.lit("")).alias("digest")) for c in (primary, replica)]
    last = copies[0].unionByName(copies[1]).agg(F.max("offset")).first()[0] or 0
    levels, covered = 1, RANGE
    while covered <= last:
        levels, covered = levels + 1, covered * FAN_OUT
    ours, theirs = (merkle_tree(c, levels) for c in copies)
    suspects = None
    for level in range(levels, -1, -1):
        sides = [tree[level] for tree in (ours, theirs)]
        if suspects is not None:
            width = RANGE if level == 0 else FAN_OUT
            sides = [s.withColumn("parent", F.floor(F.col("node") / width))
                     .join(suspects, ["file", "parent"], "left_semi").drop("parent")
                     for s in sides]
        pairs = sides[0].withColumnRenamed("digest", "ours").join(
            sides[1].withColumnRenamed("digest", "theirs"), ["file", "node"], "full_outer")
        differing = pairs.where("not (ours <=> theirs)")
        suspects = cut_lineage(differing.select("file", F.col("node").alias("parent"))) \
            if level else None
    return differing.select("file", F.col("node").alias("offset"), F.when(
        F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added")
        .otherwise("changed").alias("damage"))
