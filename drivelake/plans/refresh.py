"""The refresh pipeline: archives to bronze, bronze to silver, silver to gold.

Each step reads the previous layer from storage and replaces its own tables
whole, so any step can be rerun alone and a stopped run is finished by
simply running it again with the same arguments: tables already replaced
are replaced again with the same rows, and the partial output of the stopped
write, which no reader opens, is overwritten.

Steps report one row per written table, with the rows written observed
during the write.  The tables of one step do not depend on each other, so
their writes are submitted together from a few threads and Spark runs the
jobs side by side; a step returns when all of its writes have finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.plans import gold as G
from drivelake.plans import quality as QC
from drivelake.plans import silver as S
from drivelake.sources import lake
from drivelake.sources.archives import land_archives
from drivelake.sources.storage import current_path, has_table, remove_superseded, stored_copies
from drivelake.sources.tables import SEEDS, SOURCES, SPLITS

REPORT = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])

# Written is told about every table right after it is stored.
Written = Callable[[str, str, int], None]
# Exported gives the rows of a source table in bronze.
Exported = Callable[[str], DataFrame]


def _empty_schema(spark: SparkSession, build, schema: T.StructType) -> T.StructType:
    return build(spark.createDataFrame([], schema)).schema


def silver_schema(spark: SparkSession, table: str) -> T.StructType:
    """Declared schema of a silver table, derived from its builder."""
    if table in S.SEED_BUILDERS:
        return _empty_schema(spark, S.SEED_BUILDERS[table], SEEDS[table])
    source, build = S.SOURCE_BUILDERS[table]
    return _empty_schema(spark, build, SOURCES[source])


def read_silver(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    """The current stored copy of a silver table, with its declared schema."""
    return lake.read_table(spark, lake.silver_path(root, version, table),
                           silver_schema(spark, table))


def _write_all(layer: str, writes: list[tuple[str, Callable[[], int]]],
               on_written: Written | None) -> list[tuple[str, str, int]]:
    """Run independent table writes side by side; report them in the given order."""
    def run(item: tuple[str, Callable[[], int]]) -> tuple[str, str, int]:
        table, write = item
        n = write()
        if on_written:
            on_written(layer, table, n)
        return layer, table, n

    with ThreadPoolExecutor(max_workers=max(len(writes), 1)) as pool:
        futures = [pool.submit(run, w) for w in writes]
        return [f.result() for f in futures]


def _seed_writes(spark: SparkSession, root: str, version: str):
    def write(table, build):
        return lambda: lake.write_counted(
            build(lake.read_bronze(spark, root, version, table, splits=("test",))),
            lake.silver_path(root, version, table))
    return [(t, write(t, b)) for t, b in S.SEED_BUILDERS.items()]


def _source_writes(root: str, version: str, exported: Exported):
    def write(table, source, build):
        parts = ["vehicle"] if table == "log" else None
        # without partitions, the tasks that read the export write a file each: no shuffle
        return lambda: lake.write_counted(
            build(exported(source)), lake.silver_path(root, version, table), parts,
            rebalance=bool(parts))
    return [(t, write(t, src, b)) for t, (src, b) in S.SOURCE_BUILDERS.items()]


def _gold_writes(spark: SparkSession, root: str, version: str):
    def rd(t: str) -> DataFrame:
        return read_silver(spark, root, version, t)

    def samples() -> int:
        df = G.gold_samples(rd("sample_data"), rd("sample"), rd("scene"), rd("log"))
        return lake.write_counted(df, lake.gold_path(root, version, "samples"), ["vehicle"],
                                  batches=True, find_by="sample_token")

    def objects() -> int:
        df = G.gold_objects(rd("sample_annotation"), rd("instance"), rd("category"),
                            rd("visibility"))
        return lake.write_counted(df, lake.gold_path(root, version, "objects"), ["object"])
    return [("samples", samples), ("objects", objects)]


def refresh_seeds(spark: SparkSession, root: str, version: str = lake.DEFAULT_VERSION,
                  on_written: Written | None = None) -> list[tuple[str, str, int]]:
    """Build silver category and visibility from the bronze export (test split)."""
    return _write_all("silver", _seed_writes(spark, root, version), on_written)


def refresh_sources(spark: SparkSession, root: str, version: str = lake.DEFAULT_VERSION,
                    splits: tuple[str, ...] = SPLITS,
                    on_written: Written | None = None) -> list[tuple[str, str, int]]:
    """Build the six silver source tables from all export splits; log by vehicle."""
    exported = partial(lake.read_bronze, spark, root, version, splits=splits)
    return _write_all("silver", _source_writes(root, version, exported), on_written)


def refresh_gold(spark: SparkSession, root: str, version: str = lake.DEFAULT_VERSION,
                 on_written: Written | None = None) -> list[tuple[str, str, int]]:
    """Build gold samples (by vehicle) and gold objects (by class leaf) from stored silver."""
    return _write_all("gold", _gold_writes(spark, root, version), on_written)


def quality_report_path(root: str, version: str) -> str:
    """Folder of the stored quality report, beside the silver tables."""
    return f"{lake.version_root(root, version)}/silver/reports/data_quality"


def write_quality_report(spark: SparkSession, root: str, version: str = lake.DEFAULT_VERSION,
                         splits: tuple[str, ...] = SPLITS, exported: Exported | None = None) -> int:
    """Check the bronze sources (``exported``, if they are at hand); store the report beside silver."""
    read = exported or partial(lake.read_bronze, spark, root, version, splits=splits)
    raw = {t: read(t) for t in SOURCES}
    return lake.write_counted(QC.data_quality_report(raw),
                              quality_report_path(root, version))


def full_refresh(spark: SparkSession, archives: list[str], root: str,
                 version: str = lake.DEFAULT_VERSION,
                 on_written: Written | None = None) -> DataFrame:
    """Rebuild every layer of one version from the delivered archives.

    Archives are landed in bronze; the eight silver tables are written side
    by side from bronze; then the gold tables are built from stored silver
    while the checks of the bronze sources are stored beside silver.  Any
    failure raises.
    Returns ``layer, table_name, rows_written`` for every silver and gold
    table.
    """
    land_archives(spark, archives, root, version)
    # silver and the checks read the same frames, so the files of the export are looked up once
    exported = cache(partial(lake.read_bronze, spark, root, version))
    silver = _seed_writes(spark, root, version) + _source_writes(root, version, exported)
    report = _write_all("silver", silver, on_written)
    gold = _gold_writes(spark, root, version)
    quality = ("data_quality", lambda: write_quality_report(spark, root, version, exported=exported))
    done = _write_all("gold", gold + [quality], on_written=None)
    for layer, table, n in done[:len(gold)]:
        if on_written:
            on_written(layer, table, n)
    report += done[:len(gold)]
    return spark.createDataFrame(report, REPORT)


def token_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with how many tokens were ``added, removed, changed`` and left ``unchanged``.

    A token is changed if the set of its distinct rows is; null equals null.  Rows
    travel as digests, and repeated ones are dropped before the shuffle.
    """
    def rows(df: DataFrame, side: str) -> DataFrame:
        content = F.to_json(F.struct(*sorted(df.columns)))
        return df.select("token", F.sha2(content, 256).alias("row"), F.lit(side).alias("side"))

    both = (rows(before, "before").unionByName(rows(after, "after")).groupBy("token", "row")
            .agg(F.bool_or(F.col("side") == "before").alias("old"),
                 F.bool_or(F.col("side") == "after").alias("new")))
    tokens = both.groupBy("token").agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"),
                                       F.bool_and(F.col("old") & F.col("new")).alias("same"))
    return tokens.agg(F.count_if(~F.col("old")).alias("added"),
                      F.count_if(~F.col("new")).alias("removed"),
                      F.count_if(F.col("old") & F.col("new") & ~F.col("same")).alias("changed"),
                      F.count_if("same").alias("unchanged"))


def take_delivery(spark: SparkSession, archives: list[str], root: str,
                  version: str = lake.DEFAULT_VERSION) -> DataFrame:
    """Replace the delivery of one version by another one and refresh silver from it.

    Only new and changed files are landed and converted.  Returns one row per source
    table: its tokens ``added``, ``removed``, ``changed`` and ``unchanged`` since the
    last delivery, and the ``rows_stored`` in silver now.
    """
    # these frames read the converted lines of the last delivery, which stay as they are
    before = {t: lake.read_bronze(spark, root, version, t) for t in SOURCES} if has_table(
        spark, f"{lake.version_root(root, version)}/bronze/manifest") else {}
    land_archives(spark, archives, root, version)
    stored = {t: n for _, t, n in refresh_sources(spark, root, version)}

    def report(table: str, source: str) -> tuple:
        now = lake.read_bronze(spark, root, version, source)
        return source, *token_changes(before.get(source, now.limit(0)), now).first(), stored[table]

    with ThreadPoolExecutor(max_workers=len(S.SOURCE_BUILDERS)) as pool:
        rows = list(pool.map(report, S.SOURCE_BUILDERS, [s for s, _ in S.SOURCE_BUILDERS.values()]))
    return spark.createDataFrame(rows, "table_name string, added bigint, removed bigint, "
                                       "changed bigint, unchanged bigint, rows_stored bigint")


def remove_old_copies(spark: SparkSession, root: str, version: str = lake.DEFAULT_VERSION
                      ) -> DataFrame:
    """Remove superseded copies of this run's silver and gold tables; report what is left.

    ``path`` is the folder, below the version's own, that other tools can read
    as plain Parquet, ``rows`` its rows and ``stored_rows`` those of all copies
    still kept.  The copy of an earlier run shows as the difference, until the next
    refresh overwrites it.
    """
    tables = [("silver", t, lake.silver_path(root, version, t))
              for t in [*S.SEED_BUILDERS, *S.SOURCE_BUILDERS]]
    tables += [("gold", t, lake.gold_path(root, version, t)) for t in ("samples", "objects")]
    base = lake.version_root(root, version)
    report = []
    for layer, table, path in tables:
        remove_superseded(spark, path)
        counts = [spark.read.parquet(copy).count() for copy in stored_copies(spark, path)]
        report.append((layer, table, current_path(spark, path)[len(base) + 1:], counts[-1],
                       sum(counts)))
    return spark.createDataFrame(
        report, "layer string, table_name string, path string, rows bigint, stored_rows bigint")
