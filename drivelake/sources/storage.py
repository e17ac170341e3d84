"""Storage helpers: shared work folders, lineage cuts and committed tables.

Paths are Hadoop URIs (``file:``, ``hdfs:``, ``s3a:``, ``gs:`` ...); file
operations go through the Hadoop ``FileSystem`` of the session, so they work
wherever Spark itself reads and writes.

A stored table is a folder with room for two copies, ``copy=1`` and ``copy=2``.
The current copy is the one that Spark completed last (it then writes
``_SUCCESS``).  :func:`replace_table` overwrites the other one, so readers see the
old rows until the new ones are complete, a write that stops part-way is never read,
and no table takes more room than two copies.  A table has one writer at a time.

Within its copy a table is plain Parquet that any tool reads from
:func:`current_path`.  Two ways to change it leave other files alone:

* :func:`replace_values` replaces the rows of some partition values;
* :func:`append_batch` adds the rows of one stream batch in a folder of their own,
  so a replayed batch overwrites itself.

A partitioned table has one folder ``<column>_folder=<value>`` per value.  The
files keep the column itself, since folder names cannot tell null from ''.
"""

from __future__ import annotations

import uuid
import zlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FileSystem:
    """Thin access to the Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def stamps(self, path: str) -> dict[str, str]:
        """Files directly under ``path`` with their size and time of writing."""
        if not self.exists(path):
            return {}
        return {st.getPath().toString(): f"{st.getLen()}-{st.getModificationTime()}"
                for st in self._fs.listStatus(self._p(path)) if st.isFile()}

    def names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (none if it is missing)."""
        if not self.exists(path):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(self._p(path))]

    def modified(self, path: str) -> int:
        """When a file was last written, 0 if it is missing."""
        return int(self._fs.getFileStatus(self._p(path)).getModificationTime()) if self.exists(
            path) else 0

    def delete(self, path: str) -> None:
        self._fs.delete(self._p(path), True)


def arrow_uri(path: str) -> str:
    """A Hadoop path as a URI that ``pyarrow.fs`` opens in a task.

    Local paths and ``file:/x`` become ``file:///x``; ``s3a://`` becomes
    ``s3://``; other schemes (``hdfs://``, ``gs://``) pass unchanged.
    """
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if "://" not in path:
        return "file://" + path
    if path.startswith("s3a://"):
        return "s3://" + path[len("s3a://"):]
    return path


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting belongs to the cluster; it is read here, never invented, and
    the session's SparkContext is pointed at it when it is not yet.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs call this each round so that a lost executor recomputes
    one round from stored files instead of the whole history.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def one_task_each(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """``rows`` in a partition each, for tasks that take long over a single row."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(len(rows), 1)), schema)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/drivelake-{purpose}-{uuid.uuid4().hex[:12]}"


COPIES = ("copy=1", "copy=2")
FOLDER = "_folder"
BATCH = f"batch{FOLDER}"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Files and folders that this process made, the only ones it may remove.
_made: set[str] = set()


def note_made(path: str) -> None:
    """Remember that this process made ``path``."""
    _made.add(path)


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` if this process made it; what others made stays."""
    if path not in _made:
        return False
    FileSystem(spark, path).delete(path)
    _made.discard(path)
    return True


def _table(path: str) -> str:
    return path.rstrip("/")


def stored_copies(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete copies of the table at ``path``, the current one last."""
    fs = FileSystem(spark, path)
    done = {f"{_table(path)}/{c}": fs.modified(f"{_table(path)}/{c}/_SUCCESS") for c in COPIES}
    return sorted((folder for folder, at in done.items() if at), key=done.get)


def current_path(spark: SparkSession, path: str) -> str:
    """Folder with the current rows of the table at ``path``, as plain Parquet.

    A folder that Spark wrote without copies is its own current copy.
    """
    return (stored_copies(spark, path) or [_table(path)])[-1]


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a stored table (or a plain folder) exists at ``path``."""
    return FileSystem(spark, path).exists(_table(path))


def _write(df: DataFrame, folder: str, partition_by: list[str], batches: bool = False,
           fmt: str = "parquet", options: dict[str, str] | None = None,
           find_by: str | None = None) -> None:
    """Overwrite ``folder`` with ``df``, in one folder per value of ``partition_by``."""
    # null and '' share a folder; a column that is never null keeps the order of the rows
    names = {f"{c}{FOLDER}": F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(NO_VALUE))
             for c in partition_by}
    if batches:
        # always 0, but read from a column: Spark sorts anew if a constant leads the order
        some = F.coalesce(F.col(df.columns[0]).cast("string"), F.lit(""))
        names = {BATCH: F.substring(F.concat(F.lit("0"), some), 1, 1), **names}
    df = df.withColumns(names)
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true", **(options or {})}
    if find_by:
        df = df.sortWithinPartitions(*names, find_by)
        options |= {f"parquet.bloom.filter.enabled#{find_by}": "true",
                    "parquet.bloom.filter.adaptive.enabled": "true"}
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    (writer.partitionBy(*names) if names else writer).save(folder)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", options: dict[str, str] | None = None,
                  rebalance: bool = True, partitions: int | None = None,
                  max_files: int | None = None, batches: bool = False,
                  find_by: str | None = None) -> str:
    """Write ``df`` as the new current copy of the table at ``path``; return its folder.

    ``df`` may read the current copy.  ``batches`` makes room for
    :func:`append_batch`.  ``partitions`` asks for exactly that many write tasks (a
    shuffle); ``max_files`` caps the write tasks without a shuffle (``coalesce``,
    which also narrows the work before it); otherwise a ``rebalance`` hint lets
    adaptive execution size them and split skewed partition values.  ``find_by`` names a
    column whose single values will be looked up (:func:`rows_with`).
    """
    keys = partition_by or []
    current = current_path(df.sparkSession, path)
    folder = next(f for c in COPIES if (f := f"{_table(path)}/{c}") != current)
    if max_files:
        df = df.coalesce(max_files)
    elif partitions:
        df = df.repartition(partitions, *keys)
    elif rebalance:
        # by partition column, so that one folder is not written by every task
        df = df.hint("rebalance", *keys)
    note_made(folder)
    _write(df, folder, keys, batches, fmt, options, find_by)
    if (keys or batches) and not any("=" in n for n in FileSystem(
            df.sparkSession, folder).names(folder)):
        # no rows, so no folder: one file without rows keeps the schema
        _write(df.sparkSession.createDataFrame([], df.schema).coalesce(1), folder, [], False, fmt,
               options)
    return folder


def append_batch(df: DataFrame, path: str, batch_id: int, stream: str = "",
                 partition_by: list[str] | None = None, find_by: str | None = None) -> None:
    """Add one batch of ``stream`` to the table at ``path``, however often it is replayed.

    ``stream`` tells several streams apart (their checkpoint folder does).  The
    table is created if it is missing, else it was written with ``batches``.
    """
    spark = df.sparkSession
    if not stored_copies(spark, path):
        replace_table(spark.createDataFrame([], df.schema), path, partition_by, batches=True)
    name = f"{zlib.crc32(stream.encode()):08x}-{batch_id}"
    _write(df, f"{current_path(spark, path)}/{BATCH}={name}", partition_by or [],
           find_by=find_by)


def replace_values(df: DataFrame, path: str, column: str, values: list[str]) -> int:
    """Make ``df`` the rows with ``column in values`` of a table partitioned by ``column``.

    Only the folders of ``values`` are written, by Spark's dynamic partition
    overwrite; a value without new rows is left with an empty file.  Returns the
    number of rows that the values have now.
    """
    spark, name = df.sparkSession, f"{column}{FOLDER}"
    folder = current_path(spark, path)
    fs = FileSystem(spark, folder)
    rows = df.where(F.col(column).isin(values))
    if "" in values:  # null lies in the same folder
        kept = spark.read.schema(df.schema).parquet(folder).where(F.col(column).isNull())
        rows = rows.unionByName(kept.select(*df.columns))
    leaves = {leaf: fs.names(f"{folder}/{leaf}") for leaf in fs.names(folder)
              if leaf.startswith(f"{name}=")
              and unquote(leaf[len(name) + 1:]).replace(NO_VALUE, "") in values}
    (rows.withColumn(name, F.col(column).cast("string")).hint("rebalance", column)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(name)
     .parquet(folder))
    for leaf, files in leaves.items():
        if fs.names(f"{folder}/{leaf}") == files:  # nothing was written, so no row is left
            _write(spark.createDataFrame([], df.schema), f"{folder}/{leaf}", [])
    return read_rows(spark, path, df.schema).where(F.col(column).isin(values)).count()


def read_rows(spark: SparkSession, path: str, schema=None,
              within: dict[str, str] | None = None) -> DataFrame:
    """The current rows of the table at ``path``.

    ``within`` names one value each of some partition columns; only their
    folders are opened.
    """
    folder = current_path(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(folder)
    if within:
        # folder names as text: '0031' is not 31
        rows = reader.schema(T.StructType([
            T.StructField(f.name, T.StringType()) if f.name.endswith(FOLDER) else f
            for f in rows.schema])).parquet(folder)
    for column, value in (within or {}).items():
        if f"{column}{FOLDER}" in rows.columns and value != "":
            rows = rows.where(F.col(f"{column}{FOLDER}") == value)
        rows = rows.where(F.col(column) == value)
    return rows.drop(*[c for c in rows.columns if c.endswith(FOLDER)])


def rows_with(rows: DataFrame, column: str, values: list[str]) -> DataFrame:
    """The rows of a stored table whose ``column`` is one of ``values``.

    In a table written with ``find_by`` the files are sorted by that column and carry
    Bloom filters of it, so the scan skips nearly all other rows.  Spark passes lists
    of up to ten values to the Parquet reader, so ``values`` are compared in tens.
    """
    known = sorted({v for v in values if v is not None})
    tests = [F.col(column).isin(known[i:i + 10]) for i in range(0, len(known), 10)] or [F.lit(False)]
    while len(tests) > 1:  # by halves, so that the expression stays shallow
        tests = [a | b for a, b in zip(tests[::2], tests[1::2])] + tests[len(tests) // 2 * 2:]
    return rows.where(tests[0])


def remove_superseded(spark: SparkSession, path: str) -> int:
    """Remove the copy before the current one, if this process wrote it.

    One that an earlier process wrote stays until the next write overwrites it.
    Returns the number of copies removed.
    """
    return sum(remove_made(spark, folder) for folder in stored_copies(spark, path)[:-1])
