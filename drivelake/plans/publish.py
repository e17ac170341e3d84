"""Outputs for other tools: SQL tables and CSV files.

* :func:`publish_gold` offers the gold tables as SQL tables in a database
  named after the project and version.
* :func:`export_csv` writes silver tables as CSV with a header, arrays as
  compact JSON text and timestamps with all six fraction digits;
  :func:`read_csv_table` reads such a file set back with the table's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.sources.lake import write_counted
from drivelake.sources.storage import current_path, replace_table

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_MAX_FILES = 10


def database_name(name: str = "drive", version: str = "v3.0") -> str:
    """'drive', 'v3.0' -> 'drive_v3_0'."""
    return f"{name}_{version}".replace(".", "_")


def publish_gold(spark: SparkSession, tables: dict[str, DataFrame], name: str = "drive",
                 version: str = "v3.0", location: str | None = None) -> DataFrame:
    """Create the database if missing and (re)publish each table in it.

    A published table is a view of stored Parquet.  Republishing writes the rows
    beside those in use and then switches the view, so a reader sees the old rows or
    the new ones and never misses the table.

    Returns ``database, table_name, rows`` with rows counted through SQL.
    """
    db = database_name(name, version)
    where = f" LOCATION '{location.rstrip('/')}/{db}.db'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")
    folder = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    out = []
    for table, df in tables.items():
        stored = replace_table(df, f"{folder}/{table}")
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{table}` AS SELECT {columns} "
                  f"FROM parquet.`{stored}`")
        rows = spark.sql(f"SELECT count(*) AS n FROM `{db}`.`{table}`").first()["n"]
        out.append((db, table, int(rows)))
    return spark.createDataFrame(out, "database string, table_name string, rows bigint")


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays and structs as compact JSON text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


CSV_OPTIONS = {"header": "true", "timestampFormat": CSV_TIMESTAMP, "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reading back: an unquoted empty field is null and a quoted "" the empty
# string; a null marker that never occurs keeps the two apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def export_csv(df: DataFrame, path: str, max_files: int = CSV_MAX_FILES) -> int:
    """Write ``df`` as CSV with a header in at most ``max_files`` files; return rows."""
    return write_counted(csv_ready(df), path, fmt="csv", max_files=max_files,
                         options={**CSV_OPTIONS, "multiLine": "true"})


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with the table's own schema (JSON text back to arrays)."""
    text = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(
            f.dataType, (T.ArrayType, T.StructType, T.MapType)) else f.dataType)
        for f in schema.fields])
    raw = spark.read.schema(text).options(**CSV_READ_OPTIONS).csv(current_path(spark, path))
    return raw.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name)
        for f in schema.fields])
