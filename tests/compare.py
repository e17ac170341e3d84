"""Compare a Spark result with a DuckDB statement as multisets of rows.

Timestamps are compared as epoch microseconds, dates as ISO text and
doubles to nine significant digits, so neither engine's session settings
nor float printing matter.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.sources.tables import TABLES

_EPOCH = dt.datetime(1970, 1, 1)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (str, bool)):
        return int(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS "
                    f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"missing {missing}\nextra {extra}"
