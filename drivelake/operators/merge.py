"""Merge a batch of rows into a table by key, the batch winning.

The result has one row per distinct key of either side: the batch's row when
the key is in the batch, else the table's.  Both sides are tagged with a
priority and reduced with one aggregation per key (``max_by`` on the
priority), which is a single shuffle; the map-side partial aggregation folds
repeated rows of a key before they leave their task.  Running the same merge
again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(table: DataFrame, batch: DataFrame, key: str,
                 source: str | None = None, table_name: str = "table",
                 batch_name: str = "batch") -> DataFrame:
    """Upsert ``batch`` into ``table`` on ``key``; optional ``source`` column names the side."""
    cols = [c for c in table.columns if c != key]
    tagged = (table.select(key, *cols, F.lit(0).alias("_prio"), F.lit(table_name).alias("_src"))
              .unionByName(batch.select(key, *cols, F.lit(1).alias("_prio"),
                                        F.lit(batch_name).alias("_src"))))
    row = F.struct(*[F.col(c) for c in cols], F.col("_src"))
    merged = (tagged.where(F.col(key).isNotNull())
                    .groupBy(key)
                    .agg(F.max_by(row, F.col("_prio")).alias("_row")))
    out = merged.select(key, *[F.col("_row").getField(c).alias(c) for c in cols],
                        F.col("_row._src").alias("_src"))
    if source:
        return out.withColumnRenamed("_src", source)
    return out.drop("_src")


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``: the greatest row by value, so the choice is stable."""
    cols = [c for c in df.columns if c != key]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*cols)).alias("_row"))
    return best.select(key, *[F.col("_row").getField(c).alias(c) for c in cols])
