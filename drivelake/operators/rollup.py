"""Leveled rollups: group totals, subtotals and a grand total in one table.

Spark's ``rollup`` marks subtotal rows with nulls; ``grouping`` tells them
from groups whose key really is null, and is exposed here as ``level``
(0 = full key, 1 = first key only, 2 = grand total).  The aggregation is
partial on the map side, so a hot key costs one row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def leveled_rollup(df: DataFrame, outer: str, inner: str,
                   aggs: dict[str, Column]) -> DataFrame:
    """Rollup over ``(outer, inner)``: ``level, outer, inner, *aggs``."""
    level = (F.grouping(outer) + F.grouping(inner)).cast("int").alias("level")
    named = [c.alias(n) for n, c in aggs.items()]
    return (df.rollup(outer, inner)
              .agg(level, *named)
              .select("level", outer, inner, *aggs.keys()))
