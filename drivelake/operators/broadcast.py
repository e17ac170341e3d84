"""Broadcast a join side only when its size is checked.

Seeds such as category and visibility are small by nature, but a broadcast
of a table that turns out large would put it in every executor's memory.
:func:`bounded_broadcast` counts at most ``max_rows + 1`` rows of the side
(for a seed this reads a few footers) and hints a broadcast only under the
bound; above it the join is left to the planner, which shuffles both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = SEED_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_broadcasts(*dfs: DataFrame, max_rows: int = SEED_MAX_ROWS) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several sides, checked together in one job."""
    tagged = [df.limit(max_rows + 1).select(F.lit(i).alias("_side")) for i, df in enumerate(dfs)]
    counts = {r["_side"]: r["n"] for r in reduce(DataFrame.unionByName, tagged)
              .groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(df) if counts.get(i, 0) <= max_rows else df for i, df in enumerate(dfs)]
