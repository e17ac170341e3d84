"""Competition ranks (1, 2, 2, 4) over aggregated rows.

``rank = 1 + number of rows with a strictly better value``: ties share a rank
and gaps follow, as SQL ``rank()`` does.  Two forms are offered:

* :func:`rank_rows` for results with few rows (a row per location, hour or
  class).  A window over them runs in one task, which is fine for a few
  thousand rows.
* :func:`top_k_with_ties` for results that grow with the data (a row per
  sample or scene).  It never sorts the whole result in one task: Spark's
  distributed top-k finds the cut value, and ranks are computed only for
  the rows at or above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelake.operators.broadcast import SEED_MAX_ROWS


def _order(value: str, descending: bool) -> Column:
    # Nulls never beat a value: they sort last in either direction.
    return F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()


def rank_rows(df: DataFrame, value: str, descending: bool = True,
              partition_by: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Add a competition rank of ``value`` (per ``partition_by`` groups)."""
    w = Window.orderBy(_order(value, descending))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(_order(value, descending))
    return df.withColumn(name, F.rank().over(w).cast("int"))


def top_k_with_ties(df: DataFrame, value: str, k: int, descending: bool = True,
                    name: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``value`` is at most ``k``, with the rank.

    A row's rank is at most k exactly when its value is at least as good as the
    k-th best value counting repeats, so the cut is read from Spark's
    distributed top-k (``orderBy().limit()`` keeps k rows per partition) as a
    scalar subquery.
    All distinct values above the cut come from those k rows, so the table of
    value counts used for the ranks has at most k rows; it is broadcast when
    k is within the seed bound.
    """
    if k <= 0:
        return df.limit(0).withColumn(name, F.lit(None).cast("int"))
    cut = df.where(F.col(value).isNotNull()).orderBy(_order(value, descending)).limit(k)
    threshold = cut.agg((F.min if descending else F.max)(value)).scalar()
    kept = df.where((F.col(value) >= threshold) if descending else (F.col(value) <= threshold))
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(_order(value, descending)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    return kept.join(F.broadcast(ranks) if k <= SEED_MAX_ROWS else ranks, on=value, how="inner")
