"""Joins that split off hot keys.

A key that holds a large share of the big side (a recorder stuck on one
sample token) would put all of its rows in one task of a shuffle join.
:func:`hot_key_join` counts rows per key in a sample first (a partial
aggregation over a small fraction of the rows, cheap next to the join), then joins the rows of keys above ``hot_rows`` without a
shuffle, against a broadcast of just those keys' parent rows, and joins all
other rows the usual way.  The hot keys are at most ``rows / hot_rows`` and
are fetched as a list of at most ``max_hot_keys``; the broadcast side is
size-checked and shuffled like the rest when it fails the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.operators.broadcast import bounded_broadcast

HOT_ROWS = 2_000_000
MAX_HOT_KEYS = 10_000
SAMPLES_PER_HOT_KEY = 2_000


def hot_keys(big: DataFrame, key: str, hot_rows: int = HOT_ROWS,
             samples_per_hot_key: int = SAMPLES_PER_HOT_KEY) -> DataFrame:
    """Keys of ``big`` holding about ``hot_rows`` rows or more, the largest first.

    Keys are counted in a Bernoulli sample of ``samples_per_hot_key /
    hot_rows`` of the rows (all rows when that is 1 or more), so the count
    shuffles a small fraction of the keys.  A key with ``hot_rows`` rows is
    expected ``samples_per_hot_key`` times in the sample and is kept from
    half of that, far below its expected count.  Which keys are taken only
    decides how the join runs, never its result.
    """
    fraction = min(1.0, samples_per_hot_key / hot_rows)
    rows = big.where(F.col(key).isNotNull()).select(F.col(key).alias("_hot"))
    need = hot_rows
    if fraction < 1.0:
        rows = rows.sample(fraction=fraction, seed=17)
        need = max(1, samples_per_hot_key // 2)
    return (rows.groupBy("_hot").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= need).orderBy(F.desc("_n"), "_hot").select("_hot"))


def hot_key_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                 hot_rows: int | None = HOT_ROWS, max_hot_keys: int = MAX_HOT_KEYS,
                 counted: DataFrame | None = None) -> DataFrame:
    """Inner join ``big`` to ``small`` on ``big_key = small_key``, hot keys split off.

    Keys are counted on ``counted`` (default ``big``): any frame holding at
    least the rows of ``big`` per key, such as the table ``big`` was built
    from, which is cheaper to scan.  At most ``max_hot_keys`` hot keys are
    fetched (a bounded list, the largest first) and split off; with none this
    is a plain join.  ``hot_rows=None`` always makes it a plain
    join (for streams, where the key counts are not known in advance).
    """
    cond = F.col(big_key) == F.col(small_key)
    if hot_rows is None:
        return big.join(small, cond)
    source = counted if counted is not None else big
    hot = [r["_hot"] for r in hot_keys(source, big_key, hot_rows).limit(max_hot_keys).collect()]
    if not hot:
        return big.join(small, cond)
    is_hot = F.col(big_key).isin(hot)
    small_hot = bounded_broadcast(small.where(F.col(small_key).isin(hot)), max_hot_keys * 16)
    return (big.where(~is_hot).join(small, cond)
               .unionByName(big.where(is_hot).join(small_hot, cond)))
