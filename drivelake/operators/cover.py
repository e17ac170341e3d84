"""Greedy set cover over groups that are spread over the cluster.

:func:`greedy_cover` picks groups one at a time, always the one with most items
that no earlier pick holds.  The table of groups and items stays distributed.  A
round fetches only the few best groups and picks from them for as long as no
other group can be better: counts of new items never grow, so a group outside
stays below the last one fetched.  Most rounds give several picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.sources.storage import cut_lineage


def picks_of_round(best: list[tuple[str, set[int]]], more: bool) -> list[tuple[str, set[int]]]:
    """The next picks among ``best``, each with its new items.

    ``best`` holds the groups with most new items, most first and then by name;
    ``more`` tells whether there are others, which all come after them.
    """
    left = dict(best)
    last = (-len(best[-1][1]), best[-1][0]) if best else None
    seen: set[int] = set()
    picks = []
    while left:
        name = min(left, key=lambda g: (-len(left[g] - seen), g))
        new = left.pop(name) - seen
        if not new or (more and (-len(new), name) > last):
            break
        picks.append((name, new))
        seen |= new
    return picks


def greedy_cover(shows: DataFrame, group: str, item: str, fetched: int = 64) -> DataFrame:
    """Pick groups until they hold every item; ties go to the smallest group.

    ``shows`` has one row or more per ``group`` (text) and ``item`` (any type; items
    with equal null fields are equal).  Null groups and items are left out.
    Returns ``pick`` (from 1), ``group``, ``new_items`` and ``covered_share``.

    Groups with the same items differ only by name, so one of them stands for
    all.  The driver holds ``fetched`` groups and their new items at a time.
    """
    pairs = cut_lineage(shows.where(F.col(group).isNotNull() & F.col(item).isNotNull())
                        .select(F.col(group).alias("_group"), F.col(item).alias("_item")).distinct())
    items = cut_lineage(pairs.select("_item").distinct().withColumn(
        "_id", F.monotonically_increasing_id()))
    total = items.count()
    left = (pairs.join(items, "_item").groupBy("_group")
            .agg(F.array_sort(F.collect_list("_id")).alias("_new"))
            .groupBy("_new").agg(F.min("_group").alias("_group")))
    rows, covered = [], 0
    while covered < total:
        left = cut_lineage(left)
        best = (left.orderBy(F.size("_new").desc(), "_group").limit(fetched)
                .select("_group", "_new").collect())
        seen: list[int] = []
        for name, new in picks_of_round([(g, set(ids)) for g, ids in best], len(best) == fetched):
            covered += len(new)
            seen += new
            rows.append((len(rows) + 1, name, len(new), covered / total))
        left = left.withColumn("_new", F.array_except("_new", F.lit(seen))).where(F.size("_new") > 0)
    return shows.sparkSession.createDataFrame(rows, T.StructType([
        T.StructField("pick", T.IntegerType()), T.StructField(group, T.StringType()),
        T.StructField("new_items", T.LongType()), T.StructField("covered_share", T.DoubleType())]))
