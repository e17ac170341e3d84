"""Accounts for every row on its way into gold: what each join drops or multiplies.

Each table is reduced to counts per join key before it meets the next one, so a key
that holds a large share of the rows costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ["rows_in", "dropped", "multiplied", "rows_out"]


def counted(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``df`` per combination of ``keys``, as ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _entry(rows: DataFrame, matches, target: str, step: int, name: str) -> DataFrame:
    """One line of the account; ``matches`` is how many rows each row finds, null for none."""
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return rows.agg(
        total("n").alias("rows_in"), total(F.when(matches.isNull(), F.col("n"))).alias("dropped"),
        total(F.col("n") * (matches - 1)).alias("multiplied")).select(
        F.lit(target).alias("target"), F.lit(step).alias("step"), F.lit(name).alias("name"),
        "rows_in", "dropped", "multiplied",
        (F.col("rows_in") - F.col("dropped") + F.col("multiplied")).alias("rows_out"))


def joined(rows: DataFrame, parent: DataFrame, key: str, target: str, step: int, name: str
           ) -> tuple[DataFrame, DataFrame]:
    """Join counts to counts: the line of the account, and the counts that go on.

    ``rows`` and ``parent`` come from :func:`counted` and share only ``key``.  The
    counts that go on are kept per other column of both.
    """
    others = [c for c in [*rows.columns, *parent.columns] if c not in (key, "n")]
    found = parent.groupBy(key).agg(F.sum("n").alias("_matches"))
    line = _entry(rows.join(found, key, "left"), F.col("_matches"), target, step, name)
    on = (rows.join(parent.withColumnRenamed("n", "_n"), key)
          .groupBy(*others).agg(F.sum(F.col("n") * F.col("_n")).alias("n")))
    return line, on


def gold_row_accounting(gold) -> DataFrame:
    """One line per join on the way to gold samples, gold objects and detections.

    ``gold`` is a :class:`drivelake.plans.gold.Gold`.  Returns ``target, step, name,
    rows_in, dropped, multiplied, rows_out``; each step starts with the rows that the
    one before left.
    """
    t = gold.t
    captures = counted(t.sample_data, "is_key_frame", "sample_token")
    keep = F.when(F.col("is_key_frame"), 1)
    lines = [_entry(captures, keep, "samples", 1, "key_frame")]
    rows = captures.where("is_key_frame").select("sample_token", "n")
    chain = [
        ("scene_sample", "sample_token", counted(
            t.scene_sample.withColumnRenamed("token", "sample_token"), "sample_token", "scene_token")),
        ("scene", "scene_token", counted(
            t.scene.withColumnRenamed("token", "scene_token"), "scene_token", "log_token")),
        ("drive_log", "log_token", counted(
            t.drive_log.withColumnRenamed("token", "log_token"), "log_token"))]
    for step, (name, key, parent) in enumerate(chain, 2):
        line, rows = joined(rows, parent, key, "samples", step, name)
        lines.append(line)
    rows = counted(gold.sample_annotation, "instance_token", "visibility_token")
    chain = [
        ("object_instance", "instance_token", counted(
            t.object_instance.withColumnRenamed("token", "instance_token"), "instance_token",
            "category_token")),
        ("category", "category_token", counted(
            t.category.withColumnRenamed("token", "category_token"), "category_token")),
        ("visibility", "visibility_token", counted(
            gold.visibility.withColumnRenamed("uid", "visibility_token"), "visibility_token"))]
    for step, (name, key, parent) in enumerate(chain, 1):
        line, rows = joined(rows, parent, key, "objects", step, name)
        lines.append(line)
    places = counted(gold.sample_times, "sample_token").withColumnRenamed("n", "_matches")
    objects = counted(gold.objects(), "sample_token")
    lines.append(_entry(objects.join(places, "sample_token", "left"), F.col("_matches"),
                        "detections", 1, "place"))
    return reduce(DataFrame.unionByName, lines)
