"""A uniform shuffle of rows into shards of exact sizes.

Every partition puts its rows in random order, and a communication matrix says
how many of them each shard gets.  The matrix is drawn from the distribution
that a shuffle of the whole table would give (multivariate hypergeometric), so
every arrangement of the rows is equally likely although no task sees more than
its part.  The shards then put the rows that they received in random order.
"""

from __future__ import annotations

from math import exp, lgamma
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelake.operators.broadcast import bounded_broadcast
from drivelake.sources.storage import cut_lineage

POSITION_BITS = 33  # monotonically_increasing_id: partition above, row below


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def draw_hypergeometric(random: Random, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken from ``good + bad`` without replacement.

    Inverts the distribution outwards from its mode: about one standard
    deviation of steps, for numbers of any size.
    """
    least, most = max(0, draws - bad), min(good, draws)
    up = down = min(most, max(least, (draws + 1) * (good + 1) // (good + bad + 2)))
    above = below = exp(_log_choose(good, up) + _log_choose(bad, draws - up)
                        - _log_choose(good + bad, draws))
    left = random.random() - above
    mode = up
    while left > 0 and (up < most or down > least):
        if up < most:
            above *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= above
            if left <= 0:
                return up
        if down > least:
            below *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= below
            if left <= 0:
                return down
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many of each partition's ``rows`` go to each shard.

    Row sums are the partitions' sizes; column sums are the shards' sizes,
    which differ by one at most.
    """
    random, total = Random(seed), sum(rows)
    room = [(total + shards - 1 - s) // shards for s in range(shards)]
    matrix = []
    for draws in rows:
        rest, line = sum(room), []
        for s, good in enumerate(room):
            rest -= good
            line.append(draw_hypergeometric(random, good, rest, draws))
            draws -= line[-1]
            room[s] -= line[-1]
        matrix.append(line)
    return matrix


def shuffle_to_shards(df: DataFrame, shards: int, seed: int = 0,
                      block_rows: int = 100_000) -> DataFrame:
    """Deal the rows of ``df`` out to ``shards`` shards, uniformly at random.

    Returns the columns of ``df`` with ``shard`` (from 0) and ``slot`` (the
    place in the shard, gapless from 0); columns of ``df`` with these names are
    replaced.  Shard sizes differ by one at most.  Values play no part, so
    nulls, repeated rows and hot keys change nothing.  An empty table stays
    empty.

    The order within a shard is settled in blocks of about ``block_rows`` rows,
    so that no task sorts a whole shard.
    """
    spark = df.sparkSession
    low = (1 << POSITION_BITS) - 1
    row: list[Column | str] = [F.struct(*[c for c in df.columns if c not in ("shard", "slot")])
                               .alias("row"), F.rand(seed).alias("order")]
    placed = cut_lineage(df.select(*row).sortWithinPartitions("order")
                         .select("row", F.monotonically_increasing_id().alias("id")))
    partition = F.shiftright("id", POSITION_BITS)
    sizes = placed.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    ends = [[sum(line[:s + 1]) for s in range(shards)] for line in matrix]
    plan = spark.createDataFrame([(r["partition"], e) for r, e in zip(sizes, ends)],
                                 "partition bigint, ends array<bigint>")
    blocks = max(1, sum(r["count"] for r in sizes) // (shards * block_rows))
    sent = (placed.join(bounded_broadcast(plan, 100_000), partition == F.col("partition"))
            .select("row", "id",
                    F.size(F.filter("ends", lambda e: e <= F.col("id").bitwiseAND(low)))
                    .alias("shard"), F.xxhash64(F.lit(seed), "id").alias("order"))
            .withColumn("block", F.pmod("order", F.lit(blocks))))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "id"))
    return (sent.withColumn("place", place).join(starts, ["shard", "block"])
            .select("row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))
