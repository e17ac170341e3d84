"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.sources.storage import cut_lineage


def _towards_least(links: DataFrame) -> DataFrame:
    """Each node's neighbours with the least of that node and its neighbours."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges (a bigint, b bigint)`` with their component.

    Returns ``node, component``; a component is named by its least node.
    Nodes without an edge to another node are left out, so an empty table
    gives an empty one.

    Each round links every node's larger neighbours, then its smaller ones,
    to the least node around; a chain of n nodes takes about log n rounds.
    The joins are plain equi-joins, so adaptive execution splits a node with
    very many edges, and each round is stored in the shared checkpoint folder.
    """
    links = cut_lineage(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _towards_least(large)
        links = cut_lineage(small.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
