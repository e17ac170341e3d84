"""Follow ``prev`` pointers to the head of each chain, for every row at once.

Samples of a scene and annotations of a tracked object are linked lists
(``prev`` / ``next`` tokens).  :func:`chain_heads` numbers every token by
its distance from the head of its chain with *pointer doubling*: each round
joins the table of (token, ancestor, distance) with itself on the ancestor,
so every pointer jumps twice as far, and a chain of length ``n`` is resolved
in ``ceil(log2 n)`` rounds of distributed joins, whatever the number of
chains.  Only unfinished rows take part in each round's join.  Each round's
state is checkpointed in the shared checkpoint folder, which keeps the plan
small and lets a lost executor recompute one round only.

A walk that comes back to a token it has visited (a cycle, or a path into
one) never reaches a head.  Such rows stop shrinking the unresolved set, and
the loop ends as soon as a round resolves nothing; they get null results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.sources.storage import cut_lineage


def chain_links(pairs: DataFrame) -> DataFrame:
    """One row per distinct token: its single step back, or itself at a head.

    ``pairs`` holds ``token, prev``.  A token steps to its prev when the prev
    is non-empty, names an existing token and is the token's only distinct
    prev.  ``ambiguous`` marks tokens with two or more distinct prevs: the
    walk of other tokens stops there, but their own result is null.
    ``may_head`` is false for a token whose prev is itself: a cycle of one.
    """
    distinct = pairs.where(F.col("token").isNotNull()).select("token", "prev").distinct()
    per_token = distinct.groupBy("token").agg(
        F.count(F.lit(1)).alias("_n"), F.max("prev").alias("_prev"),
        F.max(F.col("prev").isNull().cast("int")).alias("_has_null"))
    # A null prev counts as a distinct value but never as a step.
    single = (F.col("_n") == 1)
    tokens = per_token.select(F.col("token").alias("_known"))
    step = (per_token.join(tokens, F.col("_prev") == F.col("_known"), "left")
            .select("token",
                    F.when(single & (F.col("_has_null") == 0) & (F.col("_prev") != "")
                           & F.col("_known").isNotNull(), F.col("_prev"))
                     .otherwise(F.col("token")).alias("anc"),
                    F.coalesce(~single | (F.col("_prev") != F.col("token")), F.lit(True))
                     .alias("may_head"),
                    (F.col("_n") > 1).alias("ambiguous")))
    return step


def chain_heads(pairs: DataFrame) -> DataFrame:
    """``token, head_token, position`` for every distinct token of ``pairs``.

    The state is one row per token: its current ancestor, the steps to it and
    whether that ancestor is a head.  Each round jumps every unfinished row
    to its ancestor's ancestor (a join of the state with itself, which also tells
    whether that is a head) and stores the new state in the checkpoint folder; one
    count per round tells how many rows are still unfinished.
    """
    links = cut_lineage(chain_links(pairs))
    is_self = F.col("anc") == F.col("token")
    state = links.select("token", "anc", F.when(is_self, 0).otherwise(1).cast("bigint").alias("dist"),
                         (is_self & F.col("may_head")).alias("done"))
    remaining = state.where(~F.col("done")).count()
    while remaining > 0:
        jumps = state.select(F.col("token").alias("_j"), F.col("anc").alias("_janc"),
                             F.col("dist").alias("_jdist"), F.col("done").alias("_jdone"))
        stepped = (state.where(~F.col("done"))
                   .join(jumps, F.col("anc") == F.col("_j"))
                   .select("token", F.col("_janc").alias("anc"),
                           (F.col("dist") + F.col("_jdist")).alias("dist"),
                           F.col("_jdone").alias("done")))
        state = cut_lineage(state.where("done").unionByName(stepped))
        left = state.where(~F.col("done")).count()
        if left == remaining:
            break  # only cycles remain: they never reach a head
        remaining = left
    resolved = state.where("done").select("token", "anc", "dist")
    return (links.select("token", "ambiguous")
            .join(resolved, "token", "left")
            .select("token",
                    F.when(~F.col("ambiguous"), F.col("anc")).alias("head_token"),
                    F.when(~F.col("ambiguous"), F.col("dist")).cast("bigint").alias("position")))
