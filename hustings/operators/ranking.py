"""Scores of linked accounts: who is pointed to by accounts that are pointed to themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def link_scores(accounts: DataFrame, links: DataFrame, checkpoint: Callable[[DataFrame], DataFrame],
                error: float = 5e-4) -> DataFrame:
    """``account, n_from, score``: the PageRank of every account, within the relative ``error``.

    ``accounts`` has one row per ``account``; ``links`` has distinct pairs ``a, b`` of them,
    ``a`` pointing to ``b``.  The score of accounts pointing nowhere is spread over all,
    which only scales the scores, so it needs no part in the iterations.  They sum what
    flows along ever longer paths, and only accounts with links both in and out can pass
    anything on.  ``checkpoint`` stores a table between iterations.
    """
    out = links.groupBy(F.col("a").alias("account")).agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("share"))
    into = links.groupBy(F.col("b").alias("account")).agg(F.count(F.lit(1)).alias("n_from"))
    nodes = checkpoint(accounts.join(out, "account", "left").join(into, "account", "left"))
    edges = checkpoint(links.join(nodes.select(F.col("account").alias("a"), "share", F.col("n_from").isNotNull().alias("fed")), "a"))
    passing = checkpoint(edges.where("fed").join(
        nodes.where("share IS NOT NULL").select(F.col("account").alias("b")), "b", "left_semi").select("a", "b", "share"))
    # What one unit at each account and the flow from accounts without followers give.
    start = edges.where("NOT fed").groupBy(F.col("b").alias("account")).agg(F.sum("share").alias("fixed"))
    state = checkpoint(nodes.where("share IS NOT NULL AND n_from IS NOT NULL").select("account").join(start, "account", "left")
                       .select("account", (F.coalesce("fixed", F.lit(0.0)) + 1).alias("flow")).withColumn("total", F.col("flow")))
    while True:
        sent = (passing.join(state.select(F.col("account").alias("a"), "flow"), "a")
                .groupBy(F.col("b").alias("account")).agg(F.sum(F.col("share") * F.col("flow")).alias("next")))
        state = checkpoint(state.join(sent, "account", "left").select(
            "account", F.coalesce("next", F.lit(0.0)).alias("flow"), (F.col("total") + F.coalesce("next", F.lit(0.0))).alias("total"),
            F.try_divide("next", "flow").alias("growth")).where("total > 0"))
        flow, growth, part = state.agg(F.sum("flow"), F.max("growth"), F.max(F.col("flow") / F.col("total"))).first()
        # Two bounds on all that is still to come: every total is at least one and the flow shrinks
        # by the damping in each step; and no account's flow grows faster than the fastest did now.
        if (not flow or flow * DAMPING / (1 - DAMPING) <= error
                or growth < 1 and part * growth / (1 - growth) <= error):
            break
    given = (edges.join(state.select(F.col("account").alias("a"), "total"), "a", "left")
             .groupBy(F.col("b").alias("account")).agg(F.sum(F.col("share") * F.coalesce("total", F.lit(1.0))).alias("given")))
    scores = checkpoint(nodes.join(given, "account", "left").select(
        "account", F.coalesce("n_from", F.lit(0)).cast("long").alias("n_from"), (F.coalesce("given", F.lit(0.0)) + 1).alias("score")))
    total = scores.agg(F.sum("score")).first()[0]
    return scores.withColumn("score", F.col("score") / F.lit(total))
