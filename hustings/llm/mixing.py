"""Mixing sources to target weights by entropy balancing.

The mix should hold a given number of words of each source and otherwise stay as
close as possible to the collection, in relative entropy over its words.  The
solution tilts each document's rate exponentially, with one multiplier per
source; Newton's method finds the multipliers on the convex dual problem.  Its
gradient needs only the words of each source, which are summed once, in parallel.

Rates are then rounded to whole copies.  A source is dealt into chunks of bounded
size, and each chunk is rounded from its largest document to its smallest, each
one making up for the error so far; what is left is about half a small document.

Results for unusual input: null texts have size zero and are taken zero times,
as is every document of size zero; a null source is a source of its own, the
last one; repeated rows are separate documents; a column named ``mix`` is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from hustings.llm.tables import stored

CHUNK_ROWS = 50_000
NEWTON_STEPS = 60


def size_of(text: str = "text") -> Column:
    """Number of words: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``target`` to ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share all
    words.  A target stops at ``most`` times the source's size; the others share the
    excess by weight.  One row per source, so the ordering windows stay small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                       (F.row_number().over(order) - 1) % len(weights) + 1))
    # Sources reach their limit in the order of size over weight.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    filled = ranked.withColumn("level", level).withColumn("place", F.row_number().over(filling))
    # The first source below its limit sets the level for itself and all after it.
    free = F.min_by("level", F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"), F.col("place")))
    return (filled.withColumn("level", free.over(everything))
            .select("source", "source_size",
                    F.least(F.col("level") * F.col("weight"), most * F.col("source_size")).alias("target")))


def tilt() -> Column:
    """The multiplier that balances ``source_size`` to ``target``, by Newton's method from zero."""
    wanted = F.col("target") / F.col("source_size")
    return F.when(F.col("source_size") > 0, F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda x, _: x - 1 + wanted * F.exp(-x)))


def mixed(docs: DataFrame, source: str = "source", text: str = "text", weights: Sequence[float] = (1, 2, 3),
          most: int = 3) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (of the source) and ``copies`` in the struct ``mix``.

    No document is taken more than ``most`` times.  The same input gives the same result.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"),
                              F.col(source).alias("source"), size_of(text).alias("size")), "mixing")
    # The place in a chunk must not depend on how rows were read.
    sizes = rows.select("row", "source", "size", F.xxhash64(
        *[F.col("doc")[f.name] for f in docs.schema if f.dataType.typeName() != "map"]).alias("mark"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rates = stored(source_targets(sources.drop("n"), weights, most).withColumn("rate", F.exp(tilt()))
                   .alias("t").join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
                   .select("t.*", F.ceil(F.col("n") / CHUNK_ROWS).alias("chunks")), "mixing")

    def rounded(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(["size", "mark"], ascending=[False, True])
        copies, error = [], 0.0
        for size, rate in zip(chunk["size"].tolist(), chunk["rate"].tolist()):
            error += size * rate
            n = min(max(round(error / size), int(rate)), min(most, int(rate) + 1))
            copies.append(n)
            error -= size * n
        return chunk[["row"]].assign(copies=copies)

    taken = (sizes.where("size > 0").alias("d").join(rates.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("row", "size", "mark", "rate", "d.source", F.pmod("mark", "chunks").alias("chunk"))
             .groupBy("source", "chunk").applyInPandas(rounded, "row long, copies long"))
    return (rows.alias("d").join(rates.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("row", "doc", "size", "source_size", "target").join(taken, "row", "left")
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "mix"], F.struct("size", "source_size", "target",
                                      F.coalesce("copies", F.lit(0)).alias("copies")).alias("mix")))
