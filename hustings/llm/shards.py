"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many places of a ring.  A row belongs to the first node
clockwise from its own place.  Shards have a fixed room; the rows that a full shard
cannot take continue clockwise to the next one with room.  Balance is therefore
certain, and another shard count or a few new rows move few of the others.

Only the number of rows at each place is needed to settle who overflows where, so
this is worked out on a table of nodes; rows then find their shard from their rank.

Results for unusual input: equal rows, which share a place, are counted once and
dealt by arithmetic; nulls are values like any other; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hustings.llm.tables import stored

PLACES = 1 << 18
NODES = 128
# Copies of one row that a task lists.
COPIES = 1_000_000


def _place(*columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(PLACES)).cast("int")


def ring(spark: SparkSession, shards: int, nodes: int = NODES) -> DataFrame:
    """The arcs of the ring: ``arc`` (number), its ``shard``, and ``start`` and ``end``, its first and last place."""
    # The ring has a bounded size, so one task may order it.
    node = (spark.range(shards * nodes)
            .select(F.floor(F.col("id") / nodes).cast("int").alias("shard"), _place(F.lit("node"), F.col("id")).alias("end"))
            .groupBy("end").agg(F.min("shard").alias("shard")))
    around = Window.orderBy("end")
    arcs = node.select((F.row_number().over(around) - 1).alias("arc"), "shard", "end",
                       (F.lag("end", 1, -1).over(around) + 1).alias("start"))
    # Places after the last node belong to the first one.
    last = F.max("end").over(Window.partitionBy())
    more = arcs.select("arc", "shard", (last + 1).alias("start"), F.lit(PLACES - 1).alias("end")).where("arc = 0 and start <= end")
    return arcs.select("arc", "shard", "start", "end").unionByName(more)


def _settled(arcs: DataFrame, shards: int, slack: float) -> DataFrame:
    """Adds ``pieces`` to ``arc``, ``shard`` and ``n``: which ranks of its rows go to which shard, and to which slots.

    In each turn, the rows still left go to the next shard clockwise with room.  All
    of them find a place unless a shard has been filled, so turns are at most ``shards``.
    """
    spark, clockwise = arcs.sparkSession, Window.orderBy("arc")
    total = arcs.agg(F.sum("n")).first()[0] or 0
    most = -int(-total * (1 + slack) // shards)
    # Without slack, rooms add up to the number of rows and differ by one at most.
    room = F.when(F.col("shard") < total % shards, total // shards + 1).otherwise(total // shards)
    rooms = spark.range(shards).select(F.col("id").cast("int").alias("shard")).select(
        "shard", (F.greatest(room, F.lit(most)) if slack else room).cast("long").alias("room"))
    state = stored(arcs.withColumn("placed", F.lit(0).cast("long"))
                   .withColumn("pieces", F.expr("cast(array() as array<struct<first:bigint,shard:int,slot:bigint,n:bigint>>)")),
                   "shards")
    while not state.where("placed < n").isEmpty():
        used = (state.select(F.explode("pieces").alias("piece")).groupBy("piece.shard").agg(F.sum("piece.n").alias("used")))
        free = rooms.join(used, "shard", "left").select("shard", F.coalesce("used", F.lit(0)).alias("used"), "room")
        open_ = F.when(F.col("used") < F.col("room"), F.struct("shard", "used", "room"))
        ahead = F.first(open_, ignorenulls=True)
        target = F.coalesce(ahead.over(clockwise.rowsBetween(0, Window.unboundedFollowing)),
                            ahead.over(clockwise.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        coming = state.join(free, "shard").withColumn("target", target).withColumn("left", F.col("n") - F.col("placed"))
        earlier = F.sum("left").over(Window.partitionBy("target.shard").orderBy("arc")) - F.col("left")
        slot = F.col("target.used") + earlier
        taken = F.greatest(F.lit(0), F.least("left", F.col("target.room") - slot))
        piece = F.struct(F.col("placed").alias("first"), F.col("target.shard").alias("shard"),
                         F.col("slot"), F.col("taken").alias("n"))
        state = stored(coming.withColumn("slot", slot).withColumn("taken", taken).select(
            "arc", "shard", "n", (F.col("placed") + F.col("taken")).alias("placed"),
            F.when(F.col("taken") > 0, F.array_append("pieces", piece)).otherwise(F.col("pieces")).alias("pieces")), "shards")
    return state


def sharded(rows: DataFrame, key: str, shards: int, nodes: int = NODES, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's number in its shard, counted from 0.

    Without ``slack`` the shards' row counts differ by one at most; with it, a shard may
    hold that share more than the average, and fewer rows move when shards are added.
    Pass only the columns that are needed to tell rows apart: they are shuffled.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    counted = stored(rows.select(_place(F.lit("row"), F.col(key)).alias("place"), F.col(key).alias("key"),
                                 F.struct(*kept).alias("row"))
                     .groupBy("place", "key", "row").agg(F.count("*").alias("copies")), "shards")
    places = (ring(spark, shards, nodes).select("arc", "shard", F.explode(F.sequence("start", "end")).alias("place"))
              .join(counted.groupBy("place").agg(F.sum("copies").alias("n")), "place"))
    inside = Window.partitionBy("arc").orderBy("place")
    places = stored(places.withColumn("before", F.sum("n").over(inside) - F.col("n")), "shards")
    arcs = ring(spark, shards, nodes).groupBy("arc", "shard").count().drop("count").join(
        places.groupBy("arc").agg(F.sum("n").alias("n")), "arc", "left").fillna(0, ["n"])
    pieces = _settled(arcs, shards, slack).select("arc", "pieces")

    order = Window.partitionBy("place").orderBy("key", "row")
    ranked = (counted.withColumn("rank", F.sum("copies").over(order) - F.col("copies"))
              .join(places.join(pieces, "arc").select("place", "before", "pieces"), "place")
              .withColumn("rank", F.col("rank") + F.col("before")))
    # A row with very many copies is listed by several tasks.
    listed = (ranked.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPIES).cast("long"))))
              .repartition("place", "chunk")
              .withColumn("copy", F.explode(F.sequence("chunk", F.least(F.col("chunk") + COPIES, F.col("copies")) - 1)))
              .withColumn("rank", F.col("rank") + F.col("copy")))
    piece = F.element_at(F.filter("pieces", lambda p: p["first"] <= F.col("rank")), -1)
    return (listed.withColumn("piece", piece)
            .select("row.*", "piece.shard", (F.col("piece.slot") + F.col("rank") - F.col("piece.first")).alias("slot")))
