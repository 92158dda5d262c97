"""Exact nearest binary codes by incremental multi-index hashing.

Codes are cut into segments, each with its own index.  A search looks up every
segment value within radius 0 of the query's, then 1, and so on.  After radius r
in all m segments, every code within m * (r + 1) - 1 bits has been met, so a query
is finished once its k-th distance is no larger.

Results for unusual input: rows without a code are neither found nor searched
for; equal distances rank by key; fewer than k other rows give fewer results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from hustings.llm.tables import stored

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def sign_code(vector: str) -> Column:
    """A 64-bit code of the signs of a vector's components; null without a vector, an error for over 64 components."""
    bits = F.transform(vector, lambda x: F.when(x > 0, 1).otherwise(0).cast("long"))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))
    return F.when(F.size(vector) > 64, F.raise_error(F.lit("sign codes hold vectors of up to 64 components"))).otherwise(code)


def _segments() -> Column:
    return F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("code", s * SEGMENT_BITS)
                                        .bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).alias("value"))
                               for s in range(SEGMENTS)]))


def nearest(table: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", code: str = "code") -> DataFrame:
    """The ``k`` rows of ``table`` with the nearest codes for each row of ``queries``, itself left out.

    Returns ``key``, ``rank``, ``neighbour`` and ``distance``.  Repeated keys count once.
    """
    spark = table.sparkSession

    def named(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).alias("key"), F.col(code).alias("code")).dropna().distinct()

    # Of equal codes only the k + 1 smallest keys can be among a query's results.
    rank = Window.partitionBy("code").orderBy("key")
    members = stored(named(table).withColumn("n", F.row_number().over(rank)).where(F.col("n") <= k + 1)
                     .groupBy("code").agg(F.sort_array(F.collect_list("key")).alias("keys")), "codes")
    index = stored(members.select("code", "keys", _segments().alias("s")).select("code", "keys", "s.*"), "codes")
    asked = stored(named(queries), "codes")
    open_ = asked.select("code").distinct()
    best = done = None
    masks = spark.range(1 << SEGMENT_BITS).select(F.col("id").alias("mask"), F.bit_count("id").alias("radius"))
    for radius in range(SEGMENT_BITS + 1):
        # At most 2 ** SEGMENT_BITS masks exist, whatever the size of the table.
        flips = masks.where(F.col("radius") == radius).agg(F.collect_list("mask").alias("masks")).first()["masks"]
        probes = (open_.select("code", _segments().alias("s"))
                  .select(F.col("code").alias("query"), "s.segment", F.col("s.value").alias("centre"))
                  .withColumn("flip", F.explode(F.from_json(F.lit(str(flips)), "array<long>")))
                  .select("query", "segment", F.col("centre").bitwiseXOR(F.col("flip")).alias("value")))
        # Probes are many times what Spark expects of a small table, too many to broadcast.
        met = (probes.hint("merge").join(index, ["segment", "value"])
               .select("query", "code", "keys", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance")))
        if best is not None:
            met = met.unionByName(best.join(open_.select(F.col("code").alias("query")), "query", "left_semi"))
        order = Window.partitionBy("query").orderBy("distance", F.col("keys")[0], "code")
        best = stored(met.dropDuplicates(["query", "code"]).withColumn("n", F.row_number().over(order))
                      .where(F.col("n") <= k + 1).drop("n"), "codes")
        covered = SEGMENTS * (radius + 1) - 1
        near = best.where(F.col("distance") <= covered).groupBy("query").agg(F.sum(F.size("keys")).alias("near"))
        finished = near.where(F.col("near") > k).select("query")
        if radius == SEGMENT_BITS:
            finished = best.select("query").distinct()
        found = best.join(finished, "query", "left_semi")
        done = found if done is None else done.unionByName(found)
        open_ = stored(open_.join(finished, F.col("code") == F.col("query"), "left_anti"), "codes")
        if open_.isEmpty():
            break
    place = Window.partitionBy("key").orderBy("distance", "neighbour")
    return (asked.join(done.withColumnRenamed("code", "other"), F.col("code") == F.col("query"))
            .select("key", "distance", F.explode("keys").alias("neighbour")).where("key <> neighbour")
            .groupBy("key", "neighbour").agg(F.min("distance").alias("distance"))
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select(F.col("key").alias(key), "rank", "neighbour", "distance"))
