"""Batch ingest and upsert of post records into managed Parquet tables.

``ingest`` writes a clean table partitioned by region and party plus a
quarantine of rejected rows; it overwrites the whole table, so a rerun or a
rerun after a failed attempt yields the same table (Spark's commit protocol
publishes output only when the job succeeds).

``upsert`` keeps a master table keyed by ``(source_file, id)`` with each key's
latest-collected version, hashed into buckets that split as they grow.  Each merge
rewrites only the buckets its batch touches, as a new version folder, then records
them in a small manifest; readers take each bucket's latest recorded version, so a merge
that dies half-way leaves the previous versions current, and the next merge
rewrites the unrecorded folder.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import schemas
from hustings.operators import ingest as I
from hustings.operators.parties import Party
from hustings.plans.common import Inputs
from hustings.session import new_output_dir

UPSERT_KEY = ["source_file", "id"]


def ingest(spark: SparkSession, posts: DataFrame, parties: list[Party], table_path: str,
           quarantine_path: str) -> DataFrame:
    """Validate ``posts``, store rejects with a reason, write the clean table; return it."""
    checked = I.with_reason(posts)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    good = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(I.RECORD_KEY)
    (I.typed_posts(good, parties).hint("rebalance", "region", "party")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("region", "party").parquet(table_path))
    return spark.read.schema(schemas.CLEAN_POSTS).parquet(table_path).select(*I.clean_columns())


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post table of ``data_dir`` into a fresh clean table."""
    inp = Inputs(spark, data_dir)
    out = new_output_dir(spark, "ingest_posts")
    return ingest(spark, inp.posts(), inp.parties(), os.path.join(out, "posts"),
                  os.path.join(out, "quarantine"))


# Buckets of a new master table: a merge rewrites only the buckets its batch touches.
UPSERT_BUCKETS = 64
# A bucket with more rows than this is split when it is next rewritten.
BUCKET_ROWS = 2_000_000
# About as many rows of a bucket go to one task.
TASK_ROWS = 500_000
_MANIFEST_SCHEMA = "version long, n_buckets int, bucket int, n_rows long, split boolean"


class Bucket(NamedTuple):
    """The keys whose hash leaves ``bucket`` when divided by ``n_buckets``, as one version stored them."""

    n_buckets: int
    bucket: int
    version: int = 0
    n_rows: int = 0

    def path(self, master_path: str) -> str:
        return os.path.join(master_path, f"v={self.version:08d}", f"n_buckets={self.n_buckets}",
                            f"bucket={self.bucket}")

    def parts(self, most_rows: int) -> list[Bucket]:
        """Buckets that share out this one's keys: itself, or twice as many until each is small enough."""
        parts = 1
        while self.n_rows > parts * most_rows:
            parts *= 2
        return [Bucket(self.n_buckets * parts, self.bucket + k * self.n_buckets) for k in range(parts)]


def _bucket_of(buckets: list[Bucket]) -> F.Column:
    """``struct<n_buckets, bucket>`` of the one that holds a row's key; null if none does."""
    numbers: dict[int, list[int]] = {}
    for b in buckets:
        numbers.setdefault(b.n_buckets, []).append(b.bucket)
    key = F.xxhash64(*[F.col(c) for c in UPSERT_KEY])
    return F.coalesce(*[F.when(F.pmod(key, F.lit(n)).isin(some), F.struct(
        F.lit(n).alias("n_buckets"), F.pmod(key, F.lit(n)).cast("int").alias("bucket"))) for n, some in numbers.items()])


def current_buckets(spark: SparkSession, master_path: str) -> list[Bucket]:
    """The buckets that make up the master table now; none before any merge."""
    log = os.path.join(master_path, "_manifest")
    try:
        rows = (spark.read.schema(_MANIFEST_SCHEMA).json(log).groupBy("n_buckets", "bucket")
                .agg(F.max("version").alias("version"), F.max_by("n_rows", "version").alias("n_rows"),
                     F.max("split").alias("split")).where(~F.col("split")).drop("split").collect())
    except AnalysisException as exc:  # no manifest yet: an empty master
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return [Bucket(**r.asDict()) for r in rows]


def _read_buckets(spark: SparkSession, master_path: str, buckets: list[Bucket]) -> DataFrame:
    paths = [b.path(master_path) for b in buckets if b.n_rows]
    if not paths:
        return spark.createDataFrame([], schemas.POSTS)
    return spark.read.schema(schemas.POSTS).parquet(*paths)


def read_master(spark: SparkSession, master_path: str) -> DataFrame:
    """The current master table."""
    return _read_buckets(spark, master_path, current_buckets(spark, master_path))


def _news(spark: SparkSession, master_path: str, buckets: list[Bucket], rows: DataFrame) -> DataFrame:
    """Keys of ``rows`` that the master lacks or has an earlier version of; no other column is read."""
    if not buckets:
        return rows.select(*UPSERT_KEY)
    batch = rows.groupBy(*UPSERT_KEY).agg(F.max("collected_at").alias("_new"))
    old = _read_buckets(spark, master_path, buckets).select(*[F.col(k).alias(f"_{k}") for k in UPSERT_KEY],
                                                            F.col("collected_at").alias("_old"), F.lit(True).alias("_known"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in UPSERT_KEY]
    return (batch.join(old, same, "left").where(F.col("_known").isNull() | (F.col("_new") > F.col("_old")))
            .select(*UPSERT_KEY))


def upsert(spark: SparkSession, master_path: str, batch: DataFrame,
           n_buckets: int = UPSERT_BUCKETS, most_rows: int = BUCKET_ROWS) -> DataFrame:
    """Merge ``batch`` into the master: per key, the row with the greatest ``collected_at``.

    Keys are hashed into buckets, ``n_buckets`` in a new master.  Only the buckets that the
    batch brings news for are read, merged and written as a new version; those with over
    ``most_rows`` rows are split as they are written, so a growing master does not make
    merges slower.  A manifest records the new buckets after the write succeeds, all
    at once, so a merge that dies half-way leaves the previous ones current.
    Re-applying a batch writes nothing, and an older version never replaces a newer one.
    """
    cols = schemas.POSTS.names
    rows = batch.select(*cols)
    before = current_buckets(spark, master_path)
    buckets = before or [Bucket(n_buckets, b) for b in range(n_buckets)]
    found = {tuple(r.b): r.n for r in _news(spark, master_path, before, rows)
             .groupBy(_bucket_of(buckets).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()}
    touched = [b for b in buckets if b[:2] in found] if before else buckets
    if not touched:
        return read_master(spark, master_path)
    parts = {b: b.parts(most_rows) for b in touched}
    new = [part for some in parts.values() for part in some]

    # One shuffle brings the rows of a key together and the rows of a bucket to few tasks.
    place = ["n_buckets", "bucket", "_share"]
    most = max((b.n_rows + found.get(b[:2], 0)) // len(some) for b, some in parts.items())
    share = F.pmod(F.xxhash64(*UPSERT_KEY, F.lit("share")), F.lit(most // TASK_ROWS + 1))
    payload = F.struct(*[F.col(c) for c in cols])
    merged = (_read_buckets(spark, master_path, touched).unionByName(rows)
              .withColumn("_b", _bucket_of(new)).where(F.col("_b").isNotNull())
              .select(*cols, "_b.*", share.alias("_share")).repartition(*place)
              .groupBy(*place, *UPSERT_KEY).agg(F.max_by(payload, F.col("collected_at")).alias("r"))
              .select("r.*", "n_buckets", "bucket"))
    version = max((b.version for b in buckets), default=0) + 1
    folder = os.path.join(master_path, f"v={version:08d}")
    merged.write.mode("overwrite").partitionBy("n_buckets", "bucket").parquet(folder)
    sizes = {tuple(r)[:2]: r[2] for r in spark.read.schema(merged.schema).parquet(folder)
             .groupBy("n_buckets", "bucket").count().collect()}
    log = [(version, *b[:2], sizes.get(b[:2], 0), False) for b in new]
    log += [(version, *b[:2], 0, True) for b, some in parts.items() if len(some) > 1]
    spark.createDataFrame(log, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(
        os.path.join(master_path, "_manifest"))
    return read_master(spark, master_path)


def upsert_posts(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Merge the post table as ``n_batches`` batches of collection time, out of order.

    The batches are contiguous ranges of ``collected_at`` cut at approximate
    quantiles; they are applied newest first and the newest is applied twice,
    so the result also shows that order and replays do not matter.
    """
    posts = Inputs(spark, data_dir).posts()
    micros = F.unix_micros(F.col("collected_at"))
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = posts.select(micros.alias("_us")).approxQuantile("_us", probs, 0.001)
    edges = [None, *sorted(set(int(c) for c in cuts)), None]
    batches = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= F.lit(lo))
        if hi is not None:
            cond = cond & (micros < F.lit(hi))
        batches.append(posts.where(cond))
    master = os.path.join(new_output_dir(spark, "upsert_posts"), "master")
    result = None
    for batch in [*reversed(batches), batches[-1]]:
        result = upsert(spark, master, batch)
    return result
