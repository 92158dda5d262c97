"""Structured Streaming jobs over post files as they arrive.

Every job reads a folder (or file pattern) of post Parquet files with the
declared schema, keeps its progress and state in a checkpoint folder, and is
started with an ``availableNow`` trigger by the ``run_*`` helpers: it
processes whatever has arrived, in as many micro-batches as the source
limits allow, and stops.  Started again with the same checkpoint it resumes
where it stopped, so nothing is lost or counted twice.

* Jobs write through ``foreachBatch`` into a folder named after
  the batch id, so a replayed batch rewrites the same files instead of adding
  to them; readers sum (or take the latest of) the batch folders.
* Files may arrive in any order.  Stream state is bounded by a watermark on the time
  of arrival, which no new row can be behind, so no row is ever dropped for
  what earlier files held.  Within that time repeats of a post are merged in
  the state; readers merge what arrived further apart.
* "Each post once, from its earliest-collected row" is a stateful
  aggregation (``min_by`` over the storage time, in update mode).  Its output keeps
  the post's id and storage time, and readers take the earliest row stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hustings import schemas
from hustings.functions import text
from hustings.functions.misc import arrived_late, utc_day, utc_hour
from hustings.functions.sentiment import Lexicon
from hustings.operators import ingest as I
from hustings.operators import sentiment as S
from hustings.operators.parties import Party, parties_of_mask, party_mask
from hustings.sources import collections as C

# A post stored more than this long after it was posted is late and ignored.
LATE_AFTER_MS = 86_400_000
# Rows that arrive within this time of each other are merged in the stream's state.
MERGE_DELAY = "1 hour"
MERGE_WINDOW = "1 day"
# Days of posts that are counted together.
PERIOD_DAYS = 28


def post_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A stream of post rows from the Parquet files at ``source``."""
    reader = spark.readStream.schema(schemas.POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _await(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def with_arrival(stream: DataFrame) -> DataFrame:
    """``stream`` with a watermark on ``_arrival``, the time of the micro-batch (a replay keeps it)."""
    return stream.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", MERGE_DELAY)


def first_rows(stream: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, ``collected_at`` and ``values`` of its earliest-collected row of late.

    A stateful streaming aggregation in update mode.  Keys are grouped with the
    window they arrive in, so the watermark drops their state once it has passed.
    """
    return (with_arrival(stream)
            .groupBy(F.window("_arrival", MERGE_WINDOW).alias("_window"), *keys)
            .agg(F.min("collected_at").alias("collected_at"),
                 *[F.min_by(v, "collected_at").alias(v) for v in values])
            .drop("_window"))


def _earliest(stored: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key over all micro-batches: the earliest-collected one."""
    return stored.groupBy(*keys).agg(*[F.min_by(v, "collected_at").alias(v) for v in values])


def _store(out: str):
    """Write a micro-batch under its id, so that a replay overwrites it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(out, batch_id))
    return write


def _replace(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` partitioned by ``keys``, replacing the partitions it holds and no others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def _batch_folder(out: str, batch_id: int) -> str:
    return os.path.join(out, f"batch={batch_id:012d}")


def run_ingest(spark: SparkSession, source: str, parties: list[Party], table_path: str,
               quarantine_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Validate, deduplicate and append posts to a table partitioned by region and party.

    Copies within a micro-batch are merged as it is written; :func:`read_ingested` merges
    those of different micro-batches, so the stream keeps no posts in its state.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        clean = I.typed_posts(batch.dropDuplicates(I.RECORD_KEY), parties)
        # Without it, every task would write a small file for each region and party.
        (clean.hint("rebalance", "region", "party").write.mode("overwrite")
         .partitionBy("region", "party").parquet(_batch_folder(table_path, batch_id)))

    checked = I.with_reason(post_stream(spark, source, max_files_per_trigger))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    q_good = (good.writeStream.foreachBatch(append)
              .option("checkpointLocation", os.path.join(checkpoint, "clean"))
              .outputMode("append").trigger(availableNow=True).start())
    q_bad = (checked.where(F.col("reason").isNotNull()).writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
             .outputMode("append").trigger(availableNow=True).start(quarantine_path))
    _await(q_good, q_bad)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested posts; copies that arrived far apart count once."""
    return (spark.read.schema(schemas.CLEAN_POSTS).parquet(table_path)
            .select(*I.clean_columns()).dropDuplicates(I.RECORD_KEY))


def run_word_count(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Keep running word counts; each batch writes the words whose count changed."""
    words = post_stream(spark, source, max_files_per_trigger).select(
        F.explode(text.word_tokens(F.col("tweet"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    q = (counts.writeStream.outputMode("update").foreachBatch(_store(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _await(q)


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: each word's value from the latest batch that updated it."""
    updates = spark.read.parquet(out)
    return updates.groupBy("word").agg(F.max_by("n", "batch").alias("n"))


_CELL_POST = ["province", "party", "party_ord", "id"]
_PERIOD_COUNTS = ("province string, party string, party_ord int, n bigint, pos bigint, neg bigint, "
                "neut bigint, period bigint")


def _counted_province_posts(stream: DataFrame, cells: DataFrame, lex: Lexicon) -> DataFrame:
    """Province-file rows that are not late, each post once per cell: its keys,
    ``collected_at``, ``day`` and ``label``."""
    rows = C.cell_rows(stream.select("id", "source_file", "tweet", "created_at",
                                     "collected_at"), cells, broadcast_cells=True)
    on_time = rows.where(~arrived_late(F.col("created_at"), F.col("collected_at"),
                                       LATE_AFTER_MS))
    labelled = (S.with_label(on_time, lex)
                .withColumn("day", utc_day(F.col("created_at")))
                .withColumnRenamed("region", "province"))
    return first_rows(labelled, _CELL_POST, ["day", "label"])


def read_region_sentiment(spark: SparkSession, out: str) -> DataFrame:
    """Daily label counts per province cell over the posts so far."""
    posts = _earliest(spark.read.parquet(out), _CELL_POST, ["day", "label"])
    return S.label_counts(posts, ["day", "province", "party"])


def run_region_sentiment(spark: SparkSession, source: str, parties: list[Party], lex: Lexicon,
                         out: str, checkpoint: str,
                         provinces: tuple[str, ...] = C.MAP_PROVINCES,
                         max_files_per_trigger: int | None = None) -> None:
    """Daily label counts per province cell, kept up to date as posts arrive."""
    cells = C.province_cells(spark, provinces, parties)
    posts = _counted_province_posts(post_stream(spark, source, max_files_per_trigger), cells,
                                    lex)
    q = (posts.writeStream.outputMode("update").foreachBatch(_store(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _await(q)


def run_region_winner(spark: SparkSession, source: str, parties: list[Party], lex: Lexicon,
                      out: str, checkpoint: str,
                      provinces: tuple[str, ...] = C.MAP_PROVINCES,
                      max_files_per_trigger: int | None = None) -> None:
    """Each province's current leader by positive posts.

    Labels are stored by the period of four weeks in which their posts were written.  A
    micro-batch counts the periods it brings posts of once more and leaves all others as
    they are, so its work does not grow with the history.  The standing, a sum over
    periods, is appended to ``out/history`` under the batch id and written to ``out/current``.
    """
    cells = C.province_cells(spark, provinces, parties)
    posts = _counted_province_posts(post_stream(spark, source, max_files_per_trigger), cells,
                                    lex)
    posts_dir, counts_dir = os.path.join(out, "posts"), os.path.join(out, "counts")
    # Creates the table; periods that are already there stay.
    _replace(spark.createDataFrame([], _PERIOD_COUNTS), counts_dir, "period")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn("period", F.floor(F.unix_date("day") / PERIOD_DAYS)).withColumn("batch", F.lit(batch_id)).persist()
        # A replay writes the same periods and the same batch again.
        _replace(dated.hint("rebalance", "period"), posts_dir, "period", "batch")
        periods = [r.period for r in dated.select("period").distinct().collect()]
        if periods:
            stored = (spark.read.option("basePath", posts_dir).schema(dated.schema)
                      .parquet(*[os.path.join(posts_dir, f"period={p}") for p in periods]))
            counts = S.label_counts(_earliest(stored, ["period", *_CELL_POST], ["label"]), ["period", *_CELL_POST[:3]])
            _replace(counts, counts_dir, "period")
        dated.unpersist()
        totals = (spark.read.schema(_PERIOD_COUNTS).parquet(counts_dir).groupBy(*_CELL_POST[:3])
                  .agg(F.sum("pos").alias("pos")))
        leaders = S.positive_leader(totals, "province").select("province", "party", "pos")
        leaders.write.mode("overwrite").parquet(
            os.path.join(out, "history", f"batch={batch_id:012d}"))
        leaders.write.mode("overwrite").parquet(os.path.join(out, "current"))

    q = (posts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _await(q)


def run_party_mentions_hourly(spark: SparkSession, source: str, parties: list[Party],
                              out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Distinct posts per UTC hour and party they mention, as posts arrive.

    A post's parties come from its earliest-collected on-time row.
    """
    stream = post_stream(spark, source, max_files_per_trigger).select(
        "id", "tweet", "created_at", "collected_at")
    on_time = (stream.where(~arrived_late(F.col("created_at"), F.col("collected_at"),
                                          LATE_AFTER_MS))
               .withColumn("_match", text.match_text(F.col("tweet")))
               .withColumn("party_mask", party_mask(F.col("_match"), parties))
               .withColumn("hour", utc_hour(F.col("created_at"))))
    first = first_rows(on_time, ["id"], ["hour", "party_mask"])
    q = (first.writeStream.outputMode("update").foreachBatch(_store(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _await(q)


def read_party_mentions_hourly(spark: SparkSession, out: str, parties: list[Party]) -> DataFrame:
    """Distinct posts per hour and party over the posts so far."""
    posts = _earliest(spark.read.parquet(out), ["id"], ["hour", "party_mask"])
    tagged = posts.select("hour", F.explode(parties_of_mask(F.col("party_mask"), parties)).alias("_p"))
    return (tagged.groupBy("hour", F.col("_p.party").alias("party"))
            .agg(F.count(F.lit(1)).alias("n_posts")))
