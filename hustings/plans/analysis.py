"""Corpus-wide analyses: party sentiment, volume, engagement, topics, data quality.

Post-level analyses read each post once from its latest row.  Where a post's
parties come from any of its rows, one aggregation on ``id`` computes both the
latest row (``max_by``) and the party bit mask (``bit_or``); both are partial
aggregates, so copies of one post are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.functions.misc import MS_PER_DAY, arrived_late, epoch_ms, utc_day, utc_month
from hustings.operators import sentiment as S
from hustings.plans.common import Inputs, explode_parties, judged_posts, latest_with_parties
from hustings.sources import collections as C

# The values people raise, as search topics.
TOPICS = ("housing", "tax", "insurance")

# The collection window of the area searches.
COLLECTION_SINCE = "2015-10-21 00:00:00"
COLLECTION_UNTIL = "2019-10-21 00:00:00"
LATE_AFTER_MS = MS_PER_DAY


def _labelled_posts(spark: SparkSession, data_dir: str, columns: list[str],
                    topics: tuple[str, ...] = ()) -> DataFrame:
    """One row per post id and party it mentions: latest-row ``columns``, ``label`` and ``topics``."""
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    return explode_parties(judged_posts(inp, parties, columns, topics), parties)


def party_sentiment_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party: label counts of the distinct posts that mention it, corpus-wide."""
    counts = S.label_counts(_labelled_posts(spark, data_dir, []), ["party"])
    return counts.select("party", "n", "pos", "neg", "neut",
                         S.share(F.col("pos"), F.col("n")).alias("pos_share"))


def engagement_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party and label: distinct posts and their summed likes, retweets and replies."""
    posts = _labelled_posts(spark, data_dir, ["likes_count", "retweets_count", "replies_count"])
    return posts.groupBy("party", "label").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("likes_count").alias("likes"),
        F.sum("retweets_count").alias("retweets"),
        F.sum("replies_count").alias("replies"))


def daily_party_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and party: distinct posts mentioning it and distinct users among them."""
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    posts = inp.posts().select("id", "tweet", "created_at", "user_id", "collected_at",
                               "source_file")
    latest = latest_with_parties(posts, parties, ["created_at", "user_id"])
    tagged = explode_parties(latest, parties).withColumn("day", utc_day(F.col("created_at")))
    # Distinct users per (day, party) as a second plain aggregation.
    per_user = tagged.groupBy("day", "party", "user_id").agg(F.count(F.lit(1)).alias("k"))
    return per_user.groupBy("day", "party").agg(F.sum("k").alias("n_posts"),
                                                F.count(F.lit(1)).alias("n_users"))


def politically_active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of posting users who mention any party at least once."""
    inp = Inputs(spark, data_dir)
    terms = [t for p in inp.parties() for t in p.terms]
    flagged = inp.posts().select(
        "user_id", text.mentions_any(text.match_text(F.col("tweet")), terms).alias("active"))
    users = flagged.groupBy("user_id").agg(F.max(F.col("active").cast("int")).alias("a"))
    return users.agg(F.count(F.lit(1)).alias("n_users"),
                     F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_active")
                     ).select("n_users", "n_active",
                              S.share(F.col("n_active"), F.col("n_users")).alias("share"))


def topic_sentiment(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = TOPICS
                    ) -> DataFrame:
    """Per topic and party: label counts of distinct posts about the topic mentioning the party."""
    posts = _labelled_posts(spark, data_dir, [], topics)
    return S.label_counts(posts.withColumn("topic", F.explode("topics")), ["topic", "party"])


def cross_cell_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids stored in two or more collection files, with those files."""
    pairs = Inputs(spark, data_dir).posts().select("id", "source_file").distinct()
    files = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_files"),
                                    F.sort_array(F.collect_list("source_file")).alias("files"))
    return files.where(F.col("n_files") >= 2)


def collection_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection file: rows, repeated rows, ids, missing text, out-of-window, late, no point.

    Copies share ``(source_file, id, collected_at)``, so three stacked
    aggregations count rows, distinct rows and distinct ids; each combines
    map-side, so a file holding a third of all rows is never one task's load.
    """
    lo, hi = epoch_ms(COLLECTION_SINCE), epoch_ms(COLLECTION_UNTIL)
    posts = Inputs(spark, data_dir).posts()
    created = F.col("created_at")
    flags = posts.select(
        "source_file", "id", "collected_at",
        (F.col("tweet").isNull() | (F.col("tweet") == "")).cast("int").alias("null_text"),
        ((created < lo) | (created >= hi)).cast("int").alias("outside"),
        arrived_late(created, F.col("collected_at"), LATE_AFTER_MS).cast("int").alias("late"),
        (F.col("lat").isNull() | F.col("lon").isNull()).cast("int").alias("no_coords"))
    sums = ["null_text", "outside", "late", "no_coords"]
    per_row = flags.groupBy("source_file", "id", "collected_at").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in sums])
    per_id = per_row.groupBy("source_file", "id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(c).alias(c) for c in sums])
    per_file = per_id.groupBy("source_file").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("ids"), *[F.sum(c).alias(c) for c in sums])
    return per_file.select(
        "source_file", "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        "ids", *[F.col(c).cast("bigint").alias(c) for c in sums])


def sentiment_shift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province cell and UTC month: positive and negative shares and the positive shift.

    The shift compares with the latest earlier month that has rows; the window
    is partitioned by cell, whose size is the number of months.
    """
    inp = Inputs(spark, data_dir)
    cells = C.province_cells(spark, C.MAP_PROVINCES, inp.parties())
    rows = C.cell_rows(inp.posts().select("source_file", "tweet", "created_at"), cells,
                       broadcast_cells=True)
    labelled = S.with_label(rows, inp.lexicon()).withColumn("month",
                                                             utc_month(F.col("created_at")))
    counts = S.label_counts(labelled, ["region", "party", "month"])
    shares = counts.select(
        F.col("region").alias("province"), "party", "month", "n",
        S.share(F.col("pos"), F.col("n")).alias("pos_share"),
        S.share(F.col("neg"), F.col("n")).alias("neg_share"))
    w = Window.partitionBy("province", "party").orderBy("month")
    return shares.withColumn("pos_shift", F.col("pos_share") - F.lag("pos_share").over(w))
