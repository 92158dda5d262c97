"""Word jobs: tokens, counts, n-grams, merged partial counts, hashtags, top words."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.functions.hashtags import parse_hashtags
from hustings.operators import sentiment as S
from hustings.operators import words as W
from hustings.plans.common import Inputs, explode_parties, latest_per_id, latest_with_parties
from hustings.session import new_output_dir, shared_dir
from hustings.sources import collections as C
from hustings.sources import sinks, tables


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word token of every post row, with its position in the text."""
    posts = tables.posts(spark, data_dir).select("id", "source_file", "collected_at", "tweet")
    return W.tokens(posts, ["id", "source_file", "collected_at"]).select(
        "id", "source_file", "collected_at", F.col("pos_in_text").cast("int"), "word")


def _write_and_read_counts(spark: SparkSession, counts: DataFrame, key: str, job: str
                           ) -> DataFrame:
    """Store the counts as Parquet, write ``<n> <key>`` lines beside, return the table."""
    out = new_output_dir(spark, job)
    table_path = os.path.join(out, "table")
    counts.write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    sinks.write_text_lines(sinks.count_first_lines(table, key), os.path.join(out, "lines"))
    return table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all post rows; also written as ``<n> <word>`` lines."""
    posts = tables.posts(spark, data_dir).select("tweet")
    return _write_and_read_counts(spark, W.word_counts(posts), "word", "word_count")


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every pair of consecutive tokens over all post rows."""
    posts = tables.posts(spark, data_dir).select("tweet")
    return W.gram_counts(posts, 2)


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``<key> <count>`` lines of several runs; also written as ``<n> <key>`` lines."""
    lines = tables.count_lines(spark, data_dir).select("line")
    return _write_and_read_counts(spark, W.merge_count_lines(lines), "key",
                                  "merge_partial_counts")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: distinct posts using it and total uses, from each post's latest row."""
    posts = tables.posts(spark, data_dir).select("id", "hashtags", "collected_at", "source_file")
    latest = latest_per_id(posts, ["id", "hashtags"])
    tags = latest.select("id", F.explode(parse_hashtags(F.col("hashtags"))).alias("hashtag"))
    # Two plain aggregations instead of a distinct count: both combine map-side.
    per_post = tags.groupBy("hashtag", "id").agg(F.count(F.lit(1)).alias("uses"))
    return per_post.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_posts"),
                                           F.sum("uses").alias("n_uses"))


def top_positive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each province's positive leader, the ``k`` most frequent words of its positive posts."""
    inp = Inputs(spark, data_dir)
    cells = C.province_cells(spark, C.MAP_PROVINCES, inp.parties())
    rows = C.cell_rows(inp.posts().select("source_file", "tweet"), cells, broadcast_cells=True)
    labelled = S.with_label(rows, inp.lexicon())
    # Inside the explode, the condition does not repeat the scoring (see word_counts).
    words = F.posexplode(F.when(F.col("label") == "pos", text.word_tokens(F.col("tweet"))))
    cell = [F.col("region").alias("province"), "party", "party_ord"]
    # A post is counted at its first word, so one pass over the posts gives leaders and words.
    shared_dir(spark)
    counts = (labelled.select(*cell, words.alias("_place", "word")).groupBy("province", "party", "party_ord", "word")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_place") == 0).alias("_posts")).checkpoint())
    leaders = S.positive_leader(counts.groupBy("province", "party", "party_ord").agg(F.sum("_posts").alias("pos")), "province")
    # Leaders are one row per province at most: a bounded broadcast.
    led = counts.join(F.broadcast(leaders.select("province", "party")), ["province", "party"], "left_semi")
    return W.top_k(led, ["province", "party"], k).select("province", "party", "rank", "word", "n")


def party_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per party, the ``k`` most frequent words of the distinct posts mentioning it."""
    inp = Inputs(spark, data_dir)
    posts = inp.posts().select("id", "tweet", "collected_at", "source_file")
    parties = inp.parties()
    # A post belongs to a party that any of its rows mentions.
    tagged = explode_parties(latest_with_parties(posts, parties, ["tweet"]), parties)
    wc = W.word_counts(tagged, ["party"])
    return W.top_k(wc, ["party"], k).select("party", "rank", "word", "n")


def word_count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences per region named by the collection file (else the searched place)."""
    inp = Inputs(spark, data_dir)
    posts = inp.posts().select("source_file", "near", "tweet")
    decoded = posts.withColumn(
        "region", C.decode_region_party(F.col("source_file"), F.col("near"),
                                        inp.parties())["region"])
    return W.word_counts(decoded.where(F.col("region").isNotNull()), ["region"])
