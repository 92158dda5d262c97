"""The streaming jobs run over a folder of tables: each call streams the post
table to its end from a fresh checkpoint and returns the resulting table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.plans.common import Inputs
from hustings.session import new_output_dir
from hustings.sources.tables import stream_path
from hustings.streaming import jobs as J


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = new_output_dir(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the post table through validation into a partitioned clean table."""
    inp = Inputs(spark, data_dir)
    out, ckpt = _dirs(spark, "stream_ingest_posts")
    table, quarantine = os.path.join(out, "posts"), os.path.join(out, "quarantine")
    J.run_ingest(spark, stream_path(data_dir, "posts"), inp.parties(), table, quarantine, ckpt)
    return J.read_ingested(spark, table)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept by a stateful stream over the post table."""
    out, ckpt = _dirs(spark, "streaming_word_count")
    J.run_word_count(spark, stream_path(data_dir, "posts"), out, ckpt)
    return J.read_word_count(spark, out)


def live_region_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily province sentiment counts from a stream, each post once per cell, late rows out."""
    inp = Inputs(spark, data_dir)
    out, ckpt = _dirs(spark, "live_region_sentiment")
    J.run_region_sentiment(spark, stream_path(data_dir, "posts"), inp.parties(), inp.lexicon(),
                           out, ckpt)
    return J.read_region_sentiment(spark, out).select("day", "province", "party", "n", "pos",
                                                      "neg", "neut")


def live_region_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final standing of each province's leader by positive posts, maintained by a stream."""
    inp = Inputs(spark, data_dir)
    out, ckpt = _dirs(spark, "live_region_winner")
    J.run_region_winner(spark, stream_path(data_dir, "posts"), inp.parties(), inp.lexicon(),
                        out, ckpt)
    return spark.read.parquet(os.path.join(out, "current")).select(
        "province", "party", F.col("pos").cast("bigint"))


def live_party_mentions_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per hour and party, counted by a stream."""
    inp = Inputs(spark, data_dir)
    out, ckpt = _dirs(spark, "live_party_mentions_hourly")
    parties = inp.parties()
    J.run_party_mentions_hourly(spark, stream_path(data_dir, "posts"), parties, out, ckpt)
    return J.read_party_mentions_hourly(spark, out, parties).select("hour", "party", "n_posts")
