"""Streaming jobs: several micro-batches and a restart give the batch answer."""

from __future__ import annotations

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from hustings.functions.sentiment import read_lexicon
from hustings.operators import words as W
from hustings.operators.parties import read_parties
from hustings.plans import ingest as batch_ingest
from hustings.sources import tables
from hustings.streaming import jobs as J


def _chunked_source(spark, small_dir, folder, n_chunks=4):
    """Write the post table as files in stored order, by file and newest first; return their paths."""
    posts = tables.posts(spark, small_dir)
    ordered = posts.withColumn("_k", F.ntile(n_chunks).over(Window.orderBy("source_file", F.desc("created_at"), "id", "collected_at")))
    paths = []
    for k in range(1, n_chunks + 1):
        part = os.path.join(folder, f"staging-{k}")
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(part)
        paths.append(part)
    return paths


def _publish(spark, staging, source, k):
    # Move one chunk into the watched folder as a single new file.
    df = spark.read.parquet(staging)
    df.coalesce(1).write.mode("append").parquet(source)
    time.sleep(1.1)


def test_ingest_and_word_count_resume(spark, small_dir, scratch):
    parties = read_parties(tables.parties(spark, small_dir))
    staging = _chunked_source(spark, small_dir, scratch)
    source = os.path.join(scratch, "incoming")
    out = {name: os.path.join(scratch, name) for name in ("clean", "bad", "words", "ck1", "ck2")}
    for k, chunk in enumerate(staging):
        _publish(spark, chunk, source, k)
        if k in (1, 3):
            # Two runs with the same checkpoints: the second resumes.
            J.run_ingest(spark, source, parties, out["clean"], out["bad"], out["ck1"],
                         max_files_per_trigger=1)
            J.run_word_count(spark, source, out["words"], out["ck2"], max_files_per_trigger=1)
    streamed = J.read_ingested(spark, out["clean"])
    batch = batch_ingest.ingest(spark, tables.posts(spark, small_dir), parties,
                                os.path.join(scratch, "b1"), os.path.join(scratch, "b2"))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    # The stream keeps no posts in its state, and a micro-batch has one file for each region and party.
    assert not os.path.exists(os.path.join(out["ck1"], "clean", "state"))
    for folder, _, files in os.walk(out["clean"]):
        assert sum(f.endswith(".parquet") for f in files) <= 1, folder
    words = {r.word: r.n for r in J.read_word_count(spark, out["words"]).collect()}
    exact = {r.word: r.n for r in W.word_counts(tables.posts(spark, small_dir)).collect()}
    assert words == exact


def test_live_counts_resume_equal_single_pass(spark, small_dir, scratch):
    parties = read_parties(tables.parties(spark, small_dir))
    lex = read_lexicon(tables.lexicon(spark, small_dir))
    staging = _chunked_source(spark, small_dir, scratch, n_chunks=3)
    source = os.path.join(scratch, "incoming")
    for k, chunk in enumerate(staging):
        _publish(spark, chunk, source, k)
        J.run_region_sentiment(spark, source, parties, lex, os.path.join(scratch, "multi"),
                               os.path.join(scratch, "ck"), max_files_per_trigger=1)
    J.run_region_sentiment(spark, source, parties, lex, os.path.join(scratch, "single"),
                           os.path.join(scratch, "ck_single"))
    multi = J.read_region_sentiment(spark, os.path.join(scratch, "multi")).collect()
    single = J.read_region_sentiment(spark, os.path.join(scratch, "single")).collect()
    assert sorted(multi) == sorted(single)
    assert len(multi) > 0
    for name, files in (("one_by_one", 1), ("together", None)):
        J.run_party_mentions_hourly(spark, source, parties, os.path.join(scratch, name),
                                    os.path.join(scratch, f"ck_{name}"), max_files_per_trigger=files)
    hourly = [sorted(J.read_party_mentions_hourly(spark, os.path.join(scratch, name), parties).collect())
              for name in ("one_by_one", "together")]
    assert hourly[0] == hourly[1] and hourly[0]


def test_standings_recount_only_the_periods_of_new_posts(spark, small_dir, scratch):
    parties = read_parties(tables.parties(spark, small_dir))
    lex = read_lexicon(tables.lexicon(spark, small_dir))
    source, out, checkpoint = (os.path.join(scratch, name) for name in ("incoming", "out", "checkpoint"))
    # Posts made up for the test, each in its own file; the second and third are of a later period.
    day = 86_400_000
    told = [(1, "Ontario_NDP.csv", "love", 0), (2, "Ontario_NDP.csv", "love", 31), (3, "Ontario_NDP.csv", "love", 32),
            (4, "Ontario_Liberal OR Liberals.csv", "hate", 32), (2, "Ontario_NDP.csv", "hate", 31)]
    files = {p.party: f"Ontario_{p.province_label}.csv" for p in parties}

    def arrive(rows, hours):
        df = spark.createDataFrame([(n, 1_560_000_000_000 + d * day, t, files["Liberal" if "Liberal" in f else "NDP"])
                                    for n, f, t, d in rows], "id long, created_at long, tweet string, source_file string")
        df = df.withColumn("collected_at", F.timestamp_millis(F.col("created_at") + hours * 3_600_000))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in tables.schemas.POSTS if f.name not in df.columns]
        df.select("*", *missing).select(*tables.schemas.POSTS.names).coalesce(1).write.mode("append").parquet(source)
        J.run_region_winner(spark, source, parties, lex, out, checkpoint)
        return [tuple(r) for r in spark.read.parquet(os.path.join(out, "current")).collect()]

    assert arrive(told[:1], 1) == [("Ontario", "NDP", 1)]
    first = [name for name in os.listdir(os.path.join(out, "posts")) if name.startswith("period=")]
    # Were the first period read again, this would stop the job.
    with open(os.path.join(out, "posts", first[0], "broken.parquet"), "w") as broken:
        broken.write("no Parquet file")
    assert arrive(told[1:4], 2) == [("Ontario", "NDP", 3)]
    # The same post, collected earlier with another text, takes the place of the one counted.
    assert arrive(told[4:], 1) == [("Ontario", "NDP", 2)]
