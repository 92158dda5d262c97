"""Approximate and sampled answers: sketches, heavy hitters and random samples.

* Distinct users: HyperLogLog++ (``approx_count_distinct``), one mergeable
  sketch per group.
* Likes quantiles: Greenwald-Khanna (``percentile_approx``), mergeable.
* Frequent words: ``approx_top_k``, a mergeable frequent-items sketch
  (Misra-Gries family); each task keeps a bounded sketch and only sketches
  are shuffled, never the whole vocabulary.
* Samples: Bernoulli row sampling, and bottom-k sampling on a seeded hash per
  file (each file's rows with the ``k`` smallest keys form a uniform sample
  without replacement); Spark runs ``row_number() <= k`` as a partial top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings import schemas
from hustings.functions import text
from hustings.operators import sentiment as S
from hustings.plans.common import Inputs, explode_parties, latest_with_parties
from hustings.sources import collections as C

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch.
TRACKED_ITEMS = 10_000
TOP_WORDS = 100
SAMPLE_PER_FILE = 100
SAMPLE_SEED = 17
ROW_SAMPLE_FRACTION = 0.1


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per collection file, and overall (``source_file`` null)."""
    posts = Inputs(spark, data_dir).posts().select("source_file", "user_id")
    return (posts.rollup("source_file")
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users_est")))


def frequent_words(posts: DataFrame, top: int = TOP_WORDS, tracked: int = TRACKED_ITEMS,
                   text_col: str = "tweet") -> DataFrame:
    """``word, n_est``: the ``top`` most frequent word tokens by a frequent-items sketch.

    ``approx_top_k`` keeps a mergeable sketch of at most ``tracked`` items per
    task and merges the sketches, so only sketches cross the shuffle; its
    count error is a small fraction (about 3.5 / ``tracked``) of the token total.
    """
    words = posts.select(F.explode(text.word_tokens(F.col(text_col))).alias("word"))
    sketch = words.agg(F.call_function("approx_top_k", F.col("word"), F.lit(top),
                                       F.lit(tracked)).alias("_top"))
    return sketch.select(F.inline("_top")).select(
        F.col("item").alias("word"), F.col("count").cast("bigint").alias("n_est"))


def approx_top_words(spark: SparkSession, data_dir: str, top: int = TOP_WORDS) -> DataFrame:
    """The ``top`` most frequent words with counts within a small fraction of the token total."""
    posts = Inputs(spark, data_dir).posts().select("tweet")
    return frequent_words(posts, top)


def approx_likes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party: posts mentioning it and approximate 50th, 90th and 99th likes percentiles."""
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    posts = inp.posts().select("id", "tweet", "likes_count", "collected_at", "source_file")
    tagged = explode_parties(latest_with_parties(posts, parties, ["likes_count"]), parties)
    q = F.percentile_approx("likes_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (tagged.groupBy("party").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
            .select("party", "n_posts", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def stratified_post_sample(spark: SparkSession, data_dir: str, k: int = SAMPLE_PER_FILE,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``k`` distinct rows per collection file, uniformly at random, repeatable.

    Only keys are shuffled to choose the rows; the few chosen ones are then read whole.
    """
    posts = Inputs(spark, data_dir).posts()
    key = ["source_file", "id", "collected_at"]
    distinct = posts.select(key).distinct()
    w = Window.partitionBy("source_file").orderBy(
        F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), "id", "collected_at")
    chosen = distinct.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
    return (posts.join(chosen, key).dropDuplicates(key)
            .select(*[f.name for f in schemas.POSTS.fields]))


def sampled_sentiment_shares(spark: SparkSession, data_dir: str,
                             fraction: float = ROW_SAMPLE_FRACTION,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Province cell label shares estimated from a Bernoulli sample of the rows."""
    inp = Inputs(spark, data_dir)
    cells = C.province_cells(spark, C.SENTIMENT_PROVINCES, inp.parties())
    sample = inp.posts().select("source_file", "tweet").sample(fraction=fraction, seed=seed)
    rows = C.cell_rows(sample, cells, broadcast_cells=True)
    counts = S.label_counts(S.with_label(rows, inp.lexicon()), ["region", "party"])
    return counts.select(F.col("region").alias("province"), "party",
                         F.col("n").alias("n_sampled"),
                         *[S.share(F.col(lbl), F.col("n")).alias(f"{lbl}_share")
                           for lbl in S.LABELS])
