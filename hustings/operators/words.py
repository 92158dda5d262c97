"""Word operators: tokens, n-grams, counts, merged partial counts, top-k.

Counting is a hash aggregate with map-side partial aggregation, so frequent
words (``the``) are combined inside each task before the shuffle.  Top-k per
group uses ``row_number() <= k``, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: each task ships at most ``k`` rows
per group, so one huge group never lands whole in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions import text


def tokens(posts: DataFrame, keys: list[str], text_col: str = "tweet") -> DataFrame:
    """One row per word token: ``keys..., pos_in_text, word``."""
    return posts.select(*keys, F.posexplode(text.word_tokens(F.col(text_col)))
                        .alias("pos_in_text", "word"))


def word_counts(posts: DataFrame, keys: list[str] | None = None,
                text_col: str = "tweet", only: Column | None = None) -> DataFrame:
    """``keys..., word, n``: occurrences of each word, every row counted.

    ``only`` restricts the count to rows where it holds.  It is applied inside
    the ``explode`` rather than as a filter, so a condition on a derived
    column (such as a sentiment label) is not pushed below the projection
    that computes it, where Catalyst would inline and repeat its expression.
    """
    keys = keys or []
    tokens = text.word_tokens(F.col(text_col))
    if only is not None:
        tokens = F.when(only, tokens)
    words = posts.select(*keys, F.explode(tokens).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def gram_counts(posts: DataFrame, n: int, text_col: str = "tweet") -> DataFrame:
    """``gram, n``: occurrences of each run of ``n`` consecutive tokens."""
    toks = posts.select(text.word_tokens(F.col(text_col)).alias("_tokens"))
    grams = toks.select(F.explode(text.ngrams(F.col("_tokens"), n)).alias("gram"))
    return grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))


def merge_count_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Sum ``<key> <int>`` lines into ``key, n``.

    Lines are trimmed; empty ones are skipped.  The last space-separated
    field is the count and the rest, joined by single spaces, is the key, so
    keys keep inner (even doubled) spaces.  A count that is not an integer
    fails the job.
    """
    trimmed = F.regexp_replace(F.col(line_col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    parts = lines.select(trimmed.alias("t")).where(F.col("t") != "").select(
        F.split(F.col("t"), " ").alias("f"))
    last = F.element_at(F.col("f"), -1)
    key = F.array_join(F.slice(F.col("f"), 1, F.size(F.col("f")) - 1), " ")
    # A count that is not an integer fails the job whatever the session's ANSI mode.
    count = F.when(last.try_cast("bigint").isNull(),
                   F.raise_error(F.concat(F.lit("not an integer count: "), last))
                   ).otherwise(last.try_cast("bigint"))
    keyed = parts.select(key.alias("key"), count.cast("bigint").alias("cnt"))
    return keyed.groupBy("key").agg(F.sum("cnt").alias("n"))


def top_k(counts: DataFrame, group: list[str], k: int, order_col: str = "n",
          tie_col: str = "word") -> DataFrame:
    """Keep the ``k`` rows with the largest ``order_col`` per group; ``rank`` 1..k.

    Ties are broken by ``tie_col`` ascending (code-point order).
    """
    w = Window.partitionBy(*group).orderBy(F.col(order_col).desc(), F.col(tie_col).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))
