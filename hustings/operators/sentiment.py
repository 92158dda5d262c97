"""Sentiment operators: score and label posts, tally cells, pick winners.

The tallies are hash aggregates with map-side partial aggregation, so a cell
that holds a third of all rows costs one partial row per task, not one task
holding the cell.  Winners use ``max_by`` over a comparable struct rather
than a window, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions import sentiment as S
from hustings.functions import text
from hustings.functions.misc import fixed6_ratio

LABELS = ("pos", "neg", "neut")


def with_clean(posts: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Add ``clean``: the scoring normalisation of the text."""
    return posts.withColumn("clean", text.clean_text(F.col(text_col)))


def with_polarity(posts: DataFrame, lex: S.Lexicon, text_col: str = "tweet") -> DataFrame:
    """Add ``polarity`` in [-1, 1] and ``label``; null text scores as empty.

    Row by row, with no shuffle, in batch and streaming jobs alike.
    """
    # Tokens, entries and hits are columns of their own: later expressions refer to
    # them several times and Spark keeps a costly shared column computed once.
    with_tokens = posts.withColumn(
        "_tokens", text.clean_tokens(text.clean_text(F.col(text_col))))
    return (with_tokens.withColumn("_found", S.entries(F.col("_tokens"), lex))
            .withColumn("_hits", S.hit_values(F.col("_found")))
            .withColumn("polarity", S.polarity_of_hits(F.col("_hits")))
            .drop("_tokens", "_found", "_hits")
            .withColumn("label", S.label(F.col("polarity"))))


def with_hits(posts: DataFrame, lex: S.Lexicon, text_col: str = "tweet") -> DataFrame:
    """Add ``hits``: the word and value of each lexicon hit in the text, in order."""
    tokens = posts.withColumn("_tokens", text.clean_tokens(text.clean_text(F.col(text_col))))
    valued = (tokens.withColumn("_found", S.entries(F.col("_tokens"), lex))
              .withColumn("_values", S.token_values(F.col("_found"))))
    words = F.arrays_zip(F.col("_tokens").alias("word"), F.col("_values").alias("value"))
    return (valued.withColumn("hits", F.filter(words, lambda h: h["value"].isNotNull()))
            .drop("_tokens", "_found", "_values"))


def with_label(posts: DataFrame, lex: S.Lexicon, text_col: str = "tweet") -> DataFrame:
    """Add only ``label`` (the polarity is computed and dropped)."""
    return with_polarity(posts, lex, text_col).drop("polarity")


def label_counts(labelled: DataFrame, keys: list[str]) -> DataFrame:
    """``n, pos, neg, neut`` per key: every row counts, no deduplication."""
    return labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == "pos").alias("pos"),
        F.count_if(F.col("label") == "neg").alias("neg"),
        F.count_if(F.col("label") == "neut").alias("neut"))


def share(count: Column, n: Column) -> Column:
    return F.try_divide(count.cast("double"), n.cast("double"))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``pos_share, neg_share, neut_share``: fractions of ``n``."""
    return counts.select("*", *[share(F.col(lbl), F.col("n")).alias(f"{lbl}_share")
                                for lbl in LABELS])


def dominant_label(pos: Column, neg: Column, neut: Column) -> Column:
    """``pos`` if it beats both others, else ``neg`` if it beats ``neut``, else ``neut``.

    That is the largest count, with ties going to neut, then neg, then pos.
    """
    return (F.when((pos > neg) & (pos > neut), F.lit("pos"))
            .when(neg > neut, F.lit("neg"))
            .otherwise(F.lit("neut")))


def dominant_count(pos: Column, neg: Column, neut: Column) -> Column:
    lbl = dominant_label(pos, neg, neut)
    return F.when(lbl == "pos", pos).when(lbl == "neg", neg).otherwise(neut)


def with_dominant(counts: DataFrame) -> DataFrame:
    """Add ``dominant_label``, ``dominant_count`` and ``dominant_share``."""
    pos, neg, neut = F.col("pos"), F.col("neg"), F.col("neut")
    return (counts.withColumn("dominant_label", dominant_label(pos, neg, neut))
            .withColumn("dominant_count", dominant_count(pos, neg, neut))
            .withColumn("dominant_share", share(F.col("dominant_count"), F.col("n"))))


def region_winner(dominant: DataFrame, region: str = "region") -> DataFrame:
    """Per region, the cell with the largest dominant share, whatever its label.

    Ties go to the smaller ``party_ord``.  Returns ``region, party, party_ord,
    label, share, n``.
    """
    cell = F.struct(F.col("party").alias("party"), F.col("party_ord").alias("party_ord"),
                    F.col("dominant_label").alias("label"),
                    F.col("dominant_share").alias("share"), F.col("n").alias("n"))
    order = F.struct(F.col("dominant_share"), -F.col("party_ord"))
    return (dominant.groupBy(region).agg(F.max_by(cell, order).alias("w"))
            .select(region, "w.party", "w.party_ord", "w.label", "w.share", "w.n"))


def positive_leader(counts: DataFrame, region: str = "region") -> DataFrame:
    """Per region, the party with the most ``pos`` rows; ties to smaller ``party_ord``."""
    cell = F.struct(F.col("party").alias("party"), F.col("party_ord").alias("party_ord"),
                    F.col("pos").alias("pos"))
    order = F.struct(F.col("pos"), -F.col("party_ord"))
    return (counts.groupBy(region).agg(F.max_by(cell, order).alias("w"))
            .select(region, "w.party", "w.party_ord", "w.pos"))


def region_results(dominant: DataFrame, region: str = "region") -> DataFrame:
    """Per region, ``(party_ord, party, label, share)`` of each non-empty cell in party order.

    A region holds one entry per party, so the list is bounded by the
    parties table.
    """
    entry = F.struct(F.col("party_ord").alias("party_ord"), F.col("party").alias("party"),
                     F.col("dominant_label").alias("label"),
                     F.col("dominant_share").alias("share"))
    return dominant.groupBy(region).agg(F.sort_array(F.collect_list(entry)).alias("results"))


def report_lines(counts: DataFrame, region: str, label_col: str) -> DataFrame:
    """Three text lines per cell giving each label's count, the total and the share.

    The wording is that of the original province job, including the missing
    ``for`` in the last two lines; shares are written with six decimals,
    rounded half up.
    """
    lead = {"pos": "positive tweets for", "neg": "negative tweets", "neut": "Neutral tweets"}
    rows = F.array(*[
        F.struct(F.lit(lbl).alias("label"),
                 F.concat(F.lit(lead[lbl] + " "), F.col(label_col), F.lit(" "), F.col(region),
                          F.lit(" is "), F.col(lbl).cast("string"), F.lit(" for "),
                          F.col("n").cast("string"), F.lit(" tweets = "),
                          fixed6_ratio(F.col(lbl), F.col("n"))).alias("line"))
        for lbl in LABELS])
    return (counts.select(region, "party", F.inline(rows)))
