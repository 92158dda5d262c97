"""Election results and how sentiment relates to them and to markets.

Vote tallies are small (one report per candidate and update), so the
windows here are bounded by the candidates of one riding.  Correlations use
Spark's ``corr`` aggregate (a partial, mergeable moment sketch), so they work
the same on any number of ridings or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions.misc import utc_month
from hustings.operators import sentiment as S
from hustings.operators.parties import parties_frame
from hustings.plans.common import Inputs
from hustings.plans.sentiment import riding_cell_counts, riding_winner_table
from hustings.sources import collections as C
from hustings.sources import tables


def final_tallies(tallies: DataFrame) -> DataFrame:
    """Each (fed_num, party)'s final report and the riding's vote winner.

    The final report is the latest; among equal times, the one with more
    votes.  The winner has the most votes, ties to the party name first.
    """
    report = F.struct("riding", "candidate", "votes", "reported_at")
    order = F.struct(F.col("reported_at"), F.col("votes"), F.col("tally_id"))
    final = (tallies.where(F.col("votes").isNotNull())
             .groupBy("fed_num", "party").agg(F.max_by(report, order).alias("r"))
             .select("fed_num", "r.riding", "party", "r.candidate", "r.votes", "r.reported_at"))
    w = Window.partitionBy("fed_num").orderBy(F.col("votes").desc(), F.col("party").asc())
    return final.withColumn("is_winner", F.row_number().over(w) == 1)


def final_vote_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final vote count per riding and party, with each riding's winner marked."""
    return final_tallies(tables.vote_tallies(spark, data_dir))


def winner_vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per riding: the sentiment winner, the vote winner and whether they agree."""
    sentiment = riding_winner_table(spark, data_dir).select(
        "riding", F.col("party").alias("sentiment_party"))
    votes = (final_vote_tallies(spark, data_dir).where(F.col("is_winner"))
             .select("riding", F.col("party").alias("vote_party")))
    return (sentiment.join(votes, "riding")
            .select("riding", "sentiment_party", "vote_party",
                    (F.col("sentiment_party") == F.col("vote_party")).alias("agree")))


def _guarded_corr(x: str, y: str, min_n: int) -> list[Column]:
    """Row count and Pearson correlation; null below ``min_n`` rows or with no variance.

    Written as covariance over the product of deviations with a null-safe
    divide, because ``corr`` raises on a zero variance under ANSI mode.
    """
    n = F.count(F.lit(1))
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return [n, F.when((n >= min_n) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), corr)]


def sentiment_vote_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``riding, party, n, pos_share, neg_share, neut_share, x, y`` per riding cell with votes.

    ``x`` is the cell's positive share; ``y`` the party's share of the
    riding's final votes.
    """
    cells = S.with_shares(riding_cell_counts(spark, data_dir))
    final = final_vote_tallies(spark, data_dir)
    totals = final.groupBy("riding").agg(F.sum("votes").alias("_total"))
    shares = (final.join(totals, "riding")
              .select("riding", "party", S.share(F.col("votes"), F.col("_total")).alias("y")))
    return (cells.join(shares, ["riding", "party"])
            .select("riding", "party", "n", "pos_share", "neg_share", "neut_share",
                    F.col("pos_share").alias("x"), "y")
            .where(F.col("y").isNotNull()))


def sentiment_vs_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party: ridings with both values and the Pearson correlation of x and y."""
    pairs = sentiment_vote_pairs(spark, data_dir)
    n, corr = _guarded_corr("x", "y", 2)
    stats = pairs.groupBy("party").agg(n.alias("n_ridings"), corr.alias("corr"))
    parties = parties_frame(spark, Inputs(spark, data_dir).parties()).select("party")
    return (parties.join(stats, "party", "left")
            .select("party", F.coalesce(F.col("n_ridings"), F.lit(0)).cast("bigint")
                    .alias("n_ridings"), "corr"))


def monthly_positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``province, month, x``: positive share of province-file rows, all parties together."""
    inp = Inputs(spark, data_dir)
    cells = C.province_cells(spark, C.MAP_PROVINCES, inp.parties())
    rows = C.cell_rows(inp.posts().select("source_file", "tweet", "created_at"), cells,
                       broadcast_cells=True)
    labelled = S.with_label(rows, inp.lexicon()).withColumn("month",
                                                             utc_month(F.col("created_at")))
    counts = S.label_counts(labelled, ["region", "month"])
    return counts.select(F.col("region").alias("province"), "month",
                         S.share(F.col("pos"), F.col("n")).alias("x"))


def sentiment_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and indicator: months with both values and their Pearson correlation."""
    x = monthly_positive_share(spark, data_dir)
    y = (tables.market_indicators(spark, data_dir).where(F.col("value").isNotNull())
         .groupBy("province", "month", "indicator").agg(F.avg("value").alias("y")))
    n, corr = _guarded_corr("x", "y", 3)
    return (x.join(y, ["province", "month"])
            .groupBy("province", "indicator").agg(n.alias("n_months"), corr.alias("corr")))
