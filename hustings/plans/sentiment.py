"""Sentiment jobs: per-post scores, per-cell tallies, winners and map tables.

A *cell* is one (region, party) collection file.  Province cells are a fixed
provinces x parties grid and are broadcast; riding cells grow with the riding
table and are joined by name, with AQE choosing broadcast from measured size.
Only the two columns scoring needs are read from the posts table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.misc import scale_color
from hustings.operators import sentiment as S
from hustings.plans.common import Inputs
from hustings.session import new_output_dir
from hustings.sources import collections as C
from hustings.sources import sinks


def province_cell_counts(spark: SparkSession, data_dir: str,
                         provinces: tuple[str, ...] = C.SENTIMENT_PROVINCES) -> DataFrame:
    """``province, party, party_ord, province_label, n, pos, neg, neut`` per non-empty cell."""
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    cells = C.province_cells(spark, provinces, parties)
    rows = C.cell_rows(inp.posts().select("source_file", "tweet"), cells, broadcast_cells=True)
    labelled = S.with_label(rows, inp.lexicon())
    return (S.label_counts(labelled, ["region", "party", "party_ord", "file_label"])
            .withColumnRenamed("region", "province")
            .withColumnRenamed("file_label", "province_label"))


def riding_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``riding, party, party_ord, riding_label, n, pos, neg, neut`` per non-empty cell.

    Posts are labelled and counted by file before the files meet their cells, so
    no text is shuffled and the largest file is as light as any other.
    """
    inp = Inputs(spark, data_dir)
    cells = C.riding_cells(C.distinct_ridings(inp.riding_points()), inp.parties())
    posts = inp.posts().select("source_file", "tweet").where(
        F.col("source_file").startswith(C.RIDING_FILE_PREFIX))
    counts = S.label_counts(S.with_label(posts, inp.lexicon()), ["source_file"])
    return C.cell_rows(counts, cells, broadcast_cells=False).select(
        F.col("region").alias("riding"), "party", "party_ord", F.col("file_label").alias("riding_label"),
        "n", "pos", "neg", "neut")


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post row with its scoring normalisation ``clean``."""
    posts = Inputs(spark, data_dir).posts().select("id", "source_file", "collected_at", "tweet")
    return S.with_clean(posts).select("id", "source_file", "collected_at", "clean")


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post row with its lexicon polarity in [-1, 1] and label."""
    inp = Inputs(spark, data_dir)
    posts = inp.posts().select("id", "source_file", "collected_at", "tweet")
    return (S.with_polarity(posts, inp.lexicon())
            .select("id", "source_file", "collected_at", "polarity", "label"))


def _materialise(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet below ``folder`` and read it back (cuts lineage)."""
    path = os.path.join(folder, "table")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def province_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province cell: label counts, shares and the dominant label.

    Also writes the three report lines per cell next to the table.
    """
    counts = province_cell_counts(spark, data_dir)
    out = new_output_dir(spark, "province_sentiment_report")
    table = _materialise(spark, S.with_dominant(S.with_shares(counts)), out)
    sinks.write_text_lines(S.report_lines(table, "province", "province_label").select("line"),
                           os.path.join(out, "report"))
    return table.select("province", "party", "n", "pos", "neg", "neut", "pos_share",
                        "neg_share", "neut_share", "dominant_label", "dominant_count")


def sentiment_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three report lines per province cell: count, total and share of each label."""
    counts = province_cell_counts(spark, data_dir)
    return S.report_lines(counts, "province", "province_label").select(
        "province", "party", "label", "line")


def riding_dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riding cells with counts, shares and the dominant label and share."""
    return S.with_dominant(S.with_shares(riding_cell_counts(spark, data_dir)))


def riding_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per riding cell: label counts, shares and the dominant label and share.

    Also writes the three report lines per cell next to the table.
    """
    out = new_output_dir(spark, "riding_sentiment_counts")
    table = _materialise(spark, riding_dominant(spark, data_dir), out)
    sinks.write_text_lines(S.report_lines(table, "riding", "riding_label").select("line"),
                           os.path.join(out, "report"))
    return table.select("riding", "party", "n", "pos", "neg", "neut", "pos_share", "neg_share",
                        "neut_share", "dominant_label", "dominant_share")


def riding_winner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``riding, party, party_ord, label, share, n`` of each riding's winning cell."""
    return S.region_winner(riding_dominant(spark, data_dir), "riding")


def riding_sentiment_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per riding, the party whose dominant label has the largest share, whatever the label."""
    return riding_winner_table(spark, data_dir).select("riding", "party", "label", "share", "n")


def region_party_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per riding, every non-empty cell's dominant label and share in party order."""
    return S.region_results(riding_dominant(spark, data_dir), "riding")


def party_map_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per riding, the winner's party code and map colour; black without a winner."""
    ridings = C.distinct_ridings(Inputs(spark, data_dir).riding_points())
    winners = riding_winner_table(spark, data_dir)
    return (ridings.join(winners, "riding", "left")
            .select("riding", "party", F.col("party_ord").alias("code"),
                    scale_color(F.col("party_ord")).alias("color")))


def positive_leader_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the party with the most positive posts, with its map colour."""
    counts = province_cell_counts(spark, data_dir, C.MAP_PROVINCES)
    leaders = S.positive_leader(counts, "province").where(F.col("pos") > 0)
    provinces = spark.createDataFrame([(p,) for p in C.MAP_PROVINCES], "province string")
    return (provinces.join(F.broadcast(leaders), "province", "left")
            .select("province", "party", F.coalesce(F.col("pos"), F.lit(0)).cast("bigint")
                    .alias("pos"), F.col("party_ord").alias("code"),
                    scale_color(F.col("party_ord")).alias("color")))


def missing_collection_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected province and riding cells whose collection file has no rows."""
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    expected = C.province_cells(spark, C.SENTIMENT_PROVINCES, parties).unionByName(
        C.riding_cells(C.distinct_ridings(inp.riding_points()), parties))
    present = inp.posts().select(F.col("source_file").alias("file_name")).distinct()
    return (expected.join(present, "file_name", "left_anti")
            .select("level", "region", "party", "file_name"))
