"""Polarity rules, labels, dominant labels, winners and the colour scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hustings.functions.misc import fixed6_ratio, scale_color
from hustings.functions.sentiment import Lexicon
from hustings.operators import sentiment as S

# A small lexicon for the rule tests.
LEX = Lexicon(polarity={"good": 60, "great": 80, "bad": -60, "terrible": -90},
              intensifier={"very": 150}, negator={"not": -50, "never": -50, "no": -50})


@pytest.mark.parametrize("tweet,expected", [
    ("Good!", 0.6), ("very good", 0.9), ("not good", -0.3), ("not very good", -0.45),
    ("not bad", 0.3), ("very terrible", -1.0), ("good and bad", 0.0), ("spoke today", 0.0),
    ("", 0.0), (None, 0.0), ("great, but bad", 0.1),
])
def test_polarity(spark, tweet, expected):
    df = spark.createDataFrame([(tweet,)], "tweet string")
    got = S.with_polarity(df, LEX).first()
    assert got.polarity == pytest.approx(expected, abs=1e-12)
    assert got.label == ("pos" if expected > 0 else "neut" if expected == 0 else "neg")


@pytest.mark.parametrize("counts,label,count,share", [
    ((3, 1, 1), "pos", 3, 0.6), ((2, 2, 1), "neg", 2, 0.4), ((2, 1, 2), "neut", 2, 0.4),
    ((1, 2, 2), "neut", 2, 0.4), ((1, 1, 1), "neut", 1, 1 / 3),
])
def test_dominant(spark, counts, label, count, share):
    pos, neg, neut = counts
    df = spark.createDataFrame([(pos, neg, neut, sum(counts))], "pos long, neg long, neut long, n long")
    r = S.with_dominant(df).first()
    assert (r.dominant_label, r.dominant_count) == (label, count)
    assert r.dominant_share == pytest.approx(share)


def _cells(spark, rows):
    df = spark.createDataFrame(rows, "region string, party string, party_ord int, "
                                     "pos long, neg long, neut long")
    return S.with_dominant(df.withColumn("n", F.col("pos") + F.col("neg") + F.col("neut")))


def test_winner_ignores_label_and_leader_counts_positives(spark):
    cells = _cells(spark, [("r", "Liberal", 0, 6, 2, 2), ("r", "Conservative", 1, 1, 9, 0),
                           ("r", "NDP", 2, 7, 7, 6)])
    w = S.region_winner(cells).first()
    assert (w.party, w.label, w.share) == ("Conservative", "neg", 0.9)
    assert S.positive_leader(cells).first().party == "NDP"


def test_winner_tie_goes_to_first_party(spark):
    cells = _cells(spark, [("r", "Liberal", 0, 3, 1, 1), ("r", "NDP", 2, 6, 2, 2)])
    assert S.region_winner(cells).first().party == "Liberal"


def test_colour_scale(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "code int")
    got = [r[0] for r in df.select(scale_color(F.col("code"))).collect()]
    assert got == ["#FF0000", "#9A4C6E", "#3498DB", "#000000"]


def test_fixed6_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 128), (1, 3), (2, 3), (5, 5), (0, 7)], "a long, b long")
    got = [r[0] for r in df.select(fixed6_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == ["0.007813", "0.333333", "0.666667", "1.000000", "0.000000"]


def test_report_lines_wording(spark):
    df = spark.createDataFrame([("Ontario", "NDP", "NDP", 3, 1, 0, 4)],
                               "province string, party string, province_label string, "
                               "pos long, neg long, neut long, n long")
    lines = {r.label: r.line for r in S.report_lines(df, "province", "province_label").collect()}
    assert lines["pos"] == "positive tweets for NDP Ontario is 3 for 4 tweets = 0.750000"
    assert lines["neg"] == "negative tweets NDP Ontario is 1 for 4 tweets = 0.250000"
    assert lines["neut"] == "Neutral tweets NDP Ontario is 0 for 4 tweets = 0.000000"


def test_large_lexicon_scores_like_a_small_one(spark, small_dir):
    from hustings.functions.sentiment import read_lexicon
    from hustings.sources import tables

    posts = tables.posts(spark, small_dir).select("id", "source_file", "collected_at", "tweet")
    table = tables.lexicon(spark, small_dir).select("word", "score", "kind")
    # Made-up words that no post holds.
    more = spark.range(6000).selectExpr("concat('zz', id, 'zz') AS word", "cast(50 AS int) AS score",
                                        "'polarity' AS kind")
    cols = ["id", "source_file", "collected_at", "polarity", "label"]
    a = sorted(S.with_polarity(posts, read_lexicon(table)).select(*cols).collect())
    b = sorted(S.with_polarity(posts, read_lexicon(table.union(more))).select(*cols).collect())
    assert a == b
    with pytest.raises(ValueError):
        read_lexicon(table, max_entries=3)
