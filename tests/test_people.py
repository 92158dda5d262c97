"""Threads, users, candidates and markets on small invented tables."""

from __future__ import annotations

import contextlib
import io
import os
from datetime import date, datetime

import pytest

from hustings import schemas
from hustings.operators.search import local_mentions
from hustings.plans import analysis, candidates, market, people, sentiment

PARTIES = [("Liberal", 0, "Liberal", "Liberal", ["liberal"]), ("Conservative", 1, "Tory", "Tory", ["conservative"]),
           ("NDP", 2, "NDP", "NDP", ["ndp"])]
LEXICON = [("good", 60, "polarity"), ("bad", -60, "polarity")]
BEFORE, AFTER = 1_560_000_000_000, 1_565_000_000_000  # June and August 2019


@pytest.fixture()
def write(spark, scratch):
    """Writes tables into one folder; rows may be dicts of the columns that matter."""
    def tables(**rows):
        for name, values in {"parties": PARTIES, "lexicon": LEXICON, **rows}.items():
            schema = schemas.TABLES[name]
            full = [tuple(v.get(c) for c in schema.names) if isinstance(v, dict) else v for v in values]
            spark.createDataFrame(full, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
        return scratch
    return tables


def post(key, text, thread=None, user=1, at=AFTER, file="a.csv", collected=1):
    return {"id": key, "conversation_id": thread or key, "user_id": user, "created_at": at, "tweet": text,
            "source_file": file, "collected_at": datetime(2019, 10, collected)}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replies_count_for_the_party_of_the_opening_post(spark, write):
    # One thread holds nearly all replies; its opener names two parties.
    posts = [post(1, "good ndp and liberal"), post(2, "bad ndp", user=2), post(3, "nothing", user=3)]
    posts += [post(100 + n, ["good", "bad", "so what"][n % 3], thread=1, user=n % 7) for n in range(300)]
    posts += [post(500, "ndp", thread=2, user=2), post(501, "good", thread=3), post(502, "good", thread=999)]
    posts += [post(500, "ndp good", thread=2, user=2, collected=2)]  # edited later
    assert rows(people.reply_sentiment_by_party(spark, write(posts=posts))) == [
        ("Liberal", "pos", 1, 300, 7, 100, 100, 100), ("NDP", "neg", 1, 1, 1, 1, 0, 0),
        ("NDP", "pos", 1, 300, 7, 100, 100, 100)]


def test_supporters_move_between_parties(spark, write):
    posts = [post(1, "good ndp", user=1, at=BEFORE), post(2, "good liberal", user=1),
             post(3, "good ndp liberal", user=2, at=BEFORE), post(4, "good ndp", user=2),  # a tie goes to Liberal
             post(5, "good liberal", user=3, at=BEFORE), post(6, "good liberal", user=3),
             post(7, "bad liberal", user=4, at=BEFORE), post(8, "good liberal", user=4),  # no support before
             post(9, "good ndp", user=5, at=BEFORE),
             post(10, "good liberal", user=6, at=BEFORE), post(11, "good ndp", user=6), post(12, "good ndp", user=6),
             post(13, "good liberal", user=6)]
    found = rows(people.user_party_shift(spark, write(posts=posts)))
    assert found == [("Liberal", "Liberal", 1, pytest.approx(1 / 3)), ("Liberal", "NDP", 2, pytest.approx(2 / 3)),
                     ("NDP", "Liberal", 1, 1.0)]


def test_a_gap_in_the_indicators_gives_no_shift(spark, write):
    def value(month, figure, province="Ontario"):
        return (province, date(2019, month, 1), "housing_price_index", figure)

    indicators = [value(5, 1.0), value(6, 2.0), value(6, 4.0), value(8, 9.0), value(7, None),
                  value(5, 1.0, "Quebec"), value(6, 1.0, "Quebec"), value(8, 5.0, "Quebec"), value(6, 8.0, "Alberta")]
    posts = [post(1, "good housing ndp", at=BEFORE), post(2, "bad housing"), post(3, "housing liberal"), post(4, "good")]
    found = {(str(r.month), r.party): tuple(r)[3:] for r in market.market_shift_sentiment(
        spark, write(posts=posts, market_indicators=indicators)).collect()}
    assert found == {("2019-06-01", "NDP"): (1.0, 1, 1, 1, 1, 0), ("2019-06-01", "Liberal"): (1.0, 1, 1, 1, 0, 0),
                     ("2019-06-01", "Conservative"): (1.0, 1, 1, 1, 0, 0),
                     **{("2019-08-01", p[0]): (None, 2, 1, 0, 0, 0) for p in PARTIES}}


def test_candidates_are_named_within_their_district(spark, write):
    # Invented people; two of a district share a last name.
    people_ = [(1, 10, "A", "NDP", "Zoé Marsh", ["Marsh", "@zmarsh", None, "!"]), (2, 10, "A", "Liberal", "Bo Marsh", ["marsh"]),
               (3, 10, "A", "Tory", "Never Named", None), (4, 20, "B", "NDP", "Zoé Marsh", [])]

    def record(key, text, district=10, collected=1):
        return {"id": key, "fed_num": district, "created_at": 1, "tweet": text, "likes_count": 0,
                "collected_at": datetime(2019, 10, collected)}

    posts = [record(1, "good #MARSH, Marsh!"), record(1, "good #MARSH, Marsh!"), record(2, "bad zmarsh"),
             record(3, "Zoe marshes"), record(4, "marsh"), record(4, "good Bo  Marsh", collected=2), record(5, None),
             record(5, "good zoé"), record(6, "bad Zoé-Marsh", 20), record(6, "bad marsh", 20, 2), record(7, "zoé marsh", 20)]
    found = rows(candidates.candidate_sentiment_by_riding(spark, write(candidates=people_, candidate_posts=posts)))
    assert [(r[0], *r[5:]) for r in found] == [(1, 3, 2, 1, 0, 1), (2, 2, 2, 0, 0, 2), (3, 0, 0, 0, 0, 3), (4, 1, 0, 0, 1, 1)]


def test_mentions_match_whole_words_in_order(spark):
    posts = spark.createDataFrame([(1, 1, "a b c"), (1, 2, "b a"), (2, 3, "a b"), (1, 4, ""), (1, 5, None), (1, 6, "x a. B!")],
                                  "area int, id int, tweet string")
    names = spark.createDataFrame([(1, "ab", "A b"), (1, "abcd", "a b c d"), (1, "b", "b"), (1, "none", "?!"), (1, "null", None)],
                                  "area int, who string, term string")
    assert rows(local_mentions(posts, names, "area", ["id"])) == [(1, 1, "ab"), (1, 1, "b"), (1, 2, "b"), (1, 6, "ab"), (1, 6, "b")]
    assert rows(local_mentions(posts, names.limit(0), "area", ["id"])) == []


@pytest.mark.parametrize("job", [sentiment.riding_sentiment_winner, analysis.party_sentiment_national, analysis.topic_sentiment,
                                 people.user_party_shift, market.market_shift_sentiment])
def test_texts_are_not_shuffled(spark, small_dir, job):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        job(spark, small_dir).explain("formatted")
    details = [part for part in plan.getvalue().split("\n\n") if "Exchange" in part.split("\n")[0]]
    inputs = [line for part in details for line in part.split("\n") if line.startswith("Input")]
    assert inputs and not any("tweet" in line for line in inputs)
