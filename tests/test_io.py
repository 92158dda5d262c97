"""CSV, JSON, text and table round trips, file-name decoding and the upsert merge."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hustings import schemas
from hustings.operators.parties import Party
from hustings.plans import ingest
from hustings.sources import collections as C

# Invented post records covering the storage hazards: line breaks inside a
# field, doubled quotes, emoji, accents, an HTML entity, padding spaces,
# an empty text, a null text and a no-break space.
HAZARDS = [
    (1, 1, 1569945600000, "2019-10-01", "12:00:00", "EST", 1, "user_1", None,
     "The #NDP plan is good", 0, 0, 5, "['#ndp']", "Ontario", None, None),
    (2, 1, 1569945660000, "2019-10-01", "12:01:00", "EST", 2, "user_2", None,
     '"Fair", they said.\r\n\nIt is not good 😀 #a #a', 1, 0, 4, "['#a', '#a']", "Ontario",
     None, None),
    (3, 3, 1569945720000, "2019-10-01", "12:02:00", "EST", 3, "user_3", "Café Étoile",
     "  Trudeau et Scheer à Québec&#8217; https://example.org/x …  ", 0, 2, 0, "[]",
     "Ontario", None, None),
    (4, 4, 1569945780000, "2019-10-01", "12:03:00", "EST", 4, "user_4", None, "", 0, 0, 0, "[]",
     "Ontario", None, None),
    (5, 5, 1569945840000, "2019-10-01", "12:04:00", "EST", 5, "user_5", None, None, 0, 0, 0,
     "[]", None, None, None),
]


PARTIES = [Party("Liberal", 0, "Liberal OR Liberals", "Liberal OR Liberals", ("liberal",)),
           Party("NDP", 2, "NDP", "NDP OR NDP leader", ("ndp",))]


def test_decode_region_party(spark):
    names = [("Ontario_NDP.csv", None), ("Quebec_Liberal OR Liberals.csv", None),
             ("politicalTweetsRidingNDP OR NDP leaderSome--Riding.csv", None),
             ("politicalTweetsRidingNDPx.csv", None), ("keyword_search_1.csv", "Ontario"),
             ("_NDP.csv", "Nova Scotia")]
    df = spark.createDataFrame(names, "source_file string, near string")
    got = [tuple(r[0]) for r in df.select(
        C.decode_region_party(F.col("source_file"), F.col("near"), PARTIES)).collect()]
    assert got == [("Ontario", "NDP"), ("Quebec", "Liberal"), ("Some--Riding", "NDP"),
                   (None, None), ("Ontario", None), ("Nova Scotia", None)]


def _posts(spark, rows):
    base = list(HAZARDS[0])
    out = []
    for sf, pid, collected, likes in rows:
        r = base.copy()
        r[0], r[12] = pid, likes
        out.append(tuple(r) + (None, None, sf, datetime.fromisoformat(collected)))
    return spark.createDataFrame(out, schemas.POSTS)


def test_upsert_keeps_latest_whatever_the_order(spark, scratch):
    a = _posts(spark, [("f", 1, "2019-10-01 00:00:00", 1), ("f", 2, "2019-10-01 00:00:00", 1)])
    b = _posts(spark, [("f", 1, "2019-10-03 00:00:00", 3), ("g", 1, "2019-10-02 00:00:00", 2)])
    for order, name in (([a, b, a], "m1"), ([b, a], "m2")):
        master = os.path.join(scratch, name)
        for batch in order:
            result = ingest.upsert(spark, master, batch)
        got = {(r.source_file, r.id): r.likes_count for r in result.collect()}
        assert got == {("f", 1): 3, ("f", 2): 1, ("g", 1): 2}


def test_ingest_quarantines_with_reasons(spark, scratch):
    # Invented rows, each broken in one way, plus a good row stored twice.
    good = list(HAZARDS[0]) + [45.0, -75.0, "Ontario_NDP.csv", datetime(2019, 10, 2)]

    def variant(**changes):
        row = dict(zip([f.name for f in schemas.POSTS.fields], good))
        row.update(changes)
        return tuple(row[f.name] for f in schemas.POSTS.fields)

    rows = [variant(), variant(), variant(id=2, tweet=None), variant(id=3, lat=None),
            variant(id=4, lat=95.0), variant(id=5, lon=-181.0), variant(id=6, hashtags="['#nd"),
            variant(id=7, lat=None, lon=None, source_file="keyword_search_1.csv")]
    posts = spark.createDataFrame(rows, schemas.POSTS)
    table = ingest.ingest(spark, posts, PARTIES, os.path.join(scratch, "t"),
                          os.path.join(scratch, "q"))
    got = sorted((r.id, r.region, r.party) for r in table.collect())
    assert got == [(1, "Ontario", "NDP"), (7, "Ontario", None)]
    reasons = {r.id: r.reason for r in spark.read.parquet(os.path.join(scratch, "q")).collect()}
    assert reasons == {2: "missing text", 3: "one coordinate missing",
                       4: "latitude out of range", 5: "longitude out of range",
                       6: "unparseable hashtags"}


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    master = os.path.join(scratch, "bucketed")
    many = _posts(spark, [("f", i, "2019-10-01 00:00:00", 1) for i in range(200)])
    ingest.upsert(spark, master, many, n_buckets=16)
    one = _posts(spark, [("f", 7, "2019-10-05 00:00:00", 9)])
    # The master keeps its own number of buckets.
    result = ingest.upsert(spark, master, one, n_buckets=128)
    log = spark.read.json(os.path.join(master, "_manifest"))
    assert log.where("version = 2").count() == 1
    got = {r.id: r.likes_count for r in result.collect()}
    assert len(got) == 200 and got[7] == 9 and got[8] == 1


def test_growing_buckets_split_without_losing_rows(spark, scratch, monkeypatch):
    master = os.path.join(scratch, "growing")
    stored = {}

    def merge(ids, likes, **options):
        rows = _posts(spark, [("f", i, f"2019-10-{likes:02d} 00:00:00", likes) for i in ids])
        got = {r.id: r.likes_count for r in ingest.upsert(spark, master, rows, n_buckets=2, most_rows=50).collect()}
        stored.update(dict.fromkeys(ids, likes))
        assert got == stored

    merge(range(400), 1)
    assert len(ingest.current_buckets(spark, master)) == 2
    merge(range(100, 500), 2)
    split = ingest.current_buckets(spark, master)
    assert len(split) > 8 and sum(b.n_rows for b in split) == 500
    merge([7], 3)
    assert sum(b.version == 3 for b in ingest.current_buckets(spark, master)) <= 2

    # A merge that dies before it is recorded changes nothing, whatever it has written.
    before = ingest.current_buckets(spark, master)
    with monkeypatch.context() as broken:
        broken.setattr(ingest, "_MANIFEST_SCHEMA", ingest._MANIFEST_SCHEMA.replace("n_rows long", "n_rows date"))
        broken.setattr(ingest, "current_buckets", lambda *_: before)
        with pytest.raises(Exception):
            merge(range(600), 4)
    assert {r.id: r.likes_count for r in ingest.read_master(spark, master).collect()} == stored
    merge(range(550), 5)


def test_applying_a_batch_again_writes_nothing(spark, scratch):
    master = os.path.join(scratch, "again")
    batch = _posts(spark, [("f", i, "2019-10-01 00:00:00", 1) for i in range(20)])
    ingest.upsert(spark, master, batch, n_buckets=4)
    before = sorted(ingest.current_buckets(spark, master))
    result = ingest.upsert(spark, master, batch)
    assert sorted(ingest.current_buckets(spark, master)) == before and result.count() == 20
