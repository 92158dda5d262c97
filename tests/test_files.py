"""Collection files and the district point file in their original forms."""

from __future__ import annotations

import csv
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hustings import schemas
from hustings.operators.parties import Party
from hustings.sources import collections as C
from hustings.plans.collection import collected_posts
from hustings.sources import files

PARTIES = [Party("Liberal", 0, "Liberal OR Liberals", "Liberal OR Liberals", ("liberal",)),
           Party("NDP", 2, "NDP", "NDP OR NDP leader", ("ndp",))]


def _record(pid, text):
    return [pid, pid, 1569945600000, "2019-10-01", "12:00:00", "EST", 7, "user_7", "",
            text, 0, 0, 1, "[]", "Ontario", "", ""]


def test_scan_collection_files(spark, scratch):
    # Invented collection files; one name holds '+', one expected file is absent.
    names = {"Ontario_NDP.csv": [_record(1, "The #NDP\nplan"), _record(2, '"quoted" text')],
             "Quebec_Liberal OR Liberals.csv": [_record(3, "Liberal + vote")],
             "Ontario_Liberal OR Liberals.csv": [_record(1, "The #NDP\nplan")],
             "notes.csv": [_record(9, "not a collection")]}
    for name, rows in names.items():
        with open(os.path.join(scratch, name), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, lineterminator="\r\n")
            w.writerow(schemas.POST_RECORD_COLUMNS)
            w.writerows(rows)
    cells = C.province_cells(spark, ["Ontario", "Quebec", "Alberta"], PARTIES)
    got = sorted((r.region, r.party, r.id, r.tweet)
                 for r in files.scan_collection_files(spark, scratch, cells).collect())
    assert got == [("Ontario", "Liberal", 1, "The #NDP\nplan"),
                   ("Ontario", "NDP", 1, "The #NDP\nplan"),
                   ("Ontario", "NDP", 2, '"quoted" text'),
                   ("Quebec", "Liberal", 3, "Liberal + vote")]


def test_scan_riding_point_file(spark, scratch):
    path = os.path.join(scratch, "points.csv")
    # Invented district points; the file is Latin-1 with spaced column names.
    with open(path, "w", newline="", encoding="latin-1") as fh:
        w = csv.writer(fh)
        w.writerow([" FEDnum", " FEDname/CEFnom", " DArplat/Adlat", " DArplong/ADlong"])
        w.writerow([1, "Lac-Doré--Rivière", "46.5", "-71.2"])
        w.writerow([1, "Lac-Doré--Rivière", "46.1", "-71.0"])
        w.writerow([1, "Lac-Doré--Rivière", "46.1", "-71.0"])
        w.writerow([2, "Bellmere", "43.0", "-80.0"])
    got = sorted(tuple(r) for r in files.scan_riding_point_file(spark, path).collect())
    assert got == [("Bellmere", 1, 43.0, -80.0), ("Lac-Doré--Rivière", 1, 46.1, -71.0),
                   ("Lac-Doré--Rivière", 2, 46.1, -71.0), ("Lac-Doré--Rivière", 3, 46.5, -71.2)]


def test_collection_files_are_written_and_read_back(spark, scratch):
    # Invented texts with what is hard to keep in CSV.
    texts = ['two\nlines\r\nand "quotes", commas', "  outer spaces ", "back\\slash\\", '"', "émoji 👍🏽", "", None, "a\rb", "'", ","]
    names = ["Ontario_NDP.csv", "politicalTweetsRidingNDP OR NDP leaderQué--Bec + 50% [é].csv", "2019", "ontario_NDP.csv"]
    rows = [(10**18 + n, 7, 1569945600000, "2019-10-01", "12:00:00", "EST", 5, "user_7", None, text, 0, 0, 1, "[]",
             "Ontario", None, None, None, None, name, datetime(2019, 10, 1))
            for n, (text, name) in enumerate([(t, f) for f in names for t in texts] * 2)]
    posts = spark.createDataFrame(rows, schemas.POSTS).repartition(5)
    folder = os.path.join(scratch, "files")
    files.write_collection_files(posts, folder)
    files.write_collection_files(posts, folder)  # a second run replaces the first
    assert sorted(os.listdir(folder)) == sorted(names)
    ridings = spark.createDataFrame([(1, 1, r, "Quebec", 1.0, 1.0) for r in ("Qué--Bec + 50% [é]", "Absent")], schemas.RIDING_POINTS)
    parties = [*PARTIES, Party("Twin", 3, "NDP", "Twin", ())]  # shares the province files of another party

    def found(**chosen):
        return sorted((r.level, r.region, r.party, r.source_file, r.id, r.tweet or "") for r in
                      collected_posts(spark, folder, parties, ridings, **chosen).collect())

    cells = [("province", "Ontario", "NDP", names[0]), ("province", "Ontario", "Twin", names[0]),
             ("riding", "Qué--Bec + 50% [é]", "NDP", names[1])]
    expected = sorted((*c, r[0], r[9] or "") for c in cells for r in rows if r[19] == c[3])
    assert found() == expected
    assert found(regions=["Ontario", "Quebec"]) == [r for r in expected if r[1] == "Ontario"]
    assert collected_posts(spark, folder, parties, ridings).where("tweet = ''").isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_files_are_read_in_parts(spark, scratch, line_end):
    # Invented texts: line breaks and quotes wherever a part may begin, and one text longer than several parts.
    texts = ['a "b"\nc', "x\n\n" * 60, '""', "plain", "\r\n,", "é👍\n"] * 5
    with open(os.path.join(scratch, "Ontario_NDP.csv"), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator=line_end)
        w.writerow(schemas.POST_RECORD_COLUMNS)
        w.writerows(_record(n, t) for n, t in enumerate(texts))
    cells = C.province_cells(spark, ["Ontario"], PARTIES)
    for size in (64, 1000, 1 << 20):
        found = files.scan_collection_files(spark, scratch, cells, part_bytes=size)
        assert sorted((r.id, r.tweet) for r in found.collect()) == list(enumerate(texts))
    found = files.scan_collection_files(spark, scratch, cells, part_bytes=1000).groupBy(F.spark_partition_id()).count()
    assert found.count() > 1


def test_names_outside_the_folder_are_refused(spark, scratch):
    row = (1, *[None] * 18, "../Ontario_NDP.csv", None)
    with pytest.raises(Exception, match="not a file name"):
        files.write_collection_files(spark.createDataFrame([row], schemas.POSTS), scratch)
