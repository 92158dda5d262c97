"""Jobs over posts that were edited, or of which none qualifies."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hustings.plans import words
from hustings.sources import tables


@pytest.fixture()
def folder(spark, small_dir, scratch):
    """Tables with two rows of one post: only the older text names a party."""
    for name in ("parties", "riding_points"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(
            os.path.join(scratch, f"{name}.parquet"))
    row = tables.posts(spark, small_dir).limit(1).withColumns({"lat": F.lit(None).cast("double"),
                                                               "lon": F.lit(None).cast("double")})
    # Texts made up for the test.
    older = row.withColumns({"tweet": F.lit("the ndp plan"),
                             "collected_at": F.lit(datetime(2019, 10, 1))})
    newer = row.withColumns({"tweet": F.lit("their plan"),
                             "collected_at": F.lit(datetime(2019, 10, 2))})
    older.union(newer).write.parquet(os.path.join(scratch, "posts.parquet"))
    return scratch


def test_edited_post_keeps_its_party_and_gives_its_latest_words(spark, folder):
    got = [(r.party, r["rank"], r.word, r.n) for r in words.party_top_words(spark, folder).collect()]
    assert sorted(got) == [("NDP", 1, "plan", 1), ("NDP", 2, "their", 1)]
