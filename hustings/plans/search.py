"""Search jobs: party tags, keyword selections and stored collections."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import schemas
from hustings.operators import search as Q
from hustings.operators.parties import all_terms
from hustings.plans.common import Inputs, latest_per_id
from hustings.session import new_output_dir
from hustings.sources import sinks

# Minimum likes of the popular-post selection (the search option's value).
POPULAR_MIN_LIKES = 5

# The keyword collection: posts searched near Ontario in the three months
# before the 2019 election day.
KEYWORD_PLACE = "Ontario"
KEYWORD_SINCE = "2019-07-21 00:00:00"
KEYWORD_UNTIL = "2019-10-21 00:00:00"


def tag_post_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, party``: every party whose terms any row of the post mentions."""
    inp = Inputs(spark, data_dir)
    return Q.tag_parties(inp.posts(), inp.parties())


def posts_with_any_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post rows whose text mentions any party term; repeats kept, columns unchanged."""
    inp = Inputs(spark, data_dir)
    return Q.filter_keywords(inp.posts(), all_terms(inp.parties()))


def popular_posts(spark: SparkSession, data_dir: str,
                  min_likes: int = POPULAR_MIN_LIKES) -> DataFrame:
    """Distinct posts whose latest row has at least ``min_likes`` likes."""
    cols = ["id", "user_id", "created_at", "likes_count", "retweets_count", "replies_count",
            "tweet"]
    posts = Inputs(spark, data_dir).posts().select(*cols, "collected_at", "source_file")
    return Q.filter_min_likes(latest_per_id(posts, cols), min_likes).select(*cols)


def keyword_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows searched near Ontario, inside the window, mentioning any party term."""
    inp = Inputs(spark, data_dir)
    rows = Q.filter_near(inp.posts(), KEYWORD_PLACE)
    rows = Q.filter_date_range(rows, KEYWORD_SINCE, KEYWORD_UNTIL)
    rows = Q.filter_keywords(rows, all_terms(inp.parties()))
    return latest_per_id(rows, schemas.POST_RECORD_COLUMNS).select(
        *schemas.POST_RECORD_COLUMNS)


def keyword_post_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword selection, one row per post, stored as header CSV and read back."""
    out = os.path.join(new_output_dir(spark, "keyword_post_collection"), "csv")
    sinks.write_csv(keyword_selection(spark, data_dir), out)
    return sinks.read_post_csv(spark, out)


def export_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """All post rows stored as JSON lines and read back unchanged."""
    out = os.path.join(new_output_dir(spark, "export_posts_json"), "json")
    sinks.write_json_lines(Inputs(spark, data_dir).posts(), out)
    return sinks.read_json_lines(spark, out, schemas.POSTS)
