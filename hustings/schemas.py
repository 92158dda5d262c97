"""Explicit schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("conversation_id", T.LongType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("replies_count", T.LongType()),
    T.StructField("retweets_count", T.LongType()),
    T.StructField("likes_count", T.LongType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("near", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("retweet_date", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])

# The seventeen columns of a collected post record, in file order.
POST_RECORD_COLUMNS = [f.name for f in POSTS.fields[:17]]
POST_RECORD = T.StructType(POSTS.fields[:17])

RIDING_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("fed_num", T.LongType()),
    T.StructField("riding", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

PARTIES = T.StructType([
    T.StructField("party", T.StringType()),
    T.StructField("party_ord", T.IntegerType()),
    T.StructField("province_label", T.StringType()),
    T.StructField("riding_label", T.StringType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("kind", T.StringType()),
])

COUNT_LINES = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("shard", T.IntegerType()),
])

VOTE_TALLIES = T.StructType([
    T.StructField("tally_id", T.LongType()),
    T.StructField("fed_num", T.LongType()),
    T.StructField("riding", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("votes", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

MARKET_INDICATORS = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

CANDIDATES = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("fed_num", T.LongType()),
    T.StructField("riding", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
])

CANDIDATE_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("fed_num", T.LongType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("likes_count", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
])

TABLES = {
    "posts": POSTS,
    "riding_points": RIDING_POINTS,
    "parties": PARTIES,
    "lexicon": LEXICON,
    "count_lines": COUNT_LINES,
    "vote_tallies": VOTE_TALLIES,
    "market_indicators": MARKET_INDICATORS,
    "candidates": CANDIDATES,
    "candidate_posts": CANDIDATE_POSTS,
}

# A cleaned post as the ingest jobs store it.
CLEAN_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("conversation_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("local_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("replies_count", T.LongType()),
    T.StructField("retweets_count", T.LongType()),
    T.StructField("likes_count", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("near", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])
