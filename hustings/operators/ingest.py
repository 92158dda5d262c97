"""Post ingestion: validate, quarantine, type and decode collected records.

The same row-local steps serve the batch and the streaming ingest, so a
stream replayed over the whole input yields exactly the batch table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings import schemas
from hustings.functions.hashtags import is_hashtag_list, parse_hashtags
from hustings.operators.parties import Party
from hustings.sources.collections import decode_region_party

# Copies of a stored record share these columns (and so every column).
RECORD_KEY = ["source_file", "id", "collected_at"]


def reject_reason(posts: DataFrame) -> Column:
    """Why a post row is unusable, or null for a good row."""
    lat, lon = F.col("lat"), F.col("lon")
    return (F.when(F.col("tweet").isNull(), F.lit("missing text"))
            .when(lat.isNull() != lon.isNull(), F.lit("one coordinate missing"))
            .when(lat.isNotNull() & ~lat.between(-90.0, 90.0), F.lit("latitude out of range"))
            .when(lon.isNotNull() & ~lon.between(-180.0, 180.0),
                  F.lit("longitude out of range"))
            .when(~is_hashtag_list(F.col("hashtags")), F.lit("unparseable hashtags")))


def with_reason(posts: DataFrame) -> DataFrame:
    return posts.withColumn("reason", reject_reason(posts))


def typed_posts(good: DataFrame, parties: list[Party]) -> DataFrame:
    """Typed clean rows: timestamps, parsed hashtags, region and party from the file name."""
    decoded = decode_region_party(F.col("source_file"), F.col("near"), parties)
    return good.select(
        "id", "conversation_id", F.timestamp_millis(F.col("created_at")).alias("ts"),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("local_date"),
        "user_id", "username", "tweet", "replies_count", "retweets_count", "likes_count",
        parse_hashtags(F.col("hashtags")).alias("hashtags"), "near", "lat", "lon",
        decoded["region"].alias("region"), decoded["party"].alias("party"),
        "source_file", "collected_at")


def clean_columns() -> list[str]:
    return [f.name for f in schemas.CLEAN_POSTS.fields]
