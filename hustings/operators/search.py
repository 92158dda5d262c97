"""Search operators: the selections a post search service applies.

Terms are matched by :func:`hustings.functions.text.match_text`: lower-case,
separator runs to one space, padded, so ``@NDP`` and ``#ndp`` match ``ndp``
while ``liberalism`` does not match ``liberal``.  Times are half-open UTC
ranges on ``created_at``.  All filters are row-local and, where they touch
plain columns (likes, place, time), Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.functions.misc import epoch_ms
from hustings.operators.parties import Party, matched_parties


def filter_keywords(posts: DataFrame, terms: Iterable[str], text_col: str = "tweet"
                    ) -> DataFrame:
    """Rows whose text mentions any term (a word or a phrase); null text never matches."""
    return posts.where(text.mentions_any(text.match_text(F.col(text_col)), list(terms)))


def filter_date_range(posts: DataFrame, since: str, until: str,
                      created_col: str = "created_at") -> DataFrame:
    """Rows with ``since <= created_at < until`` (UTC); dates like ``2019-7-21`` work."""
    lo, hi = epoch_ms(since), epoch_ms(until)
    c = F.col(created_col)
    return posts.where((c >= F.lit(lo)) & (c < F.lit(hi)))


def filter_near(posts: DataFrame, place: str) -> DataFrame:
    """Rows collected for the named place (exact match on ``near``)."""
    return posts.where(F.col("near") == F.lit(place))


def filter_min_likes(posts: DataFrame, k: int) -> DataFrame:
    """Rows with at least ``k`` likes."""
    return posts.where(F.col("likes_count") >= F.lit(k))


def filter_regions(df: DataFrame, regions: Iterable[str], col: str = "region") -> DataFrame:
    """Rows of the listed regions."""
    return df.where(F.col(col).isin(list(regions)))


def posts_with_parties(posts: DataFrame, parties: list[Party], text_col: str = "tweet"
                       ) -> DataFrame:
    """One row per input row and party whose terms its text mentions (+ party, party_ord).

    The party terms are literals, so this is a row-local ``explode`` -- a
    theta join against the parties dimension with no shuffle.
    """
    matchable = posts.withColumn("_match", text.match_text(F.col(text_col)))
    matched = matched_parties(F.col("_match"), parties)
    return (matchable.withColumn("_p", F.explode(matched)).drop("_match")
            .withColumn("party", F.col("_p.party"))
            .withColumn("party_ord", F.col("_p.party_ord"))
            .drop("_p"))


def tag_parties(posts: DataFrame, parties: list[Party], text_col: str = "tweet") -> DataFrame:
    """``id, party``: each post id with every party any of its rows mentions."""
    return (posts_with_parties(posts.select("id", text_col), parties, text_col)
            .select("id", "party").distinct())


def match_tokens(text_col: str = "tweet"):
    """Search-form tokens of a text column: lower-case word runs."""
    norm = F.trim(F.regexp_replace(F.lower(F.col(text_col)), text.WORD_SEPARATOR_PATTERN, " "))
    return F.filter(F.split(norm, " "), lambda t: t != F.lit(""))


def mention_pairs(posts: DataFrame, dictionary: DataFrame, max_words: int,
                  id_col: str = "id", text_col: str = "tweet", keep: Iterable[str] = ()) -> DataFrame:
    """``id, key`` for every dictionary phrase a post mentions, by the search rule.

    ``keep`` names further columns of the post to return, so that no join has to fetch them.

    ``dictionary(key, phrase)`` holds phrases in search form (lower-case words
    joined by single spaces).  Each post is cut into its word runs of 1 to
    ``max_words`` words and equi-joined with the phrases, without comparing every
    post with every phrase.  The dictionary is broadcast and must fit in memory;
    left to choose, Spark may broadcast the far more numerous word runs.
    """
    kept = [id_col, *keep]
    toks = posts.select(*kept, match_tokens(text_col).alias("_t"))
    grams = F.array_distinct(F.flatten(F.array(*[text.ngrams(F.col("_t"), n)
                                                  for n in range(1, max_words + 1)])))
    exploded = toks.select(*kept, F.explode(grams).alias("phrase"))
    return exploded.join(F.broadcast(dictionary), "phrase").select(*kept, "key").distinct()


def local_mentions(posts: DataFrame, dictionary: DataFrame, area: str, keys: list[str],
                   text_col: str = "tweet") -> DataFrame:
    """``keys`` of each post with every ``who`` of its own area that it mentions, once each.

    ``dictionary(area, who, term)`` holds names of any spelling; terms without a word
    match nothing.  Terms are looked up by area and first word, so a post only meets
    the few that can begin at one of its words, and the words that follow decide.
    """
    terms = (dictionary.select(area, "who", match_tokens("term").alias("_words")).where(F.size("_words") > 0)
             .select(area, "who", F.col("_words")[0].alias("_first"), F.concat_ws(" ", "_words").alias("_term"),
                     F.size("_words").alias("_size")).distinct())
    longest = terms.agg(F.max("_size")).first()[0] or 1
    words = posts.select(area, *keys, match_tokens(text_col).alias("_words"))
    ahead = F.arrays_zip(*[F.slice("_words", k + 1, F.greatest(F.size("_words") - k, F.lit(0))).alias(f"w{k}")
                           for k in range(longest)])
    # Behind the last word there are nulls, which concat_ws leaves out.
    runs = F.transform(ahead, lambda z: F.concat_ws(" ", *[z[f"w{k}"] for k in range(longest)]))
    begins = (words.select(area, *keys, F.explode(F.array_distinct(runs)).alias("_run"))
              .withColumn("_first", F.substring_index("_run", " ", 1)))
    named = F.startswith(F.concat("_run", F.lit(" ")), F.concat("_term", F.lit(" ")))
    return begins.join(terms, [area, "_first"]).where(named).select(area, *keys, "who").distinct()
