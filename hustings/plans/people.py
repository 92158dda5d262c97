"""How users answer posts, change sides and copy each other.

All jobs start from one narrow row per post (see
:func:`hustings.plans.common.judged_posts`) and combine what belongs together,
the replies of a thread or the posts of a user, before any join or ranking, so
that one huge thread or one very busy account is no burden for a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.functions.misc import epoch_ms
from hustings.operators import sentiment as S
from hustings.operators.ranking import link_scores
from hustings.plans.common import Inputs, explode_parties, judged_posts, latest_per_id
from hustings.session import shared_dir

# An account named in a text: no letter, number or underscore stands before the @.
ACCOUNT_PATTERN = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"
# Start of the last three months before the election.
CAMPAIGN_START = "2019-07-21"


def reply_sentiment_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies to posts about each party, by the label of the post that opened the thread.

    Counts the threads, their replies by label and the distinct users who replied.
    Replies whose opening post was not collected are left out.
    """
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    # Openers and replies both come from these rows; stored, they are scored once.
    shared_dir(spark)
    posts = judged_posts(inp, parties, ["conversation_id", "user_id"]).checkpoint()
    openers = posts.select(F.col("id").alias("thread"), F.col("label").alias("opener_label"), "party_mask")
    replies = posts.where(F.col("conversation_id") != F.col("id")).withColumnRenamed("conversation_id", "thread")
    threads = S.label_counts(replies, ["thread"]).join(openers, "thread")
    keys = ["party", "opener_label"]
    sums = (explode_parties(threads, parties).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_threads"), F.sum("n").alias("n_replies"),
                 *[F.sum(c).alias(c) for c in S.LABELS]))
    # A user counts once for a party however many of its threads they answered.
    answered = (replies.select("thread", "user_id").distinct().join(openers, "thread")
                .groupBy("user_id", "opener_label").agg(F.bit_or("party_mask").alias("party_mask")))
    users = explode_parties(answered, parties).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_users"))
    return sums.join(users, keys).select(*keys, "n_threads", "n_replies", "n_users", *S.LABELS)


def user_party_shift(spark: SparkSession, data_dir: str, since: str = CAMPAIGN_START) -> DataFrame:
    """Users who supported one party before ``since`` and the same or another one after it.

    A user supports the party that most of their positive posts of a period mention,
    ties going to the smaller ``party_ord``.  ``share`` is the part of a party's earlier
    supporters; only users with a party in both periods count.
    """
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    posts = judged_posts(inp, parties, ["user_id", "created_at"]).where(F.col("label") == "pos")
    later = F.col("created_at") >= epoch_ms(since)
    counts = (explode_parties(posts, parties).groupBy("user_id", "party", "party_ord")
              .agg(F.count_if(~later).alias("before"), F.count_if(later).alias("after")))

    def supported(period: str):
        return F.max_by("party", F.when(F.col(period) > 0, F.struct(F.col(period), -F.col("party_ord"))))

    moves = (counts.groupBy("user_id").agg(supported("before").alias("from_party"), supported("after").alias("to_party"))
             .dropna().groupBy("from_party", "to_party").agg(F.count(F.lit(1)).alias("n_users")))
    total = F.sum("n_users").over(Window.partitionBy("from_party"))
    return moves.withColumn("share", S.share(F.col("n_users"), total))


def copied_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party and label: its posts, and how many of them repeat what another user posted.

    Texts are the same if they differ only in links, case, punctuation and spacing.
    ``n_texts`` and ``n_users`` are the different texts and users among the copied posts.
    """
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    plain = text.match_text(F.regexp_replace("tweet", text.LINK_PATTERN, ""))
    digest = F.when(F.trim(plain) != "", F.unhex(F.md5(plain.cast("binary"))))
    # Each text's users and each party's posts come from these rows; stored, they are scored once.
    shared_dir(spark)
    posts = judged_posts(inp, parties, ["user_id"], derived={"text": digest}).checkpoint()
    # Two bounds tell whether several users posted a text, however many did.
    shared = (posts.where(F.col("text").isNotNull()).groupBy("text")
              .agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).where("a <> b")
              .select("text", F.lit(True).alias("copied")))
    named = (posts.where(F.col("party_mask") != 0).groupBy("text", "user_id", "label", "party_mask")
             .agg(F.count(F.lit(1)).alias("n")).join(shared, "text", "left"))

    def copied(column: str):
        return F.when(F.col("copied"), F.col(column))

    return explode_parties(named, parties).groupBy("party", "label").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(copied("n")), F.lit(0)).alias("n_copied"),
        F.count_distinct(copied("text")).alias("n_texts"), F.count_distinct(copied("user_id")).alias("n_users"))


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that posts or is named, with how many point to it and its score among all.

    An account points to those its posts name and to the authors of the posts it answers.
    """
    def stored(df: DataFrame) -> DataFrame:
        return df.checkpoint()

    shared_dir(spark)
    names = F.transform(F.regexp_extract_all("tweet", F.lit(ACCOUNT_PATTERN), F.lit(1)), F.lower)
    rows = Inputs(spark, data_dir).posts().select("id", "conversation_id", F.lower("username").alias("a"), "collected_at",
                                                  "source_file", F.array_distinct(names).alias("names"))
    posts = stored(latest_per_id(rows, ["conversation_id", "a", "names"]))
    named = posts.select("a", F.explode("names").alias("b")).distinct()
    # The answers of one account to a thread count once, so a busy thread stays small.
    answers = posts.where("conversation_id <> id").select("a", F.col("conversation_id").alias("id")).distinct()
    answered = answers.join(posts.select("id", F.col("a").alias("b")), "id").select("a", "b")
    links = stored(named.unionByName(answered).distinct())
    accounts = posts.select(F.col("a").alias("account")).union(links.select("b")).distinct()
    return link_scores(accounts, links.where("a <> b"), stored)
