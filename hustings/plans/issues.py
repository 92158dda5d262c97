"""What moves opinion: the words behind monthly shifts, and the issues people raise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions.misc import utc_month
from hustings.functions.sentiment import HIT_SCALE
from hustings.operators import sentiment as S
from hustings.plans.common import Inputs, explode_parties, judged_posts, latest_with_parties
from hustings.session import shared_dir

# An opinion "on the carbon tax" or "sur l'économie" names its issue after a preposition and an article.
ISSUE_PATTERN = (r"(?<![\p{L}\p{N}_#@])(?:on|about|sur) (?:(?:the|le|la|les) |l['’])?"
                 r"(\p{L}{3,}(?: \p{L}{3,})?)(?![\p{L}\p{N}_])")


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party, month and lexicon word: what the word adds to the party's mean polarity, against the month before.

    A post's polarity is shared equally among its hits, so the changes of a month's words
    sum to the shift in mean polarity.  Months without posts in the month before are left out.
    """
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    posts = S.with_hits(inp.posts().select("id", "tweet", "created_at", "collected_at", "source_file"), inp.lexicon())
    named = explode_parties(latest_with_parties(posts, parties, ["created_at", "hits"]), parties)
    hits = named.select("party", utc_month(F.col("created_at")).alias("month"), F.size("hits").alias("_n"),
                        F.posexplode_outer("hits").alias("_place", "_hit"))
    # A post is counted at its first hit, or at the null that stands for none.
    words = hits.groupBy("party", "month", F.col("_hit.word").alias("word")).agg(
        F.sum(F.col("_hit.value") / (F.lit(float(HIT_SCALE)) * F.col("_n"))).alias("_sum"),
        F.count_if(F.coalesce("_place", F.lit(0)) == 0).alias("_posts"))
    # These windows hold the lexicon's words at most.
    month = Window.partitionBy("party", "month")
    mean = words.withColumn("_mean", F.coalesce("_sum", F.lit(0.0)) / F.sum("_posts").over(month))
    none = F.lit(None).cast("double")
    uses = F.array(F.struct(F.col("month").alias("month"), none.alias("before"), F.col("_mean").alias("after")),
                   F.struct(F.add_months("month", 1).alias("month"), F.col("_mean").alias("before"), none.alias("after")))
    compared = (mean.select("party", "word", F.inline(uses)).groupBy("party", "month", "word")
                .agg(F.max("before").alias("before"), F.max("after").alias("after"))
                .withColumn("_both", F.max("before").over(month).isNotNull() & F.max("after").over(month).isNotNull()))
    return (compared.where("_both AND word IS NOT NULL").drop("_both").fillna(0.0, ["before", "after"])
            .withColumn("change", F.col("after") - F.col("before")))


def voter_values(spark: SparkSession, data_dir: str, most: int = 50) -> DataFrame:
    """The ``most`` issues that the most users raise, with the sentiment toward each party on each.

    Issues are found in the posts themselves, see :data:`ISSUE_PATTERN`.  One has two words
    if its first word is mostly followed by the second, as in "student debt".  Each post
    counts once for an issue; ``n_users`` are all who raise it, whatever party they name.
    """
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    found = F.regexp_extract_all(F.regexp_replace(F.lower("tweet"), r"\s+", " "), F.lit(ISSUE_PATTERN), F.lit(1))
    shared_dir(spark)
    posts = judged_posts(inp, parties, ["user_id"], derived={"phrases": F.array_distinct(found)})
    raised = posts.select("id", "user_id", "label", "party_mask", F.explode("phrases").alias("phrase")).withColumn(
        "word", F.substring_index("phrase", " ", 1)).checkpoint()
    phrases = raised.groupBy("word", "phrase").agg(F.count(F.lit(1)).alias("n"))
    names = phrases.groupBy("word").agg(F.max_by("phrase", F.struct("n", "phrase")).alias("usual"),
                                        F.max("n").alias("top"), F.sum("n").alias("n"))
    names = names.select("word", F.when(F.col("top") * 2 > F.col("n"), F.col("usual")).otherwise(F.col("word")).alias("issue"))
    issues = raised.join(names, "word").select("id", "user_id", "label", "party_mask", "issue").distinct()
    users = issues.select("issue", "user_id").distinct().groupBy("issue").agg(F.count(F.lit(1)).alias("n_users"))
    leading = users.orderBy(F.desc("n_users"), "issue").limit(most)
    counts = S.label_counts(explode_parties(issues, parties), ["issue", "party"])
    return (counts.join(F.broadcast(leading), "issue")
            .select("issue", "party", "n_users", "n", *S.LABELS, S.share(F.col("pos"), F.col("n")).alias("pos_share")))
