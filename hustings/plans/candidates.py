"""Sentiment toward individual candidates: party leaders and riding candidates.

Candidates come from two places: the person names among each party's search
terms (the terms that are not a form of the party's own name, such as a
leader's name), and the candidate names of the vote tallies.  A post mentions
a candidate when its text contains the name by the search rule; spelling
variants that differ only by spaces (``kiran ashdown``, ``kiranashdown``)
are one candidate.  Each post counts once, with the label of its latest row.
"""

from __future__ import annotations

import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.operators import sentiment as S
from hustings.operators.parties import Party
from hustings.operators.search import local_mentions, mention_pairs
from hustings.plans.common import Inputs, latest_first, latest_per_id
from hustings.sources import collections as C
from hustings.sources import tables

# What the party leaders are called in posts.
LEADER_NAMES = {"Liberal": ("ravelle",), "Conservative": ("dunmore",), "NDP": ("kiran ashdown", "kiranashdown")}


def _search_form(name: str) -> str:
    return " ".join(regex.sub(r"[^\p{L}\p{N}_]+", " ", name.lower()).split())


def is_party_name(term: str, party: str) -> bool:
    """True for a term that names the party itself: ``liberals``, ``new democratic party``."""
    words = _search_form(term).split()
    own = _search_form(party).replace(" ", "")
    joined = "".join(words)
    initials = "".join(w[0] for w in words) if words else ""
    return joined.startswith(own) or initials == own


def leader_names(parties: list[Party]) -> list[tuple[str, str, str]]:
    """``(key, phrase, party)`` for the person-name terms of each party."""
    out = []
    for p in parties:
        for t in p.terms:
            phrase = _search_form(t)
            if phrase and not is_party_name(t, p.party):
                out.append((phrase.replace(" ", ""), phrase, p.party))
    return out


def candidate_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, phrase, party, name``: every candidate name variant in search form."""
    inp = Inputs(spark, data_dir)
    leaders = spark.createDataFrame(leader_names(inp.parties()),
                                    "key string, phrase string, party string")
    norm = F.trim(F.regexp_replace(F.lower(F.col("candidate")), text.WORD_SEPARATOR_PATTERN, " "))
    tallied = (tables.vote_tallies(spark, data_dir).select(norm.alias("phrase"), "party")
               .where(F.col("phrase") != "").distinct()
               .select(F.regexp_replace("phrase", " ", "").alias("key"), "phrase", "party"))
    both = leaders.unionByName(tallied)
    # The display name of a candidate is its longest spelling.
    names = both.groupBy("key", "party").agg(
        F.max_by("phrase", F.length("phrase")).alias("name"))
    return both.join(names, ["key", "party"])


def candidate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: distinct posts mentioning them, label counts and positive share."""
    inp = Inputs(spark, data_dir)
    dictionary = candidate_dictionary(spark, data_dir)
    max_words = dictionary.agg(F.max(F.size(F.split("phrase", " ")))).first()[0] or 1
    posts = inp.posts().select("id", "tweet", "collected_at", "source_file")
    latest = S.with_label(latest_per_id(posts, ["id", "tweet"]), inp.lexicon())
    pairs = mention_pairs(latest, dictionary.select("key", "phrase").distinct(), max_words, keep=["label"])
    who = dictionary.select("key", "party", "name").distinct()
    counted = S.label_counts(pairs.join(F.broadcast(who), "key"), ["name", "party"])
    return counted.select(F.col("name").alias("candidate"), "party", "n", "pos", "neg", "neut",
                          S.share(F.col("pos"), F.col("n")).alias("pos_share"))


def candidate_sentiment_by_riding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: label counts of the district's posts that name them, and their rank by positive posts.

    A post is read as it was last collected.  Names are found and labels given on every
    record as it is read; only ids and labels are shuffled to find the last record.
    """
    candidates = tables.candidates(spark, data_dir)
    posts = tables.candidate_posts(spark, data_dir)
    names = candidates.select(
        "fed_num", F.col("candidate_id").alias("who"),
        F.explode(F.concat(F.array("name"), F.coalesce("aliases", F.array().cast("array<string>")))).alias("term"))
    record = ["id", "collected_at"]
    labelled = S.with_label(posts, Inputs(spark, data_dir).lexicon())
    named = local_mentions(labelled, names, "fed_num", [*record, "label"])
    last = posts.groupBy("fed_num", "id").agg(F.max("collected_at").alias("collected_at"))
    counts = S.label_counts(named.join(last, ["fed_num", *record]), ["who"])
    rank = F.row_number().over(Window.partitionBy("fed_num").orderBy(F.desc("pos"), "candidate_id"))
    return (candidates.join(counts, F.col("candidate_id") == F.col("who"), "left").fillna(0, ["n", *S.LABELS])
            .select("candidate_id", "fed_num", "riding", "party", "name", "n", *S.LABELS, rank.alias("rank")))


def leader_sentiment_by_province(spark: SparkSession, data_dir: str,
                                 leaders: dict[str, tuple[str, ...]] = LEADER_NAMES) -> DataFrame:
    """Per province and party: label counts of the posts naming its leader, and of those naming the party.

    Province files of all parties count together, each post once per province.
    """
    inp = Inputs(spark, data_dir)
    parties = inp.parties()
    cells = C.province_cells(spark, C.MAP_PROVINCES, parties).select("file_name", "region").distinct()
    rows = C.cell_rows(inp.posts().select("id", "tweet", "collected_at", "source_file"), cells, broadcast_cells=True)
    labelled = S.with_label(rows, inp.lexicon()).withColumn("_text", text.match_text(F.col("tweet")))
    named = F.array(*[F.struct(F.lit(p.party).alias("party"),
                               text.mentions_any(F.col("_text"), leaders.get(p.party, ())).alias("leader"),
                               text.mentions_any(F.col("_text"), p.terms).alias("own")) for p in parties])
    # Terms are searched before the shuffle, so that no text takes part in it.
    posts = (labelled.groupBy(F.col("region").alias("province"), "id")
             .agg(F.min_by(F.struct("label", named.alias("named")), latest_first()).alias("r"))
             .select("province", "r.label", F.inline("r.named")))
    counts = posts.groupBy("province", "party").agg(
        *[F.count_if(F.col(who) & test).alias(prefix + name)
          for who, prefix in (("leader", ""), ("own", "party_"))
          for name, test in (("n", F.lit(True)), *((x, F.col("label") == x) for x in S.LABELS))])
    return counts.where(F.col("n") > 0)
