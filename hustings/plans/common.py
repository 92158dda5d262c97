"""Inputs shared by the jobs: tables, dimensions and the latest row per post."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.functions.sentiment import Lexicon, read_lexicon
from hustings.operators import sentiment as S
from hustings.operators.parties import Party, parties_of_mask, party_mask, read_parties
from hustings.sources import tables


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str

    def posts(self) -> DataFrame:
        return tables.posts(self.spark, self.data_dir)

    def riding_points(self) -> DataFrame:
        return tables.riding_points(self.spark, self.data_dir)

    def parties(self) -> list[Party]:
        return read_parties(tables.parties(self.spark, self.data_dir))

    def lexicon(self) -> Lexicon:
        return read_lexicon(tables.lexicon(self.spark, self.data_dir))


def latest_first() -> Column:
    """Orders rows of one post: latest ``collected_at`` first, then by ``source_file``."""
    return F.struct(-F.unix_micros("collected_at"), F.col("source_file"))


def latest_per_id(posts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per post id: its row with the latest ``collected_at``.

    ``min_by`` is a partial aggregate, so repeated copies of one post are
    reduced on the map side before the shuffle on ``id``; a post stored in
    many files never lands whole in one task.  Ties on ``collected_at`` go to
    the first ``source_file``, so the result is deterministic.
    """
    wanted = [c for c in columns if c != "id"]
    payload = F.struct(*[F.col(c) for c in wanted])
    return (posts.groupBy("id").agg(F.min_by(payload, latest_first()).alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in wanted]))


def latest_with_parties(posts: DataFrame, parties: list[Party], columns: list[str]) -> DataFrame:
    """One row per post id: ``columns`` of its latest row plus ``party_mask``.

    ``party_mask`` has a bit per party that *any* row of the id mentions.  One
    aggregation computes both, so the posts are shuffled once, on ``id``.
    """
    wanted = [c for c in columns if c != "id"]
    payload = F.struct(*[F.col(c) for c in wanted])
    flagged = (posts.withColumn("_match", text.match_text(F.col("tweet")))
               .withColumn("_mask", party_mask(F.col("_match"), parties)))
    return (flagged.groupBy("id")
            .agg(F.min_by(payload, latest_first()).alias("r"), F.bit_or("_mask").alias("party_mask"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in wanted], "party_mask"))


def judged_posts(inp: Inputs, parties: list[Party], columns: list[str],
                 topics: tuple[str, ...] = (), derived: dict[str, Column] | None = None) -> DataFrame:
    """One row per post id: ``columns``, ``label`` and ``topics`` of its latest row, and ``party_mask``.

    ``derived`` adds what else is worked out from a row.  Texts are labelled and searched
    where they are read, so no text is shuffled.
    """
    derived = derived or {}
    posts = inp.posts().select("id", *sorted({*columns, "tweet", "collected_at", "source_file"}))
    found = F.array(*[F.when(text.mentions_any(F.col("_text"), [t]), F.lit(t)) for t in topics])
    rows = (S.with_label(posts, inp.lexicon()).withColumn("_text", text.match_text(F.col("tweet")))
            .withColumn("topics", F.array_compact(found.cast("array<string>"))).withColumns(derived))
    return latest_with_parties(rows, parties, [*columns, *derived, "label", "topics"])


def explode_parties(df: DataFrame, parties: list[Party]) -> DataFrame:
    """One row per set bit of ``party_mask``, with ``party`` and ``party_ord``."""
    return (df.withColumn("_p", F.explode(parties_of_mask(F.col("party_mask"), parties)))
            .withColumn("party", F.col("_p.party"))
            .withColumn("party_ord", F.col("_p.party_ord"))
            .drop("_p", "party_mask"))
