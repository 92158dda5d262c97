"""Party dimension: read once under a size bound, then used as literals.

The parties table is a fixed dimension (one row per federal party).  Jobs
that need per-row party logic -- term search, file-name decoding -- turn it
into literal column expressions so each post is handled where it sits, with
no join and no shuffle.  Cell tables that must be joined are built from it
with row-local ``explode`` rather than cross joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hustings.functions import text

# A parties table is a small dimension; refuse anything that is not.  Jobs fold the
# parties that a post mentions into one long, with a bit for each.
MAX_PARTIES = 62


@dataclass(frozen=True)
class Party:
    party: str
    party_ord: int
    province_label: str
    riding_label: str
    terms: tuple[str, ...]


def read_parties(parties: DataFrame, max_rows: int = MAX_PARTIES) -> list[Party]:
    """Fetch the parties table, ordered by ``party_ord``, after a size check."""
    rows = parties.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"parties holds more than {max_rows} rows")
    out = [Party(r.party, int(r.party_ord), r.province_label, r.riding_label,
                 tuple(t for t in (r.terms or []) if t is not None)) for r in rows]
    return sorted(out, key=lambda p: p.party_ord)


def all_terms(parties: list[Party]) -> list[str]:
    """Every search term of every party."""
    return sorted({t for p in parties for t in p.terms})


def matched_parties(matchable: Column, parties: list[Party]) -> Column:
    """``array<struct<party, party_ord>>`` of the parties whose terms the text mentions.

    ``matchable`` is :func:`hustings.functions.text.match_text` of the text.
    """
    entries = [
        F.when(text.mentions_any(matchable, p.terms),
               F.struct(F.lit(p.party).alias("party"), F.lit(p.party_ord).alias("party_ord")))
        for p in parties
    ]
    if not entries:
        return F.array().cast("array<struct<party:string,party_ord:int>>")
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def parties_frame(spark: SparkSession, parties: list[Party]) -> DataFrame:
    """The collected parties as a small DataFrame again."""
    schema = T.StructType([
        T.StructField("party", T.StringType()),
        T.StructField("party_ord", T.IntegerType()),
        T.StructField("province_label", T.StringType()),
        T.StructField("riding_label", T.StringType()),
    ])
    return spark.createDataFrame(
        [(p.party, p.party_ord, p.province_label, p.riding_label) for p in parties], schema)


# Parties are folded into a bit mask per row so that "any row of the post
# mentions the party" is a bit_or aggregate (partial, map-side) instead of a
# set of (id, party) pairs.


def party_mask(matchable: Column, parties: list[Party]) -> Column:
    """``bigint`` with bit ``i`` set when the text mentions the ``i``-th party."""
    mask = F.lit(0).cast("bigint")
    for i, p in enumerate(parties):
        mask = mask + F.when(text.mentions_any(matchable, p.terms), F.lit(1 << i)
                             ).otherwise(F.lit(0)).cast("bigint")
    return mask


def parties_of_mask(mask: Column, parties: list[Party]) -> Column:
    """``array<struct<party, party_ord>>`` of the parties whose bit is set in ``mask``."""
    entries = [
        F.when((mask.bitwiseAND(F.lit(1 << i))) != 0,
               F.struct(F.lit(p.party).alias("party"), F.lit(p.party_ord).alias("party_ord")))
        for i, p in enumerate(parties)]
    if not entries:
        return F.array().cast("array<struct<party:string,party_ord:int>>")
    return F.filter(F.array(*entries), lambda e: e.isNotNull())
