"""Lexicon polarity as one row-local column expression.

Rules (a lexicon method with intensifiers and negation, after Taboada et al.,
"Lexicon-Based Methods for Sentiment Analysis", Computational Linguistics
37(2), 2011):

1. Tokens are the non-empty space-separated pieces of ``lower(clean)``.
2. A hit is a token that is a ``polarity`` word of the lexicon.
3. ``intensity`` is the previous token's percentage if it is an intensifier,
   else 100.
4. ``negation`` is -50 if the token before the hit, or before its
   intensifier, is a negator, else 100.
5. A hit is worth ``score * intensity * negation``, clamped to +-1,000,000.
6. ``polarity = sum(hit values) / (1,000,000 * hits)``, or 0 without hits.

Integer sums keep the exact-zero test of :func:`label` independent of
partitioning.  A lexicon is an analyst's word list: read once under a size
bound, it becomes one literal table of many small maps.  A token's checksum picks
its map, so scoring needs no explode, no join and no shuffle, and a lookup costs
the same whatever the number of entries.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEGATION_PCT = -50
NO_CHANGE_PCT = 100
HIT_LIMIT = 1_000_000
HIT_SCALE = 1_000_000

# A lexicon is sent to every task as a literal; refuse a table that is not a word list.
MAX_ENTRIES = 200_000
# Average number of entries in one of the small maps.
ENTRIES_PER_MAP = 2

_ENTRY = "struct<score:bigint,intensity:bigint,negates:bigint>"


@dataclass(frozen=True)
class Lexicon:
    """Lexicon entries split by kind: word -> integer score."""

    polarity: dict[str, int]
    intensifier: dict[str, int]
    negator: dict[str, int]


def read_lexicon(lexicon: DataFrame, max_entries: int = MAX_ENTRIES) -> Lexicon:
    """Fetch a lexicon table ``(word, score, kind)`` after a size check."""
    rows = lexicon.select("word", "score", "kind").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"lexicon holds more than {max_entries} entries")
    kinds: dict[str, dict[str, int]] = {"polarity": {}, "intensifier": {}, "negator": {}}
    for r in rows:
        if r.word is None or r.score is None or r.kind not in kinds:
            continue
        kinds[r.kind][r.word] = int(r.score)
    return Lexicon(**kinds)


def entries(tokens: Column, lex: Lexicon) -> Column:
    """The lexicon entry of each token, null for a token without one."""
    words: dict[str, dict[str, int]] = {}
    for field, kind in (("score", lex.polarity), ("intensity", lex.intensifier),
                        ("negates", lex.negator)):
        for word, value in kind.items():
            words.setdefault(word, {})[field] = value
    maps: list[dict] = [{} for _ in range(len(words) // ENTRIES_PER_MAP + 1)]
    for word in sorted(words):
        maps[crc32(word.encode()) % len(maps)][word] = words[word]
    # Parsing a constant is itself constant: it happens once, when the query is planned.
    table = F.from_json(F.lit(json.dumps(maps)), f"array<map<string,{_ENTRY}>>")

    def entry(token: Column) -> Column:
        place = F.crc32(token.cast("binary")) % F.lit(len(maps))
        return F.try_element_at(F.get(table, place.cast("int")), token)

    return F.transform(tokens, entry)


def token_values(found: Column) -> Column:
    """``array<bigint>``: the clamped value of each token's entry, null for tokens that are no hit.

    ``found`` should be a column reference (see
    :func:`hustings.operators.sentiment.with_polarity`).  Each entry is zipped
    with the one and two places before it, so the per-token lambda never
    re-reads the whole array and the cost stays linear in the text length.
    """
    n = F.size(found)
    none = F.array(F.lit(None).cast(_ENTRY))
    prev1 = F.concat(none, F.slice(found, 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(none, none, F.slice(found, 1, F.greatest(n - 2, F.lit(0))))
    zipped = F.arrays_zip(found.alias("word"), prev1.alias("p1"), prev2.alias("p2"))

    def hit_value(z: Column) -> Column:
        prev1_intensity = z["p1"]["intensity"]
        intensity = F.coalesce(prev1_intensity, F.lit(NO_CHANGE_PCT).cast("bigint"))
        negated = (z["p1"]["negates"].isNotNull()
                   | (prev1_intensity.isNotNull() & z["p2"]["negates"].isNotNull()))
        negation = F.when(negated, F.lit(NEGATION_PCT)).otherwise(F.lit(NO_CHANGE_PCT)).cast("bigint")
        raw = z["word"]["score"] * intensity * negation
        # least/greatest skip nulls, so clamp only real hits.
        clamped = F.greatest(F.least(raw, F.lit(HIT_LIMIT).cast("bigint")),
                             F.lit(-HIT_LIMIT).cast("bigint"))
        return F.when(raw.isNotNull(), clamped)

    return F.transform(zipped, hit_value)


def hit_values(found: Column) -> Column:
    """``array<bigint>``: the clamped value of each hit among the :func:`entries` of a text."""
    return F.filter(token_values(found), lambda v: v.isNotNull())


def polarity_of_hits(values: Column) -> Column:
    """Polarity from a column of hit values: their sum over a million per hit."""
    hits = F.size(values)
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    return F.when(hits > 0, total.cast("double") / (F.lit(float(HIT_SCALE)) * hits.cast("double"))
                  ).otherwise(F.lit(0.0))


def label(polarity_col: Column) -> Column:
    """``pos`` above zero, ``neut`` at exactly zero, otherwise ``neg``."""
    return (F.when(polarity_col > 0, F.lit("pos"))
            .when(polarity_col == 0, F.lit("neut"))
            .otherwise(F.lit("neg")))
