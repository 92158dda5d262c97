"""Text column expressions.

Two normalisations exist and must stay apart:

* :func:`clean_text` -- the scoring form.  Each code point outside ASCII
  letters, digits, ``_`` and ``'`` becomes one space, then one leading
  white-space character goes.  Nothing is collapsed, trimmed or lower-cased,
  so ``Québec`` becomes ``Qu bec``.
* :func:`word_tokens` -- the counting form.  The raw text is split at runs of
  characters that are not Unicode letters, numbers or ``_``, empty pieces are
  dropped and each piece is lower-cased, so ``québec`` stays whole and
  ``don't`` gives ``don`` and ``t``.

:func:`match_text` is the search form used to test whether a text mentions a
term: lower-case, separator runs to one space, padded with a space on each
side, so that a term never matches inside a longer word.

All of them are built-in JVM expressions (regular expressions and
higher-order functions); no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What the scoring normalisation turns into a space; a space is one already.  Java tests \w, the
# ASCII letters, digits and _, in one step, not range by range.
CLEAN_DROP_PATTERN = r"[^\w' ]"
# A run of characters that separate words: not a Unicode letter, number or _.
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}_]+"

# A link: from its scheme up to the next white space.
LINK_PATTERN = r"(?i)https?://[^\s\p{Z}]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Scoring normalisation of ``text``; null reads as the empty string."""
    blanked = F.regexp_replace(F.coalesce(_col(text), F.lit("")), CLEAN_DROP_PATTERN, " ")
    return F.regexp_replace(blanked, r"^\s", "")


def clean_tokens(clean: Column | str) -> Column:
    """Non-empty space-separated pieces of ``lower(clean)``: the scoring tokens."""
    return F.filter(F.split(F.lower(_col(clean)), " "), lambda t: t != F.lit(""))


def word_tokens(text: Column | str) -> Column:
    """Lower-case word tokens of raw ``text`` (an empty array for null)."""
    pieces = F.split(F.coalesce(_col(text), F.lit("")), WORD_SEPARATOR_PATTERN)
    return F.transform(F.filter(pieces, lambda t: t != F.lit("")), lambda t: F.lower(t))


def ngrams(tokens: Column | str, n: int) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; empty when fewer than ``n``.

    ``tokens`` should be a column reference: the runs are built from ``n``
    shifted slices zipped together, so no lambda re-reads the whole array.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    toks = _col(tokens)
    if n == 1:
        return toks
    count = F.greatest(F.size(toks) - (n - 1), F.lit(0))
    shifted = [F.slice(toks, j + 1, count).alias(f"t{j}") for j in range(n)]
    zipped = F.arrays_zip(*shifted)
    grams = F.transform(zipped, lambda s: F.concat_ws(" ", *[s[f"t{j}"] for j in range(n)]))
    return F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>"))


def match_text(text: Column | str) -> Column:
    """Search form: lower-case, separator runs to one space, one space padding."""
    norm = F.trim(F.regexp_replace(F.lower(_col(text)), WORD_SEPARATOR_PATTERN, " "))
    return F.concat(F.lit(" "), norm, F.lit(" "))


def match_term(term: str) -> str | None:
    """Python twin of :func:`match_text` for a search term given as a literal.

    Returns ``None`` for a term with no word characters, which matches nothing.
    """
    import regex

    norm = regex.sub(r"[^\p{L}\p{N}_]+", " ", term.lower()).strip()
    return f" {norm} " if norm else None


def mentions_any(matchable: Column, terms: Iterable[str]) -> Column:
    """True when the search form ``matchable`` contains any of ``terms``.

    ``matchable`` must come from :func:`match_text`; a null text gives false.
    Normalised terms hold only letters, numbers, ``_`` and single spaces, so
    they form one regular-expression alternation and the text is scanned once.
    """
    norms = sorted({p.strip() for p in (match_term(t) for t in terms) if p})
    if not norms:
        return F.lit(False)
    pattern = " (?:" + "|".join(norms) + ") "
    return F.coalesce(matchable.rlike(pattern), F.lit(False))
