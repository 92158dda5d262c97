"""Text normalisations, tokens, n-grams and count-line parsing."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.operators import words as W


def _one(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(col_fn(F.col("t"))).collect()]


def test_clean_text_cases(spark):
    values = ["@NDP wins!", ".@a_b", "Québec", "don't", "don’t", "😀", None]
    assert _one(spark, text.clean_text, values) == [
        "NDP wins ", " a_b", "Qu bec", "don't", "don t", "", ""]


def test_word_tokens_cases(spark):
    values = ["@NDP wins!", ".@a_b", "Québec", "don't", "don’t", "😀", None]
    assert _one(spark, text.word_tokens, values) == [
        ["ndp", "wins"], ["a_b"], ["québec"], ["don", "t"], ["don", "t"], [], []]


def test_ngrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(text.ngrams(F.col("t"), 2)).collect()]
    assert got == [["a b", "b c"], [], []]


def _python_tokens(s: str) -> list[str]:
    return [p.lower() for p in regex.split(r"[^\p{L}\p{N}_]+", s) if p]


# Characters whose Unicode classes are old enough that the JVM and Python agree:
# Latin, Greek and Cyrillic blocks plus a few CJK, emoji and spacing marks.
_ALPHABET = st.one_of(
    st.characters(max_codepoint=0x052F, exclude_categories=("Cs",)),
    st.sampled_from(list("你好世界😀👍🏽\u00a0\u2019\u2026\u200b٣४")))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=40), min_size=1, max_size=20))
def test_word_tokens_match_python(spark, texts):
    got = _one(spark, text.word_tokens, texts)
    assert got == [_python_tokens(t) for t in texts]


def test_match_rule(spark):
    def mentions(t, terms):
        df = spark.createDataFrame([(t,)], "t string")
        return df.select(text.mentions_any(text.match_text(F.col("t")), terms)).first()[0]

    assert mentions("@NDP rally", ["ndp"])
    assert mentions("#ndp", ["ndp"])
    assert mentions("Kiran  Ashdown!", ["kiran ashdown"])
    assert not mentions("liberalism rising", ["liberal"])
    assert not mentions(None, ["ndp"])
    assert not mentions("anything", ["!!"])


def test_merge_count_lines(spark):
    lines = spark.createDataFrame(
        [("new tax 2",), ("vote 1",), ("new tax 3",), ("   ",), ("",), ("new  tax 4",)],
        "line string")
    got = {r.key: r.n for r in W.merge_count_lines(lines).collect()}
    assert got == {"new tax": 5, "vote": 1, "new  tax": 4}


def test_merge_count_lines_rejects_bad_count(spark):
    import pytest

    lines = spark.createDataFrame([("word x",)], "line string")
    with pytest.raises(Exception):
        W.merge_count_lines(lines).collect()


def test_split_merge_equals_word_count(spark):
    # Counting in two halves and merging the count lines equals one count.
    posts = spark.createDataFrame([("a b a",), ("b c",), ("Ça ça",), (None,)], "tweet string")
    whole = {r.word: r.n for r in W.word_counts(posts).collect()}
    halves = posts.randomSplit([0.5, 0.5], seed=3)
    lines = None
    for h in halves:
        part = W.word_counts(h).select(F.concat_ws(" ", "word", F.col("n").cast("string"))
                                       .alias("line"))
        lines = part if lines is None else lines.unionByName(part)
    merged = {r.key: r.n for r in W.merge_count_lines(lines).collect()}
    assert merged == whole


def test_mention_pairs_equal_search_rule(spark):
    from hustings.operators.search import mention_pairs

    # Invented posts and names for the test.
    posts = spark.createDataFrame(
        [(1, "Kiran  Ashdown! spoke"), (2, "kiranashdown rally"), (3, "Ashdown alone"),
         (4, None), (5, "#Ravelle and Dunmore"), (6, "ravelleism")], "id long, tweet string")
    names = [("kiranashdown", "kiran ashdown"), ("kiranashdown", "kiranashdown"),
             ("ravelle", "ravelle"), ("dunmore", "dunmore")]
    dictionary = spark.createDataFrame(names, "key string, phrase string")
    got = {(r.id, r.key) for r in mention_pairs(posts, dictionary, 2).collect()}
    want = set()
    for pid, t in posts.collect():
        for key, phrase in names:
            df = spark.createDataFrame([(t,)], "t string")
            if df.select(text.mentions_any(text.match_text(F.col("t")), [phrase])).first()[0]:
                want.add((pid, key))
    assert got == want
    assert got == {(1, "kiranashdown"), (2, "kiranashdown"), (5, "ravelle"), (5, "dunmore")}


def test_mention_pairs_keep_columns_of_the_post(spark):
    from hustings.operators.search import mention_pairs
    posts = spark.createDataFrame([(1, "Ada Example spoke", "pos")], "id long, tweet string, label string")
    names = spark.createDataFrame([("ada", "ada example")], "key string, phrase string")
    assert [tuple(r) for r in mention_pairs(posts, names, 2, keep=["label"]).collect()] == [(1, "pos", "ada")]


def test_mention_pairs_broadcast_names_not_posts(spark):
    from hustings.operators.search import mention_pairs
    # Spark takes a range for small and local rows of unknown size for large.
    posts = spark.range(1).selectExpr("id", "'Ada Example spoke' AS tweet")
    names = spark.createDataFrame([("ada", "ada example")], "key string, phrase string")
    found = mention_pairs(posts, names, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert [tuple(r) for r in found.collect()] == [(0, "ada")]


def test_cleaning_replaces_only_what_is_no_space(spark):
    # Every character of a few alphabets between two letters, and made-up odd texts.
    odd = [f"a{chr(c)}b" for c in range(1, 0x250)] + ["aKb", "😀 x", "  two", "", None, "it's a_b 9"]
    kept = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_'"
    df = spark.createDataFrame([(n, t) for n, t in enumerate(odd)], "n int, t string")
    found = [r[0] for r in df.orderBy("n").select(text.clean_text("t")).collect()]
    assert found == ["".join(c if c in kept else " " for c in t or "").removeprefix(" ") for t in odd]
    assert spark.range(1).select(F.regexp_count(F.lit("plain words only"), F.lit(text.CLEAN_DROP_PATTERN))).first()[0] == 0
