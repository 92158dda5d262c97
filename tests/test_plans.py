"""Physical plans have the intended shape: pushdown, no cartesian products, no Python rows."""

from __future__ import annotations

import contextlib
import io

from hustings.plans import sentiment, words


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_sentiment_runs_in_the_jvm(spark, small_dir):
    plan = _plan(sentiment.riding_sentiment_winner(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(words.party_top_words(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_word_count_reads_one_column(spark, small_dir):
    from hustings.operators import words as W
    from hustings.sources import tables

    plan = _plan(W.word_counts(tables.posts(spark, small_dir).select("tweet")))
    assert "ReadSchema: struct<tweet:string>" in plan
