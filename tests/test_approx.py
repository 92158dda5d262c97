"""Approximate and sampled jobs stay within their stated error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hustings.operators import words as W
from hustings.plans import approx, models, sentiment
from hustings.plans.common import Inputs, explode_parties, latest_with_parties
from hustings.sources import tables


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_users_within_five_percent(spark, mid_dir):
    posts = tables.posts(spark, mid_dir)
    exact = {r.source_file: r.c for r in posts.groupBy("source_file").agg(
        F.count_distinct("user_id").alias("c")).collect()}
    exact[None] = posts.select("user_id").distinct().count()
    got = {r.source_file: r.users_est for r in approx.approx_distinct_users(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.05 * v, 1)


def test_top_words_bounds(spark, mid_dir):
    exact = {r.word: r.n for r in W.word_counts(tables.posts(spark, mid_dir)).collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    hundredth = ranked[99]
    got = {r.word: r.n_est for r in approx.approx_top_words(spark, mid_dir).collect()}
    assert len(got) == 100
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total
        assert exact[w] >= hundredth - 0.002 * total
    for w, n in exact.items():
        if n > hundredth + 0.002 * total:
            assert w in got


def test_frequent_words_exact_on_small_input(spark):
    rows = [("a a a a b b c",), ("a d e f g",), ("a a b h i",), ("j k a",)]
    posts = spark.createDataFrame(rows, "tweet string").repartition(2)
    got = {r.word: r.n_est for r in approx.frequent_words(posts, top=2).collect()}
    assert got == {"a": 8, "b": 3}


def test_likes_quantiles_rank_error(spark, mid_dir):
    inp = Inputs(spark, mid_dir)
    parties = inp.parties()
    posts = inp.posts().select("id", "tweet", "likes_count", "collected_at", "source_file")
    tagged = explode_parties(latest_with_parties(posts, parties, ["likes_count"]), parties)
    likes = {}
    for r in tagged.select("party", "likes_count").collect():
        likes.setdefault(r.party, []).append(r.likes_count)
    for r in approx.approx_likes_quantiles(spark, mid_dir).collect():
        values = sorted(likes[r.party])
        n = len(values)
        assert r.n_posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            target = q * n
            assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_stratified_sample(spark, mid_dir):
    posts = tables.posts(spark, mid_dir)
    key = ["source_file", "id", "collected_at"]
    sample = approx.stratified_post_sample(spark, mid_dir)
    rows = sample.collect()
    assert len(rows) == len({tuple(r[k] for k in key) for r in rows})
    assert sample.join(posts.dropDuplicates(key), key, "left_anti").count() == 0
    sizes = {r.source_file: r.c for r in sample.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("c")).collect()}
    for r in posts.dropDuplicates(key).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("c")).collect():
        assert sizes.get(r.source_file, 0) == min(100, r.c)
    again = approx.stratified_post_sample(spark, mid_dir).collect()
    assert sorted(again) == sorted(rows)


def test_sampled_shares(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {(r.province, r.party): r for r in
             sentiment.province_sentiment_report(spark, folder).collect()}
    for r in approx.sampled_sentiment_shares(spark, folder).collect():
        assert r.pos_share + r.neg_share + r.neut_share == pytest.approx(1.0)
        e = exact[(r.province, r.party)]
        if e.n >= 20_000:
            for lbl in ("pos", "neg", "neut"):
                assert abs(getattr(r, f"{lbl}_share") - getattr(e, f"{lbl}_share")) <= 0.02


def test_vote_share_model_beats_party_means(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = models.vote_share_model(spark, folder).collect()
    train = [r for r in rows if not r.held_out]
    held = [r for r in rows if r.held_out]
    assert held and train
    assert all(0.0 <= r.predicted_share <= 1.0 for r in rows)
    means = {}
    for r in train:
        means.setdefault(r.party, []).append(r.actual_share)
    means = {p: sum(v) / len(v) for p, v in means.items()}
    model_mae = sum(abs(r.predicted_share - r.actual_share) for r in held) / len(held)
    base_mae = sum(abs(means[r.party] - r.actual_share) for r in held) / len(held)
    assert model_mae < base_mae
