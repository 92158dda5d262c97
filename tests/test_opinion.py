"""Jobs on influence, copied texts, issues, certainty and market effects, against plain versions."""

from __future__ import annotations

import os
import random
from datetime import date, datetime

import duckdb
import numpy as np
import pytest

from hustings import schemas
from hustings.operators import ranking
from hustings.plans import candidates, certainty, issues, market, models, people
from tests.test_people import PARTIES, post, rows, write


@pytest.mark.parametrize("links", [
    [("a", "b"), ("b", "a"), ("c", "a"), ("c", "d"), ("d", "e")],  # a cycle, and a path that ends
    [("hub", f"leaf{n}") for n in range(9)] + [(f"leaf{n}", "hub") for n in range(9)],
    [(f"n{a}", f"n{b}") for a, b in {(random.Random(k).randrange(30), random.Random(-k - 1).randrange(20)) for k in range(90)} if a != b],
    []])
def test_scores_solve_their_equations(spark, links):
    names = sorted({x for pair in links for x in pair} | {"alone"})
    place, n = {x: k for k, x in enumerate(names)}, len(names)
    flow = np.zeros((n, n))
    for a, b in links:
        flow[place[b], place[a]] = 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    found = ranking.link_scores(spark.createDataFrame([(x,) for x in names], "account string"),
                                spark.createDataFrame(links, "a string, b string"), lambda t: t.checkpoint()).collect()
    assert {r.account: r.score for r in found} == {x: pytest.approx(expected[place[x]], rel=1e-3) for x in names}
    assert all(r.n_from == sum(b == r.account for _, b in links) for r in found)


def test_accounts_point_to_whom_they_name_and_answer(spark, write):
    # Invented accounts and posts.
    posts = [{**post(1, "hi @Bo, @bo_2! mail a@b.c é@no _@no @ok-x"), "username": "Ann"},
             {**post(2, None, thread=1), "username": "Cy"}, {**post(3, "@cy", thread=99), "username": "cy"},
             {**post(4, "@gone", collected=1), "username": "dee"}, {**post(4, "@ann", collected=2), "username": "dee"}]
    found = {r.account: r.n_from for r in people.influential_accounts(spark, write(posts=posts)).collect()}
    assert found == {"ann": 2, "bo": 1, "bo_2": 1, "ok": 1, "cy": 0, "dee": 0}


def test_copied_texts(spark, write):
    posts = [post(1, "Good NDP! https://a.example/1", user=1), post(2, "good   ndp HTTP://b.example", user=2),
             post(3, "good ndp", user=1), post(4, "bad ndp", user=3), post(5, "bad ndp!", user=3),
             post(6, "https://x.example/ndp", user=4), post(7, "https://x.example/ndp", user=5), post(8, None, user=6)]
    assert rows(people.copied_sentiment_share(spark, write(posts=posts))) == [
        ("NDP", "neg", 2, 0, 0, 0), ("NDP", "neut", 2, 0, 0, 0), ("NDP", "pos", 3, 3, 1, 2)]


def test_issues_are_found_in_the_posts(spark, write):
    texts = ["good ndp on student debt", "bad ndp on student debt", "ndp on rent today", "ndp on rent", "good liberal about the rent!",
             "good on student debt"]
    found = rows(issues.voter_values(spark, write(posts=[post(n, t, user=n) for n, t in enumerate(texts, 1)])))
    assert found == [("rent", "Liberal", 3, 1, 1, 0, 0, 1.0), ("rent", "NDP", 3, 2, 0, 0, 2, 0.0),
                     ("student debt", "NDP", 3, 2, 1, 1, 0, 0.5)]


@pytest.mark.parametrize("chunk_rows", [2, 2000])
def test_certainty_matches_plain_draws(spark, chunk_rows):
    # Made-up users: a few with many posts, many with none, a province with one user and one without positive posts.
    users = [("A", [9, 0]), ("A", [0, 4]), ("A", [0, 5])] + [("A", [k % 2, k % 3]) for k in range(12)] + [("A", [0, 0])] * 20
    users += [("B", [0, 1]), ("C", [0, 0]), ("D", [1, 1]), ("D", [0, 0])]
    df = spark.createDataFrame(users, "province string, pos array<long>")
    found = {(r.province, r.place): r.lead_share for r in certainty.leader_shares(df, 2, chunk_rows=chunk_rows).collect()}
    own, rng = np.array([p for name, p in users if name == "A"]), np.random.default_rng(0)
    sums = own[rng.integers(0, len(own), (20000, len(own)))].sum(axis=1)
    expected = {("A", 0): (sums[:, 0] >= sums[:, 1]).mean(), ("A", 1): (sums[:, 0] < sums[:, 1]).mean(), ("B", 1): 1.0, ("D", 0): 0.75}
    assert found == {k: pytest.approx(v, abs=0.05) for k, v in expected.items()}


def test_market_shifts_explain_party_shifts(spark, write):
    # Invented figures: the tax shift alone sets the share of positive posts; housing moves with tax, insurance never does.
    share, posts, figures, level = [5, 9, 2, 6, 7, 3, 8], [], [], 0
    for n, good in enumerate(share):
        at = int(datetime(2019, n + 1, 2).timestamp() * 1000)
        posts += [post(100 * n + k, "good ndp" if k < good else "ndp", at=at) for k in range(10)]
        level += good - share[n - 1] if n else 0
        figures += [("Ontario", date(2019, n + 1, 1), name, value) for name, value in [
            ("tax_refund_rate", float(level)), ("housing_price_index", 2.0 * level), ("insurance_rate", 1.0 + n)]]
    found = {r.party: tuple(r)[1:] for r in market.combined_market_effect(
        spark, write(posts=posts, market_indicators=figures)).collect()}
    assert found == {"NDP": (6, pytest.approx(1), pytest.approx(1), 0.0, pytest.approx(1)),
                     "Liberal": (0, None, None, None, None), "Conservative": (0, None, None, None, None)}


def test_fit_matches_correlations():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 3))
    y = x @ [1, -2, 0.5] + rng.normal(size=40)
    r = np.corrcoef(np.column_stack([x, y]).T)
    assert market.explained(y, x) == pytest.approx(1 - np.linalg.det(r) / np.linalg.det(r[:3, :3]))


def test_forecast_reaches_past_the_last_posts(spark, write):
    # Invented: six months of posts in one province, and indicators up to the last of them.
    party = PARTIES[2]
    files = {"file": f"Ontario_{party[3]}.csv"}
    posts = [post(100 * m + k, "good" if k < (m * 5) % 7 else "so", at=int(datetime(2019, m, 2).timestamp() * 1000), **files)
             for m in range(1, 7) for k in range(8)]
    figures = [("Ontario", date(2019, m, 1), "tax_refund_rate", float(m * m % 5)) for m in range(1, 7)]
    found = {r.month: r for r in models.sentiment_change_forecast(
        spark, write(posts=posts, market_indicators=figures)).collect()}
    assert sorted(found) == [date(2019, m, 1) for m in range(3, 8)]
    ahead = found[date(2019, 7, 1)]
    assert ahead.actual_shift is None and ahead.predicted_shift is not None and ahead.held_out
    assert not found[date(2019, 3, 1)].held_out and found[date(2019, 6, 1)].held_out


def test_leaders_are_judged_by_distinct_posts(spark, write):
    # Made-up posts; "Ravelle" is a leader's name among the party's terms.
    parties = [(*PARTIES[0][:4], ["liberal", "ravelle"]), *PARTIES[1:]]
    folder = write(posts=[post(1, "good Ravelle"), post(1, "good Ravelle", file="b.csv"), post(2, "bad @ravelle!"), post(3, "ravelles")],
                   vote_tallies=[])
    table = os.path.join(folder, "parties.parquet")
    spark.createDataFrame(parties, schemas.PARTIES).write.mode("overwrite").parquet(table)
    assert rows(candidates.candidate_sentiment(spark, folder)) == [("ravelle", "Liberal", 2, 1, 1, 0, 0.5)]
