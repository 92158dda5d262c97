"""Targets, multipliers and rounding of a mix."""

import random
from collections import defaultdict

import pytest

from hustings.llm import mixing

ROWS = "doc_id long, text string, source string, size int, target string"


def slow_targets(sizes, weights=(1, 2, 3)):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not over:
            return {**full, **{s: level * weight[s] for s in free}}
        full.update({s: 3 * sizes[s] for s in over})
        left -= sum(3 * sizes[s] for s in over)


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 200)
    rng = random.Random(1)
    names = ["b", "a", "é", "😀", "～", "Z", None, "tiny"]
    rows = [(n, "w x " * rng.choice([1, 3, 9, 40]), rng.choice(names[:7] + ["b"] * 8), 1, "t") for n in range(2000)]
    rows += [(9, None, "b", 1, "t"), (9, "", "empty", 1, "t"), (5, "one two", "tiny", 1, "t"), (5, "one two", "tiny", 1, "t")]
    docs = spark.createDataFrame(rows, ROWS)
    found = mixing.mixed(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.mix["size"] == len((r.text or "").split(" ")) - (not r.text or r.text.endswith(" "))
        assert 0 <= r.mix["copies"] <= 3
        sizes[r.source] += r.mix["size"]
        taken[r.source] += r.mix["size"] * r.mix["copies"]
        targets[r.source] = r.mix["target"]
    expected = slow_targets(dict(sizes))
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= 10
    again = mixing.mixed(docs.repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_no_documents(spark):
    assert mixing.mixed(spark.createDataFrame([], ROWS)).count() == 0
