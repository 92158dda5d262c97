"""Shards against a ring that is walked row by row, and what moves when one is added."""

from collections import Counter

from hustings.llm import shards

ROWS = "doc_id long, size long, shard string"



def table(spark, ids):
    return spark.createDataFrame([(i, (i or 0) % 7, "old") for i in ids], ROWS)


def check_slots(found, count):
    sizes = Counter(r.shard for r in found)
    assert set(sizes) <= set(range(count))
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]
    return [sizes[s] for s in range(count)]


def test_rows_overflow_clockwise(spark):
    """Follows the rows of each arc in waves, as the operator should, but one row at a time."""
    rows = table(spark, range(3000))
    found = shards.sharded(rows, "doc_id", 8, nodes=16).collect()
    assert check_slots(found, 8) == [375] * 8
    got = {r.doc_id: r.shard for r in found}
    spots = {r.doc_id: r.place for r in rows.select(
        "doc_id", shards._place(shards.F.lit("row"), shards.F.col("doc_id")).alias("place")).collect()}
    arcs = shards.ring(spark, 8, 16).collect()
    owner = {a.arc: a.shard for a in arcs}
    queue = sorted((next(a.arc for a in arcs if a.start <= p <= a.end), p, i) for i, p in spots.items())
    load, expected = Counter(), {}
    while queue:
        full, waiting = {s for s in range(8) if load[s] >= 375}, []
        for arc, p, i in queue:
            shard = next(s for s in (owner[(arc + k) % len(owner)] for k in range(len(owner))) if s not in full)
            if load[shard] < 375:
                load[shard] += 1
                expected[i] = shard
            else:
                waiting.append((arc, p, i))
        queue = waiting
    assert got == expected


def test_counts_differ_by_one_and_few_rows_move(spark):
    ids = range(5003)
    before, after = (shards.sharded(table(spark, ids), "doc_id", n).collect() for n in (8, 9))
    assert set(check_slots(before, 8)) == {625, 626}
    assert set(check_slots(after, 9)) == {555, 556}
    old = {r.doc_id: r.shard for r in before}
    # A ninth of the rows has to move; a new deal by remainder would move eight ninths.
    assert sum(old[r.doc_id] != r.shard for r in after) < 0.2 * len(old)


def test_slack_bounds_loads(spark):
    sizes = check_slots(shards.sharded(table(spark, range(4000)), "doc_id", 8, slack=0.1).collect(), 8)
    assert max(sizes) <= 551 and min(sizes) < 500


def test_equal_rows_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(shards, "COPIES", 100)
    rows = table(spark, [5] * 1500 + [None] * 300 + list(range(700)))
    found = shards.sharded(rows, "doc_id", 4).collect()
    assert check_slots(found, 4) == [625] * 4
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in rows.collect())
    again = shards.sharded(rows.repartition(3), "doc_id", 4).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_fewer_rows_than_shards_and_none(spark):
    assert sorted(check_slots(shards.sharded(table(spark, [1, 2, 3]), "doc_id", 8).collect(), 8)) == [0] * 5 + [1] * 3
    assert shards.sharded(table(spark, []), "doc_id", 8).count() == 0
