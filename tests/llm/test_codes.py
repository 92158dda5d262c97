"""Nearest codes against brute force."""

import random

import pytest

from hustings.llm import codes


def test_nearest_match_brute_force(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = [rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) % (1 << 64) for _ in range(300)]
    values += [centres[0]] * 20
    rows = [(n, v - (1 << 64) if v >> 63 else v, 1) for n, v in enumerate(values)]
    table = spark.createDataFrame(rows + [rows[0], (999, None, 1), (None, 5, 1)], "vec_id long, code long, distance int")
    found = codes.nearest(table, table.where("vec_id % 25 = 0"), k=5).collect()
    for q in range(0, len(values), 25):
        expected = sorted(((values[q] ^ v).bit_count(), n) for n, v in enumerate(values) if n != q)[:5]
        assert [(r.distance, r.neighbour) for r in sorted(found, key=lambda r: r.rank) if r.vec_id == q] == expected
    assert codes.nearest(table.limit(0), table.limit(0)).count() == 0


def test_far_codes_are_found(spark):
    # Random codes lie about half their bits apart, so the radius grows far.
    rng = random.Random(6)
    values = [rng.getrandbits(64) - (1 << 63) for _ in range(150)]
    table = spark.createDataFrame(list(enumerate(values)), "vec_id long, code long")
    found = codes.nearest(table, table.where("vec_id < 3"), k=4).collect()
    for q in range(3):
        expected = sorted(((values[q] ^ v) % (1 << 64)).bit_count() * 1000 + n for n, v in enumerate(values) if n != q)[:4]
        assert sorted(r.distance * 1000 + r.neighbour for r in found if r.vec_id == q) == expected


def test_longer_vectors_are_refused(spark):
    vectors = spark.range(1).selectExpr("array_repeat(1.0, 64) AS whole", "array_repeat(1.0, 65) AS longer")
    assert vectors.select(codes.sign_code("whole")).first()[0] == -1
    with pytest.raises(Exception, match="up to 64 components"):
        vectors.select(codes.sign_code("longer")).collect()
