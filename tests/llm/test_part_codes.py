"""Codebooks and codes against a plain version that compares every entry."""

import hashlib
import math

import numpy as np

from hustings.llm import part_codes

ROWS = "vec_id long, embedding array<float>, label int, code string"


def slow(vectors):
    """Codes, errors and codebooks of ``vectors`` (in key order) by full comparison."""
    size = len(vectors[0]) // 16
    parts = [[[math.floor(256 * x) for x in v[p * size:(p + 1) * size]] for v in vectors] for p in range(16)]
    books = [part[:64] for part in parts]

    def nearest(value, book):
        return min((sum((a - b) ** 2 for a, b in zip(value, entry)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p, part in enumerate(parts):
            groups = {}
            for value in part:
                groups.setdefault(nearest(value, books[p])[1], []).append(value)
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else entry
                        for k, entry in enumerate(books[p])]
    found = [[nearest(part[n], books[p]) for p, part in enumerate(parts)] for n in range(len(vectors))]
    flat = ",".join(str(c) for book in books for entry in book for c in entry)
    return ["".join(f"{k:02x}" for _, k in row) for row in found], [sum(d for d, _ in row) for row in found], flat


def check(spark, vectors, extra=()):
    rows = [(n, v, n % 3, "old") for n, v in enumerate(vectors)] + list(extra)
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    books = part_codes.codebooks(table)
    found = {r.vec_id: r for r in part_codes.coded(table, books).collect()}
    codes, errors, flat = slow(vectors)
    assert [found[n].code for n in range(len(vectors))] == codes
    assert [found[n].error for n in range(len(vectors))] == errors
    assert part_codes.digest(books) == hashlib.sha256(flat.encode()).hexdigest()
    return found


def test_codes_match_full_comparison(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(300, 64)) * 0.1, np.round(rng.normal(size=(100, 64)))]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:5], np.zeros((3, 64), np.float32)])[rng.permutation(408)].tolist()
    odd = [None, [], [0.5] * 63, [0.5] * 32, [None] + [0.0] * 63, [float("nan")] * 64, [float("inf")] * 64]
    found = check(spark, vectors, [(1000 + n, v, 1, None) for n, v in enumerate(odd)])
    assert max(found) < len(vectors)


def test_few_vectors_make_small_codebooks(spark):
    check(spark, [[0.1] * 32, [0.1] * 32, [-0.3] * 31 + [900000.0]])


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, "a")], ROWS)
    assert part_codes.coded(table, part_codes.codebooks(table)).count() == 0
