"""Links between vectors against brute force."""

import numpy as np

from hustings.llm import vectors

ROWS = "vec_id long, embedding array<float>, label int, node int"


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FILTER_ROWS", 10)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 64))
    table = np.concatenate([c + rng.normal(size=(n, 64)) * 0.08 for c, n in zip(centres, [60, *[5] * 39])])
    table = np.concatenate([table, table[:8], 3 * table[:2]]).astype(np.float32)
    labels = rng.integers(0, 2, len(table))
    rows = [(n, v.tolist(), int(g), 1) for n, (v, g) in enumerate(zip(table, labels))]
    odd = [None, [], [0.0] * 64, [1.0, None], [float("nan")] * 64, [float("inf")] * 64]
    rows += [(1000 + n, v, 1, 1) for n, v in enumerate(odd)] + [(2000, rows[0][1], None, 1)]
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, ROWS)).collect()}
    assert len(found) == len(rows)
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    links = near.sum(axis=1) - 1
    got = np.array([found[n].n_links for n in range(len(table))])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum() > 1000
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    same = [found[n].component_id == reach[n].argmax() for n in range(len(table))]
    assert np.mean(same) > 0.97
    assert all(found[r[0]][1:] == (0, r[0], True) for r in rows[len(table):])


def test_no_vectors(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], ROWS)).count() == 0
