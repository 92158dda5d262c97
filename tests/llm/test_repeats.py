"""Removal of repeated passages against brute force."""

import random
from collections import Counter

import pytest

from hustings.llm import repeats


def slow(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        gone = {j for k in range(len(d) - length + 1) if seen[d[k:k + length]] > 1 for j in range(k, k + length)}
        yield (len(d), len(gone), sum(j - 1 not in gone for j in gone),
               bytes(c for j, c in enumerate(d) if j not in gone))


@pytest.mark.parametrize("block", [1 << 20, 64])
def test_repeats_match_brute_force(spark, monkeypatch, block):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    shared = [" ".join(word() for _ in range(30)) for _ in range(5)]
    # Made-up texts with shared passages, edits, periods and odd rows.
    texts = [None, "", "short", "a" * 300, "xyz" * 70, "xyz" * 20, shared[0], shared[0], shared[0][:41], shared[0][3:44]]
    for _ in range(60):
        parts = [rng.choice(shared)[rng.randint(0, 60):rng.randint(61, 200)] if rng.random() < .5 else word() * 3
                 for _ in range(rng.randint(1, 8))]
        texts.append(" ".join(parts))
    monkeypatch.setattr(repeats, "BLOCK", block)
    docs = spark.createDataFrame([(n, t, 7, "x") for n, t in enumerate(texts)],
                                 "doc_id long, text string, row int, kept_ string")
    found = repeats.remove_repeats(docs, length=40, sample=13).orderBy("doc_id")
    assert found.columns[:3] == ["doc_id", "row", "kept_"]
    got = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert got == list(slow(texts, 40))


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_passages_are_compared_one_by_one(spark, monkeypatch):
    rng = random.Random(3)
    made_up = lambda size: "".join(rng.choice("abcdefgh ") for _ in range(size))
    shared = made_up(700)
    texts = [made_up(900) + shared + made_up(900) for _ in range(3)]
    sizes = []

    def counted(df, job, stored=repeats.stored):
        table = stored(df, job)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(repeats, "stored", counted)
    found = repeats.remove_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(slow(texts, repeats.LENGTH))
    # The texts share 301 passages each, but only those at the ends of the shared part need a look of their own.
    assert max(sizes) < 301
