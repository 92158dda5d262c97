"""Audit of the filters against one that applies every order to every document."""

import random
import re
from collections import Counter
from itertools import permutations

from hustings.llm import filter_audit

DOCS = "doc_id long, text string, lang string, mask string, first int"
LABELS = "doc_id long, quality int, toxic int, text string"
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def slow(docs, labels):
    good, toxic = ({l[0] for l in labels if l[k] == 1} for k in (1, 2))
    fails = []
    for key, text, part, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append((key, part or "", {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(key is not None and k is not None and k < key and (t or "") == text for k, t, *_ in docs)}))
    figures = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in fails}:
            left = [(k, f) for k, p, f in fails if p == part]
            whole = list(left)
            for step, name in enumerate(order, 1):
                out = [(k, f) for k, f in left if f[name]]
                left = [(k, f) for k, f in left if not f[name]]
                figures[part, order, step] = [
                    len(left), len(out), sum(f[name] for _, f in whole) - len(out),
                    sum(f[name] and sum(f.values()) == 1 for _, f in whole),
                    sum(k in good for k, _ in out), sum(k in toxic for k, _ in out)]
    shapley = Counter()
    for (part, order, step), row in figures.items():
        shapley[part, order[step - 1]] += row[1]
    return {(p, o, s): (*row, shapley[p, o[s - 1]]) for (p, o, s), row in figures.items()}


def test_every_order_matches_plain_filtering(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["SHOUT", "ÀÉ", "a&b", "c#", "x y", "😀"]
    docs = []
    for n in range(250):
        pool = rng.sample(words, rng.choice([5, 60, 400]))
        docs.append([n, rng.choice([" ", "\n\t", "  "]).join(rng.choices(pool, k=rng.choice([0, 3, 99, 100, 130, 300]))),
                     rng.choice(["en", "fr", None, ""]), "x", 1])
    docs += [[1000 + n, rng.choice(docs)[1], "en", "x", 1] for n in range(80)]
    docs += [[n, None, "fr", "x", 1] for n in (7000, None, 7001)] + [[8000, "same", "de", "x", 1]] * 2
    docs += [[None, docs[3][1], "de", "x", 1], [9000, "W " * 60_000, "de", "x", 1], [9001, "W " * 60_000, None, "x", 1]]
    labels = [(d[0], rng.choice([0, 1, None]), rng.choice([0, 1]), "y") for d in docs[::2]] + [(0, 1, 1, "y"), (55555, 1, 1, "y")]
    rng.shuffle(docs)
    found = filter_audit.audited(spark.createDataFrame(docs, DOCS).repartition(7), spark.createDataFrame(labels, LABELS))
    expected = slow(docs, labels)
    assert {(r.part, r.filter_order, r.step): tuple(r[f] for f in FIGURES) for r in found.collect()} == expected


def test_sketch_clears_unique_texts_and_keeps_repeats(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COUNTED_TEXTS", 5000)
    monkeypatch.setattr(filter_audit, "SEGMENT_CELLS", 1 << 14)
    F = filter_audit.F
    once = spark.range(30_000).select(F.xxhash64("id").alias("hash"))
    often = spark.range(30_000, 31_000).select(F.xxhash64("id").alias("hash"))
    test = filter_audit.maybe_repeated(once.unionByName(often).unionByName(often))
    assert once.where(test("hash")).count() < 0.08 * 30_000
    assert often.where(test("hash")).count() == 1000


def test_no_documents(spark):
    assert filter_audit.audited(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
