"""Fingerprints and their links against brute force."""

import random

import xxhash

from hustings.llm import simhash

ROWS = "doc_id long, text string, fingerprint string, key int"


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [words[k:k + 4] for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_components_match_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up texts: long ones with single edits, short and odd ones, repeated rows.
    base = [[rng.choice("ab cd ef gh ij kl mn op Éq".split()) + str(rng.randint(0, 99)) for _ in range(400)]
            for _ in range(6)]
    texts = [None, "", " \n", "One", "one", "a b c d", "\x1c x", "\xa0"]
    for words in base:
        for _ in range(25):
            edited = list(words)
            for _ in range(rng.randint(0, 6)):
                edited[rng.randrange(400)] = "new"
            texts.append(" ".join(edited))
    rows = [(n, t, "x", 1) for n, t in enumerate(texts)] + [(9, texts[9], "x", 1), (None, texts[10], "x", 1)]
    monkeypatch.setattr(simhash, "TRIE_ROWS", 8)
    found = simhash.near_duplicates(spark.createDataFrame(rows, ROWS)).collect()
    prints = [(r[0], slow_fingerprint(r[1])) for r in rows]
    label = {f: f for _, f in prints}
    for a in label:
        for b in label:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and label[a] != label[b]:
                old, new = label[a], label[b]
                label.update({k: new for k, v in label.items() if v == old})
    least = {c: min(i for i, f in prints if label[f] == c and i is not None) for c in set(label.values())}
    assert len(least) < len(label)
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, f, least[label[f]])) for i, f in prints)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], ROWS)).count() == 0
