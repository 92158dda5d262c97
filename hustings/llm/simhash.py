"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are compared by a self-join of a binary trie: pairs of
nodes are followed downwards together, bits in which they differ add up, and a
pair is dropped once it exceeds the allowed distance.  Near the root of one big
trie nothing can be dropped yet, so the join runs on many small tries instead.
The 64 bits are cut into segments; within the allowed distance at least two of
them are equal, and each choice of two equal segments selects a trie.

Results for unusual input: a null or empty text, or one without words, has
fingerprint zero and links like any other; repeated rows stay repeated; null
ids are kept and never name a component that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from hustings.llm.tables import comparison_blocks, components, stars, stored, whole_blocks

SEED = 42
# Rows of one trie that meet in a task; larger tries are compared in slices.
TRIE_ROWS = 4096
# Node pairs followed at once.
NODE_PAIRS = 1 << 20


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the shingles of ``words`` words: a bit is set if over half of their hashes have it."""
    # Bytes split and change case at ASCII characters only.
    found = (text or "").encode().lower().split()
    n = max(1, len(found) - words + 1) if found else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 16384):
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[k:k + words]), SEED)
                  for k in range(start, min(n, start + 16384))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def segment_masks(distance: int) -> list[int]:
    """Masks of two segments each; codes within ``distance`` agree under one of them at least."""
    edges = [round(64 * k / (distance + 2)) for k in range(distance + 3)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def trie_pairs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of codes within ``distance`` in each trie, the sorted distinct ``codes[start:end]``."""
    todo = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        bit, nodes = todo.pop()
        if nodes.shape[1] > NODE_PAIRS:
            todo += [(bit, half) for half in np.array_split(nodes, 2, axis=1)]
            continue
        a, a_end, b, b_end, differing = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            left, right = a[single], b[single]
            near = (left != right) & (np.bitwise_count(codes[left] ^ codes[right]) <= distance)
            yield left[near], right[near]
            a, a_end, b, b_end, differing = nodes[:, ~single]
        if bit < 0 or not a.size:
            continue
        # Within a node, codes with this bit unset come first.
        low = int(min(a.min(), b.min()))
        ones = np.concatenate([[0], np.cumsum((codes[low:int(max(a_end.max(), b_end.max()))]
                                               >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid = a_end - ones[a_end - low] + ones[a - low]
        b_mid = b_end - ones[b_end - low] + ones[b - low]
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differing]), np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~same]], axis=1)
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        todo.append((bit - 1, children[:, kept]))


def _links(codes: DataFrame, distance: int) -> DataFrame:
    """Links that connect all ``codes`` (column ``code``) within ``distance``, fewer than one per row and trie."""
    masks = segment_masks(distance)
    tries = codes.select("code", F.explode(F.array(*[
        F.xxhash64(F.lit(n), F.col("code").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for n, m in enumerate(masks)])).alias("trie"))
    keys = ["trie", "first", "second"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, keys, 100_000):
            signed = table["code"].to_numpy()
            group = np.stack([table[k].to_numpy().astype(np.int64) for k in keys])
            cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(signed))
            # Tries need the order of the unsigned codes.
            number = np.repeat(np.arange(len(starts)), ends - starts)
            order = np.lexsort((signed.view(np.uint64), number))
            signed = signed[order]
            root = stars(len(signed), trie_pairs(signed.view(np.uint64), starts, ends, distance))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[root[linked]])],
                                             names=["a", "b"])

    blocks = comparison_blocks(tries, "trie", "code", TRIE_ROWS)
    return blocks.select("code", *keys).mapInArrow(join, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                    distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id``, the smallest key reachable over links, per row.

    Fingerprints link if they differ in at most ``distance`` bits.
    """
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    prints = stored(docs.select(F.col(key).alias("key"), hashed(F.col(text)).alias("fingerprint")), "simhash")
    codes = stored(prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("key").alias("key")), "simhash")
    roots = components(_links(codes, distance)).withColumnRenamed("node", "code")
    codes = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    least = codes.groupBy("root").agg(F.min("key").alias("component_id"))
    found = codes.join(least, "root").select(F.col("code").alias("fingerprint"), "component_id")
    return prints.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
