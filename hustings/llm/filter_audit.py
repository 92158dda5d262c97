"""What each of several text filters removes, alone and in any order.

Five filters fail short texts (A), repetitive ones (B), shouting (C), markup and
code (D), and copies of an earlier document (E).  The first four are read off a text
where it lies.  For copies, a counting Bloom sketch of all texts comes first: tasks
count the cells that their texts fall into, the counts are merged, and a text with a
cell that was hit only once is certainly unique.  Only the others are shuffled, to
find the smallest id of each exact text.

Each document then has a mask of the filters it fails.  Documents are counted by
part and mask, and every figure for every order of the filters is a sum of those
counts, so the documents are never looked at once for each order.

Results for unusual input: a null text is an empty one; a null part is the part
named by the empty string; labels may be missing, null or repeated (a document has a
label if any of its rows says so); documents without an id are never copies, and of
rows with equal ids and texts none is a copy of the other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hustings.llm.tables import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

# Cells of the sketch for each text, and how many of them a text falls into.
CELLS_PER_TEXT = 8
PROBES = 3
SEGMENT_CELLS = 1 << 20
# The merged sketch has one bit a cell and is sent to every worker: 256 MB at most, reached at 268 million
# texts.  With more texts than that it clears a smaller share of them, and the others are compared in full.
MOST_SEGMENTS = 2048
# Texts that a task counts before it passes the counts on.
COUNTED_TEXTS = 1_000_000


def failures(text: str = "text") -> Column:
    """Mask of the filters A to D that a text fails; A is the lowest bit."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(whole) - F.length(F.translate(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    tests = [count < 100, 100 * distinct < 80 * count, 100 * capitals.cast("long") > 10 * F.length(whole),
             whole.rlike(r"[#$%&*|]")]
    mask = F.lit(0)
    for bit, test in enumerate(tests):
        mask = mask + F.when(test, 1 << bit).otherwise(0)
    return mask


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each hash, one column a probe."""
    step = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20) | np.uint64(1)
    return (hashes[:, None] % np.uint64(cells) + step[:, None] % np.uint64(cells) * np.arange(PROBES, dtype=np.uint64)) % np.uint64(cells)


def repeated_cells(hashes: DataFrame) -> np.ndarray:
    """The merged sketch of a column of hashes, as bits: whether a cell was hit more than once."""
    segments = min(-(-hashes.count() * CELLS_PER_TEXT // SEGMENT_CELLS), MOST_SEGMENTS) or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counts() -> pa.RecordBatch:
            cells, hits = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            segment = (cells // SEGMENT_CELLS).astype(np.int64)
            cuts = np.searchsorted(segment, np.arange(segments + 1))
            some = np.flatnonzero(np.diff(cuts))
            place, hits = (cells % SEGMENT_CELLS).astype("<u4"), np.minimum(hits, 2).astype(np.uint8)
            parts = [slice(cuts[s], cuts[s + 1]) for s in some]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(some), pa.array([place[p].tobytes() for p in parts], pa.binary()),
                 pa.array([hits[p].tobytes() for p in parts], pa.binary())], names=["segment", "cells", "hits"])

        for batch in batches:
            held.append(_cells(batch[0].to_numpy().view(np.uint64), segments * SEGMENT_CELLS).reshape(-1))
            if sum(map(len, held)) >= COUNTED_TEXTS * PROBES:
                yield counts()
        yield counts()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counters = None, np.zeros(SEGMENT_CELLS, np.uint8)

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"segment": [now], "bits": [np.packbits(counters >= 2).tobytes()]})

        for batch in batches:
            for segment, cells, hits in zip(*(batch[k].to_pylist() for k in ("segment", "cells", "hits"))):
                if segment != now:
                    if now is not None:
                        yield merged()
                    now = segment
                    counters[:] = 0
                place = np.frombuffer(cells, "<u4")
                counters[place] = np.minimum(counters[place] + np.frombuffer(hits, np.uint8), 2)
        if now is not None:
            yield merged()

    parts = (hashes.mapInArrow(count, "segment long, cells binary, hits binary")
             .repartition("segment").sortWithinPartitions("segment")
             .mapInArrow(merge, "segment long, bits binary").toArrow())
    bits = np.zeros((segments, SEGMENT_CELLS // 8), np.uint8)
    for segment, part in zip(parts["segment"].to_pylist(), parts["bits"].to_pylist()):
        bits[segment] = np.frombuffer(part, np.uint8)
    return bits.reshape(-1)


def maybe_repeated(hashes: DataFrame):
    """A test for hashes of the column ``hashes``: false only for those that occur once."""
    bits = hashes.sparkSession.sparkContext.broadcast(repeated_cells(hashes))

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        sketch = bits.value
        cells = _cells(values.to_numpy().view(np.uint64), len(sketch) * 8).astype(np.int64)
        return pd.Series((sketch[cells >> 3] >> (7 - (cells & 7)) & 1).all(axis=1))

    return test


def masks(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``key``, ``part`` and ``mask``, the filters that it fails, of every document."""
    whole = F.coalesce(F.col(text), F.lit(""))
    flags = stored(docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                               failures(text).alias("mask"), F.xxhash64(whole).alias("hash")), "filter_audit")
    test = maybe_repeated(flags.select("hash"))
    first = (docs.select(F.col(key).alias("key"), whole.alias("text")).where(test(F.xxhash64("text")))
             .groupBy("text").agg(F.min("key").alias("key")).select("key", F.xxhash64("text").alias("hash"))
             .distinct().withColumn("first", F.lit(True)))
    copy = F.col("key").isNotNull() & F.col("repeated") & F.col("first").isNull()
    return (flags.withColumn("repeated", test("hash")).join(first, ["key", "hash"], "left")
            .select(F.col("key").alias(key), "part", (F.col("mask") + F.when(copy, COPY).otherwise(0)).alias("mask")))


def audited(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Counts for each part, order of the filters and step in it.

    ``kept`` and ``removed`` by this step; ``redundant`` fail its filter but went before;
    ``unique_fails`` fail only its filter; ``good_lost`` and ``toxic_lost`` are labelled
    documents removed here; ``shapley`` is what the filter removes, summed over all orders.
    """
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                        F.max(F.col("toxic") == 1).alias("toxic"))
    # The masks of a part are at most 32, so a part is one short row.
    parts = (masks(docs, key, text, part).withColumnRenamed(key, "key").join(marks, "key", "left")
             .groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts")))
    orders = ["".join(p) for p in permutations(FILTERS)]
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    bit = F.element_at(F.array(*[F.lit(1 << k) for k in range(len(FILTERS))]), F.position(letter, F.lit(FILTERS)))
    earlier = sum((F.when(F.instr("filter_order", f) < F.col("step"), 1 << k).otherwise(0)
                   for k, f in enumerate(FILTERS)), F.lit(0))
    steps = (parts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("bit", bit).withColumn("earlier", earlier))

    def total(field: str, test, times=lambda c: F.lit(1)) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"),
                           lambda sum_, c: sum_ + F.when(test(c["mask"]), c[field] * times(c)).otherwise(0))

    def fails(mask: Column) -> Column:
        return mask.bitwiseAND(F.col("bit")) != 0

    def gone(mask: Column) -> Column:
        return mask.bitwiseAND(F.col("earlier")) != 0

    def removed(mask: Column) -> Column:
        return fails(mask) & ~gone(mask)

    # Of the filters that a document fails, each comes first in the same number of orders.
    return steps.select(
        "part", "filter_order", "step", total("n", lambda m: ~gone(m) & ~fails(m)).alias("kept"),
        total("n", removed).alias("removed"), total("n", lambda m: fails(m) & gone(m)).alias("redundant"),
        total("n", lambda m: m == F.col("bit")).alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"),
        total("n", fails, lambda c: (len(orders) / F.bit_count(c["mask"])).cast("long")).alias("shapley"))
