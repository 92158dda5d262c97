"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it if it lies in the cap around it.
Directions are products of a few random codebooks over slices of the rotated
vector, so that all caps holding a vector are listed without trying each one.
Vectors that share a filter are then compared exactly.  Several independent
rotations make it unlikely that close vectors share none: at a cosine of 0.98 in
64 dimensions about 98% of the pairs are found, and more above that.

Results for unusual input: vectors that are null, empty, zero or hold a null or
non-finite component, and rows without a label, link with nothing; repeated
vectors link with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hustings.llm.tables import comparison_blocks, components, stars, stored, whole_blocks

ROTATIONS = 8
CODEWORDS = 24
# Distance of a cap from the centre, in standard deviations of a random vector's product.
CAP = 3.3
# Vectors of one filter that meet in a task; fuller filters are compared in slices.
FILTER_ROWS = 1000


@lru_cache
def _codebooks(size: int) -> list[list[np.ndarray]]:
    """For each rotation three codebooks, already turned back to the vector's own axes."""
    rng = np.random.default_rng(size)
    books = []
    for _ in range(ROTATIONS):
        axes = np.linalg.qr(rng.normal(size=(size, size)))[0]
        books.append([])
        for part in np.array_split(np.arange(size), min(3, size)):
            words = rng.normal(size=(len(part), CODEWORDS))
            books[-1].append(axes[:, part] @ (words / np.linalg.norm(words, axis=0)))
    return books


def filters(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and numbers of all filters that the rows of ``unit`` pass."""
    size = unit.shape[1]
    # In few dimensions no product reaches the usual distance.
    least = min(CAP * np.sqrt(3 / size), 1.2)
    rows, numbers = [], []
    for turn, books in enumerate(_codebooks(size)):
        scores = [unit @ b for b in books]
        best = [s.max(axis=1) for s in scores]
        row, number, total = np.arange(len(unit)), np.full(len(unit), turn), np.zeros(len(unit))
        for k, score in enumerate(scores):
            reach = total[:, None] + score[row]
            # A prefix is dropped if even the best remaining codewords miss the cap.
            at, word = np.nonzero(reach + sum(best[k + 1:], np.zeros(len(unit)))[row][:, None] >= least)
            row, number, total = row[at], number[at] * CODEWORDS + word, reach[at, word]
        rows.append(row)
        numbers.append(number * ROTATIONS + turn)
    return np.concatenate(rows), np.concatenate(numbers)


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = np.array(column.to_pylist(), np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _new_pairs(unit: np.ndarray, slices: np.ndarray, number: int, cosine: float) -> np.ndarray:
    """Symmetric mask of the pairs that are close and share no filter before ``number``."""
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    if slices.min() != slices.max():
        near &= slices[:, None] != slices
    some = np.flatnonzero(near.any(axis=1))
    if some.size:
        row, found = filters(unit[some])
        earlier = found < number
        names, column = np.unique(found[earlier], return_inverse=True)
        passed = np.zeros((len(some), len(names)), np.float32)
        passed[row[earlier], column] = 1
        near[np.ix_(some, some)] &= passed @ passed.T == 0
    return near


def near_duplicates(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = 0.98) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows with equal labels link if their cosine is at least ``cosine``; a component
    is named for its smallest key, and the row with that key is kept.
    """
    values = F.col(vector).cast("array<double>")
    usable = (F.col(label).isNotNull() & F.exists(values, lambda x: x != 0)
              & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = table.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                        F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = stored(rows.where("usable").groupBy("label", "vector").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "vectors")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for k in range(0, part.num_rows, 512):
                    some = part.slice(k, 512)
                    row, number = filters(_units(some["vector"]))
                    yield some.take(pa.array(row)).append_column("filter", pa.array(number))

    fields = f"node long, copies long, vector {table.schema[vector].dataType.simpleString()}"
    listed = (distinct.select("node", "copies", "vector", "label")
              .mapInArrow(decode, f"{fields}, label {table.schema[label].dataType.simpleString()}, filter long")
              .withColumn("cell", F.xxhash64("label", F.size("vector"), "filter")).drop("label"))
    keys = ["cell", "first", "second"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches, keys, 5000):
            group = np.stack([block[k].to_numpy().astype(np.int64) for k in keys])
            cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            nodes, copies, slices, number = (block[k].to_numpy() for k in ("node", "copies", "slice", "filter"))
            unit = _units(block["vector"]) if len(set(map(len, block["vector"]))) == 1 else None
            for start, end in zip(np.append(0, cuts), np.append(cuts, len(nodes))):
                if end - start < 2:
                    continue
                some = unit[start:end] if unit is not None else _units(block["vector"].slice(start, end - start))
                near = _new_pairs(some, slices[start:end], number[start], cosine)
                linked = np.flatnonzero(near.any(axis=1))
                if linked.size:
                    root = stars(len(some), iter([np.nonzero(near)]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[start:end][linked]), pa.array(nodes[start:end][root[linked]]),
                         pa.array((near @ copies[start:end])[linked])], names=["a", "b", "links"])

    links = stored(comparison_blocks(listed, "cell", "node", FILTER_ROWS)
                   .select("node", "copies", "vector", "filter", "slice", *keys)
                   .mapInArrow(compare, "a long, b long, links long"), "vectors")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = (distinct.join(components(links.select("a", "b")), "node", "left").join(counts, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    least = classes.groupBy("root").agg(F.min("key").alias("component_id"))
    found = classes.join(least, "root").select(
        "label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = rows.where("usable").select("key", "label", "vector").join(found, ["label", "vector"]).select(
        "key", "n_links", "component_id")
    alone = rows.where("not usable").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return joined.unionByName(alone).select(F.col("key").alias(key), "n_links", "component_id",
                                            F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
