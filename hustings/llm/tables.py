"""Intermediate tables, bounded groups and connected components."""

from __future__ import annotations

import os
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hustings.session import new_output_dir


# Makes Spark remove a query's shuffle files when it ends, not when its plan is forgotten.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders of the tables that this run has written.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to shared storage and read back, so that later steps do not repeat its work."""
    spark = df.sparkSession
    path = os.path.join(new_output_dir(spark, job), "table")
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def dropped(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` returned, once nothing will be read from them again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def comparison_blocks(df: DataFrame, key: str, order: str, rows: int) -> DataFrame:
    """Copies of ``df`` in blocks that together hold every pair of rows with the same ``key``.

    A key with up to ``rows`` rows is one block.  A larger one is cut into slices by
    a hash of ``order``, and each two slices form a block, so that no task receives
    the whole key.  Adds ``first`` and ``second`` (the block's slices) and ``slice``.
    Keys with a single row are left out.
    """
    sizes = (df.groupBy(key).count().where("count > 1")
             .select(key, F.ceil(F.col("count") / rows).cast("int").alias("slices")))
    cut = (df.join(sizes, key)
           .withColumn("slice", F.pmod(F.xxhash64(order, F.lit("slice")), F.col("slices")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
    return (cut.withColumn("first", F.least("slice", "other")).withColumn("second", F.greatest("slice", "other"))
            .drop("slices", "other")
            .repartition(key, "first", "second").sortWithinPartitions(key, "first", "second", order))


def whole_blocks(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (but for the last) that do not cut a group of ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        last = [batch[k][batch.num_rows - 1].as_py() for k in keys]
        table = pa.Table.from_batches(held)
        # Rows are sorted, so the last group begins after the last row that differs from it.
        cut = table.num_rows
        while cut and [table[k][cut - 1].as_py() for k in keys] == last:
            cut -= 1
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def stars(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items the smallest one that ``pairs`` connect it to."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            open_ = x != y
            if not open_.any():
                break
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``: long) as ``node`` and ``root``, its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.  The
    roots themselves are not listed.
    """
    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                            F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())

    # Every link runs from its larger node a to its smaller node b.
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while (now := digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (links.withColumnsRenamed({"a": "far", "b": "a"}).join(least, "a")
                 .select(F.col("far").alias("a"), F.col("least").alias("b")).distinct())
        large = stored(large, "components")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct("a", F.col("least").alias("b")))).alias("link")).select("link.*")
        old, links = links, stored(small.where("a <> b").distinct(), "components")
        dropped(old, large)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
