"""Document lengths in flat token files without an index.

The files hold token identifiers only, one document after another, each closed by
an end-of-document identifier.  Tasks search blocks of the files for it; a scan
over the blocks' last separators then gives each block the place where its first
document began.

Results for unusual input: an empty file has no documents; tokens after the last
separator form a document of their own; two separators in a row enclose a
document of length zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hustings.llm.tables import stored

BLOCK_TOKENS = 1 << 22


def document_lengths(spark: SparkSession, folder: str, end: int, dtype: str = "<u2",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``document`` (its number in the file), ``start`` and ``n_tokens`` for each document in ``folder``."""
    width = np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
             .select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size")))
    blocks = (files.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("size") - 1) / block_tokens)))).repartition("file", "block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["file"])
                first = row["block"] * block_tokens
                with system.open_input_file(path) as file:
                    file.seek(first * width)
                    ids = np.frombuffer(file.read(min(block_tokens, row["size"] - first) * width), dtype)
                ends = np.flatnonzero(ids == end) + first
                if first + len(ids) == row["size"] and ids[-1] != end:
                    ends = np.append(ends, row["size"])
                yield pa.RecordBatch.from_pylist([{"file": row["file"], "block": row["block"], "ends": ends}])

    found = stored(blocks.mapInArrow(search, "file string, block long, ends array<long>"), "tokens")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
               .select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"),
                       (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begin")))
    starts = F.concat(F.array("begin"), F.transform("ends", lambda e: e + 1))
    return (found.join(carried, ["file", "block"])
            .select("file", "number", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
            .where("col.end is not null")
            .select("file", (F.col("number") + F.col("pos")).alias("document"), "col.start",
                    (F.col("col.end") - F.col("col.start")).alias("n_tokens")))
