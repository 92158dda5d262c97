"""Readers for collections stored in their original file forms.

* A folder of collection CSV files, one per region and party
  (``<province>_<label>.csv`` or ``politicalTweetsRiding<label><riding>.csv``).
  File names are joined, exactly, to the expected cell names, so the keys come
  from the name and never from the text.  A missing file simply yields no rows
  for its cell.  Texts may hold line breaks; large files are still read in parts.
* The district point file: Latin-1 CSV whose column names start with a space
  and contain ``/``.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hustings import schemas
from hustings.session import new_output_dir
from hustings.sources import sinks

# Column names of the district point file (each starts with a space).
POINT_FILE_COLUMNS = {
    " FEDname/CEFnom": "riding",
    " DArplat/Adlat": "lat",
    " DArplong/ADlong": "lon",
}

# Bytes of a collection file that are read at once by a task, and at a time.
PART_BYTES = 32 << 20
BLOCK_BYTES = 1 << 20


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the folder's place in it."""
    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    # Hadoop writes local URIs with one slash.
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def write_collection_files(posts: DataFrame, folder: str) -> None:
    """One CSV file for each ``source_file`` of ``posts`` in ``folder``, under exactly that name.

    Spark writes the records of all files in parallel, a large file in many parts, and
    the parts of each file are then joined behind a header.  Files appear whole or not
    at all, so a repeated task or run does no harm.  Rows without a file name, or with
    one that names another folder, raise an error.  ``folder`` must be one that
    ``pyarrow`` can write to from every worker.
    """
    spark = posts.sparkSession
    name = F.col("source_file")
    # The prefix keeps names such as 2019 from being read back as numbers.
    usable = F.when(name.rlike("^[^/]+$") & ~name.isin(".", ".."), F.concat(F.lit("file "), name)).otherwise(
        F.raise_error(F.concat(F.lit("not a file name: "), F.coalesce(name, F.lit("null")))))
    parts = new_output_dir(spark, "collection_parts")
    (posts.select(*schemas.POST_RECORD_COLUMNS, usable.alias("file")).hint("rebalance", "file")
     .write.options(**sinks.CSV_OPTIONS).option("header", "false").partitionBy("file").csv(parts))
    system, root = _opened(folder)
    parts_system, parts_root = _opened(parts)
    system.create_dir(root)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, paths in zip(batch["file"].to_pylist(), batch["paths"].to_pylist()):
                unfinished = f"{root}/.{uuid.uuid4().hex}"
                with system.open_output_stream(unfinished) as out:
                    out.write((",".join(schemas.POST_RECORD_COLUMNS) + "\n").encode())
                    for path in paths:
                        with parts_system.open_input_stream(parts_root + path.split(os.path.basename(parts), 1)[1]) as part:
                            while data := part.read(1 << 20):
                                out.write(data)
                system.move(unfinished, f"{root}/{file}")
                yield pa.RecordBatch.from_pydict({"file": [file]})

    # Only names are read here, not the parts' contents.
    listed = (spark.read.format("binaryFile").load(parts).groupBy(F.substring("file", 6, 1 << 20).alias("file"))
              .agg(F.sort_array(F.collect_list("path")).alias("paths")))
    tasks = spark.sparkContext.defaultParallelism
    listed.repartition(tasks, "file").mapInArrow(joined, "file string").groupBy().count().first()


def _records(file: pa.NativeFile, start: int, end: int, quoted: bool) -> Iterator[str]:
    """The records that follow the line ends between ``start`` and ``end``; those within quotes are text.

    ``quoted`` tells whether ``start`` lies within quotes.  The header follows no line end.
    """
    head = file.read(BLOCK_BYTES)
    line_end = "\r" if head[:head.find(b"\n")].endswith(b"\r") else ""
    file.seek(start)
    at, begun = start, None
    while data := file.read(BLOCK_BYTES):
        block = np.frombuffer(data, np.uint8)
        inside = (np.cumsum(block == ord('"')) + quoted) % 2 == 1
        first = 0
        for stop in np.flatnonzero((block == ord("\n")) & ~inside).tolist():
            if begun is not None:
                yield b"".join([*begun, data[first:stop]]).decode("utf-8", "replace").removesuffix(line_end)
            if at + stop >= end:
                return
            begun, first = [], stop + 1
        at += len(data)
        quoted = bool(inside[-1])
        if begun is not None:
            begun.append(data[first:])
        elif at >= end:
            return
    if begun is not None:
        yield b"".join(begun).decode("utf-8", "replace").removesuffix(line_end)


def scan_collection_files(spark: SparkSession, folder: str, cells: DataFrame,
                          broadcast_cells: bool = True, part_bytes: int = PART_BYTES) -> DataFrame:
    """Post records of every expected collection file in ``folder``.

    ``cells`` is a cell table (see :mod:`hustings.sources.collections`) with
    ``file_name, level, region, party, party_ord``.  Returns the seventeen record
    columns plus ``source_file``, ``level``, ``region``, ``party`` and ``party_ord``.
    Files that match no cell are ignored.  Collection tools leave missing values
    empty, quoted or not, so an empty field is null.

    Tasks read ``part_bytes`` of a file each.  The quotes before a part tell whether it
    begins within a text, so fields that hold quotes must be quoted, with quotes doubled.
    ``folder`` must be one that ``pyarrow`` can read from every worker.
    """
    system, root = _opened(folder)
    keys = cells.select(F.col("file_name").alias("source_file"), "level", "region", "party", "party_ord")
    keys = F.broadcast(keys) if broadcast_cells else keys
    # Only names and sizes are read here.
    listed = (spark.read.format("binaryFile").load(folder)
              .select(F.substring_index("path", "/", -1).alias("source_file"), "length")
              .join(keys, "source_file", "left_semi"))
    tasks = max(spark.sparkContext.defaultParallelism, (listed.agg(F.sum("length")).first()[0] or 0) // part_bytes)
    parts = listed.select("source_file", F.explode(F.sequence(F.lit(0).cast("long"), "length", F.lit(part_bytes).cast("long")))
                          .alias("start"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                quotes, left = 0, part_bytes
                with system.open_input_file(f"{root}/{part['source_file']}") as file:
                    file.seek(part["start"])
                    while data := file.read(min(left, BLOCK_BYTES)):
                        quotes, left = quotes + data.count(b'"'), left - len(data)
                yield pa.RecordBatch.from_pylist([part | {"quotes": quotes}])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, part in enumerate(batch.to_pylist()):
                with system.open_input_file(f"{root}/{part['source_file']}") as file:
                    texts = _records(file, part["start"], part["start"] + part_bytes, part["quoted"])
                    for some in batched(filter(None, texts), 1000):
                        same = batch.select(kept).take(pa.array([n] * len(some)))
                        yield pa.RecordBatch.from_arrays([*same.columns, pa.array(some, pa.string())], names=[*kept, "record"])

    before = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = (parts.repartition(tasks).mapInArrow(count, "source_file string, start long, quotes long")
              .select("source_file", "start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"))
              .join(keys, "source_file"))
    kept = keys.columns
    records = placed.repartition(tasks).mapInArrow(read, T.StructType([*placed.select(*kept).schema, T.StructField("record", T.StringType())]))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.POST_RECORD)
    options = {**sinks.CSV_OPTIONS, "lineSep": "\n", "nullValue": "", "mode": "FAILFAST"}
    return records.select(F.from_csv("record", fields, options).alias("record"), *kept).select("record.*", *kept)


def scan_riding_point_file(spark: SparkSession, path: str) -> DataFrame:
    """``riding, point_id, lat, lon`` from the Latin-1 district point file.

    Points are numbered within their riding in (lat, lon) order; repeated
    coordinates stay separate points.
    """
    raw = (spark.read.option("header", "true").option("encoding", "ISO-8859-1")
           .option("multiLine", "false").csv(path))
    picked = raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in POINT_FILE_COLUMNS.items()])
    typed = picked.select("riding", F.col("lat").cast("double").alias("lat"),
                          F.col("lon").cast("double").alias("lon"))
    order = Window.partitionBy("riding").orderBy("lat", "lon")
    return typed.select("riding", F.row_number().over(order).cast("bigint").alias("point_id"),
                        "lat", "lon")
