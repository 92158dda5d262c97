"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Nearest entries are found with bitmasks.  Each dimension of a codebook keeps its
entries' coordinates in order and, for every place in that order, a 64-bit mask of
the entries before it, so that the entries within a range are the difference of two
masks.  The distance to a likely entry gives a radius; the masks of the ranges that
it selects, ANDed over all dimensions, leave the few entries that can be nearest,
and these are compared exactly.

All arithmetic is on integers, so results do not depend on how rows are spread.

Results for unusual input: vectors that are null, empty or hold null or non-finite
components are left out, as are those of another length than the vector with the
smallest key; repeated rows are coded alike; fewer vectors than entries make
smaller codebooks.  Components of 2 ** 20 or more raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PARTS = 16
ENTRIES = 64  # as many as a mask has bits
ROUNDS = 2
# Steps per unit of a component.
STEPS = 256
# Vectors compared at a time.
BLOCK_ROWS = 8192


class Ranges:
    """The entries of one codebook, ready for searches by coordinate."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def _distance(self, values: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return np.square(values - self.entries[entry]).sum(axis=1)

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each row; ties go to the smaller number."""
        dimensions = range(values.shape[1])
        best = np.full(len(values), np.iinfo(np.int64).max)
        for d in dimensions:
            place = np.minimum(np.searchsorted(self.sorted[:, d], values[:, d]), len(self.entries) - 1)
            best = np.minimum(best, self._distance(values, self.order[place, d]))
        radius = np.sqrt(best).astype(np.int64) + 1
        left = np.full(len(values), np.iinfo(np.uint64).max, np.uint64)
        for d in dimensions:
            low = np.searchsorted(self.sorted[:, d], values[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], values[:, d] + radius, "right")
            left &= self.before[high, d] ^ self.before[low, d]
        number, best = np.zeros(len(values), np.int64), np.full(len(values), np.iinfo(np.int64).max)
        rows = np.arange(len(values))
        while rows.size:
            mask = left[rows]
            entry = np.bitwise_count(~mask & (mask - np.uint64(1))).astype(np.int64)
            distance = self._distance(values[rows], entry)
            closer = distance < best[rows]
            number[rows[closer]], best[rows[closer]] = entry[closer], distance[closer]
            left[rows] = mask & (mask - np.uint64(1))
            rows = rows[left[rows] != 0]
        return number, best


def integers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole steps: an array of rows, parts and components."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if values.size and np.abs(values).max() >= STEPS << 20:
        raise ValueError("components of 2 ** 20 or more cannot be coded exactly")
    return values.astype(np.int64).reshape(len(column), parts, -1)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block, integers(block["vector"], parts)


def usable(table: DataFrame, key: str, vector: str, parts: int = PARTS) -> DataFrame:
    """The rows that can be coded, whole as the struct ``row``, with their ``key`` and ``vector``."""
    whole = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.where(whole & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
            .select(F.struct(*table.columns).alias("row"), F.col(key).alias("key"), F.col(vector).alias("vector")))
    first = rows.select("key", "vector").orderBy("key", "vector").select(F.size("vector").alias("size")).first()
    return rows.where(F.size("vector") == (first["size"] if first else 0))


def codebooks(table: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
              entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Entries of each part's codebook (parts, entries, components), learned from all of ``table``.

    They start as the vectors with the smallest keys.  Each round moves every entry
    to the mean, rounded down, of the parts nearest to it.
    """
    if not 1 <= entries <= ENTRIES:
        raise ValueError(f"a codebook holds 1 to {ENTRIES} entries")
    rows = usable(table, key, vector, parts).select("key", "vector")
    first = rows.orderBy("key", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    books = integers(first, parts).transpose(1, 0, 2)

    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            ranges = [Ranges(book) for book in books]
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for _, values in _blocks(batches, parts):
                for part in range(parts):
                    number, _ = ranges[part].nearest(values[:, part])
                    np.add.at(total[part], number, values[:, part])
                    count[part] += np.bincount(number, minlength=count.shape[1])
            place = np.indices(total.shape).reshape(3, -1)
            counts = np.broadcast_to(count[:, :, None], total.shape).reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*place, total.reshape(-1), counts)],
                                             names=["part", "entry", "component", "total", "n"])

        sums = (rows.select("vector").mapInArrow(totals, "part long, entry long, component long, total long, n long")
                .groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                .where("n > 0").toArrow())
        part, entry, component, total, n = (c.to_numpy() for c in sums.columns)
        books = books.copy()
        books[part, entry, component] = total // n
    return books


def coded(table: DataFrame, books: np.ndarray, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Usable rows of ``table`` with ``code`` (two hex digits a part) and ``error`` (squared distance) added.

    Columns of ``table`` with these names are replaced.
    """
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = [Ranges(book) for book in books] if books.size else []
        for block, values in _blocks(batches, parts):
            found = [ranges[part].nearest(values[:, part]) for part in range(parts)]
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [block["row"], pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found))], names=["row", "code", "error"])

    kept = [name for name in table.columns if name not in ("code", "error", vector)]
    rows = usable(table, key, vector, parts)
    rows = rows.select(F.struct(*[F.col("row")[name].alias(name) for name in kept]).alias("row"), "vector")
    schema = StructType([rows.schema["row"], StructField("code", StringType()), StructField("error", LongType())])
    return rows.mapInArrow(encode, schema).select("row.*", "code", "error")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
