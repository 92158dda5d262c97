"""Removal of long passages that occur more than once in a collection.

A passage of ``length`` bytes repeats if its suffixes' sorted order would put two
equal prefixes of that length side by side.  Here suffixes get names instead of
ranks, by doubling: the name for 2n bytes combines two names for n bytes.  Equal
names are brought together by Spark's disk-backed shuffles, so no shard has to
fit in memory.

Naming every byte position in a shuffle would cost many times the text.  Each
passage therefore belongs to its sample position, the smallest name of a shorter
string within it, and the passages next to each other with the same sample form
one span.  Equal passages have equal samples.  A span that occurs twice repeats
as a whole; only where a sample is found in different spans are their passages
compared, first by the bytes that a few neighbouring passages have in common.  Where those
occur twice, the neighbours repeat together if they are the same each time; only the others
are compared one by one.

Passages are equal if their samples and their 64-bit names are; different ones with the
same sample are in practice never taken as equal.

Results for unusual input: a null text counts as empty; a text shorter than
``length`` keeps every byte; a repeated row loses all that is long enough; columns
with the names of results are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from hustings.llm.tables import dropped, stored

LENGTH = 400
# Length of the strings that sample positions are chosen by.
SAMPLE = 128
# Neighbouring passages first compared by the bytes they have in common.
STEP = 16
# Passages named at once; longer texts are handled in blocks that overlap.
BLOCK = 1 << 20
# Rows, or bytes of text, that workers return at once.
ROWS, BYTES = 1 << 16, 1 << 20

# What equal spans have in common.
_SPAN = ["sample", "name"]

# A name for each byte, the same on every machine.
_BYTE_NAMES = np.frombuffer(b"".join(blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), np.uint64)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of names."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= b
    x ^= x >> np.uint64(29)
    return x


def names(data: np.ndarray, *lengths: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``lengths`` two names that together stand for every string of so many bytes."""
    name, n, found = _BYTE_NAMES[data], 1, {}
    while True:
        for length in lengths:
            if n <= length < 2 * n:
                found[length] = name[:len(data) - length + 1], name[length - n:]
        if 2 * n > max(lengths):
            return [found[length] for length in lengths]
        name, n = _mix(name[:-n], name[n:]), 2 * n


def _stretch_names(a: np.ndarray, b: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Names of ``n`` neighbouring passages from ``first`` on, whose two names are ``a`` and ``b``.

    The first and the last one must together cover the others.
    """
    last = first + n - 1
    return _mix(_mix(_mix(a[first], b[first]), _mix(a[last], b[last])), n.astype(np.uint64))


def spans(data: np.ndarray, length: int, sample: int) -> dict[str, np.ndarray]:
    """The spans of passages in ``data``: start, number of passages, sample, name and way to the sample.

    All passages of a span hold its sample, so the first and the last one together cover and name it.
    """
    (a, b), short = names(data, length, sample)
    short = _mix(*short)
    # The position in the low bits makes the leftmost of equal samples the smallest.
    low = np.uint64((1 << 22) - 1)
    least, n, width = (short & ~low) | np.arange(len(short), dtype=np.uint64), 1, length - sample + 1
    while 2 * n <= width:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    least = np.minimum(least[:len(a)], least[width - n:width - n + len(a)]) & low
    start = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    n, at = np.diff(np.append(start, len(a))), least[start].astype(np.int64)
    return {"start": start, "n": n, "sample": short[at], "name": _stretch_names(a, b, start, n), "lead": at - start}


def _bytes(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _batches(tables: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The rows of many small tables in few batches."""
    held: list[dict[str, np.ndarray]] = []
    rows = 0
    for table in tables:
        held.append(table)
        rows += len(table["row"])
        if rows >= ROWS:
            yield _joined(held)
            held, rows = [], 0
    if held:
        yield _joined(held)


def _joined(tables: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({c: np.concatenate([t[c] for t in tables]).astype(np.int64, copy=False)
                                       for c in tables[0]})


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[int, int, np.ndarray, dict[str, np.ndarray]]]:
    """The ``parts`` of each text as columns, with its row and the bytes that hold them, and where these begin.

    The parts of a long text come block by block, as they were found.
    """
    for batch in batches:
        for row, text, parts in zip(batch["row"].to_pylist(), batch["text"], batch["parts"]):
            data, columns = _bytes(text), {f.name: parts.values.field(f.name).to_numpy() for f in parts.type.value_type}
            block = columns["start"] // BLOCK
            for number in np.unique(block):
                some = {c: v[block == number] for c, v in columns.items()}
                begin, end = some["start"].min(), (some["start"] + some["n"]).max() + length - 1
                yield row, begin, data[begin:end], some


def _passages(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every passage of parts with ``n`` passages: its part, and its place in it."""
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _covered(size: int, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Mask of the bytes in the passages from ``starts`` on, and the number of runs they form."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return gone, int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, sample: int = SAMPLE,
                   decoded: bool = False) -> DataFrame:
    """``docs`` with the columns ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) in place of ``text``.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else in the column, the same text included.  ``decoded`` gives ``kept``
    as text, without the characters that were cut in half.
    """
    results = (T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
               .add("kept", "string" if decoded else "binary"))
    others = [c for c in docs.columns if c not in (text, *results.names)]
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"),
                              F.struct(F.lit(0).alias("none"), *others).alias("rest")), "repeats")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                data = _bytes(text)
                for at in range(0, len(data) - length + 1, BLOCK):
                    found = spans(data[at:at + BLOCK + length - 1], length, sample)
                    yield {"row": np.full(len(found["n"]), row), **found, "start": found["start"] + at}

    step = min(STEP, length - sample + 1)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for row, begin, data, spans_ in _parts(batches, length):
            span, place = _passages(spans_["n"])
            # Steps are counted from the sample, so equal passages fall into equal steps.
            number = (spans_["lead"][span] - place) // step
            first = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (span[1:] != span[:-1])))
            n, span = np.diff(np.append(first, len(place))), span[first]
            start = spans_["start"][span] + place[first]
            core = spans_["start"][span] + spans_["lead"][span] - number[first] * step - begin
            common, whole = names(data, length - step + 1, length)
            yield {"row": np.full(len(first), row), "start": start, "n": n,
                   "core": _mix(common[0][core], common[1][core]), "name": _stretch_names(*whole, start - begin, n),
                   "sample": spans_["sample"][span], "copies": spans_["copies"][span]}

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for row, begin, data, parts in _parts(batches, length):
            part, place = _passages(parts["n"])
            start, ((a, b),) = parts["start"][part] + place, names(data, length)
            # With the sample a name has 128 bits; the sample repeats and so compresses well.
            yield {"row": np.full(len(start), row), "start": start, "name": _mix(a[start - begin], b[start - begin]),
                   "sample": parts["sample"][part], "copies": parts["copies"][part]}

    def shortened(text: pa.StringScalar, parts: pa.StructArray | None) -> tuple[int, int, int, bytes | str]:
        data, removed, runs = _bytes(text), 0, 0
        left = data
        if parts is not None:
            gone, runs = _covered(len(data), *[parts.field(c).to_numpy() for c in ("start", "n")], length)
            removed, left = int(np.count_nonzero(gone)), data[~gone]
        return len(data), removed, runs, left.tobytes().decode("utf-8", "ignore") if decoded else left.tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string() if decoded else pa.binary()]
        for batch in batches:
            first, size, rows = 0, 0, []
            for k, (text, parts) in enumerate(zip(batch["text"], batch["parts"]), 1):
                rows.append(shortened(text, parts.values))
                size += rows[-1][0]
                if size >= BYTES or k == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch["rest"].slice(first, k - first), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]],
                        names=["rest", *results.names])
                    first, size, rows = k, 0, []

    def mapped(table: DataFrame, function: Callable, columns: list[str]) -> DataFrame:
        return stored(table.mapInArrow(lambda batches: _batches(function(batches)), ", ".join(f"{c} long" for c in columns)),
                      "repeats")

    texts = rows.select("row", "text")
    found = mapped(texts, find, ["row", "start", "n", *_SPAN, "lead"])
    # Values that equal spans share are the same in each copy; the row and the start are those of one copy.
    distinct = stored(found.groupBy(*_SPAN).agg(
        F.count("*").alias("copies"), F.min_by("start", "row").alias("start"), F.min("row").alias("row"),
        F.min("n").alias("n"), F.min("lead").alias("lead")), "repeats")
    # Every copy of a span that occurs twice goes whole.
    outer = stored(found.join(distinct.where("copies > 1").select(*_SPAN), _SPAN).select(
        "row", F.struct("start", "n").alias("part")), "repeats")
    dropped(found)
    # One copy of each span whose sample other spans share.
    shared = distinct.groupBy("sample").count().where("count > 1").select("sample")
    parts = (distinct.join(shared, "sample").groupBy("row")
             .agg(F.collect_list(F.struct("start", "n", "sample", "lead", "copies")).alias("parts")))
    near = mapped(texts.join(parts, "row"), steps, ["row", "start", "n", "core", "name", "sample", "copies"])
    dropped(distinct)
    common = (near.groupBy("core", "sample").agg(F.count("*").alias("count"), (F.min("name") == F.max("name")).alias("alike"))
              .where("count > 1").drop("count"))
    # Of a span with copies nothing is left to find, but its passages can repeat in other spans.
    close = stored(near.join(common, ["core", "sample"]).where("copies = 1 or not alike")
                   .select("row", "start", "n", "sample", "copies", "alike"), "repeats")
    dropped(near)
    parts = (close.where("not alike").groupBy("row")
             .agg(F.collect_list(F.struct("start", "n", "sample", "copies")).alias("parts")))
    named = mapped(texts.join(parts, "row"), passages, ["row", "start", "name", "sample", "copies"])
    equal = named.groupBy("name", "sample").count().where("count > 1").select("name", "sample")
    single = named.where("copies = 1").join(equal, ["name", "sample"]).withColumn("n", F.lit(1).cast("long"))
    inner = close.where("alike").select("row", "start", "n").unionByName(single.select("row", "start", "n"))
    gone = stored(outer.unionByName(inner.select("row", F.struct("start", "n").alias("part")))
                  .groupBy("row").agg(F.collect_list("part").alias("parts")), "repeats")
    dropped(outer, close, named)
    kept = rows.join(gone, "row", "left").mapInArrow(cut, T.StructType([rows.schema["rest"], *results.fields]))
    return kept.select(*[F.col("rest")[c].alias(c) for c in others], *results.names)
