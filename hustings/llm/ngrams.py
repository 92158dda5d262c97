"""Text scoring by an interpolated modified Kneser-Ney n-gram model.

Words get numbers, and Spark brings together all n-grams that share their first or
their last words.  Long arrays travel through its shuffles, not single n-grams, and
the texts are read once for each slice of the n-grams, so that only one slice is on
its way at a time.  The model is written as sorted arrays of small numbers to storage
that every worker has mounted.  Workers map the files into memory and look up a block
of tokens at once, so a model may be larger than a worker's memory.

Results for unusual input: a null or empty text consists of its end only; words
never seen share the probability that the model leaves for one new word; an
empty training set gives each token probability one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from hustings.llm.tables import dropped, stored
from hustings.session import new_output_dir

ORDER = 3
# The texts are read this many times, each time for another slice of the n-grams.
SLICES = 6
# Bytes of text handled at once.
BLOCK = 1 << 22
# Parts of the vocabulary.
FILES = 256
# Numbers of the mark before a text's start and of words outside the vocabulary.
FIRST, UNKNOWN = 0, (1 << 32) - 1

# How small and large numbers travel.
STATS = (np.uint8, np.int64)
# Longer words are hashed one by one.
LONG = 64


def _key(columns: list[np.ndarray], size: int) -> np.ndarray:
    """Hash of ``size`` n-grams, given by the columns of their words."""
    key = np.full(size, 1, np.uint64)
    for c in columns:
        key = (key ^ c.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
        key *= np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(32)
    return key


def _hashed(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and of each text's end; number of them by text."""
    encoded = [(t or "").encode() for t in texts]
    # The line break stands for the end: no word can equal it, since words hold no white space.
    joined = b"".join([part for t in encoded for part in (t, b" \n ")] + [b" " * 16]).lower()
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([len(t) + 3 for t in encoded]) - 2
    inside = (data != 32) & (data - np.uint8(9) > 4)
    inside[ends] = True
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.append(0, edges)
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = data[:len(data) // 8 * 8].view("<u8")
    hashes, rows = lengths.astype(np.uint64), np.arange(len(starts))
    for at in range(0, LONG, 8):
        left = np.minimum(lengths[rows] - at, 8).astype(np.uint64)
        # The next eight bytes as one number, from the two that they lie in.
        place, shift = (starts[rows] + at) >> 3, ((starts[rows] + at) & 7).astype(np.uint64) * np.uint64(8)
        values = eights[place] >> shift | eights[place + 1] << np.uint64(1) << (np.uint64(63) - shift)
        values &= np.uint64((1 << 64) - 1) >> (np.uint64(64) - np.uint64(8) * left)
        hashes[rows] = _key([hashes[rows], values], len(rows))
        rows = rows[lengths[rows] > at + 8]
    for row in rows:
        hashes[row] = xxhash.xxh64_intdigest(joined[starts[row]:starts[row] + lengths[row]])
    return hashes, np.diff(np.searchsorted(starts, ends, "right"), prepend=0)


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, A-Z in lower case, and of its end."""
    return _hashed([text])[0].view(np.int64)


START, END = xxhash.xxh64_intdigest(" ") - (1 << 63), int(tokens("")[0])


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of pieces of ``texts`` with about ``BLOCK`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK, prepend=0, append=-1))
    edges = np.unique(np.concatenate([[0], cuts]))
    yield from ((int(a), int(b - a)) for a, b in zip(edges[:-1], edges[1:]))


def _grams(ids: np.ndarray, sizes: np.ndarray, order: int, mark: int) -> list[np.ndarray]:
    """Columns of the n-grams that end at each token of texts with ``sizes`` tokens."""
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return [np.where(place >= back, np.roll(ids, back), ids.dtype.type(mark)) for back in range(order - 1, -1, -1)]


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal ``values`` together, and where each group begins in it."""
    # Numpy sorts numbers of two bytes without comparing them.
    order = np.argsort(values, kind="stable" if values.itemsize <= 2 else None)
    ordered = values[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(values)])


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values``, sorted, and the place of every value among them."""
    codes, distinct = pd.factorize(values)
    order = np.argsort(distinct)
    rank = np.empty(len(distinct), np.int64)
    rank[order] = np.arange(len(distinct))
    return distinct[order], rank[codes]


def _summed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of each key; parts are ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int16 if parts < 1 << 15 else np.int32)


def _packed(part: np.ndarray, side: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each part with the bytes of its stretch of every column."""
    order, starts = _groups(part)
    edges = np.append(starts, len(part))
    arrays = [pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer((edges * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c[order]))])
        for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(part[order][starts], pa.int32()), pa.array([side] * len(starts), pa.int32()), *arrays],
                                      names=["part", "side", *[f"c{n}" for n in range(len(columns))]])


def _schema(columns: int) -> str:
    return "part int, side int, " + ", ".join(f"c{n} binary" for n in range(columns))


def _unpacked(table: pa.Table, types: list[type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[f"c{n}"].to_pylist()), t) for n, t in enumerate(types)]


def _save(folder: str, name: str, small: dict[str, np.ndarray], **arrays: np.ndarray) -> None:
    """Write arrays; those in ``small`` take one byte for each number below 255."""
    for key, values in small.items():
        at = np.flatnonzero(values >= 255)
        arrays |= {key: np.minimum(values, 255).astype(np.uint8), f"{key}_at": at, f"{key}_large": values[at]}
    for key, values in arrays.items():
        path = os.path.join(folder, f"{name}.{key}")
        # A repeated task replaces the files of the lost one with equal ones.
        unfinished = f"{path}.{uuid.uuid4().hex}"
        values.tofile(unfinished)
        os.replace(unfinished, path)


class _Files:
    """Arrays of one part, mapped into memory when first used."""

    def __init__(self, folder: str, name: str):
        self.path, self.maps = os.path.join(folder, name), {}

    def array(self, key: str, kind: type) -> np.ndarray:
        if key not in self.maps:
            path = f"{self.path}.{key}"
            self.maps[key] = np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.zeros(0, kind)
        return self.maps[key]

    def small(self, key: str, at: np.ndarray) -> np.ndarray:
        values = self.array(key, np.uint8)[at].astype(np.int64)
        large = values == 255
        if large.any():
            values[large] = self.array(f"{key}_large", np.int64)[np.searchsorted(self.array(f"{key}_at", np.int64), at[large])]
        return values


def _discounts(n: list[int]) -> np.ndarray:
    """What counts of zero, one, two and more lose, from how many n-grams have counts one to four."""
    if not n[0] or not n[1]:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) if n[k - 1] else k / 2 for k in (1, 2, 3)])


def _frequencies(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


class Model:
    """A written model: ``folder`` and its few totals."""

    def __init__(self, folder: str, order: int, sizes: np.ndarray, words: int):
        self.folder, self.order, self.words, self.distinct = folder, order, words, int(sizes.sum())
        # Numbers begin after the mark for a text's start.
        self.offsets = np.cumsum(sizes) - sizes + 1
        self.parts, self.discounts = 1, []
        self.files: dict[str, _Files] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"files": {}}

    def _ranges(self, name: str, keys: np.ndarray, parts: int) -> Iterator[tuple[int, _Files, slice, np.ndarray, np.ndarray]]:
        """For each part of sorted ``keys``: its files, its stretch, the keys' places there and whether they exist."""
        edges = np.searchsorted(_part(keys, parts), np.arange(parts + 1))
        for part in np.flatnonzero(np.diff(edges)):
            files = self.files.setdefault(f"{name}.{part}", _Files(self.folder, f"{name}.{part}"))
            held, stretch = files.array("keys", np.uint64), slice(edges[part], edges[part + 1])
            if len(held):
                at = np.minimum(np.searchsorted(held, keys[stretch]), len(held) - 1)
                yield part, files, stretch, at, held[at] == keys[stretch]

    def numbered(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word."""
        distinct, inverse = _ranked(hashes)
        numbers, counts = np.full(len(distinct), UNKNOWN, np.uint32), np.zeros(len(distinct), np.int64)
        for part, files, stretch, at, found in self._ranges("words", distinct, FILES):
            numbers[stretch] = np.where(found, self.offsets[part] + at, UNKNOWN)
            counts[stretch] = np.where(found, files.small("counts", at), 0)
        numbers[distinct == np.int64(START).view(np.uint64)] = FIRST
        return numbers[inverse], counts[inverse]

    def _look_up(self, gram: list[np.ndarray], size: int, after: np.ndarray | None = None
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """What is known of each different n-gram, and the place of every n-gram among them.

        Known are its count and, as a context, the total and the n-grams seen once, twice and more often.  With ``after``,
        the last result tells how often these words follow the first n-grams.
        """
        keys = _key(gram, size)
        distinct, place = _ranked(keys)
        known, followed = np.zeros((len(distinct), 5), np.int64), None if after is None else np.zeros(len(after), np.int64)
        if after is not None:
            keys = keys[:len(after)]
            order, starts = _groups(_part(keys, self.parts))
            rows_of = dict(zip(_part(keys[order[starts]], self.parts).tolist(), np.split(order, starts[1:])))
        for part, files, stretch, at, found in self._ranges(str(len(gram)), distinct, self.parts):
            known[stretch] = files.small("stats", (at[:, None] * 5 + np.arange(5)).ravel()).reshape(-1, 5) * found[:, None]
            if after is not None and part in rows_of:
                rows, first = rows_of[part], files.array("first", np.uint32)
                low, high = (np.where(found, first[at + k], 0).astype(np.int64)[place[rows] - stretch.start] for k in (0, 1))
                words, wanted = files.array("after", np.uint32), after[rows]
                active = np.flatnonzero(low < high)
                end = high.copy()
                while len(active):
                    middle = (low[active] + high[active]) // 2
                    less = words[middle] < wanted[active]
                    low[active[less]], high[active[~less]] = middle[less] + 1, middle[~less]
                    active = active[low[active] < high[active]]
                hit = np.flatnonzero(low < end)
                hit = hit[words[low[hit]] == wanted[hit]]
                followed[rows[hit]] = files.small("times", low[hit])
        return known, place, followed

    def _logs(self, grams: list[np.ndarray]) -> np.ndarray:
        size = len(grams[0])
        chance = np.full(size, 1 / (self.distinct + 1))
        # The context of single words is empty, and so the same for all.
        known, before, count = self._look_up([], 1, None) if self.order > 1 else self._look_up([], size, grams[-1])
        for n, lost in enumerate(self.discounts, 1):
            total = np.maximum(known[:, 1], 1)
            # Words after an unknown context have the chance that they have without it.
            rest = np.where(known[:, 1] > 0, sum(known[:, k + 1] * lost[k] for k in (1, 2, 3)) / total, 1)
            open_ = known[:, 1] > 0
            if n < self.order:
                # Contexts of the next length are looked up together with the n-grams of this one.
                after = grams[-1] if n == self.order - 1 else None
                both = [np.concatenate(pair) for pair in zip(grams[self.order - n - 1:-1], grams[self.order - n:])]
                known, place, followed = self._look_up(both, 2 * size, after)
                count = np.where(open_[before], known[place[size:], 0], 0)
            chance = (count - lost[np.minimum(count, 3)]) / total[before] + rest[before] * chance
            if n < self.order:
                before, count = place[:size], followed
        return np.log10(chance)

    def score(self, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each n-gram's last word after the others, and that word's count."""
        numbers = [self.numbered(np.asarray(g, np.int64).view(np.uint64)) for g in grams]
        return self._logs([n for n, _ in numbers]), numbers[-1][1]


def _shorter(gram: list[np.ndarray], count: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """What n-grams and their counts add to the n-grams one word shorter."""
    none = np.zeros(len(count), np.int64)
    # Shorter n-grams count the different words before them; nothing stands before a text's start.
    times = np.where(gram[1] == FIRST, count, 1) if len(gram) > 1 else none
    stats = np.concatenate([np.stack([none, count, count == 1, count == 2, count > 2]), np.stack([times] + [none] * 4)], axis=1)
    words = [np.concatenate(pair) for pair in zip(gram[:-1], gram[1:])]
    keys = _key(words, 2 * len(count))
    order, starts = _groups(keys)
    first, stats = order[starts], np.stack([_summed(s[order], starts) for s in stats])
    small = (stats < 256).all(axis=0)
    for side, rows in enumerate([np.flatnonzero(small), np.flatnonzero(~small)]):
        if len(rows):
            yield _packed(_part(keys[first[rows]], parts), side,
                          [w[first[rows]] for w in words] + [s[rows].astype(STATS[side]) for s in stats])


def trained(docs: DataFrame, text: str = "text", order: int = ORDER) -> Model:
    """Count the n-grams of all ``docs`` and write the model to shared storage."""
    spark = docs.sparkSession
    address = urlparse(new_output_dir(spark, "ngrams"))
    if address.scheme not in ("", "file"):
        raise ValueError(f"{address.scheme}: workers can only map files of a mounted folder into memory")
    folder = unquote(address.path)
    os.makedirs(folder)
    texts = docs.select(F.col(text).alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in _blocks(batch["text"]):
                distinct, counts = np.unique(_hashed(batch["text"].slice(at, n).to_pylist())[0], return_counts=True)
                yield _packed(_part(distinct, FILES), 0, [distinct, counts])

    def vocabulary(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        hashes, counts = _unpacked(table, [np.uint64, np.int64])
        rows, starts = _groups(hashes)
        counts = _summed(counts[rows], starts)
        _save(folder, f"words.{part}", {"counts": counts}, keys=hashes[rows][starts])
        return pa.table({"part": pa.array([part], pa.int32()), "size": [len(starts)], "total": [int(counts.sum())]})

    sizes, total = np.zeros(FILES, np.int64), 0
    written = stored(texts.mapInArrow(words, _schema(2)).groupBy("part")
                     .applyInArrow(vocabulary, "part int, size long, total long"), "ngrams")
    for part, size, count in written.collect():
        sizes[part], total = size, total + count
    if sizes.sum() >= UNKNOWN:
        raise ValueError("more than four billion different words")
    model = Model(folder, order, sizes, total)
    # Enough parts for all workers, and none with too many n-grams for one.
    parts = model.parts = 1 + max(min(total // 250_000, 95), total // 2_000_000)
    slices = min(SLICES, parts)

    def grams(number: int):
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, n in _blocks(batch["text"]):
                    hashes, lengths = _hashed(batch["text"].slice(at, n).to_pylist())
                    gram = _grams(model.numbered(hashes)[0], lengths, order, FIRST)
                    for side, shared in enumerate([gram[:-1], gram[1:]]):
                        part = _part(_key(shared, len(hashes)), parts)
                        chosen = np.flatnonzero(part % slices == number)
                        codes, distinct = pd.factorize(_key([g[chosen] for g in gram], len(chosen)))
                        if len(distinct):
                            first = np.empty(len(distinct), np.int64)
                            first[codes] = chosen
                            yield _packed(part[first], side, [*[g[first] for g in gram], np.bincount(codes)])
        return split

    def contexts(table: pa.Table) -> pa.Table:
        """Write all n-grams by the words before their last one, with what is known of these words."""
        part = table["part"][0].as_py()
        sides = []
        for side in (0, 1):
            *gram, counts = _unpacked(table.filter(pc.equal(table["side"], side)), [np.uint32] * order + [np.int64])
            shared, other = (gram[:-1], gram[-1]) if side == 0 else (gram[1:], gram[0])
            sides.append((shared, _key(shared, len(counts)), other, counts))
        keys = np.concatenate([s[1] for s in sides])
        keys, place = _ranked(keys)
        first = np.empty(len(keys), np.int64)
        first[place] = np.arange(len(place))
        shared = [np.concatenate(pair)[first] for pair in zip(*[s[0] for s in sides])]
        stats, places = np.zeros((len(keys), 5), np.int64), np.split(place, [len(sides[0][1])])
        for side, (_, _, other, counts) in enumerate(sides):
            codes = places[side].astype(np.uint64) << np.uint64(32) | other
            rows, starts = _groups(codes)
            codes, counts = codes[rows][starts], _summed(counts[rows], starts)
            at = (codes >> np.uint64(32)).astype(np.int64)
            if side == 0:
                for column, values in enumerate([counts, counts == 1, counts == 2, counts > 2], 1):
                    stats[:, column] = np.bincount(at, values, len(keys))
                ends = np.cumsum(np.bincount(at, minlength=len(keys)))
                seen = _frequencies(counts)
                _save(folder, f"{order - 1}.{part}", {"times": counts}, keys=keys, after=codes.astype(np.uint32),
                      first=np.append(0, ends).astype(np.uint32))
            elif shared:
                starting = shared[0] == FIRST
                stats[:, 0] = np.where(starting, np.bincount(at, counts, len(keys)), np.bincount(at, minlength=len(keys)))
        return finish(order - 1, part, shared, stats, seen)

    def finish(length: int, part: int, gram: list[np.ndarray], stats: np.ndarray, seen: np.ndarray) -> pa.Table:
        _save(folder, f"{length}.{part}", {"stats": stats.ravel()})
        rows = np.flatnonzero(stats[:, 0])
        # Row -1 tells how many n-grams have counts one to four, of this length and one longer.
        frequencies = np.concatenate([seen, _frequencies(stats[rows, 0])]).astype(np.int64)
        columns = max(length - 1, 0) + 5
        batches = [_packed(np.array([-1], np.int32), 0, [np.frombuffer(frequencies.tobytes(), "V64")] * columns)]
        if length:
            batches += _shorter([g[rows] for g in gram], stats[rows, 0], parts)
        return pa.Table.from_batches(batches)

    def lower(length: int):
        def combined(table: pa.Table) -> pa.Table:
            part = table["part"][0].as_py()
            columns = [np.concatenate(pair) for pair in zip(*[
                _unpacked(table.filter(pc.equal(table["side"], side)), [np.uint32] * length + [kind] * 5)
                for side, kind in enumerate(STATS)])]
            keys = _key(columns[:length], len(columns[-1]))
            rows, starts = _groups(keys)
            stats = np.stack([_summed(c[rows], starts) for c in columns[length:]], axis=1)
            _save(folder, f"{length}.{part}", {}, keys=keys[rows][starts])
            return finish(length, part, [c[rows][starts] for c in columns[:length]], stats, np.zeros(4, np.int64))
        return combined

    def frequencies(tables: list[DataFrame]) -> np.ndarray:
        found = [np.frombuffer(r.c0, np.int64) for t in tables for r in t.where("part = -1").select("c0").collect()]
        return np.sum(found, axis=0).reshape(2, 4) if found else np.zeros((2, 4), np.int64)

    tables = [stored(texts.mapInArrow(grams(n), _schema(order + 1)).groupBy("part")
                     .applyInArrow(contexts, _schema(max(order - 2, 0) + 5)), "ngrams") for n in range(slices)]
    below, highest = frequencies(tables)[::-1]
    discounts = [_discounts(highest)]
    for length in range(order - 2, -1, -1):
        discounts.append(_discounts(below))
        rows = tables[0]
        for table in tables[1:]:
            rows = rows.unionByName(table)
        shorter = [stored(rows.where(f"part >= 0 and part % {slices} = {n}").groupBy("part")
                          .applyInArrow(lower(length), _schema(max(length - 1, 0) + 5)), "ngrams")
                   for n in range(slices if length else 1)]
        dropped(*tables)
        tables, below = shorter, frequencies(shorter)[1]
    dropped(*tables)
    model.discounts = discounts[::-1]
    return model


def scored(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``base_score`` (single words, add one half), ``score`` and ``perplexity``.

    Scores are log10 probabilities of whole texts.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in _blocks(batch["text"]):
                hashes, sizes = _hashed(batch["text"].slice(at, n).to_pylist())
                numbers, counts = model.numbered(hashes)
                logs = model._logs(_grams(numbers, sizes, model.order, FIRST))
                base = np.log10((counts + 0.5) / (model.words + 0.5 * (model.distinct + 1)))
                starts = np.cumsum(sizes) - sizes
                total = np.add.reduceat(logs, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(at, n), pa.array(sizes), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(total), pa.array(10 ** (-total / sizes))],
                    names=["key", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    ).withColumnRenamed("key", key)
